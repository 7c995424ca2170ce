"""Tests that the count-min sketch prefilter has no false negatives at any sketch size."""

import random

import numpy as np
import pytest

from bequestry.llm.repeated_words import count_min_estimates, remove_repeated_words
from tests.llm import brute_force
from tests.llm.support import make_documents_df, prose, sort_rows
from tests.support import get_executed_plan


def test_count_min_never_underestimates_and_improves_with_depth():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 50_000, 20_000)
    hashes = rng.integers(0, 1 << 24, (2, 50_000))[:, items]
    true_counts = np.bincount(items)[items]
    weights = np.ones(len(items), np.uint8)
    depth1_estimates, depth2_estimates = (
        count_min_estimates(hashes[:depth], weights, 160_000) for depth in (1, 2)
    )
    assert (depth2_estimates >= true_counts).all()
    assert (
        np.mean(depth2_estimates > true_counts)
        < 0.02
        < 0.08
        < np.mean(depth1_estimates > true_counts)
    )


def test_removes_only_passages_seen_in_a_smaller_doc_id(spark):
    passage = prose(1, 50)
    whitespace_variant = passage.replace(" ", "\n\t")
    rows = [
        (1, f"{passage} {passage}"),
        (2, f" a {whitespace_variant} b "),
        (3, passage.partition(" ")[2]),
    ]
    result_rows = sorted(
        remove_repeated_words(
            make_documents_df(spark, [*rows, (4, passage.upper())])
        ).collect()
    )
    assert [(row.n_words, row.removed) for row in result_rows] == [
        (100, []),
        (52, [(1, 51)]),
        (49, []),
        (50, []),
    ]
    assert result_rows[1].kept == "a b"


@pytest.mark.parametrize(("window", "load"), [(1, 0.125), (4, 1000), (7, 0.01)])
def test_finds_all_repeats_across_blocks_and_with_saturated_sketch(spark, window, load):
    rng = random.Random(window)
    fragments = [prose(seed, rng.randint(1, 12)) for seed in range(60)]
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randint(0, 5)))) for n in range(100)
    ]
    rows += [(n, prose(99, 20)) for n in range(-25, 25)]
    result_rows = remove_repeated_words(
        make_documents_df(spark, rows), window, 1000, load
    ).collect()
    actual = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in removed_spans),
            brute_force.sha256(kept_text),
        )
        for doc_id, n_words, removed_spans, kept_text in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force.repeated_words(rows, window))


def test_last_two_passes_reuse_text_shuffle(spark, small_sample):
    documents_df = spark.read.parquet(f"{small_sample}/documents.parquet")
    plan = get_executed_plan(remove_repeated_words(documents_df))
    assert "ReusedExchange" in plan and "hashpartitioning(block" not in plan
