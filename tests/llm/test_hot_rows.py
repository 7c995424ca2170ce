"""Tests that heavily duplicated rows (same ID and text) neither change results nor skew tasks."""

from collections import Counter

import pytest

from bequestry.llm import queries
from bequestry.llm.corpus import select_kept_documents, select_keyed_text, read_table
from bequestry.llm.exact_dedup import find_exact_duplicates
from bequestry.llm.repeated_words import _collapse_duplicate_rows, remove_repeated_words
from bequestry.operators import skew
from tests.llm import brute_force
from tests.llm.support import make_documents_df, prose, sort_rows, write_corpus
from tests.support import get_executed_plan

PASSAGE = prose(100, 60)
BENCHMARK_ITEMS = [(1, " ".join(PASSAGE.split()[5:25]))]
DISTINCT_ROWS = [(n, prose(n, 55)) for n in range(30)] + [
    (30, f"early {PASSAGE}"),
    (31, prose(0, 55)),
]
SKEWED_ROWS = (
    DISTINCT_ROWS + [(40, f"{PASSAGE} late"), (None, PASSAGE), (None, None)] * 90
)


@pytest.fixture
def hot_corpus(tmp_path, monkeypatch, configure) -> str:
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return write_corpus(tmp_path, SKEWED_ROWS, items=BENCHMARK_ITEMS)


def test_duplicates_exceeding_block_size_are_collapsed_per_partition(spark):
    collapsed_df, _ = _collapse_duplicate_rows(
        select_keyed_text(make_documents_df(spark, SKEWED_ROWS, partitions=3)),
        block_bytes=2000,
    )
    rows = collapsed_df.collect()
    assert len(rows) == len(DISTINCT_ROWS) + 3 * 3
    expanded_counts = Counter(
        (row.doc_id, row.text) for row in rows for _ in range(row.copies)
    )
    assert expanded_counts == Counter(
        (doc_id, text or "") for doc_id, text in SKEWED_ROWS
    )


def test_collapsed_duplicates_each_get_a_result_row(spark, hot_corpus):
    result_rows = remove_repeated_words(
        make_documents_df(spark, SKEWED_ROWS), block_bytes=2000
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
    assert sort_rows(actual) == sort_rows(brute_force.repeated_words(SKEWED_ROWS))


def test_repeated_bytes_report_uses_salted_join(spark, hot_corpus):
    report_df = queries.repeated_bytes_report(spark, hot_corpus)
    assert sort_rows(report_df) == sort_rows(brute_force.repeated_bytes(SKEWED_ROWS))
    assert "_lane" in get_executed_plan(report_df)


def test_contamination_report_uses_salted_join(spark, hot_corpus):
    report_df = queries.contamination_report(spark, hot_corpus)
    assert sort_rows(report_df) == sort_rows(
        brute_force.contamination(SKEWED_ROWS, BENCHMARK_ITEMS)
    )
    outer_joins = [
        line
        for line in get_executed_plan(report_df).splitlines()
        if "LeftOuter" in line
    ]
    assert outer_joins and all("_lane" in join for join in outer_joins)


def test_dedup_keeps_one_copy_of_duplicated_row(spark, hot_corpus):
    documents_df = read_table(spark, hot_corpus, "documents")
    deduplicated_df = select_kept_documents(
        documents_df, find_exact_duplicates(documents_df)
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        set(SKEWED_ROWS) - {DISTINCT_ROWS[-1]}
    )


def test_dropping_few_documents_does_not_shuffle_text(spark, tmp_path):
    documents_df = read_table(spark, write_corpus(tmp_path, DISTINCT_ROWS), "documents")
    deduplicated_df = select_kept_documents(
        documents_df, find_exact_duplicates(documents_df)
    )
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        DISTINCT_ROWS[:-1]
    )
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
