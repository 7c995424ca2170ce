"""Tests for suffix array construction by induced sorting and repeated-byte removal across shards."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bequestry.llm.repeated_bytes import remove_repeated_bytes
from bequestry.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm import brute_force
from tests.llm.support import make_documents_df, prose

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)
REPETITIVE_BYTES = st.builds(
    lambda a, b, n: (a + b) * n + a,
    SMALL_ALPHABET_BYTES,
    st.binary(),
    st.integers(0, 4),
)


@settings(max_examples=300, deadline=None, database=None)
@given(text=REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    order = suffix_array(data)
    assert (
        order.tolist() == suffix_array(data.astype(np.int32)).tolist() == expected_order
    )
    suffixes = [text[start:] for start in expected_order]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp_array(data, order)[order].tolist() == expected_lcp


def test_repeat_requires_full_window_within_one_document(spark):
    passage = prose(1, 40).encode()[:100].decode()
    rows = [
        (1, passage),
        (2, f"<{passage}>"),
        (3, passage[:-1]),
        (4, passage[-1]),
        (5, "z" * 101),
    ]
    result_rows = sorted(
        remove_repeated_bytes(make_documents_df(spark, rows, 1)).collect()
    )
    assert [(row.removed, row.kept.decode()) for row in result_rows] == [
        ([], passage),
        ([(1, 101)], "<>"),
        ([], passage[:-1]),
        ([], passage[-1]),
        ([(1, 101)], "z"),
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(8, 256), (20, 2048), (50, 1 << 14)]
)
def test_finds_all_repeats_across_shards_and_with_skewed_anchors(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    fragments = [prose(seed, rng.randint(1, 30), 20) for seed in range(25)] + [
        "=" * 300,
        "xy" * 99,
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for n in range(120)
    ]
    rows += [(n, fragments[0] + fragments[1]) for n in range(200, 260)]
    expected_masks = {
        doc_id: mask
        for (doc_id, _), mask in brute_force.removed_bytes(rows, window).items()
    }
    result_rows = remove_repeated_bytes(
        make_documents_df(spark, rows), window, shard_bytes
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        removed_offsets = [
            offset for start, end in row.removed for offset in range(start, end)
        ]
        assert removed_offsets == np.flatnonzero(expected_masks[row.doc_id]).tolist()
