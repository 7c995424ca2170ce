"""Tests for content-defined chunking and exact deduplication, including hash collisions."""

from bequestry.llm.exact_dedup import Chunker, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.support import make_documents_df, make_edge_case_rows, prose, sort_rows


def test_insertion_changes_only_adjacent_chunks():
    chunker = Chunker(mean_bytes=128)
    text = prose(1, 5000).encode()
    before = chunker.chunks(text)
    after = chunker.chunks(b"something new " + text)
    assert b"".join(before) == text
    assert len(before) > 100 and len(set(before) - set(after)) <= 2


def test_chunk_size_is_bounded_for_constant_input():
    for text in (b"\0" * 50_000, b"a" * 50_000):
        assert all(
            32 < len(chunk) <= 1024
            for chunk in Chunker(mean_bytes=128).chunks(text)[:-1]
        )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 2000]
    rows += [(100 + n, prose(n % 30, 2) + " " * (n % 4)) for n in range(60)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), Chunker(mean_bytes=32, fingerprint_bits=1)
    )
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(
        brute_force.exact_duplicates(rows)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "a b"), (3, "a  b"), (2, " a\tb"), (4, "ba"), (5, "a\xa0b")]
    assert [
        row[:4]
        for row in sorted(
            find_exact_duplicates(make_documents_df(spark, rows)).collect()
        )
    ] == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
