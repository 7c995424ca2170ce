"""Test token counts and sampled segmentations against SentencePiece and exhaustive enumeration."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bequestry.llm.segmentation import (
    PieceTrie,
    decode,
    encode_sampled,
    log_probabilities,
    sample_ids,
)
from bequestry.llm.texts import Texts
from bequestry.llm.token_counts import count_tokens
from tests.llm import brute_force
from tests.llm.support import make_documents_df, make_edge_case_rows, prose, sort_rows

EDGE_CASE_TEXTS = [
    "  a",
    "a  ",
    " ",
    "▁",
    "a▁ ▁b",
    " " * 40,
    "\r\n\r\n",
    "\x01a",
    "é",
    "🙂" * 99,
    "1234",
]


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.serialized)


@pytest.fixture(scope="module")
def sampler(vocabulary):
    trie = PieceTrie.of(vocabulary, sharpness=0.2)
    cut_table = vocabulary.cut_table()

    def sample(texts: list[str]) -> list[tuple[int, ...]]:
        seeds = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
        ids, offsets = sample_ids(
            trie, cut_table, Texts.of(pa.array(texts, pa.string())), seeds
        )
        return [
            tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
        ]

    return sample


@pytest.mark.parametrize("frequent_limit", [0, 50])
def test_token_counts_are_independent_of_broadcast_limit(
    spark, vocabulary, frequent_limit
):
    rows = make_edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS, 100))
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary, frequent_limit)
    assert sort_rows(counts_df) == sort_rows(
        row[:3] for row in brute_force.token_counts(rows)
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.sampled_from([*EDGE_CASE_TEXTS, "é" * 400]), min_size=1
    )
)
def test_sentencepiece_decodes_sampled_ids_to_original_text(sampler, library, texts):
    assert [library.decode(list(ids)) for ids in sampler(texts)] == texts


@pytest.mark.parametrize("text", ["there", "été"])
def test_segmentation_frequencies_match_expected_distribution(
    sampler, vocabulary, text
):
    piece_to_id = {
        vocabulary.spellings[piece_id]: piece_id for piece_id in vocabulary.ordinary_ids
    }

    def enumerate_paths(suffix: bytes) -> list[tuple[int, ...]]:
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return [
            (piece_to_id[suffix[:end]], *tail)
            for end in piece_ends
            for tail in enumerate_paths(suffix[end:])
        ] or [()]

    log_probs = log_probabilities(vocabulary)
    weights = {
        path: np.exp(0.2 * log_probs[list(path)].sum())
        for path in enumerate_paths(f" {text}".encode())
    }
    sample_counts = Counter(sampler([text] * 40_000))
    assert len(weights) > 4 and sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        assert sample_counts[path] / 40_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


def test_sampling_depends_only_on_seed_doc_id_and_text(spark, vocabulary):
    rows = [(n, prose(n % 3, 40)) for n in range(12)]

    def encode_rows(rows, partitions, seed=0):
        encoded_df = encode_sampled(
            make_documents_df(spark, rows, partitions), vocabulary, seed
        )
        return {row.doc_id: tuple(row.ids) for row in encoded_df.collect()}

    baseline = encode_rows(rows, 1)
    assert encode_rows(rows[:3:-1], 4).items() <= baseline.items()
    assert len({*baseline.values(), *encode_rows(rows, 1, seed=1).values()}) == 24


def test_encode_decode_round_trip(spark, vocabulary):
    rows = make_edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS, 100))
    decoded_df = decode(
        encode_sampled(make_documents_df(spark, rows), vocabulary, sharpness=0),
        vocabulary,
    )
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_sentencepiece_ids_nulls_and_invalid_utf8(
    spark, vocabulary, library
):
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    id_lists = [[1, *library.encode("a  b\n"), 2], None, [None], [invalid_byte_id]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id int, ids array<int>"
    )
    decoded_df = decode(encoded_df, vocabulary)
    assert [text for _, text in sorted(decoded_df.collect())] == ["a  b\n", "", "", "�"]
