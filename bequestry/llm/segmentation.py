"""SentencePiece segmentation sampling and lossless decoding.

The possible segmentations of a pre-token form a lattice. A forward pass sums the path weights at
each position, and a backward pass then samples one path with probability proportional to its
weight (Kudo, "Subword regularization", 2018). The forward pass runs once per distinct pre-token in
a batch, while each occurrence is sampled independently.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    iter_batch_slices,
    concat_ranges,
)
from bequestry.llm.corpus import doc_id, key_columns, valid_utf8_text
from bequestry.llm.pieces import Vocabulary, pre_tokenize
from bequestry.llm.texts import Texts, to_list_array, iter_text_slices, unlisted

# Longer pre-tokens are split at character boundaries about this far apart to bound lattice size.
MAX_LATTICE_BYTES = 256

_SAMPLE_BATCH_BYTES = 1 << 21
_LATTICE_BATCH_BYTES = 1 << 18
# Node 0 is the dead state, reached when a trie lookup fails.
_TRIE_ROOT = 1
_LOG_ZERO = -1e30
_MIN_LOG_PROB = -80


class PieceTrie(NamedTuple):
    """A double-array trie of vocabulary pieces, with per-node ``ids`` and ``log_weights``.

    A node's child for a byte is ``bases[node] + byte``, valid only if ``parents[child] == node``.
    """

    bases: np.ndarray
    parents: np.ndarray
    ids: np.ndarray
    log_weights: np.ndarray
    byte_ids: np.ndarray
    has_piece: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, sharpness: float) -> "PieceTrie":
        piece_ids = {
            vocabulary.spellings[piece_id]: piece_id
            for piece_id in vocabulary.ordinary_ids
        }
        next_bytes: dict[bytes, set[int]] = {}
        for piece in piece_ids:
            for prefix_length, byte in enumerate(piece):
                next_bytes.setdefault(piece[:prefix_length], set()).add(byte)
        nodes, bases, next_free = {b"": _TRIE_ROOT}, {}, 256
        for prefix, child_bytes in next_bytes.items():
            bases[nodes[prefix]] = base = next_free - min(child_bytes)
            nodes |= {prefix + bytes([byte]): base + byte for byte in child_bytes}
            next_free = base + max(child_bytes) + 1

        def to_dense_array(values: dict, default: float, dtype: type) -> np.ndarray:
            array = np.full(next_free + 256, default, dtype)
            array[list(values)] = list(values.values())
            return array

        weights = sharpness * log_probabilities(vocabulary)
        has_piece = np.zeros(0x110000, bool)
        has_piece[
            [ord(text) for piece in piece_ids if len(text := piece.decode()) == 1]
        ] = True
        return cls(
            to_dense_array(bases, 0, np.int32),
            to_dense_array(
                {node: nodes[key[:-1]] for key, node in nodes.items() if key},
                -1,
                np.int32,
            ),
            to_dense_array(
                {nodes[key]: piece_id for key, piece_id in piece_ids.items()},
                -1,
                np.int32,
            ),
            to_dense_array(
                {nodes[key]: weights[i] for key, i in piece_ids.items()},
                _LOG_ZERO,
                np.float32,
            ),
            vocabulary.byte_ids,
            has_piece,
        )

    def falls_back(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes whose character has no piece and needs byte fallback."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return ~self.has_piece[code_points][np.cumsum(data & 0xC0 != 0x80) - 1]


def log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return the log-probability of each piece id.

    Unigram models store these directly. BPE scores are integer merge ranks in id order, so they
    are converted to probabilities using Zipf's law.
    """
    if np.any(vocabulary.scores % 1):
        return vocabulary.scores
    zipf_weights = 1 / np.arange(1, len(vocabulary.ordinary_ids) + 1)
    log_probs = np.zeros(len(vocabulary.scores))
    log_probs[vocabulary.ordinary_ids] = np.log(zipf_weights / zipf_weights.sum())
    return log_probs


class _LatticeColumn(NamedTuple):
    """The pieces ending at one byte position, as matrices indexed by piece length and pre-token."""

    ids: np.ndarray
    cumulative: np.ndarray


def _filter_forward(trie: PieceTrie, tokens: Texts) -> list[_LatticeColumn]:
    """Compute the distribution of pieces ending at each byte of pre-tokens sorted longest first."""
    needs_fallback = trie.falls_back(tokens.data)
    min_log_weight = trie.log_weights[trie.ids >= 0].min()
    columns = []
    # One row per partial match: its trie node, and the log-weight of all paths to its start
    # relative to the paths ending at the current position.
    nodes = np.full((1, len(tokens.lengths)), _TRIE_ROOT, np.int32)
    log_alpha = np.zeros(nodes.shape, np.float32)
    for pos, num_active in enumerate(
        np.cumsum(np.bincount(tokens.lengths)[:0:-1])[::-1]
    ):
        byte_indices = tokens.offsets[:num_active] + pos
        symbols = tokens.data[byte_indices]
        fallback = np.flatnonzero(needs_fallback[byte_indices])
        nodes = nodes[:, :num_active]
        log_alpha = log_alpha[:, :num_active]
        children = trie.bases.take(nodes) + symbols
        nodes = children * (trie.parents.take(children) == nodes)
        depth = np.flatnonzero(nodes.any(axis=1)).max(initial=0) + 1
        nodes = nodes[:depth]
        log_alpha = log_alpha[:depth]

        ids = trie.ids.take(nodes)
        weights = trie.log_weights.take(nodes)
        ids[0, fallback], weights[0, fallback] = (
            trie.byte_ids[symbols[fallback]],
            min_log_weight,
        )
        weights += log_alpha
        max_weight = weights.max(axis=0)
        weights -= max_weight
        cumulative = np.exp(np.maximum(weights, _MIN_LOG_PROB)) * (
            weights > _MIN_LOG_PROB
        )
        for row in range(1, depth):
            cumulative[row] += cumulative[row - 1]
        log_total = max_weight + np.log(cumulative[-1])
        columns.append(_LatticeColumn(ids, cumulative / cumulative[-1]))

        # No path ends inside a character that has its own piece.
        is_reachable = max_weight > _LOG_ZERO / 2
        root_log_alpha = np.where(is_reachable, np.float32(0), np.float32(_LOG_ZERO))
        nodes = np.vstack([np.full(num_active, _TRIE_ROOT, np.int32), nodes])
        log_alpha = np.vstack([root_log_alpha, log_alpha - log_total * is_reachable])
    return columns


def _sample_backward(
    columns: list[_LatticeColumn],
    token_indices: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Sample a path per occurrence, yielding (occurrences, end position, piece ids) for each byte.

    Each draw hashes the occurrence's key and the byte position, so it is independent of other rows.
    """
    remaining = lengths.astype(np.int16)
    for pos in range(len(columns) - 1, -1, -1):
        ids, cumulative = columns[pos]
        active = np.flatnonzero(remaining == pos + 1)
        active_tokens = token_indices[active]
        bits = mix64((keys[active] + np.uint64(pos)) * GOLDEN_RATIO_64) >> 40
        draws = bits.view(np.int64).astype(np.float32) / np.float32(1 << 24)
        sampled_rows = np.zeros(len(active), np.int16)
        pending = np.flatnonzero(cumulative[0].take(active_tokens) <= draws)
        for row in range(1, len(cumulative)):
            sampled_rows[pending] = row
            pending = pending[
                cumulative[row].take(active_tokens[pending]) <= draws[pending]
            ]
        remaining[active] = pos - sampled_rows
        yield active, pos, ids[sampled_rows, active_tokens]


def _split_long_pre_tokens(tokens: Texts) -> Texts:
    """Split pre-tokens longer than ``MAX_LATTICE_BYTES`` at UTF-8 character boundaries."""
    oversized = np.flatnonzero(tokens.lengths > MAX_LATTICE_BYTES)
    split_counts = (tokens.lengths[oversized] - 1) // MAX_LATTICE_BYTES
    splits = np.repeat(
        tokens.offsets[oversized], split_counts
    ) + MAX_LATTICE_BYTES * concat_ranges(1, split_counts)
    for _ in range(3):
        splits -= tokens.data[splits] & 0xC0 == 0x80
    return Texts(
        tokens.data,
        np.insert(tokens.offsets, np.repeat(oversized + 1, split_counts), splits),
    )


def sample_ids(
    trie: PieceTrie, cut_table: np.ndarray, texts: Texts, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the concatenated ids and per-text offsets."""
    tokens, token_offsets = pre_tokenize(texts, cut_table)
    text_offsets = tokens.offsets[token_offsets]
    tokens = _split_long_pre_tokens(tokens)
    starts = tokens.offsets[:-1]
    lengths = tokens.lengths
    token_array = tokens.to_arrow()
    tokens_per_text = np.diff(np.searchsorted(starts, text_offsets))
    keys = (np.repeat(seeds - text_offsets[:-1], tokens_per_text) + starts).view(
        np.uint64
    )

    encoded = token_array.dictionary_encode()
    longest_first = np.argsort(
        -Texts.of(encoded.dictionary).lengths.astype(np.int16), kind="stable"
    )
    distinct = encoded.dictionary.take(longest_first)
    ranks = np.argsort(longest_first)[encoded.indices.to_numpy()]
    id_by_last_byte = np.full(len(tokens.data), -1, np.int32)
    for chunk in iter_batch_slices(Texts.of(distinct).offsets, _LATTICE_BATCH_BYTES):
        columns = _filter_forward(trie, Texts.of(distinct[chunk]))
        in_chunk = np.flatnonzero((chunk.start <= ranks) & (ranks < chunk.stop))
        chunk_starts = starts[in_chunk]
        samples = _sample_backward(
            columns, ranks[in_chunk] - chunk.start, lengths[in_chunk], keys[in_chunk]
        )
        for occurrences, pos, ids in samples:
            id_by_last_byte[chunk_starts[occurrences] + pos] = ids
    ends = np.flatnonzero(id_by_last_byte >= 0)
    return id_by_last_byte[ends], np.searchsorted(ends, text_offsets)


def _decode_ids(
    piece_bytes: pa.BinaryArray, ids: np.ndarray | pa.Array, offsets: np.ndarray
) -> Texts:
    """Decode id sequences to texts, stripping the leading space added during encoding."""
    pieces = Texts.of(piece_bytes.take(ids).fill_null(b""))
    texts = Texts(pieces.data, pieces.offsets[offsets])
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_leading_space = np.zeros(len(texts.data), bool)
    is_leading_space[text_starts] = texts.data[text_starts] == ord(" ")
    return texts.without(is_leading_space)


def encode_sampled(
    documents: DataFrame, vocabulary: Vocabulary, seed: int = 0, sharpness: float = 0.5
) -> DataFrame:
    """Tokenize each row with a sampled segmentation, returning ``doc_id``, ``ids``, ``lossless``.

    A segmentation is sampled in proportion to the product of its piece probabilities, each raised
    to ``sharpness``: 0 samples uniformly, and large values approach the Viterbi segmentation. The
    sample depends only on ``seed``, the id and the text, so it is deterministic across reruns, task
    retries and duplicate rows; use a different seed for each epoch. Rows with a null id are keyed
    by their text. Null and empty texts produce no ids. ``lossless`` is a round-trip check that
    decodes the ids and compares the result with the text.
    """
    piece_bytes = pa.array(vocabulary.spellings, pa.binary())
    model = (
        tuple(PieceTrie.of(vocabulary, sharpness)),
        vocabulary.cut_table(),
        piece_bytes,
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie_fields, cut_table, piece_bytes = broadcast_model.value
        for rows, texts in iter_text_slices(batches, _SAMPLE_BATCH_BYTES):
            ids, offsets = sample_ids(
                PieceTrie(*trie_fields), cut_table, texts, rows["seed"].to_numpy()
            )
            is_lossless = pc.equal(
                _decode_ids(piece_bytes, ids, offsets).to_arrow(), texts.to_arrow()
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "ids": to_list_array(ids, offsets),
                    "lossless": is_lossless,
                }
            )

    row_seed = F.xxhash64(F.lit(seed).cast("long"), key_columns()[0]).alias("seed")
    seeded = documents.select(doc_id(), row_seed, valid_utf8_text())
    return seeded.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into rows of ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null and control ids are skipped, invalid UTF-8 is
    replaced with U+FFFD, and an out-of-vocabulary id fails the job.
    """
    piece_bytes = pa.array(vocabulary.spellings, pa.binary())

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                unlisted(batch["ids"])[1], _SAMPLE_BATCH_BYTES
            ):
                texts = _decode_ids(piece_bytes, *unlisted(batch["ids"][chunk]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "text": texts.to_arrow()}
                )

    rows = encoded.select(doc_id(), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(decode_batches, "doc_id long, text binary").select(
        "doc_id", valid_utf8_text()
    )
