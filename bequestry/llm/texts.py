"""Executor-side text utilities: flat byte views of Arrow batches, and word tokenization."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bequestry.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    sequence_sums,
)

# Bytes of text per slice. Working arrays are about ten times larger and should fit in CPU cache.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


class Texts(NamedTuple):
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def without(self, drop_mask: np.ndarray) -> "Texts":
        """Return the texts with the masked bytes removed."""
        num_dropped_before = np.searchsorted(np.flatnonzero(drop_mask), self.offsets)
        return Texts(self.data[~drop_mask], self.offsets - num_dropped_before)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts; ``offsets`` delimits each text's words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, byte_table: bytes) -> "Words":
        """Split texts into maximal runs of the bytes marked by a ``build_byte_table`` table."""
        in_word = texts.translated(byte_table).data.view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.texts.data)
        )
        return (
            Texts(self.texts.data, boundaries)
            .to_arrow()
            .take(2 * np.arange(len(self.starts)))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        blocks = uint64_windows(self.texts.data)
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.repeat(
            self.starts[long_words], tail_counts
        ) + 8 * concat_ranges(1, tail_counts)
        remaining = np.repeat(self.ends[long_words], tail_counts) - tail_starts
        tails = (
            blocks[tail_starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        ) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_words] += sequence_sums(
            mix64(tails), lengths_to_offsets(tail_counts), np.uint64
        )
        return mix64(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield (rows, texts) slices with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for chunk in iter_batch_slices(Texts.of(batch["text"]).offsets, max_bytes):
            rows = batch[chunk]
            yield rows, Texts.of(rows["text"])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def unlisted(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and offsets. Null lists are treated as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a column of type ``array<struct<start: int, end: int>>``."""
    field_arrays = [starts.astype(np.int32), ends.astype(np.int32)]
    return to_list_array(
        pa.StructArray.from_arrays(field_arrays, ["start", "end"]), offsets
    )
