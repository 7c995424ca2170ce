"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sequence_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def covered_spans(
    run_starts: np.ndarray, run_ends: np.ndarray, width: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal spans covered by the windows that start in the given sorted, half-open runs.

    Returns their starts and ends within their sequences, and the offsets of each sequence's spans.
    """
    # Pad each sequence by one position, so that spans in adjacent sequences are never merged.
    padding = np.searchsorted(offsets, run_starts, "right") - 1
    starts, ends = merge_spans(run_starts + padding, run_ends + padding + width - 1)
    padded_offsets = offsets + np.arange(len(offsets))
    span_offsets = np.searchsorted(starts, padded_offsets)
    base = padded_offsets[offsets_to_sequence_ids(span_offsets)]
    return starts - base, ends - base, span_offsets


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the sorted, non-overlapping spans."""
    lengths = np.diff(np.stack([starts, ends], axis=1).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with at most ``max_size`` elements in total.

    A longer sequence gets a batch of its own.
    """
    start = 0
    while start < len(offsets) - 1:
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = max(start + 1, max_end)
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` hashes spaced ``stride`` apart.

    The polynomial hash is built by repeated doubling, in about ``log2(width)`` array passes.
    """
    if len(hashes) <= (width - 1) * stride:
        return hashes[:0]
    sums, current_width = hashes, 1
    for bit in bin(width)[3:]:
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), current_width, 1 << 64))
        sums = (
            sums[: -current_width * stride] * multiplier
            + sums[current_width * stride :]
        )
        current_width *= 2
        if bit == "1":
            sums = sums[:-stride] * GOLDEN_RATIO_64 + hashes[current_width * stride :]
            current_width += 1
    return mix64(sums + np.uint64(width))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
