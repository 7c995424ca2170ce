"""Suffix array construction by induced sorting (SA-IS), and longest common prefix (LCP) arrays.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix is
S-type if it sorts before the next suffix and L-type otherwise. An LMS (leftmost S-type) suffix is
an S-type suffix preceded by an L-type one. The text ends in an implicit sentinel smaller than all
other symbols, so its last suffix is L-type.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np

from bequestry.llm.arrays import (
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_EMPTY_INDICES = np.zeros(0, np.int64)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for bytes or non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    runs = run_offsets(symbols)
    run_is_s_type = np.append(symbols[runs[1:-1] - 1] < symbols[runs[1:-1]], False)
    is_s_type = np.repeat(run_is_s_type, np.diff(runs))
    is_lms = np.append(False, is_s_type[1:] > is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    if symbols.dtype == np.uint8:
        induce = _bucketwise_induction(symbols, runs)
    else:
        induce = _suffixwise_induction(symbols, is_s_type)

    if len(lms_starts) > 1:
        approx_order = induce(
            lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
        )
        order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
            approx_order[is_lms[approx_order]]
        ]
        lms_starts = lms_starts[
            _resolve_ties(order, _rank_lms_substrings(symbols, lms_starts, order))
        ]
    return induce(lms_starts)


def _resolve_ties(order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the suffix array of the string ``ranks``, given its positions sorted by rank.

    Suffix comparisons always stop at a unique rank, so only the first of each run of unique ranks
    is included in the recursion.
    """
    is_tied = np.bincount(ranks)[ranks] > 1
    is_needed = is_tied | np.append(False, is_tied[:-1])
    reduced = ranks[is_needed]
    dense_ranks = np.cumsum(np.bincount(reduced) > 0, dtype=np.int32) - 1
    resolved = order.copy()
    resolved[is_needed[order]] = np.flatnonzero(is_needed)[
        suffix_array(dense_ranks[reduced])
    ]
    return resolved


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which spans one LMS position to the next."""
    # The last substring includes the sentinel, so it is always unique.
    starts = lms_starts[order]
    lengths = np.append(np.diff(lms_starts) + 1, 0)[order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    left = concat_ranges(starts[same_length], lengths[same_length])
    right = left + np.repeat(
        starts[same_length + 1] - starts[same_length], lengths[same_length]
    )
    mismatches = symbols[left] != symbols[right]
    differs[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _suffixwise_induction(symbols: np.ndarray, is_s_type: np.ndarray) -> Callable:
    """Build an induced sort that places one suffix at a time, for the recursion's large alphabets."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols)).astype(np.int32)
    # For each suffix, the preceding symbol if the preceding suffix has the given type, else -1.
    prev_l_symbol, prev_s_symbol = (
        np.append(-1, np.where(type_mask, symbols, -1)[:-1]).astype(np.int32).data
        for type_mask in (~is_s_type, is_s_type)
    )

    def induce(lms_starts: np.ndarray) -> np.ndarray:
        # Empty slots hold suffix 0, which has no predecessor to induce.
        order = np.zeros(len(symbols), np.int32)
        lms_counts = np.bincount(symbols[lms_starts], minlength=len(bucket_offsets) - 1)
        order[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = lms_starts
        slots = order.tolist()
        heads = bucket_offsets[:-1].tolist()
        tails = bucket_offsets[1:].tolist()
        slots[heads[symbols[-1]]] = len(symbols) - 1
        heads[symbols[-1]] += 1
        for start in slots:
            if (symbol := prev_l_symbol[start]) >= 0:
                slot = heads[symbol]
                slots[slot] = start - 1
                heads[symbol] = slot + 1
        for start in reversed(slots):
            if (symbol := prev_s_symbol[start]) >= 0:
                tails[symbol] = slot = tails[symbol] - 1
                slots[slot] = start - 1
        return np.fromiter(slots, np.int32, len(slots))

    return induce


def _bucketwise_induction(symbols: np.ndarray, runs: np.ndarray) -> Callable:
    """Build an induced sort vectorized per bucket, which is faster with at most 256 buckets."""
    alphabet = np.flatnonzero(np.bincount(symbols)).tolist()
    num_equal_before = np.zeros(len(symbols), np.int32)
    num_equal_before[runs[1:] - 1] = np.diff(runs) - 1
    # The first suffix uses its own symbol as its predecessor so that it induces nothing.
    prev_symbol = np.append(symbols[0], symbols[:-1])

    def expand_runs(run_ends: np.ndarray) -> np.ndarray:
        """Add the suffixes induced within a bucket by stepping backwards from each run's end."""
        long_run_ends = run_ends[num_equal_before[run_ends] > 0]
        steps = concat_ranges(1, num_equal_before[long_run_ends])
        interior = np.repeat(long_run_ends, num_equal_before[long_run_ends]) - steps
        return np.append(run_ends, interior[np.argsort(steps, kind="stable")])

    def scan_buckets(
        buckets: list[int], presorted: dict, queues: dict, is_later_bucket: Callable
    ) -> dict:
        sorted_buckets = {}
        for bucket in buckets:
            sorted_buckets[bucket] = expand_runs(
                np.concatenate([_EMPTY_INDICES, *queues[bucket]])
            )
            scanned = np.append(sorted_buckets[bucket], presorted[bucket])
            prev_buckets = prev_symbol[scanned]
            inducing = np.flatnonzero(is_later_bucket(prev_buckets, bucket))
            inducing = inducing[np.argsort(prev_buckets[inducing], kind="stable")]
            targets = prev_buckets[inducing]
            induced = scanned[inducing] - 1
            offsets = run_offsets(targets).tolist()
            for target, start, end in zip(
                targets[offsets[:-1]].tolist(), offsets, offsets[1:]
            ):
                queues[target].append(induced[start:end])
        return sorted_buckets

    def induce(lms_starts: np.ndarray) -> np.ndarray:
        lms_buckets = dict(
            zip(
                alphabet,
                np.split(
                    lms_starts, np.searchsorted(symbols[lms_starts], alphabet[1:])
                ),
            )
        )
        initial_queues = defaultdict(list, {int(symbols[-1]): [[len(symbols) - 1]]})
        l_buckets = scan_buckets(alphabet, lms_buckets, initial_queues, np.greater)
        reversed_l_buckets = {
            bucket: starts[::-1] for bucket, starts in l_buckets.items()
        }
        s_buckets = scan_buckets(
            alphabet[::-1], reversed_l_buckets, defaultdict(list), np.less
        )
        return np.concatenate(
            [part for b in alphabet for part in (l_buckets[b], s_buckets[b][::-1])]
        )

    return induce


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is the previous position's value
    minus one. Only the remaining, irreducible values are computed by direct comparison.
    """
    if not len(data):
        return _EMPTY_INDICES
    predecessor = np.empty(len(data), np.int64)
    predecessor[order] = np.append(len(data), order[:-1])
    irreducible = np.append(True, data[:-1] != data[predecessor[1:] - 1]) | (
        predecessor == 0
    )
    irreducible[order[0]] = True
    starts = np.flatnonzero(irreducible)
    match_ends = np.zeros(len(data), np.int64)
    match_ends[starts] = starts + _common_prefix_lengths(
        data, starts, predecessor[starts]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing more blocks per step as pairs finish."""
    blocks = uint64_windows(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    num_blocks = 1
    while len(active):
        offsets = np.minimum(
            lengths[active, None] + 8 * np.arange(num_blocks),
            max_lengths[active, None] - 1,
        )
        differences = (
            blocks[left[active, None] + offsets] ^ blocks[right[active, None] + offsets]
        )
        mismatch_block = (differences != 0).argmax(axis=1)
        first_diff = differences[np.arange(len(active)), mismatch_block]
        equal_bytes = np.bitwise_count((first_diff - np.uint64(1)) & ~first_diff) >> 3
        lengths[active] += np.where(
            first_diff != 0, 8 * mismatch_block + equal_bytes, 8 * num_blocks
        )
        active = active[(first_diff == 0) & (lengths[active] < max_lengths[active])]
        num_blocks = min(2 * num_blocks, len(data) // max(len(active), 1))
    return np.minimum(lengths, max_lengths)
