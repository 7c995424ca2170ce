"""Hamming distance self-join on 64-bit fingerprints, using the generalized pigeonhole principle.

The bits are split into ``m`` parts, each with a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold on
at least one part (Qin et al., "GPH: similarity search in Hamming space", 2018). Any such
allocation finds every matching pair, so each fingerprint uses the one with the fewest estimated
candidates: it skips parts where its value is frequent and searches a larger radius on the others.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    iter_batch_slices,
    concat_ranges,
)
from bequestry.llm.texts import unlisted
from bequestry.operators.joins import lookup
from bequestry.storage.scratch import materialize

FINGERPRINT_BITS = 64

# Maximum number of bits per histogram, which bounds the size of the statistics.
_HISTOGRAM_BITS = 16
# Cost of a probe relative to a candidate: probes are shuffled, while candidates are only compared.
_PROBE_COST = 32
_PAIR_BATCH_SIZE = 1 << 20


class SearchPlan(NamedTuple):
    """The bit groups of each part, with per-group neighbor counts for cost estimation.

    ``shells[part][group][d, value]`` is the number of fingerprints at Hamming distance exactly
    ``d`` from ``value`` on that group's bits.
    """

    groups: list[list[np.ndarray]]
    shells: list[list[np.ndarray]]
    count: int
    distance: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost, indexed by (part, threshold + 1, fingerprint)."""
        costs = np.zeros((len(self.groups), self.distance + 2, len(fingerprints)))
        for cost, groups, shells in zip(costs, self.groups, self.shells):
            neighbors = np.zeros((self.distance + 1, len(fingerprints)))
            neighbors[0] = self.count
            for bits, shell in zip(groups, shells):
                # Assume the groups within a part are independent.
                probs = shell[:, _project_bits(fingerprints, bits)] / max(self.count, 1)
                neighbors = np.stack(
                    [
                        (neighbors[: d + 1] * probs[d::-1]).sum(0)
                        for d in range(len(neighbors))
                    ]
                )
            width = sum(map(len, groups))
            probes = np.array([[math.comb(width, d)] for d in range(len(neighbors))])
            cost[1:] = np.cumsum(neighbors + _PROBE_COST * probes, axis=0)
        return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds with full recall, with shape (parts, fingerprints).

    A threshold ``t`` uses ``t + 1`` units of a budget of ``distance + 1``. Dynamic programming
    over the parts tracks the minimum cost for each number of units used.
    """
    parts, n_choices, count = costs.shape
    min_cost = np.full((n_choices, count), np.inf)
    min_cost[0] = 0
    best_units = np.zeros(costs.shape, np.int64)
    for part in range(parts):
        options = [
            min_cost[used::-1] + costs[part, : used + 1] for used in range(n_choices)
        ]
        best_units[part] = [option.argmin(axis=0) for option in options]
        min_cost = np.stack([option.min(axis=0) for option in options])
    thresholds = np.zeros((parts, count), np.int64)
    remaining = np.full(count, n_choices - 1)
    for part in reversed(range(parts)):
        thresholds[part] = best_units[part, remaining, np.arange(count)] - 1
        remaining -= thresholds[part] + 1
    return thresholds


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, parts: int
) -> list[np.ndarray]:
    """Split the bits evenly into parts, greedily adding the bit most correlated with each part.

    ``cooccurrence`` counts the fingerprints that have each pair of bits set. Grouping correlated
    bits makes a part's values either very frequent or rare, which threshold allocation exploits.
    """
    joint_probs = cooccurrence / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal() + 1e-12)
    affinity = (covariance / np.outer(stddev, stddev)) ** 2
    unassigned = list(range(FINGERPRINT_BITS))
    part_bits = []
    for size in map(len, np.array_split(unassigned, parts)):
        members: list[int] = []
        while len(members) < size:
            scores = affinity[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        part_bits.append(np.array(members))
    return part_bits


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    parts: int | None = None,
    cell_size: int = 1024,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``fingerprint`` values within ``distance``.

    Each task emits only a spanning forest of the pairs it verifies, which gives the same connected
    components as emitting all pairs. A bucket with more than ``cell_size`` entries or probes is
    split into a grid of cells of about that size. ``parts`` defaults to the cheapest value for the
    number of fingerprints. Neither setting affects the connected components. The input is read
    several times, so it should be materialized.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    plan = plan_search(fingerprints, distance, parts)
    cells = _split_buckets_into_cells(_build_bucket_keys(fingerprints, plan), cell_size)
    return cells.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, distance), "a long, b long"
    )


def plan_search(
    fingerprints: DataFrame, distance: int, parts: int | None = None
) -> SearchPlan:
    """Build a search plan from fixed-size statistics collected over all fingerprints."""
    count = fingerprints.count()

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        return (bits.T.astype(float) @ bits).ravel().astype(np.int64)

    cooccurrence = _sum_count_vectors(
        fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    part_bits = group_correlated_bits(
        cooccurrence, count, parts or _choose_part_count(count, distance)
    )
    groups = [
        np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        for bits in part_bits
    ]
    flat_groups = [bits for part in groups for bits in part]
    offsets = lengths_to_offsets([1 << len(bits) for bits in flat_groups])

    def count_group_values(values: np.ndarray) -> np.ndarray:
        bins = [
            _project_bits(values, bits) + offset
            for bits, offset in zip(flat_groups, offsets)
        ]
        return np.bincount(np.concatenate(bins), minlength=offsets[-1])

    histograms = iter(
        np.split(
            _sum_count_vectors(fingerprints, count_group_values, offsets[-1]),
            offsets[1:-1],
        )
    )
    shells = [
        [_count_by_distance(next(histograms), distance) for _ in part]
        for part in groups
    ]
    return SearchPlan(groups, shells, count, distance)


def _choose_part_count(count: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but produce fewer candidates in a large corpus.
    """

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        budgets = map(len, np.array_split(range(distance + 1), parts))
        probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return probes * (_PROBE_COST + count / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _sum_count_vectors(
    fingerprints: DataFrame, count_fn: Callable, size: int
) -> np.ndarray:
    """Sum the vectors ``count_fn`` returns for each batch, pre-aggregating within each partition."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            sums += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "cell long, n long"
    )
    indices, totals = partial_sums.groupBy("cell").sum("n").toArrow().columns
    sums = np.zeros(size, np.int64)
    sums[indices.to_numpy()] = totals.to_numpy()
    return sums


def _project_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _count_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    shells = np.zeros((distance + 1, len(histogram)), np.float32)
    shells[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        shells[1:] += shells[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return shells


def _bit_mask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64)


def _build_bucket_keys(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    """Assign each fingerprint to its own ``signature`` bucket per part and to those it probes."""
    broadcast_plan = fingerprints.sparkSession.sparkContext.broadcast(tuple(plan))

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = SearchPlan(*broadcast_plan.value)
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for part, thresholds in enumerate(allocate_thresholds(plan.costs(values))):
                yield from _generate_part_keys(
                    values, thresholds, part, np.concatenate(plan.groups[part])
                )

    schema = "part byte, signature long, fingerprint long, is_entry boolean, is_probe boolean"
    return materialize(
        fingerprints.select("fingerprint").mapInArrow(generate_keys, schema)
    )


def _generate_part_keys(
    values: np.ndarray, thresholds: np.ndarray, part: int, bits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for radius in range(thresholds.max(initial=0) + 1):
        flip_masks = np.fromiter(map(_bit_mask, combinations(bits, radius)), np.int64)
        eligible = np.flatnonzero((thresholds >= radius) | (radius == 0))
        for indices in np.array_split(
            eligible, 1 + len(eligible) * len(flip_masks) // _PAIR_BATCH_SIZE
        ):
            yield pa.record_batch(
                {
                    "part": np.full(len(indices) * len(flip_masks), part, np.int8),
                    "signature": (
                        (values[indices, None] & _bit_mask(bits)) ^ flip_masks
                    ).ravel(),
                    "fingerprint": np.repeat(values[indices], len(flip_masks)),
                    "is_entry": np.full(len(indices) * len(flip_masks), radius == 0),
                    "is_probe": np.repeat(thresholds[indices] >= 0, len(flip_masks)),
                }
            )


def _split_buckets_into_cells(keys: DataFrame, cell_size: int) -> DataFrame:
    """Return ``entries`` and ``probes`` arrays per cell, salting skewed buckets into a grid.

    Every (entry, probe) pair in a bucket appears in exactly one cell.
    """
    bucket_keys = ["part", "signature"]
    roles = {"entries": "is_entry", "probes": "is_probe"}
    salt_counts = [
        F.ceil(F.count_if(flag) / cell_size).alias(role) for role, flag in roles.items()
    ]
    skewed_buckets = (
        keys.groupBy(bucket_keys)
        .agg(*salt_counts)
        .where("greatest(entries, probes) > 1")
    )
    with_salt_counts = lookup(keys, materialize(skewed_buckets), bucket_keys).fillna(
        1, list(roles)
    )

    def assign_cells(role: str, other_role: str) -> Column:
        """Return the cells in the grid row or column that a fingerprint hashes to for ``role``."""
        salt = F.pmod(F.xxhash64("fingerprint"), F.col(role))

        def build_cell(other_salt: Column) -> Column:
            coords = {role: salt, other_role: other_salt}
            return F.struct(
                F.lit(role).alias("role"), *(coords[name].alias(name) for name in roles)
            )

        cells = F.transform(F.sequence(F.lit(0), F.col(other_role) - 1), build_cell)
        return F.when(F.col(roles[role]), cells).otherwise(F.array())

    assignments = F.concat(
        assign_cells("entries", "probes"), assign_cells("probes", "entries")
    )
    joinable = with_salt_counts.where("least(entries, probes) > 0")
    salted = joinable.select(*bucket_keys, "fingerprint", F.inline(assignments))
    members = [
        F.collect_list(F.when(salted.role == role, salted.fingerprint))
        for role in roles
    ]
    cells = (
        salted.groupBy(*bucket_keys, *roles)
        .agg(*members)
        .drop(*bucket_keys, *roles)
        .toDF(*roles)
    )
    return cells.where("size(entries) > 0 AND size(probes) > 0")


def _verify_candidate_pairs(
    cell_batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in cell_batches:
        (entries, entry_offsets), (probes, probe_offsets) = map(unlisted, batch.columns)
        entries = entries.to_numpy()
        probes = probes.to_numpy()
        cell_ids = offsets_to_sequence_ids(probe_offsets)
        candidate_counts = np.diff(entry_offsets)[cell_ids]
        for probe_slice in iter_batch_slices(
            lengths_to_offsets(candidate_counts), _PAIR_BATCH_SIZE
        ):
            left = np.repeat(probes[probe_slice], candidate_counts[probe_slice])
            right = entries[
                concat_ranges(
                    entry_offsets[cell_ids[probe_slice]], candidate_counts[probe_slice]
                )
            ]
            # Every pair is found in both directions, so keep only one.
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            ) & (left < right)
            yield pa.record_batch(
                spanning_forest(left[is_match], right[is_match]), ["a", "b"]
            )


def spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return edges linking the smallest node of each connected component to its other nodes."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[roots[is_non_root]], nodes[is_non_root]]
