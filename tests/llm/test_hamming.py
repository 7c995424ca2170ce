"""Tests that the pigeonhole Hamming search is complete for any bit partitioning and thresholds."""

import random
from itertools import product

import numpy as np
import pytest

from bequestry.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    plan_search,
    spanning_forest,
)
from tests.llm.brute_force import hamming_groups


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_fingerprints_df(spark, values):
    return spark.createDataFrame(
        [(signed(value),) for value in set(values)], "fingerprint long"
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.cumsum(np.random.default_rng(0).exponential(size=(3, 5, 50)), axis=1)
    costs[:, 0] = 0
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query_idx, actual in enumerate(allocate_thresholds(costs).T.tolist()):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[
                range(3), np.add(allocation, 1), query_idx
            ].sum(),
        )
        assert tuple(actual) == expected


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 4))[:, np.arange(64) % 4] ^ (
        rng.random((500, 64)) < 0.1
    )
    assert all(
        len(set(part % 4)) == 1 for part in group_correlated_bits(bits.T @ bits, 500, 4)
    )


def test_search_skips_low_selectivity_bit_group(spark):
    rng = random.Random(0)
    values = [rng.getrandbits(48) << 16 | rng.choice((0, 0xFFFF)) for _ in range(3000)]
    plan = plan_search(make_fingerprints_df(spark, values), distance=3, parts=4)
    thresholds = allocate_thresholds(
        plan.costs(np.array(values, np.uint64).view(np.int64))
    )
    assert sorted(np.concatenate(plan.groups[0])) == list(range(16))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


@pytest.mark.parametrize(
    ("distance", "parts", "cell_size"), [(3, None, 16), (3, 2, 64), (5, 3, 99)]
)
def test_connected_components_match_all_pairs_search(spark, distance, parts, cell_size):
    rng = random.Random(distance)

    def flip_bits(value: int, num_flips: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    values = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(300):
        values.append(
            flip_bits(rng.choice(values), rng.randint(distance - 1, distance + 1))
        )
    values += [
        flip_bits(values[0], rng.randint(1, 6), bit_width=14) for _ in range(200)
    ]

    edges = find_hamming_edges(
        make_fingerprints_df(spark, values), distance, parts, cell_size
    ).toArrow()
    components = {}
    for root, node in zip(
        *spanning_forest(edges["a"].to_numpy(), edges["b"].to_numpy())
    ):
        components.setdefault(root, {root}).add(node)
    expected = [
        group
        for group in hamming_groups(map(signed, values), distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_dense_cluster_does_not_emit_all_pairs(spark):
    num_pairs = 1024 * (10 + 45 + 120) / 2
    assert (
        1023
        <= find_hamming_edges(make_fingerprints_df(spark, range(1024)), 3).count()
        < num_pairs / 10
    )
