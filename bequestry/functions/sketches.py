"""Approximate aggregations based on bounded-size sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# This many values per level keeps the normalized rank error within 0.04% at 99% confidence.
_KLL_SKETCH_K = 8192
_MERGE_GROUPS = 256


def fingerprint(column: str) -> Column:
    """Return a 64-bit hash of a column of any type, preserving nulls."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def distinct_sketch(fingerprint_col: str) -> Column:
    """Aggregate non-null fingerprints into a HyperLogLog sketch for distinct counting."""
    return F.hll_sketch_agg(fingerprint_col, _HLL_LG_CONFIG_K)


def amount_sketch(column: str) -> Column:
    """Aggregate amounts into a KLL sketch, stored as integer cents to avoid rounding."""
    return F.kll_sketch_agg_bigint((F.col(column) * 100).cast("long"), _KLL_SKETCH_K)


def amount_quantile(sketch_col: str, quantile: float) -> Column:
    cents = F.kll_sketch_get_quantile_bigint(sketch_col, F.lit(quantile))
    return (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")


def merge_group() -> Column:
    """Return a pre-aggregation key, so that no single task has to merge every sketch."""
    return F.spark_partition_id() % _MERGE_GROUPS
