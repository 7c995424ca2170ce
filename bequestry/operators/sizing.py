"""Choose partition counts based on input size."""

import math

from pyspark.sql import DataFrame

# Sorting and grouping can take fifty times as much memory as the rows occupy in Parquet.
STORED_BYTES_PER_TASK = 4_000_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes, which is the file size for materialized data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_materialized(rows: DataFrame) -> bool:
    """Return whether the plan only scans one table of known size, so it is cheap to re-read."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_table = plan.nodeName() in ("LogicalRelation", "DataSourceV2ScanRelation")
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return is_table and int(str(plan.stats().sizeInBytes())) < unknown_size


def estimate_num_partitions(materialized_df: DataFrame, growth: int = 1) -> int:
    """Estimate the partitions needed to fit in memory when each row expands to ``growth`` rows.

    Spark sizes shuffle partitions by compressed bytes and caps their number at the session
    setting, so by default they grow with the input.
    """
    return math.ceil(
        estimate_size_bytes(materialized_df) * growth / STORED_BYTES_PER_TASK
    )


def repartition_by_keys(rows: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``min_partitions``, or more if cores would otherwise be idle."""
    return rows.repartition(
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )
