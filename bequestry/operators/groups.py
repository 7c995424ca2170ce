"""Top-N-per-group and group size filters.

Spark applies a small ``row_number`` limit both before and after the shuffle, so each input
partition shuffles at most that many rows per group, however large the group is. A limit above
Spark's threshold for this optimisation is first applied within each input partition, which has the
same effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LIMIT_THRESHOLD_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position_col``."""

    def apply_limit(df: DataFrame, *extra_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        )
        return (
            df.withColumn(position_col, row_number)
            .where(F.col(position_col) <= limit)
            .drop(*extra_keys)
        )

    if limit > int(df.sparkSession.conf.get(_LIMIT_THRESHOLD_SETTING)):
        df = apply_limit(df.withColumn("_lane", F.spark_partition_id()), "_lane")
    return apply_limit(df)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all columns. Null is treated like any other key."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def filter_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], max_size: int
) -> DataFrame:
    """Keep the groups that have at most ``max_size`` rows, and drop larger groups entirely.

    ``max_size + 1`` rows are enough to detect an oversized group, so the rest are never shuffled.
    """
    group_size = F.count("*").over(Window.partitionBy(*keys))
    return (
        top_per_group(df, keys, order_by, max_size + 1, "_position")
        .withColumn("_size", group_size)
        .where(F.col("_size") <= max_size)
        .drop("_position", "_size")
    )
