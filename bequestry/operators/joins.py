"""Skew-aware joins of fact to dimension tables, where one catch-all key may hold a third of rows."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.operators.sizing import repartition_by_keys, estimate_size_bytes
from bequestry.operators.skew import HotKeys
from bequestry.storage.scratch import materialize

# Use smaller salt buckets for range joins, where each row can have many matches.
_ROWS_PER_SALT_BUCKET = 1_000

# Maximum number of keys to push down to a scan as an IN filter.
_MAX_IN_FILTER_KEYS = 1_000

_SALT_COLUMN = "_lane"


class SaltedRecords:
    """The fact side of a salted join, with the rows of ``HotKeys`` split into salt buckets.

    If ``min_tasks`` is above one, both sides are shuffled into at least that many partitions.
    """

    def __init__(
        self,
        fact_df: DataFrame,
        on: str | Sequence[str],
        rows_per_lane: int | None = None,
        row_count: int | None = None,
        min_tasks: int = 1,
    ):
        self._records = fact_df
        self._keys = [on] if isinstance(on, str) else list(on)
        self._min_tasks = min_tasks
        self._hot = HotKeys(fact_df, self._keys, rows_per_lane, row_count, min_tasks)

    def join(self, dim_df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as a plain join, replicating hot dimension rows per salt bucket."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"owner rows are copied, so a {how} join would repeat them"
            )
        if not self._hot:
            return self._join(self._records, dim_df, self._keys, how)
        num_buckets = self._hot.lane_count()
        # Hashing the row spreads distinct records; adding the partition ID spreads duplicates.
        salted_df = self._records.withColumn(
            _SALT_COLUMN, F.pmod(F.hash("*", F.spark_partition_id()), num_buckets)
        )
        replicated_df = dim_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return self._join(
            salted_df, replicated_df, [*self._keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def _join(
        self, fact_df: DataFrame, dim_df: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._min_tasks > 1:
            fact_df = repartition_by_keys(fact_df, self._min_tasks, *keys)
            dim_df = repartition_by_keys(dim_df, self._min_tasks, *keys).hint("merge")
        return fact_df.join(dim_df, keys, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    read_once: bool = False,
    min_tasks: int = 1,
) -> DataFrame:
    """Return ``fact_df.join(dim_df, on, how)``, salting hot keys to spread them across tasks.

    Detecting hot keys takes an extra pass over ``fact_df``, or over a materialized copy if
    ``read_once`` is set. That pass is skipped when ``dim_df`` will be broadcast, since skew cannot
    overload a task then. A broadcast join is never used if ``min_tasks`` is above one.
    """
    if min_tasks <= 1 and is_broadcastable(dim_df):
        return fact_df.join(dim_df, on if isinstance(on, str) else list(on), how)
    salted_records = SaltedRecords(
        materialize(fact_df) if read_once else fact_df, on, min_tasks=min_tasks
    )
    return salted_records.join(dim_df, how)


def prefilter_by_keys(table_df: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Prune ``table_df`` ahead of a join, keeping at least the rows whose key is in ``probe_df``.

    A small key set becomes an IN filter, so a table sorted by key can skip most of its files.
    Larger sets use a semi join, which lets Spark broadcast the keys where an outer join would not.
    """
    if is_broadcastable(table_df):
        return table_df
    keys_df = probe_df.select(key).dropna().distinct()
    key_values = [value for (value,) in keys_df.take(_MAX_IN_FILTER_KEYS + 1)]
    if len(key_values) <= _MAX_IN_FILTER_KEYS:
        return table_df.where(F.col(key).isin(key_values))
    return table_df.join(keys_df, key, "left_semi")


def left_join_fill_zero(
    df: DataFrame, signal_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join numeric tables with at most one row per key, filling missing values with 0."""
    for signal_df in signal_dfs:
        value_columns = [name for name in signal_df.columns if name != key]
        df = df.join(signal_df, key, "left").fillna(0, value_columns)
    return df


def join_within_days(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    time_columns: tuple[str, str],
    days: int,
) -> DataFrame:
    """Join on ``key`` where the second time is 0 to ``days`` days after the first, inclusive.

    The range join is binned into periods of ``days`` days. A row can only match in its own bin or
    the next, so rows that are years apart are never compared.
    """
    start, end = map(F.col, time_columns)

    def to_time_bin(time: Column) -> Column:
        return F.floor(F.unix_date(time.cast("date")) / days)

    binned_df = earlier_df.withColumn(
        "_period", F.explode(F.array(to_time_bin(start), to_time_bin(start) + 1))
    )
    salted_records = SaltedRecords(
        later_df.withColumn("_period", to_time_bin(end)),
        [key, "_period"],
        _ROWS_PER_SALT_BUCKET,
    )
    is_in_range = end.between(start, start + timedelta(days=days))
    return salted_records.join(binned_df).where(is_in_range).drop("_period")
