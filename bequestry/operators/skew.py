"""Detect skewed keys that have too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target rows per salt bucket. A key with more rows than this is hot.
ROWS_PER_LANE = 100_000
# Expected number of sampled rows for a key that fills one salt bucket.
_SAMPLES_PER_SALT_BUCKET = 100


class HotKeys:
    """The hot values of the given key columns, including null. Falsy if there are none.

    Hot keys are detected in one sampling pass, which is skipped if ``row_count`` is too low for any
    key to be hot. They must only affect how rows are partitioned, never the result.

    The number of salted keys is capped at the shuffle partition count, since any further key has
    fewer rows than an average partition. That count is the session setting, or ``min_tasks`` if
    higher.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_lane: int | None = None,
        row_count: int | None = None,
        min_tasks: int = 1,
    ):
        rows_per_lane = rows_per_lane or ROWS_PER_LANE
        is_small = row_count is not None and row_count <= rows_per_lane
        self._key_hash = F.xxhash64(*keys)
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = max(min_tasks, shuffle_partitions)
        self._lanes = (
            {} if is_small else self._sample(rows.select(*keys), rows_per_lane)
        )

    def __bool__(self) -> bool:
        return bool(self._lanes)

    def include_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._key_hash.isin(list(self._lanes))

    def lane_count(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        key_hashes = F.lit(list(self._lanes)).cast("array<bigint>")
        bucket_counts = F.map_from_arrays(key_hashes, F.lit(list(self._lanes.values())))
        return F.when(self.include_row(), bucket_counts[self._key_hash]).otherwise(1)

    def _sample(self, keys_df: DataFrame, rows_per_lane: int) -> dict[int, int]:
        fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_lane)
        samples_per_bucket = rows_per_lane * fraction
        hot_key_counts = (
            keys_df.sample(fraction, seed=0)
            .groupBy(self._key_hash)
            .agg(F.count("*").alias("sampled"))
            .where(F.col("sampled") > samples_per_bucket)
            .orderBy(F.desc("sampled"))
            .take(self._tasks)
        )
        return {
            key_hash: math.ceil(count / samples_per_bucket)
            for key_hash, count in hot_key_counts
        }
