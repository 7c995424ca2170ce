"""Tests that skew-safe operators match their plain Spark equivalents and balance partitions."""

import re
from datetime import datetime, timedelta
from itertools import islice

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bequestry.operators.groups import filter_small_groups, top_per_group
from bequestry.operators.joins import (
    SaltedRecords,
    join_within_days,
    lookup,
    prefilter_by_keys,
)
from tests.support import assert_same_rows, get_executed_plan, count_rows_read

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def records(spark):
    """Return skewed data: a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", key_expr, "nullif(hash(id) % 99, 7) AS value"
    )


def largest_partition_share(df, partition=None):
    sizes = df.groupBy(partition or F.spark_partition_id()).count().collect()
    return max(row["count"] for row in sizes) / sum(row["count"] for row in sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, records, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4) AS owners(key, owner)"
    )
    joined_df = SaltedRecords(records, "key", rows_per_lane=200).join(lookup_df, how)
    assert_same_rows(joined_df.collect(), records.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_reduces_partition_skew(spark, records, columns):
    df = records.select(columns)
    lookup_df = spark.range(500).selectExpr("string(id) AS key")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            SaltedRecords(df, "key", rows_per_lane=20).join(lookup_df, "left")
        )
        < 1 / 4
    )


def test_salts_are_stable_when_lost_shuffle_output_is_recomputed(spark, records):
    shuffled_df = records.repartition("value")
    lookup_df = spark.range(500).selectExpr("string(id) AS key")
    joined_df = SaltedRecords(shuffled_df, "key", rows_per_lane=20).join(
        lookup_df, "left"
    )
    rows = joined_df.toLocalIterator()
    seen_ids = [row.id for row in islice(rows, NUM_ROWS // 2)]
    # Simulate executor loss, forcing Spark to recompute the shuffles for the remaining partitions.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(seen_ids + [row.id for row in rows]) == list(range(NUM_ROWS))


def test_salted_join_rejects_full_outer_join(records):
    with pytest.raises(ValueError):
        SaltedRecords(records, "key", row_count=0).join(records, "full")


def test_prefilter_with_few_keys_skips_most_of_sorted_table(spark, tmp_path):
    spark.range(0, 800_000, 1, 8).write.parquet(f"{tmp_path}/table")
    filtered_df = prefilter_by_keys(
        spark.read.parquet(f"{tmp_path}/table"), spark.range(-20, 30), "id"
    )
    assert sorted(filtered_df.collect()) == [(n,) for n in range(30)]
    assert count_rows_read(spark, filtered_df.collect) <= 100_000


def test_prefilter_with_many_keys_uses_broadcast_semi_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 100_000})
    filtered_df = prefilter_by_keys(spark.range(1_000_000), spark.range(-2, 2000), "id")
    assert sorted(filtered_df.collect()) == [(n,) for n in range(2000)]
    assert re.search("BroadcastHashJoin .* LeftSemi", get_executed_plan(filtered_df))


def test_lookup_skips_hot_key_detection_for_broadcast_join(spark, records, configure):
    lookup_df = spark.range(5).selectExpr("string(id) AS key")
    assert count_rows_read(spark, lambda: lookup(records, lookup_df, "key")) == NUM_ROWS
    configure({"spark.sql.autoBroadcastJoinThreshold": 100_000})
    assert count_rows_read(spark, lambda: lookup(records, lookup_df, "key")) == 0


def test_top_per_group_applies_large_limit_per_partition_first(records):
    top_df = top_per_group(records, ["key"], ["id"], 1001)
    ranked_df = records.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(top_df.collect(), ranked_df.where("n <= 1001").collect())
    assert re.search(r"hashpartitioning\(key#\d+, _lane", get_executed_plan(top_df))


def test_filter_small_groups_truncates_large_groups_before_shuffle(records):
    skewed_df = records.where("id > 1000")
    filtered_df = filter_small_groups(skewed_df, ["key"], ["id"], max_size=3)
    with_size_df = skewed_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        filtered_df.collect(), with_size_df.where("size <= 3").drop("size").collect()
    )
    assert "row_number(), 4, Partial" in get_executed_plan(filtered_df)


def test_range_join_bounds_are_inclusive_across_time_buckets(spark):
    epsilon, days = timedelta(microseconds=1), 3
    starts = [datetime(1969, 12, 28) + timedelta(hours=12 * step) for step in range(14)]
    ends = [
        start + offset
        for start in starts
        for offset in (-epsilon, 0 * epsilon, epsilon)
    ]
    earlier_df = spark.createDataFrame(
        [("k", t) for t in starts], "key string, a timestamp_ntz"
    )
    later_df = spark.createDataFrame(
        [("k", t) for t in ends], "key string, b timestamp_ntz"
    )
    result = (
        join_within_days(earlier_df, later_df, "key", ("a", "b"), days)
        .select("a", "b")
        .collect()
    )
    expected = [(a, b) for a in starts for b in ends if a <= b <= a + timedelta(days)]
    assert_same_rows(result, expected)
