"""Single-pass profiling of the source tables, using sketches to avoid full shuffles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.sketches import distinct_sketch, fingerprint, merge_group
from bequestry.operators.frames import explode_records, union_all
from bequestry.plans.rules import RELATED_TABLE_SCHEMAS
from bequestry.plans.signals import get_owner_column
from bequestry.sources import Source, open_source
from bequestry.sources.schemas import SCORING_TABLES

# An ID is a catch-all if it has an estimated 0.15% or more of a table's rows. The sketch size keeps
# the error within 0.03% of the rows, so all IDs at or above 0.2% are found and none below 0.1%.
CATCH_ALL_SHARE = 0.0015
_TRACKED_IDS = 10_000
# At most this many IDs can each account for 0.1% of the rows.
_REPORTABLE_IDS = 1_000


def compute_column_stats(df: DataFrame, table: str) -> DataFrame:
    """Compute row, non-null and blank counts and a distinct sketch per column and merge group."""
    # Sketch aggregations run without codegen, so evaluate per-value expressions beforehand.
    projected_df = df.select(
        merge_group().alias("merge_group"),
        *(fingerprint(name).alias(name) for name in df.columns),
        *(
            (F.trim(name) == "" if dtype == "string" else F.lit(False)).alias(
                f"{name}_is_blank"
            )
            for name, dtype in df.dtypes
        ),
    )
    column_stats = explode_records(
        {
            "table_name": table,
            "column_name": name,
            "rows": F.count("*"),
            "filled": F.count(name),
            "blanks": F.count_if(f"{name}_is_blank"),
            "sketch": distinct_sketch(name),
        }
        for name in df.columns
    )
    stats_df = projected_df.groupBy("merge_group").agg(column_stats)
    # An empty table has no merge groups, so add placeholder rows to still report its columns.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(table).alias("table_name"),
        F.explode(F.lit(df.columns)).alias("column_name"),
    )
    return union_all([stats_df, placeholder_df]).fillna(0)


def find_heavy_hitters(ids_df: DataFrame) -> DataFrame:
    """Find each ``record_id`` estimated to have at least ``CATCH_ALL_SHARE`` of a table's rows."""
    max_tracked = F.lit(_TRACKED_IDS)
    sketches_df = (
        ids_df.withColumn("merge_group", merge_group())
        .groupBy("table_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("record_id"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(_REPORTABLE_IDS)
    )
    return (
        sketches_df.groupBy("table_name")
        .agg(top_k.alias("heaviest"), F.sum("rows").alias("table_rows"))
        .select("table_name", F.inline("heaviest"), "table_rows")
        .withColumnsRenamed({"item": "record_id", "count": "estimated_rows"})
        .where(F.col("estimated_rows") >= CATCH_ALL_SHARE * F.col("table_rows"))
    )


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every source column to detect missing data before it lowers scores.

    Row, null and blank counts are exact; the distinct count is approximate.
    """
    tables = open_source(spark, source).open(SCORING_TABLES)
    stats_df = union_all(compute_column_stats(df, name) for name, df in tables.items())
    return stats_df.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("filled")).alias("null_count"),
        F.sum("blanks").alias("blank_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approx_catch_all_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find catch-all accounts and contacts, which get points from many people's records."""
    owner_ids_df = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(get_owner_column(name)).alias("record_id"),
        )
        for name, df in open_source(spark, source).open(RELATED_TABLE_SCHEMAS).items()
    )
    return find_heavy_hitters(owner_ids_df.where(F.col("record_id").isNotNull()))
