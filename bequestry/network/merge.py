"""Merge each cluster of duplicate households into one surviving account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.giving.rollups import rebuild_rollups
from bequestry.network.duplicates import cluster_households
from bequestry.operators.groups import first_per_group
from bequestry.operators.joins import left_join_fill_zero, lookup
from bequestry.sources import DonorData, Source, open_source
from bequestry.sources.schemas import SCHEMAS, record_id
from bequestry.storage import files
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import materialize, resolve_output_folder

_BILLING_COLUMNS = [
    name for name in SCHEMAS["accounts"].names if name.startswith("billing_")
]
_REPORTED_ROLLUPS = [
    "rolling_status",
    "first_close_date",
    "last_close_date",
    "years_donated",
    "consecutive_years",
]
_COUNT_COLUMN_BY_TABLE = {
    "contacts": "contact_count",
    "opportunities": "opportunity_count",
}


def household_merge_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicate households and write the deduplicated tables and a crosswalk.

    The lowest id in a cluster survives, and the other members' contacts and opportunities are
    reassigned to it. Its roll-ups are recomputed from all their gifts, which restores a giving
    streak split across records. All billing address fields come from a single member, preferring
    one with a street, then the most recent gift, then the lowest id.

    The three tables are written to ``output`` in the source layout, along with a ``crosswalk`` from
    each retired id to its survivor. Returns a summary row for every remaining account.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)

    def publish(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, files.join(output, f"{name}.parquet"))

    members = materialize(data["accounts"].join(cluster_households(data), "account_id"))
    retired = members.where(F.col("account_id") != F.col("cluster_id"))
    crosswalk = publish(
        retired.selectExpr("account_id", "cluster_id AS survivor_id"), "crosswalk"
    )
    remapped = {
        name: publish(_remap_account_ids(data[name], crosswalk), name)
        for name in _COUNT_COLUMN_BY_TABLE
    }

    survivors = materialize(
        _build_survivor_records(data, members, remapped["opportunities"])
    )
    unmerged = data["accounts"].join(members, "account_id", "left_anti")
    merge_defaults = {"merged_count": F.lit(1), "address_from": F.col("account_id")}
    accounts = survivors.unionByName(unmerged.withColumns(merge_defaults))
    publish(accounts.select(SCHEMAS["accounts"].names), "accounts")

    counts = [
        df.groupBy("account_id").agg(
            F.count_distinct(record_id(name)).alias(_COUNT_COLUMN_BY_TABLE[name])
        )
        for name, df in remapped.items()
    ]
    summary = accounts.select(
        "account_id", *merge_defaults, *_BILLING_COLUMNS, *_REPORTED_ROLLUPS
    )
    return left_join_fill_zero(summary, counts, "account_id")


def _remap_account_ids(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    new_account_id = F.coalesce("survivor_id", "account_id")
    joined = lookup(records, crosswalk, "account_id")
    return joined.withColumn("account_id", new_account_id).select(records.columns)


def _build_survivor_records(
    data: DonorData, members: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Build each cluster's merged accounts row, with ``merged_count`` and ``address_from``."""
    survivors = members.where(F.col("account_id") == F.col("cluster_id")).drop(
        "cluster_id"
    )
    gifts = lookup(
        opportunities, survivors.select("account_id"), "account_id", "left_semi"
    )
    rollups = rebuild_rollups(data.replacing(accounts=survivors, opportunities=gifts))

    has_street = (F.trim("billing_street") != "").eqNullSafe(True)
    address_priority = [
        has_street.desc(),
        F.desc_nulls_last("last_close_date"),
        "account_id",
    ]
    addresses = first_per_group(members, ["cluster_id"], address_priority).selectExpr(
        "cluster_id AS account_id", "account_id AS address_from", *_BILLING_COLUMNS
    )
    return (
        survivors.drop(*_BILLING_COLUMNS, *rollups.columns[1:])
        .withColumnRenamed("cluster_size", "merged_count")
        .join(addresses, "account_id")
        .join(rollups, "account_id")
    )
