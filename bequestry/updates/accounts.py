"""Merging inserts, updates and deletes into the accounts table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.operators.groups import first_per_group
from bequestry.sources import Source, open_source
from bequestry.sources.schemas import SCHEMAS
from bequestry.storage.scratch import resolve_output_folder
from bequestry.storage.tables import KeyedTable

ACCOUNT_COLUMNS = SCHEMAS["accounts"].names


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each account's latest update by change time, then id, ignoring arrival order."""
    return first_per_group(
        updates, ["account_id"], [F.desc("changed_at"), F.desc("update_id")]
    )


def get_updated_accounts(updates: DataFrame) -> DataFrame:
    """Return the current row of each updated account, excluding deleted accounts."""
    return get_latest_updates(updates).where(~is_delete()).select(ACCOUNT_COLUMNS)


def apply_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all accounts with the updates applied."""
    unchanged = accounts.join(
        updates.select("account_id").distinct(), "account_id", "left_anti"
    )
    return unchanged.unionByName(get_updated_accounts(updates))


def account_snapshot_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the update feed into a stored accounts table, initialized from the source's accounts.

    The table records each account's latest update and keeps tombstones for deleted accounts. Feeds
    may therefore overlap and arrive out of order: an update that is not newer is a no-op.
    """
    data = open_source(spark, source)
    changes = get_latest_updates(data["account_updates"]).select(
        *ACCOUNT_COLUMNS,
        F.struct("changed_at", "update_id").alias("last_update"),
        is_delete().alias("is_deleted"),
    )
    table = KeyedTable(
        spark, resolve_output_folder(spark, output), changes.schema, ["account_id"]
    )
    if not table.exists():
        table.replace(data["accounts"].withColumn("is_deleted", F.lit(False)))

    applied = (
        table.read()
        .select("account_id", F.col("last_update").alias("applied"))
        .dropna()
    )
    is_newer = F.col("applied").isNull() | (F.col("last_update") > F.col("applied"))
    table.upsert(changes.join(applied, "account_id", "left").where(is_newer))
    last_update_id = F.col("last_update.update_id").alias("last_update_id")
    return (
        table.read()
        .where(~F.col("is_deleted"))
        .select(*ACCOUNT_COLUMNS, last_update_id)
    )
