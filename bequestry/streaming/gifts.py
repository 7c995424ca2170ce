"""Streaming ingestion and aggregation of opportunities."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of, first_match
from bequestry.functions.numbers import sum_money
from bequestry.operators.joins import lookup, prefilter_by_keys
from bequestry.operators.sizing import estimate_num_partitions
from bequestry.plans import bequest
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.storage.scratch import resolve_output_folder
from bequestry.storage.tables import AppendTable, KeyedTable
from bequestry.streaming.runner import deduplicate_stream, run_stream

LATENESS_THRESHOLD = timedelta(hours=24)

_INGESTED_SCHEMA = (
    "opportunity_id string, account_id string, gift_type string, stage_name string, "
    "amount decimal(18,2), close_date date, ingest_status string, is_late boolean"
)
_DAILY_TOTALS_SCHEMA = (
    "entry_day date, gift_class string, "
    "opportunity_count bigint, won_amount decimal(38,2), late_count bigint"
)


def is_late() -> Column:
    return F.col("loaded_at") > F.col("created_at") + LATENESS_THRESHOLD


def filter_qualifying_gifts(opportunities: DataFrame) -> DataFrame:
    """Return the opportunities that have an account id and match at least one gift rule."""
    qualifies = any_of(rule.qualifies() for rule in bequest.GIFT_RULES)
    return opportunities.where(F.col("account_id").isNotNull() & qualifies)


def stream_gift_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest opportunities exactly once, quarantining those without a known account.

    Each micro-batch is written once, as a version of ``<output>/gifts`` partitioned into
    ``sent_to=accepted`` and ``sent_to=quarantine``. Returns the rows of both partitions.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    table = AppendTable(spark, files.join(output, "gifts"), _INGESTED_SCHEMA)
    accounts = data["accounts"].select("account_id", F.lit(True).alias("is_known"))
    status_cases = [
        (F.col("is_known"), "accepted"),
        (F.col("account_id").isNull(), "no_account"),
    ]
    partition = F.when(F.col("ingest_status") == "accepted", "accepted").otherwise(
        "quarantine"
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        batch_accounts = prefilter_by_keys(accounts, batch, "account_id")
        # Each task sorts for the join and again for the partitioned write, so a backlog needs
        # more tasks.
        joined = lookup(
            batch,
            batch_accounts,
            "account_id",
            min_tasks=estimate_num_partitions(batch),
        )
        status = first_match(status_cases, "unknown_account")
        table.append(
            joined.withColumn("ingest_status", status), version, sent_to=partition
        )

    opportunities = data.stream("opportunities").withColumn("is_late", is_late())
    new_gifts = deduplicate_stream(
        opportunities.drop("created_at", "loaded_at"), "opportunity_id"
    )
    run_stream(new_gifts, write_batch, output, interval)
    return table.read()


def stream_gift_type_points(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each account's planned-gift, stock and donor-advised-fund points.

    Upserts into ``<output>/points``, keyed by account.
    """
    output = resolve_output_folder(spark, output)
    # Duplicates do not affect min or max, so no deduplication state is needed.
    points = (
        filter_qualifying_gifts(open_source(spark, source).stream("opportunities"))
        .groupBy("account_id")
        .agg(
            *(
                F.max(rule.rate()).alias(rule.points_column)
                for rule in bequest.GIFT_RULES
            ),
            F.min("created_at").alias("first_signal_at"),
        )
    )
    table = KeyedTable(
        spark, files.join(output, "points"), points.schema, ["account_id"]
    )
    run_stream(points, table.upsert, output, interval)
    return table.read()


def stream_daily_gift_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts and received amounts by gift class, updating past days for late data.

    Writes to ``<output>/totals``, keyed by entry day and gift class.
    """
    output = resolve_output_folder(spark, output)
    key_columns = ["entry_day", "gift_class"]
    table = KeyedTable(
        spark, files.join(output, "totals"), _DAILY_TOTALS_SCHEMA, key_columns
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(key_columns).agg(
            F.sum("opportunity_count").alias("opportunity_count"),
            sum_money("won_amount").alias("won_amount"),
            F.sum("late_count").alias("late_count"),
        )

    def write_batch(batch: DataFrame, version: int) -> None:
        table.accumulate(aggregate_totals(batch), aggregate_totals, version)

    gift_class_cases = [
        (bequest.IS_PLANNED_GIFT.holds(), bequest.PLANNED_GIFT.name),
        (bequest.STOCK_GIFT.qualifies(), bequest.STOCK_GIFT.name),
        (bequest.DAF_GIFT.qualifies(), bequest.DAF_GIFT.name),
    ]
    opportunities = open_source(spark, source).stream("opportunities")
    gifts = opportunities.select(
        "opportunity_id",
        F.col("created_at").cast("date").alias("entry_day"),
        first_match(gift_class_cases, "other").alias("gift_class"),
        F.when(bequest.IS_RECEIVED.holds(), F.col("amount")).alias("won_amount"),
        is_late().cast("int").alias("late_count"),
    )
    new_gifts = deduplicate_stream(gifts, "opportunity_id").withColumn(
        "opportunity_count", F.lit(1)
    )
    run_stream(new_gifts, write_batch, output, interval)
    return table.read()
