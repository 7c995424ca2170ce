"""Planned gift stages and the giving history that precedes a planned gift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import sum_money
from bequestry.functions.text import normalize_for_collation
from bequestry.giving.gifts import (
    deduplicate_opportunities,
    gift_year,
    gift_recency_struct,
)
from bequestry.operators.joins import lookup
from bequestry.plans import bequest
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize


def get_first_planned_gifts(opportunities: DataFrame) -> DataFrame:
    """Return the creation date of each account's first planned gift as ``planned_on``."""
    planned_gifts = opportunities.where(
        F.col("account_id").isNotNull() & bequest.IS_PLANNED_GIFT.holds()
    )
    return planned_gifts.groupBy("account_id").agg(
        F.min("created_at").cast("date").alias("planned_on")
    )


def planned_gift_stage_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize planned gifts by creation year and stage, including how many earn points."""
    planned_gifts = deduplicate_opportunities(
        open_source(spark, source)["opportunities"].where(
            bequest.IS_PLANNED_GIFT.holds()
        ),
        "account_id",
        F.year("created_at").alias("created_year"),
        normalize_for_collation("stage_name").alias("stage_name"),
        F.when(bequest.HAS_AMOUNT.holds(), F.col("amount")).alias("positive_amount"),
        bequest.PLANNED_GIFT.qualifies().alias("earns"),
    )
    return planned_gifts.groupBy("created_year", "stage_name").agg(
        F.count("*").alias("opportunity_count"),
        F.count_distinct("account_id").alias("account_count"),
        sum_money("positive_amount").alias("positive_amount"),
        F.count_if("earns").alias("earning_count"),
    )


def giving_before_planned_gift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each account's giving before its first planned gift was created."""
    opportunities = open_source(spark, source)["opportunities"].where(
        F.col("account_id").isNotNull()
    )
    is_planned = bequest.IS_PLANNED_GIFT.holds().eqNullSafe(True)
    first_planned_gifts = materialize(get_first_planned_gifts(opportunities))

    is_asset = bequest.STOCK_GIFT.qualifies() | bequest.DAF_GIFT.qualifies()
    gifts = opportunities.where(bequest.IS_RECEIVED.holds() & ~is_planned).select(
        "opportunity_id",
        "account_id",
        "close_date",
        "amount",
        is_asset.alias("is_asset"),
    )
    prior_giving = (
        lookup(gifts, first_planned_gifts, "account_id", "inner", read_once=True)
        .where(F.col("close_date") < F.col("planned_on"))
        .distinct()
        .groupBy("account_id")
        .agg(
            F.count("*").alias("prior_gifts"),
            F.size(F.collect_set(gift_year())).alias("prior_years"),
            sum_money("amount").alias("prior_amount"),
            F.count_if("is_asset").alias("asset_gifts"),
            F.max(gift_recency_struct()).alias("latest"),
        )
    )
    metric_columns = ["prior_gifts", "prior_years", "prior_amount", "asset_gifts"]
    return (
        first_planned_gifts.join(prior_giving, "account_id", "left")
        .fillna(0, metric_columns)
        .select(
            "account_id",
            "planned_on",
            *metric_columns,
            F.datediff("planned_on", "latest.close_date").alias("days_since_last"),
            F.col("latest.amount").alias("last_amount"),
        )
    )
