"""Donor counts and gift sizes, estimated with mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import score_band
from bequestry.functions.sketches import (
    amount_quantile,
    amount_sketch,
    distinct_sketch,
    fingerprint,
)
from bequestry.functions.text import normalize_for_collation
from bequestry.giving.gifts import deduplicate_opportunities, received_gifts
from bequestry.giving.streaks import RECENT_YEARS
from bequestry.operators.joins import lookup
from bequestry.plans import bequest
from bequestry.scoring.households import score_total
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize

_PERCENTILES = (50, 90, 99)


def approx_donor_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct donors per gift type, by year and over a rolling six-year window.

    The gifts are scanned once; the six-year estimates come from merging the yearly sketches.
    """
    gifts = deduplicate_opportunities(
        received_gifts(open_source(spark, source)),
        fingerprint("account_id").alias("donor"),
        normalize_for_collation("gift_type").alias("gift_type"),
        F.year("close_date").alias("giving_year"),
    )
    yearly_sketches = gifts.groupBy("gift_type", "giving_year").agg(
        F.count("*").alias("gift_count"), distinct_sketch("donor").alias("donors")
    )
    gift_type_window = Window.partitionBy("gift_type").orderBy("giving_year")
    rolling_window = gift_type_window.rangeBetween(1 - RECENT_YEARS, 0)
    return yearly_sketches.withColumns(
        {
            "year_donors": F.hll_sketch_estimate("donors"),
            "six_year_donors": F.hll_sketch_estimate(
                F.hll_union_agg("donors").over(rolling_window)
            ),
        }
    ).drop("donors")


def approx_gift_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate gift amount percentiles per score band, for setting ask amounts."""
    data = open_source(spark, source)
    bands = score_total(spark, data).select(
        "account_id", score_band("score").alias("score_band")
    )
    received = (
        data["opportunities"]
        .where(bequest.HAS_AMOUNT.holds() & bequest.IS_RECEIVED.holds())
        .select("opportunity_id", "account_id", "amount")
    )
    gifts_with_band = lookup(
        received, materialize(bands), "account_id", "inner", read_once=True
    )
    gifts = deduplicate_opportunities(gifts_with_band, "score_band", "amount")
    return (
        gifts.groupBy("score_band")
        .agg(F.count("*").alias("gift_count"), amount_sketch("amount").alias("amounts"))
        .withColumns(
            {f"amount_p{p}": amount_quantile("amounts", p / 100) for p in _PERCENTILES}
        )
        .drop("amounts")
    )
