"""Current and historical streaks of consecutive giving years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.functions.numbers import at_least, row_sum, sum_money
from bequestry.giving.gifts import (
    gift_year,
    gift_recency_struct,
    received_gifts,
    with_streak_start,
    aggregate_yearly_giving,
)
from bequestry.operators.joins import lookup
from bequestry.operators.sizing import repartition_by_keys, estimate_num_partitions
from bequestry.plans import bequest
from bequestry.sources import Source, open_source
from bequestry.storage.exports import read_table, overwrite_partitions
from bequestry.storage.scratch import materialize, resolve_output_folder

BACKFILL_YEARS = 10
RECENT_YEARS = len(bequest.RECENT_GIVING.columns)


def compute_streaks(gifts: DataFrame, current_year: int) -> DataFrame:
    """Return one row per account and streak of consecutive giving years."""
    streaks = (
        with_streak_start(aggregate_yearly_giving(gifts))
        .groupBy("account_id", F.col("streak_start").alias("start_year"))
        .agg(
            F.max("year").alias("end_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.sum("gift_count").alias("gift_count"),
            sum_money("total_amount").alias("total_amount"),
        )
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("streak_years"), F.desc("end_year")
    )
    return streaks.withColumns(
        {
            "is_current": F.col("end_year") >= current_year - 1,
            "is_longest": F.row_number().over(rank_window) == 1,
        }
    )


def compute_year_end_points(
    gifts: DataFrame, years: Sequence[int], known_on: str = "close_date"
) -> DataFrame:
    """Evaluate the four giving-history rules as of each year end, for accounts that gave by then.

    A gift counts from the later of its close date and its ``known_on`` date. Each account's giving
    years are collected into one small array, from which every year-end snapshot is derived.
    """
    effective_year = F.greatest(F.year("close_date"), F.year(known_on)).alias(
        "counts_from"
    )
    first_gifts = materialize(
        gifts.where(F.col(known_on).isNotNull())
        .groupBy("account_id", gift_year(), effective_year)
        .agg(F.min("close_date").alias("day"))
    )
    as_of = F.col("as_of_year")
    years_desc = F.col("given")
    streak = F.size(
        F.filter(years_desc, lambda year, index: year + index == years_desc[0])
    )
    history = (
        repartition_by_keys(
            first_gifts, estimate_num_partitions(first_gifts), "account_id"
        )
        .groupBy("account_id")
        .agg(
            F.min("counts_from").alias("donor_from"),
            F.collect_list(F.struct("year", "counts_from", "day")).alias("gifts"),
        )
        .withColumn("as_of_year", F.explode(F.lit(sorted(set(years)))))
        .where(F.col("donor_from") <= as_of)
        .withColumn(
            "gifts", F.filter("gifts", lambda gift: gift["counts_from"] <= as_of)
        )
        .withColumn("given", F.sort_array(F.array_distinct("gifts.year"), asc=False))
        .select(
            "account_id",
            as_of,
            F.when(years_desc[0] >= as_of - 1, streak)
            .otherwise(0)
            .alias("streak_years"),
            F.size(
                F.filter(years_desc, lambda year: year > as_of - RECENT_YEARS)
            ).alias("recent_years"),
            F.size(years_desc).alias("giving_years"),
            F.array_min("gifts.day").alias("first_day"),
        )
    )
    points = [
        bequest.GIVING_STREAK.rate(F.col("streak_years")),
        bequest.RECENT_GIVING.rate(F.col("recent_years")),
        bequest.LISTED_GIVING_YEARS.rate(F.col("giving_years")),
        bequest.EARLY_DONOR.rate(F.col("first_day")),
    ]
    return history.withColumn("history_points", row_sum(points)).drop("first_day")


def giving_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """List each account's current and past streaks of consecutive giving years."""
    data = open_source(spark, source)
    return compute_streaks(received_gifts(data), data.charity.giving_year)


def history_points_by_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    years: Sequence[int] = (),
) -> DataFrame:
    """Backfill the giving-history points as of the given year ends, by default the last ten.

    The output is partitioned by year, and a run overwrites only the requested partitions.
    """
    data = open_source(spark, source)
    years = list(years) or [
        data.charity.giving_year - offset for offset in range(BACKFILL_YEARS)
    ]
    points = compute_year_end_points(received_gifts(data), years)
    output = resolve_output_folder(spark, output)
    overwrite_partitions(points, output, "as_of_year", years)
    return read_table(spark, output, points.schema).where(
        F.col("as_of_year").isin(years)
    )


def streaks_at_risk(
    spark: SparkSession, source: Source, min_streak: int = 7
) -> DataFrame:
    """Find long-streak households that gave last year but not this year, with the points at risk."""
    data = open_source(spark, source)
    streak = F.col("consecutive_years")
    year = F.year("close_date")
    gave_this_year = at_least(F.col("gifts_year_0"), 1).eqNullSafe(True)
    candidates = households(data).where(
        at_least(streak, min_streak)
        & at_least(F.col("gifts_year_1"), 1)
        & ~gave_this_year
    )
    gifts = received_gifts(data).select(
        "account_id", "close_date", "opportunity_id", "amount"
    )
    latest_gifts = (
        lookup(gifts, candidates.select("account_id"), "account_id", "left_semi")
        .groupBy("account_id")
        .agg(F.max(gift_recency_struct()).alias("gift"))
        .select("account_id", "gift.*")
    )
    return (
        candidates.join(latest_gifts, "account_id", "left")
        # Rollups can be stale, so a gift may have arrived since their last refresh.
        .where(~year.eqNullSafe(data.charity.giving_year)).select(
            "account_id",
            streak,
            bequest.GIVING_STREAK.rate(streak + 1).alias("points_if_giving"),
            F.col("close_date").alias("last_gift_date"),
            F.col("amount").alias("last_gift_amount"),
        )
    )
