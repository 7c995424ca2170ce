"""Rebuild the account rollups used by the scorecard and detect stale ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import row_sum, sum_where
from bequestry.giving.gifts import (
    received_gifts,
    with_streak_start,
    aggregate_yearly_giving,
)
from bequestry.plans import bequest
from bequestry.scoring.households import compute_summed_points
from bequestry.sources import DonorData, Source, open_source
from bequestry.sources.schemas import YEARLY_GIFT_COUNTS
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import resolve_output_folder

# Rules that depend on rollups, sorted by name.
_ROLLUP_RULES = (
    bequest.DONOR_STATUS,
    bequest.EARLY_DONOR,
    bequest.GIVING_STREAK,
    bequest.GIVING_YEARS,
    bequest.RECENT_GIVING,
)


def rebuild_rollups(data: DonorData) -> DataFrame:
    """Recompute each account's giving dates, counts, year list, streak and status from its gifts."""
    current_year = data.charity.giving_year
    year = F.col("year")
    # A streak through last year is still current even if this year's gift has not arrived yet.
    current_streak = F.when(
        year >= current_year - 1, year - F.col("streak_start") + 1
    ).otherwise(0)
    donor_rollups = (
        with_streak_start(aggregate_yearly_giving(received_gifts(data)))
        .groupBy("account_id")
        .agg(
            F.min("first_close_date").alias("first_close_date"),
            F.max("last_close_date").alias("last_close_date"),
            F.sum("gift_count").alias("closed_gift_count"),
            *(
                sum_where(year == current_year - years_ago, "gift_count").alias(name)
                for years_ago, name in enumerate(YEARLY_GIFT_COUNTS)
            ),
            F.array_join(F.sort_array(F.collect_list(year)), ";").alias(
                "years_donated"
            ),
            F.max(current_streak).alias("consecutive_years"),
            F.when(F.max(year) == current_year, "Active")
            .otherwise("Lapsed")
            .alias("rolling_status"),
        )
    )
    count_defaults = dict.fromkeys(
        ["closed_gift_count", *YEARLY_GIFT_COUNTS, "consecutive_years"], 0
    )
    account_rollups = (
        data["accounts"].select("account_id").join(donor_rollups, "account_id", "left")
    )
    return account_rollups.fillna({**count_defaults, "rolling_status": "Non-Donor"})


def giving_rollup_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild every account's giving rollups from individual gifts and write them as a table."""
    return write_table(
        rebuild_rollups(open_source(spark, source)),
        resolve_output_folder(spark, output),
    )


def stale_rollup_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Find households whose points would change if their rollups were rebuilt from gifts."""
    data = open_source(spark, source)
    rebuilt_points = rebuild_rollups(data).select(
        "account_id",
        *(rule.earned().alias(f"rebuilt_{rule.name}") for rule in _ROLLUP_RULES),
    )
    deltas = {
        rule.name: F.col(f"rebuilt_{rule.name}") - F.col(rule.points_column)
        for rule in _ROLLUP_RULES
    }
    changed_rules = F.concat_ws(
        "+", *(F.when(delta != 0, name) for name, delta in deltas.items())
    )
    return (
        compute_summed_points(data)
        .join(rebuilt_points, "account_id")
        .select(
            "account_id",
            F.col("score").alias("stored_score"),
            row_sum(["score", *deltas.values()]).alias("rebuilt_score"),
            row_sum(deltas.values()).alias("score_gap"),
            changed_rules.alias("changed_rules"),
        )
        .where(F.col("changed_rules") != "")
    )
