"""Aggregate household scores by geographic region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.functions.numbers import sum_where, weighted_mean
from bequestry.functions.text import normalize_region_code
from bequestry.scoring.households import count_households, compute_summed_points
from bequestry.sources import Source, open_source

POSTAL_AREA_LENGTH = 3

# The grouping column added at each rollup level, from coarsest to finest.
_REGION_COLUMN_BY_LEVEL = {
    "country": "country_code",
    "state": "state_code",
    "postal_area": "postal_area",
}


def region_codes() -> list[Column]:
    """Return expressions for an account's ``country_code``, ``state_code`` and ``postal_area``."""
    return [
        normalize_region_code("billing_country_code").alias("country_code"),
        normalize_region_code("billing_state_code").alias("state_code"),
        normalize_region_code("billing_postal_code", POSTAL_AREA_LENGTH).alias(
            "postal_area"
        ),
    ]


def region_summary(scores: DataFrame, prospect_score: int) -> DataFrame:
    """Compute counts and the mean and exact median score at each region level and overall.

    Households are pre-aggregated by area and score, so the median never buffers more values than
    there are distinct scores.
    """
    score = F.col("score")
    levels_finest_first = reversed(_REGION_COLUMN_BY_LEVEL.items())
    level = first_match(
        ((F.grouping(column) == 0, name) for name, column in levels_finest_first),
        "total",
    )
    summary_df = (
        count_households(scores, *_REGION_COLUMN_BY_LEVEL.values(), score)
        .rollup(*_REGION_COLUMN_BY_LEVEL.values())
        .agg(
            F.sum("households").alias("household_count"),
            sum_where(score >= prospect_score, "households").alias("prospect_count"),
            weighted_mean(score, "households").alias("mean_score"),
            F.percentile(score, 0.5, F.col("households")).alias("median_score"),
            level.alias("region_level"),
        )
    )
    return summary_df.select("region_level", *summary_df.columns[:-1])


def score_region_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise scores by country, state and postal area, with subtotals, to plan territories."""
    data = open_source(spark, source)
    return region_summary(
        compute_summed_points(data, keep=region_codes()), data.charity.prospect_score
    )
