"""Find households that resemble those with an open planned gift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero
from bequestry.operators.nearest import find_nearest_on_grid
from bequestry.plans.bequest import PLANNED_GIFT, bequest_scorecard
from bequestry.plans.rules import Rule
from bequestry.scoring.households import has_planned_gift, score_components
from bequestry.sources import Source
from bequestry.storage.scratch import materialize


def find_nearest_planned_donors(
    points_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Match each household without a planned gift to the nearest with one, by per-rule points."""
    axes = {rule.points_column: rule.outcomes for rule in rules}
    is_reference = F.col("is_model")
    households_df = materialize(
        points_df.select("account_id", *axes, has_planned_gift().alias("is_model"))
    )
    cells_df = materialize(
        households_df.groupBy(*axes, is_reference).agg(
            F.count("*").alias("model_count"), F.min("account_id").alias("model_id")
        )
    )
    nearest_df = find_nearest_on_grid(
        cells_df.where(is_reference).drop("is_model"),
        cells_df.where(~is_reference).select(*axes),
        axes,
    )
    return (
        households_df.where(~is_reference)
        .join(nearest_df, list(axes), "left")
        .select(
            "account_id",
            F.col("model_id").alias("nearest_account_id"),
            F.col("distance").alias("nearest_distance"),
            or_zero("model_count").alias("nearest_count"),
        )
    )


def lookalike_households(spark: SparkSession, source: Source) -> DataFrame:
    """For each household without an open planned gift, find the most similar one that has one."""
    rules = bequest_scorecard().without(PLANNED_GIFT.name).rules
    return find_nearest_planned_donors(score_components(spark, source), rules)
