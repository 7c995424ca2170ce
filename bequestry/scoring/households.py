"""Main scoring job: compute one score per US or Canadian household."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import row_sum
from bequestry.plans.bequest import PLANNED_GIFT, bequest_scorecard
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage.exports import write_csv, write_table
from bequestry.storage.scratch import resolve_output_folder

# Column headers required by the donor database's import.
EXPORT_HEADER = ("AccountId", "Planned Giving Score")


def compute_summed_points(
    data: DonorData, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each household's points for the twelve summed rules, plus its ``score``."""
    return bequest_scorecard(data.charity).summed_only().components(data, keep)


def compute_all_points(data: DonorData, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Return household points for all fifteen rules, plus ``score`` and ``score_all_rules``."""
    scorecard = bequest_scorecard(data.charity)
    return scorecard.components(data, keep).withColumn(
        "score_all_rules", row_sum(scorecard.points_columns)
    )


def has_planned_gift() -> Column:
    """Return the label used to evaluate the score, derived from the planned-gift points."""
    return F.col(PLANNED_GIFT.points_column) != 0


def base_score() -> Column:
    """Return the score excluding the planned-gift points, which would leak the label."""
    return F.col("score") - F.col(PLANNED_GIFT.points_column)


def count_households(points_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the ``households`` with each combination of points.

    The rules bound the number of combinations, so the result does not grow with the input.
    """
    return points_df.groupBy(*group_cols).agg(F.count("*").alias("households"))


def score_total(
    spark: SparkSession, source: Source, all_rules: bool = False
) -> DataFrame:
    """Return each household's score. ``all_rules`` adds the survey, owner and volunteer points."""
    data = open_source(spark, source)
    scorecard = bequest_scorecard(data.charity)
    return (scorecard.summing_all() if all_rules else scorecard).scores(data)


def score_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each household's per-rule points, its score and the total of all fifteen rules."""
    return compute_all_points(open_source(spark, source))


def household_score_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    all_rules: bool = False,
    decimal_point: bool = False,
) -> DataFrame:
    """Score every household and export the scores as CSV, overwriting the previous export.

    ``decimal_point`` writes 25 as 25.0, for imports that expect that format.
    """
    scores_df = score_total(spark, source, all_rules)
    formatted_df = (
        scores_df.withColumn("score", F.col("score").cast("double"))
        if decimal_point
        else scores_df
    )
    exported_df = write_csv(
        formatted_df.toDF(*EXPORT_HEADER), resolve_output_folder(spark, output)
    )
    return exported_df.toDF(*scores_df.columns).withColumn(
        "score", F.col("score").cast("int")
    )


def household_score_components(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each household's points for all fifteen rules to a shared reporting table."""
    return write_table(
        score_components(spark, source), resolve_output_folder(spark, output)
    )
