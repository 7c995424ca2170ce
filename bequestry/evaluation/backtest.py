"""Backtest how well giving history predicts later planned gifts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.giving.gifts import received_gifts
from bequestry.giving.planned import get_first_planned_gifts
from bequestry.giving.streaks import compute_year_end_points
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize


def history_points_backtest(
    spark: SparkSession, source: Source, horizon: int = 3, year_count: int = 5
) -> DataFrame:
    """Compute the conversion rate to a first planned gift by year and history points.

    Current scores and planned gifts may be confounded, for example when a pledge prompts more
    giving. To avoid leakage, each donor household with no planned gift yet is scored as of a past
    year end and then observed for ``horizon`` years. The result covers the latest ``year_count``
    year ends with a full observation window. ``lift`` is relative to all donors in the same year.

    A gift counts toward a year end only if it was both received and recorded by that date.
    """
    data = open_source(spark, source)
    years = [
        data.charity.giving_year - horizon - offset for offset in range(year_count)
    ]
    years_to_gift = F.year("planned_on") - F.col("as_of_year")
    points = compute_year_end_points(received_gifts(data), years, known_on="created_at")
    outcomes = (
        # Materialize so the tasks that aggregate gift histories don't also sort for both joins.
        materialize(points.select("account_id", "as_of_year", "history_points"))
        .join(households(data), "account_id", "left_semi")
        .join(get_first_planned_gifts(data["opportunities"]), "account_id", "left")
        .where(years_to_gift.isNull() | (years_to_gift > 0))
        .groupBy("as_of_year", "history_points")
        .agg(
            F.count("*").alias("household_count"),
            F.count_if(years_to_gift <= horizon).alias("planned_count"),
        )
    )
    by_year = Window.partitionBy("as_of_year")
    rate = F.col("planned_count") / F.col("household_count")
    base_rate = F.sum("planned_count").over(by_year) / F.sum("household_count").over(
        by_year
    )
    return outcomes.withColumns(
        {"planned_rate": rate, "lift": F.try_divide(rate, base_rate)}
    )
