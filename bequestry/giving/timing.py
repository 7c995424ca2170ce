"""Survival analysis of the time from a household's first gift to its first planned gift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.functions.numbers import sum_where
from bequestry.giving.planned import get_first_planned_gifts
from bequestry.sources import Source, open_source

# Sentinel value that the database stores when the first gift date is unknown.
PLACEHOLDER_DATE = date(1900, 1, 1)


def time_to_planned_gift(
    spark: SparkSession, source: Source, observed_years: int = 9
) -> DataFrame:
    """Estimate the cumulative share of households with a planned gift by years since first gift.

    Uses the Kaplan-Meier estimator with delayed entry. Within the last ``observed_years``, a
    household is at risk from the year of its first gift through the year of its first planned
    gift, if any. ``hazard`` is the share of at-risk households that made one at that tenure.
    """
    data = open_source(spark, source)
    current_year = data.charity.giving_year
    year = F.col("year")
    first_gift_year = F.col("began")
    planned_year = F.col("planned")
    # After this aggregation, the row count depends only on the number of calendar years.
    cohorts = (
        households(data)
        .where(F.col("first_close_date") > PLACEHOLDER_DATE)
        .join(get_first_planned_gifts(data["opportunities"]), "account_id", "left")
        .groupBy(
            F.year("first_close_date").alias("began"),
            F.year("planned_on").alias("planned"),
        )
        .count()
    )
    observation_period = F.lit(
        [current_year - offset for offset in range(observed_years)]
    )
    hazards = (
        cohorts.withColumn("year", F.explode(observation_period))
        .where(year.between(first_gift_year, F.coalesce(planned_year, year)))
        .groupBy((year - first_gift_year).alias("tenure_years"))
        .agg(
            F.sum("count").alias("at_risk_count"),
            sum_where(year == planned_year, "count").alias("planned_count"),
        )
        .withColumn("hazard", F.col("planned_count") / F.col("at_risk_count"))
    )
    survival = F.product(1 - F.col("hazard")).over(Window.orderBy("tenure_years"))
    return hazards.withColumn("planned_share", 1 - survival)
