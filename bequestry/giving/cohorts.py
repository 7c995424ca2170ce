"""Donor retention by acquisition cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import sum_money
from bequestry.giving.gifts import (
    received_gifts,
    with_streak_start,
    aggregate_yearly_giving,
)
from bequestry.sources import Source, open_source


def retention_by_cohort(gifts: DataFrame, current_year: int) -> DataFrame:
    """Compute retention per first-gift cohort and year, including years with no gifts."""
    cohort, year = F.col("cohort_year"), F.col("year")
    cohort_activity = (
        with_streak_start(aggregate_yearly_giving(gifts))
        .withColumn("cohort_year", F.min(year).over(Window.partitionBy("account_id")))
        .groupBy(cohort, year)
        .agg(
            F.count("*").alias("active_count"),
            F.count_if(F.col("streak_start") == cohort).alias("unbroken_count"),
            sum_money("total_amount").alias("total_amount"),
        )
    )
    # Fill gaps by exploding each row over the following years that have no gifts.
    cohort_window = Window.partitionBy(cohort).orderBy(year)
    gap_filled = cohort_activity.withColumns(
        {
            "cohort_size": F.first("active_count").over(cohort_window),
            "next_year": F.lead(year, default=current_year + 1).over(cohort_window),
        }
    ).withColumn("giving_year", F.explode(F.sequence(year, F.col("next_year") - 1)))
    metrics = {
        name: F.when(F.col("giving_year") == year, F.col(name)).otherwise(0)
        for name in ("active_count", "unbroken_count", "total_amount")
    }
    return gap_filled.withColumns(metrics).select(
        cohort,
        "giving_year",
        "cohort_size",
        "active_count",
        "unbroken_count",
        (F.col("active_count") / F.col("cohort_size")).alias("retention"),
        "total_amount",
    )


def donor_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each cohort's active donors per year, and those who have never missed a year."""
    data = open_source(spark, source)
    return retention_by_cohort(received_gifts(data), data.charity.giving_year)
