"""Household reports on program membership and volunteering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.operators.joins import lookup
from bequestry.plans.bequest import VOLUNTEER
from bequestry.plans.signals import get_related_records
from bequestry.scoring.households import has_planned_gift, compute_summed_points
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize


def merge_service_spans(
    memberships_df: DataFrame, contacts_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Merge each account's overlapping or adjacent memberships into spans up to ``as_of_date``."""
    start = F.col("start_date")
    end = F.col("end_date")
    per_contact_df = (
        memberships_df.withColumn("end_date", F.least(end, F.lit(as_of_date)))
        .where(start <= end)
        .groupBy("contact_id", start)
        .agg(
            F.max(end).alias("end_date"),
            F.count_distinct("membership_id").alias("memberships"),
        )
    )
    intervals_df = materialize(
        per_contact_df.join(
            contacts_df.select("contact_id", "account_id"), "contact_id"
        )
    )

    # One row per start date keeps window partitions bounded, even for a catch-all account.
    account_window = Window.partitionBy("account_id").orderBy(start)
    previous_max_end = F.max(end).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = (F.datediff(start, previous_max_end) <= 1).eqNullSafe(True)
    span_starts_df = (
        intervals_df.groupBy("account_id", start)
        .agg(F.max(end).alias("end_date"))
        .withColumn("opening", F.when(~continues_span, start))
        .select(
            "account_id",
            start,
            F.max("opening").over(account_window).alias("span_start"),
        )
    )
    return (
        lookup(intervals_df, span_starts_df, ["account_id", "start_date"], "inner")
        .groupBy("account_id", "span_start")
        .agg(
            F.max(end).alias("span_end"),
            (F.datediff(F.max(end), "span_start") + 1).alias("service_days"),
            F.sum("memberships").alias("membership_count"),
            F.count_distinct("contact_id").alias("contact_count"),
            (F.max(end) == as_of_date).alias("is_current"),
        )
    )


def volunteer_service_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's volunteering periods, to distinguish current from past volunteers."""
    data = open_source(spark, source)
    volunteer_memberships_df = get_related_records(data, "memberships").where(
        VOLUNTEER.qualifies()
    )
    return merge_service_spans(
        volunteer_memberships_df, data["contacts"], data.charity.year_end
    )


def program_prospect_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Count the high-scoring households and those with open planned gifts in each program."""
    data = open_source(spark, source)
    scores_df = compute_summed_points(data).select(
        "account_id", "score", has_planned_gift().alias("planned")
    )
    # Reduce each contact or account to at most one row per program before each join.
    per_account_df = (
        data["memberships"]
        .select("program_id", "contact_id")
        .distinct()
        .join(data["contacts"], "contact_id")
        .groupBy("program_id", "account_id")
        .agg(F.count("*").alias("members"))
    )
    count_exprs = {
        "member_count": F.sum("members"),
        "household_count": F.count("score"),
        "prospect_count": F.count_if(F.col("score") >= data.charity.prospect_score),
        "planned_gift_count": F.count_if("planned"),
    }
    scored_df = per_account_df.join(scores_df, "account_id", "left")
    per_program_df = scored_df.groupBy("program_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.avg("score").alias("mean_score")
    )
    programs_df = data["programs"].select("program_id", "program_name")
    return programs_df.join(per_program_df, "program_id", "left").fillna(
        0, list(count_exprs)
    )
