"""Jobs that expose the scoring rules' intermediate values for every row of a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero, row_sum
from bequestry.functions.text import estimate_year_count
from bequestry.plans import bequest
from bequestry.plans.conditions import combine_conditions
from bequestry.plans.signals import get_related_records
from bequestry.sources import Source, open_source
from bequestry.sources.schemas import YEARLY_GIFT_COUNTS, record_id


def _select_with_derived_columns(
    spark: SparkSession,
    source: Source,
    table: str,
    column: str,
    **derived_columns: Column
) -> DataFrame:
    """Select a table's id and ``column``, then add the derived columns."""
    df = get_related_records(open_source(spark, source), table)
    return df.select(record_id(table), column).withColumns(derived_columns)


def volunteer_program_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag memberships whose program name mentions volunteering; false if the name is null."""
    flag = bequest.VOLUNTEER.qualifies().eqNullSafe(True)
    return _select_with_derived_columns(
        spark, source, "memberships", "program_name", is_volunteering=flag
    )


def firm_answer_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag answers containing "have" (case-sensitive), which doubles their points."""
    flag = combine_conditions(bequest.SURVEY_INTENT.strong_where)
    return _select_with_derived_columns(
        spark, source, "submissions", "bequest_answer", is_firm=flag
    )


def year_list_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the string length of each account's list of giving years."""
    length = bequest.GIVING_YEARS.measured()
    return _select_with_derived_columns(
        spark, source, "accounts", "years_donated", text_length=length
    )


def estimated_giving_years(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each account's number of giving years from the length of its year list."""
    estimate = estimate_year_count("years_donated")
    return _select_with_derived_columns(
        spark, source, "accounts", "years_donated", estimated_years=estimate
    )


def early_donor_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag accounts whose first gift was on or before the early-donor cutoff; false if no gift."""
    flag = bequest.EARLY_DONOR.earned() != 0
    return _select_with_derived_columns(
        spark, source, "accounts", "first_close_date", is_early_donor=flag
    )


def listed_status_points(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account's donor status to points, or null if the status is unmapped."""
    points = bequest.DONOR_STATUS.listed()
    return _select_with_derived_columns(
        spark, source, "accounts", "rolling_status", points=points
    )


def status_points_or_zero(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account's donor status to points, or 0 if the status is unmapped."""
    return listed_status_points(spark, source).withColumn("points", or_zero("points"))


def partner_status_points(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account's partner status to points: the maximum if active, 1 for any other status."""
    points = bequest.PARTNER_STATUS.earned()
    return _select_with_derived_columns(
        spark, source, "accounts", "partner_status", points=points
    )


def streak_band_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's giving streak and the points for its band."""
    points = bequest.GIVING_STREAK.earned()
    return _select_with_derived_columns(
        spark, source, "accounts", "consecutive_years", points=points
    )


def whole_streak_years(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each account's giving streak to whole years, or null if the cast fails."""
    whole_years = F.col("consecutive_years").try_cast("int")
    return _select_with_derived_columns(
        spark, source, "accounts", "consecutive_years", whole_years=whole_years
    )


def yearly_gift_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's six yearly gift counts, filling missing values with 0."""
    accounts = open_source(spark, source)["accounts"]
    return accounts.select("account_id", *YEARLY_GIFT_COUNTS).fillna(0)


def recent_giving_years(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many of the last six years each account gave in."""
    accounts = open_source(spark, source)["accounts"]
    return accounts.select(
        "account_id", bequest.RECENT_GIVING.measured().alias("recent_years")
    )


def recent_gift_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each account's gift counts over the last six years."""
    counts = yearly_gift_counts(spark, source)
    return counts.select(
        "account_id", row_sum(YEARLY_GIFT_COUNTS).alias("recent_gifts")
    )
