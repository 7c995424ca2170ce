"""Jobs that apply individual scorecard filters in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.plans import bequest
from bequestry.plans.conditions import Condition, combine_conditions
from bequestry.sources import Source, open_source
from bequestry.sources.schemas import record_id


def _filter_table(
    spark: SparkSession, source: Source, table: str, *conditions: Condition
) -> DataFrame:
    """Filter a table by ``conditions`` and select its id and the columns they reference."""
    filter_columns = dict.fromkeys(condition.column for condition in conditions)
    df = open_source(spark, source)[table]
    return df.where(combine_conditions(conditions)).select(
        record_id(table), *filter_columns
    )


def household_typed_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """List accounts of type Household, ignoring case and trailing spaces."""
    return _filter_table(spark, source, "accounts", bequest.IS_HOUSEHOLD)


def accounts_billed_at_home(spark: SparkSession, source: Source) -> DataFrame:
    """List accounts of any type whose billing country is the US or Canada."""
    return _filter_table(spark, source, "accounts", bequest.HAS_DOMESTIC_BILLING)


def former_staff(spark: SparkSession, source: Source) -> DataFrame:
    """List contacts in any country whose alumni flag is exactly Yes."""
    return _filter_table(spark, source, "contacts", bequest.IS_FORMER_STAFF)


def open_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """List opportunities of any type whose stage is set and is not a closed stage."""
    return _filter_table(spark, source, "opportunities", bequest.IS_OPEN)


def opportunities_with_amount(spark: SparkSession, source: Source) -> DataFrame:
    """List opportunities of any type and stage with a positive amount."""
    return _filter_table(spark, source, "opportunities", bequest.HAS_AMOUNT)


def answers_mentioning_intent(spark: SparkSession, source: Source) -> DataFrame:
    """List survey answers containing "have" or "consider" (case-insensitive), refusals included."""
    return _filter_table(spark, source, "submissions", bequest.MENTIONS_INTENT)


def answers_without_refusal(spark: SparkSession, source: Source) -> DataFrame:
    """List survey answers that do not contain the substring "not" (case-insensitive)."""
    return _filter_table(spark, source, "submissions", bequest.OMITS_REFUSAL)


def promising_answers(spark: SparkSession, source: Source) -> DataFrame:
    """List survey answers that mention intent and no refusal, including anonymous ones."""
    return _filter_table(spark, source, "submissions", *bequest.SURVEY_INTENT.where)


def foundations_without_partnership(spark: SparkSession, source: Source) -> DataFrame:
    """List accounts with a non-null (possibly blank) foundation field and a null partner status."""
    accounts = open_source(spark, source)["accounts"]
    is_non_partner_foundation = (
        F.col("family_foundation").isNotNull() & F.col("partner_status").isNull()
    )
    return accounts.where(is_non_partner_foundation).select(
        "account_id", "family_foundation"
    )


def accounts_in_streak_band(
    spark: SparkSession, source: Source, band: int = 0
) -> DataFrame:
    """List accounts whose giving streak falls in the given band, by default 8 to 10 years."""
    in_band = bequest.GIVING_STREAK.bands[band].covers(F.col("consecutive_years"))
    accounts = open_source(spark, source)["accounts"]
    return accounts.where(in_band).select("account_id", "consecutive_years")
