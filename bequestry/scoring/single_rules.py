"""Jobs that score every household on a single rule, reading only the tables that rule needs."""

from pyspark.sql import DataFrame, SparkSession

from bequestry.plans.bequest import bequest_scorecard
from bequestry.sources import Source, open_source


def _score_single_rule(
    spark: SparkSession, source: Source, rule_name: str
) -> DataFrame:
    data = open_source(spark, source)
    return (
        bequest_scorecard(data.charity).only(rule_name).components(data).drop("score")
    )


def points_donor_status(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points for an active donor and 3 for a lapsed donor."""
    return _score_single_rule(spark, source, "donor_status")


def points_partner_status(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points for an active monthly donor and 1 for any other monthly giving status."""
    return _score_single_rule(spark, source, "partner_status")


def points_giving_streak(spark: SparkSession, source: Source) -> DataFrame:
    """Award 15 points for 8-10 consecutive giving years, 20 for 11-14, and 25 for 15 or more."""
    return _score_single_rule(spark, source, "giving_streak")


def points_recent_giving(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points for gifts in at least three of the last six years."""
    return _score_single_rule(spark, source, "recent_giving")


def points_early_donor(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points for a first gift in 2004 or earlier."""
    return _score_single_rule(spark, source, "early_donor")


def points_family_foundation(spark: SparkSession, source: Source) -> DataFrame:
    """Deduct 15 points if the family-foundation field is populated."""
    return _score_single_rule(spark, source, "family_foundation")


def points_giving_years(spark: SparkSession, source: Source) -> DataFrame:
    """Award 13 points if the giving-years list is long enough for ten years, or 10 for eight."""
    return _score_single_rule(spark, source, "giving_years")


def points_board_member(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points if the household includes a former member of the charity's board."""
    return _score_single_rule(spark, source, "board_member")


def points_alumni(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points if the household includes a former employee living in the US or Canada."""
    return _score_single_rule(spark, source, "alumni")


def points_planned_gift(spark: SparkSession, source: Source) -> DataFrame:
    """Award 25 points for an open planned gift with a positive amount."""
    return _score_single_rule(spark, source, "planned_gift")


def points_stock_gift(spark: SparkSession, source: Source) -> DataFrame:
    """Award 7 points for any gift of stock."""
    return _score_single_rule(spark, source, "stock_gift")


def points_daf_gift(spark: SparkSession, source: Source) -> DataFrame:
    """Award 10 points for any gift from a donor-advised fund."""
    return _score_single_rule(spark, source, "daf_gift")


def points_survey_intent(spark: SparkSession, source: Source) -> DataFrame:
    """Award 20 or 10 points for a household's first qualifying survey answer. Not in the score."""
    return _score_single_rule(spark, source, "survey_intent")


def points_business_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Award 10 points if any contact's business-owner field is known. Not in the score."""
    return _score_single_rule(spark, source, "business_owner")


def points_volunteer(spark: SparkSession, source: Source) -> DataFrame:
    """Award 5 points if any contact has ever joined a volunteer program. Not in the score."""
    return _score_single_rule(spark, source, "volunteer")
