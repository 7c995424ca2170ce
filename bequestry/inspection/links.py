"""Jobs that expose the joins linking related records to accounts."""

from pyspark.sql import DataFrame, SparkSession

from bequestry.extracts.records import extract_programs
from bequestry.operators.joins import left_join_fill_zero, lookup
from bequestry.plans import bequest
from bequestry.plans.signals import get_related_records, compute_signal_points
from bequestry.sources import Source, open_source

_BOARD_SEATS_BY_ACCOUNT_SQL = """
    WITH per_contact AS (
        SELECT contact_id, count(DISTINCT affiliation_id) AS seats FROM {seats} GROUP BY contact_id
    )
    SELECT account_id, count(*) AS board_members, sum(seats) AS seat_count
    FROM per_contact JOIN {contacts} USING (contact_id)
    GROUP BY account_id
"""


def affiliations_with_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each affiliation to its contact's account id, which is null for unmatched contacts."""
    data = open_source(spark, source)
    affiliations = data["affiliations"]
    contact_accounts = data["contacts"].select("contact_id", "account_id")
    return lookup(affiliations, contact_accounts, "contact_id").select(
        *affiliations.columns, "account_id"
    )


def program_account_links(spark: SparkSession, source: Source) -> DataFrame:
    """List the program and account linked by each membership; either may be null."""
    return extract_programs(spark, source).select(
        "program_id", "program_name", "account_id"
    )


def volunteer_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """List volunteer program memberships before they are joined to accounts."""
    memberships = get_related_records(open_source(spark, source), "memberships")
    volunteers = memberships.where(bequest.VOLUNTEER.qualifies())
    return volunteers.select("membership_id", "contact_id", "program_name")


def board_seats_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Count former board members and seats per account; board points are awarded only once."""
    data = open_source(spark, source)
    seats = data["affiliations"].where(
        bequest.board_member_rule(data.charity).qualifies()
    )
    return spark.sql(
        _BOARD_SEATS_BY_ACCOUNT_SQL, seats=seats, contacts=data["contacts"]
    )


def accounts_with_signals(spark: SparkSession, source: Source) -> DataFrame:
    """List every account, scored or not, with its points from the eight related-record rules."""
    data = open_source(spark, source)
    signals = compute_signal_points(
        data, bequest.bequest_scorecard(data.charity).record_rules
    )
    return left_join_fill_zero(
        data["accounts"].select("account_id", "account_type"), [signals], "account_id"
    )
