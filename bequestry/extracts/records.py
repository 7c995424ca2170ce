"""Extracts of households, contacts, and the gifts, roles and survey responses that earn points.

The extracts reuse the scorecard's conditions, so they stay consistent with the score. Duplicate
rows and rows with no matching contact or account are retained.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.operators.joins import lookup
from bequestry.plans import bequest
from bequestry.plans.conditions import Condition, combine_conditions
from bequestry.plans.rules import RecordRule
from bequestry.sources import DonorData, Source, open_source

_CONTACT_COLUMNS = [
    "account_id",
    "contact_id",
    "phone",
    "email",
    "alumni",
    "prayer_partner",
    "mailing_street",
    "mailing_city",
    "mailing_state",
    "mailing_postal_code",
    "mailing_country",
]
_MEMBERSHIP_COLUMNS = [
    "member_contact_id",
    "member_role",
    "start_date",
    "end_date",
    "member_program_id",
    "program_name",
    "program_type",
    "record_type_id",
    "program_id",
    "contact_id",
    "account_id",
]


def read_filtered_table(
    data: DonorData, table: str, conditions: Sequence[Condition]
) -> DataFrame:
    """Return rows matching all conditions, pushing filters down to a database where possible."""
    return data.needing_only({table: [conditions]})[table].where(
        combine_conditions(conditions)
    )


def households(data: DonorData) -> DataFrame:
    return read_filtered_table(data, "accounts", bequest.HOUSEHOLD_CONDITIONS)


def join_contact_accounts(
    df: DataFrame, contacts: DataFrame, join_key: str
) -> DataFrame:
    """Look up ``contact_id`` and ``account_id`` by ``join_key``; both are null if unmatched."""
    contact_accounts = contacts.select(
        F.col("contact_id").alias(join_key), "contact_id", "account_id"
    )
    return lookup(df, contact_accounts, join_key)


def get_enriched_memberships(
    data: DonorData, conditions: Iterable[Condition] = ()
) -> DataFrame:
    """Return memberships matching ``conditions``, joined to their program, contact and account."""
    join_key = "member_contact_id"
    memberships = data["memberships"].drop("membership_id")
    programs = data["programs"].withColumn("member_program_id", F.col("program_id"))
    key_renames = {"contact_id": join_key, "program_id": "member_program_id"}
    renamed = memberships.withColumnsRenamed(key_renames)
    enriched = lookup(renamed, programs, "member_program_id", read_once=True).where(
        combine_conditions(conditions)
    )
    return join_contact_accounts(enriched, data["contacts"], join_key).select(
        _MEMBERSHIP_COLUMNS
    )


def get_accounts_matching_rule(data: DonorData, rule: RecordRule) -> DataFrame:
    return (
        read_filtered_table(data, rule.table, rule.where)
        .select("account_id")
        .distinct()
    )


def extract_households(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the scored US and Canadian households with their rollups, statuses and address."""
    return households(open_source(spark, source))


def extract_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract contacts with a US or Canadian mailing address, with account, details and flags."""
    contacts = read_filtered_table(
        open_source(spark, source), "contacts", [bequest.HAS_DOMESTIC_MAILING]
    )
    return contacts.select(_CONTACT_COLUMNS)


def extract_board_members(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the charity's former board members with their account IDs."""
    data = open_source(spark, source)
    affiliations = read_filtered_table(
        data, "affiliations", bequest.board_member_rule(data.charity).where
    )
    join_key = "affiliation_contact_id"
    return join_contact_accounts(
        affiliations.select(F.col("contact_id").alias(join_key)),
        data["contacts"],
        join_key,
    )


def extract_programs(spark: SparkSession, source: Source) -> DataFrame:
    """Extract all program memberships with program details and the member's account."""
    return get_enriched_memberships(open_source(spark, source))


def extract_volunteers(spark: SparkSession, source: Source) -> DataFrame:
    """Extract volunteer program memberships with program details and the member's account."""
    return get_enriched_memberships(open_source(spark, source), bequest.VOLUNTEER.where)


def extract_daf_donors(spark: SparkSession, source: Source) -> DataFrame:
    """Extract accounts with a donor-advised fund opportunity at any stage."""
    return get_accounts_matching_rule(open_source(spark, source), bequest.DAF_GIFT)


def extract_stock_donors(spark: SparkSession, source: Source) -> DataFrame:
    """Extract accounts with a stock gift opportunity at any stage."""
    return get_accounts_matching_rule(open_source(spark, source), bequest.STOCK_GIFT)


def extract_planned_gifts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract accounts that have an open planned gift with a positive amount."""
    return get_accounts_matching_rule(open_source(spark, source), bequest.PLANNED_GIFT)


def extract_survey_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Extract survey responses indicating bequest intent, with their account IDs."""
    data = open_source(spark, source)
    join_key = "submission_contact_id"
    responses = (
        read_filtered_table(data, "submissions", bequest.SURVEY_INTENT.where)
        .where(F.col("contact_id").isNotNull())
        .select(F.col("contact_id").alias(join_key), "submission_id", "bequest_answer")
    )
    joined = join_contact_accounts(responses, data["contacts"], join_key)
    return joined.select(*responses.columns, "account_id", "contact_id")


def extract_business_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the account of each contact whose business-owner field is set and not unknown."""
    contacts = open_source(spark, source)["contacts"]
    return contacts.where(bequest.BUSINESS_OWNER.qualifies()).select("account_id")


def cohort_alumni(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the contacts extract to the charity's former staff."""
    return extract_contacts(spark, source).where(bequest.ALUMNI.qualifies())


def cohort_volunteers(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the program memberships extract to volunteers."""
    return extract_programs(spark, source).where(bequest.VOLUNTEER.qualifies())


# The nine extracts that supply all inputs to the fifteen rules, in execution order.
SCORING_EXTRACTS = (
    extract_contacts,
    extract_households,
    extract_board_members,
    extract_programs,
    extract_daf_donors,
    extract_stock_donors,
    extract_planned_gifts,
    extract_survey_responses,
    extract_business_owners,
)
