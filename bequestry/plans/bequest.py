"""The built-in scorecard, which rates how likely a household is to leave the charity a bequest.

The categories, thresholds and points below define the scoring model.
"""

from datetime import date

from bequestry.charity import Charity
from bequestry.plans.conditions import Condition
from bequestry.plans.rules import (
    Band,
    Bands,
    Count,
    Cutoff,
    FirstRecordRule,
    Lookup,
    Presence,
    RecordRule,
)
from bequestry.plans.scorecard import Scorecard
from bequestry.sources.schemas import YEARLY_GIFT_COUNTS

# Stages at which a planned gift is no longer being cultivated. Spelling follows the scoring model.
CLOSED_STAGES = (
    "Withdrawn",
    "Closed Lost",
    "Closed Won",
    "Pledge Completed",
    "Contractual Posted",
    "refunded",
    "voided",
    "To Be Deleted",
)

IS_HOUSEHOLD = Condition("account_type", "is", ("Household",))
HAS_DOMESTIC_BILLING = Condition("billing_country_code", "is", ("US", "CA"))
HAS_DOMESTIC_MAILING = Condition("mailing_country", "is", ("United States", "Canada"))
IS_FORMER_STAFF = Condition("alumni", "is_exactly", ("Yes",))
IS_PLANNED_GIFT = Condition("gift_type", "is", ("Planned Gift",))
HAS_AMOUNT = Condition("amount", "above", 0)
IS_OPEN = Condition("stage_name", "is_not", CLOSED_STAGES)
IS_RECEIVED = Condition("stage_name", "is", ("Closed Won",))
MENTIONS_INTENT = Condition("bequest_answer", "mentions", ("have", "consider"))
OMITS_REFUSAL = Condition("bequest_answer", "omits", ("not",))

HOUSEHOLD_CONDITIONS = (IS_HOUSEHOLD, HAS_DOMESTIC_BILLING)

DONOR_STATUS = Lookup(
    name="donor_status",
    column="rolling_status",
    points={"Active": 5, "Lapsed": 3},
    exact=True,
)
PARTNER_STATUS = Lookup(
    name="partner_status",
    column="partner_status",
    points={"Active": 5},
    other=1,
    exact=True,
)
GIVING_STREAK = Bands(
    name="giving_streak",
    column="consecutive_years",
    bands=(Band(15, low=8, high=10), Band(20, low=11, high=14), Band(25, low=15)),
)
RECENT_GIVING = Count(
    name="recent_giving", columns=YEARLY_GIFT_COUNTS, at_least=1, needed=3, points=5
)
EARLY_DONOR = Cutoff(
    name="early_donor",
    column="first_close_date",
    on_or_before=date(2004, 12, 31),
    points=5,
)
# Penalised because an estate tends to go to the family's own foundation.
FAMILY_FOUNDATION = Presence(
    name="family_foundation", column="family_foundation", points=-15
)
# String length as a proxy for ten and eight giving years, assuming one-character delimiters.
GIVING_YEARS = Bands(
    name="giving_years",
    column="years_donated",
    measure="length",
    bands=(Band(13, low=49), Band(10, low=39)),
)
# The year count that GIVING_YEARS approximates. Used by audits and backfills, not by the score.
LISTED_GIVING_YEARS = Bands(
    name="listed_giving_years",
    column="years_donated",
    measure="listed_years",
    bands=(Band(13, low=10), Band(10, low=8)),
)
ALUMNI = RecordRule(
    name="alumni",
    table="contacts",
    where=(IS_FORMER_STAFF, HAS_DOMESTIC_MAILING),
    points=5,
)
PLANNED_GIFT = RecordRule(
    name="planned_gift",
    table="opportunities",
    where=(IS_PLANNED_GIFT, HAS_AMOUNT, IS_OPEN),
    points=25,
)
STOCK_GIFT = RecordRule(
    name="stock_gift",
    table="opportunities",
    where=(Condition("gift_type", "is", ("Stock Gift",)),),
    points=7,
)
DAF_GIFT = RecordRule(
    name="daf_gift",
    table="opportunities",
    where=(Condition("gift_type", "is", ("Donor Advised Fund",)),),
    points=10,
)
SURVEY_INTENT = FirstRecordRule(
    name="survey_intent",
    table="submissions",
    where=(MENTIONS_INTENT, OMITS_REFUSAL),
    points=10,
    strong_where=(Condition("bequest_answer", "mentions_exactly", ("have",)),),
    strong_points=20,
    summed=False,
)
BUSINESS_OWNER = RecordRule(
    name="business_owner",
    table="contacts",
    where=(Condition("business_owner", "is_not", ("Unknown",)),),
    points=10,
    summed=False,
)
VOLUNTEER = RecordRule(
    name="volunteer",
    table="memberships",
    where=(Condition("program_name", "mentions", ("Volunteer",)),),
    points=5,
    summed=False,
)

GIFT_RULES = (PLANNED_GIFT, STOCK_GIFT, DAF_GIFT)


def board_member_rule(charity: Charity) -> RecordRule:
    return RecordRule(
        name="board_member",
        table="affiliations",
        where=(
            Condition("organization_id", "is_exactly", (charity.organization_id,)),
            Condition("record_type_id", "is_exactly", (charity.board_record_type_id,)),
            Condition("title", "is", ("Board Member",)),
            Condition("affiliation_status", "is", ("Former",)),
        ),
        points=5,
    )


def bequest_scorecard(charity: Charity = Charity()) -> Scorecard:
    """Build the fifteen-rule scorecard. The first twelve rules sum to a score from -15 to 110."""
    return Scorecard(
        population=HOUSEHOLD_CONDITIONS,
        rules=(
            DONOR_STATUS,
            PARTNER_STATUS,
            GIVING_STREAK,
            RECENT_GIVING,
            EARLY_DONOR,
            FAMILY_FOUNDATION,
            GIVING_YEARS,
            board_member_rule(charity),
            ALUMNI,
            *GIFT_RULES,
            SURVEY_INTENT,
            BUSINESS_OWNER,
            VOLUNTEER,
        ),
    )
