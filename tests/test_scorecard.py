"""Tests for the built-in scorecard: hand-calculated scores and invariants that hold for any input."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bequestry import Charity, DonorData, bequest_scorecard, crosscheck
from bequestry.scoring.explain import account_history_points
from bequestry.scoring.households import score_components, score_total
from bequestry.sources import open_source
from bequestry.sources.schemas import YEARLY_GIFT_COUNTS
from tests.support import (
    assert_matches_sql,
    make_board_affiliation,
    collect_by_key,
    contact,
    make_household,
)


def counts(*gifts_per_year):
    return dict(zip(YEARLY_GIFT_COUNTS, gifts_per_year))


def gift(account_id, gift_type, stage_name="Closed Won", amount=100):
    return {
        "account_id": account_id,
        "gift_type": gift_type,
        "stage_name": stage_name,
        "amount": Decimal(amount),
    }


def answer(submission_id, contact_id, text):
    return {
        "submission_id": submission_id,
        "contact_id": contact_id,
        "bequest_answer": text,
    }


# Synthetic households. Each account ID names the case it covers.
SAMPLE_TABLES = {
    "accounts": [
        make_household(
            "highest",
            rolling_status="Active",
            partner_status="Active",
            consecutive_years=15,
            first_close_date=date(2004, 12, 31),
            years_donated="x" * 49,
            **counts(1, 1, 1, 0, 0, 0),
        ),
        make_household("lowest", family_foundation="Foundation"),
        make_household("blank"),
        make_household(
            "lower edges",
            rolling_status="Lapsed",
            partner_status="Cancelled",
            consecutive_years=8,
            first_close_date=date(2005, 1, 1),
            years_donated="x" * 39,
        ),
        make_household(
            "near misses",
            rolling_status="active",
            partner_status="active",
            consecutive_years=10.5,
            years_donated="x" * 38,
            family_foundation="",
        ),
        make_household(
            "wide separators",
            consecutive_years=11,
            years_donated="2018, 2019, 2020, 2021, 2022, 2023, 2024",
            **counts(1, None, 0, 0, 1, 1),
        ),
        make_household(
            "upper edges", consecutive_years=14, years_donated="x" * 48, **counts(9, 9)
        ),
        make_household("closed gifts"),
        make_household("abroad"),
        make_household("two alumni", consecutive_years=10),
        make_household("unsummed"),
        make_household("another will", consecutive_years=7),
        make_household(
            "not a number",
            consecutive_years=float("nan"),
            **counts(*[float("nan")] * 6),
        ),
        make_household("organisation", account_type="Organization"),
        make_household("overseas", billing_country_code="GB", rolling_status="Active"),
    ],
    "contacts": [
        contact("c1", "highest", alumni="Yes", business_owner="Yes"),
        contact("c2", "abroad", alumni="Yes", mailing_country="Kenya"),
        contact("c3", "two alumni", alumni="Yes"),
        contact("c4", "two alumni", alumni="Yes"),
        contact("c5", "unsummed", business_owner="No"),
        contact("c6", "another will", business_owner="Unknown"),
    ],
    "opportunities": [
        gift("highest", "Planned Gift", "Pledged"),
        gift("highest", "Stock Gift"),
        gift("highest", "Donor Advised Fund"),
        gift("highest", "Donor Advised Fund"),
        gift("closed gifts", "Planned Gift", "Closed Won"),
        gift("closed gifts", "Planned Gift", None),
        gift("closed gifts", "Planned Gift", "Pledged", 0),
        gift("closed gifts", "Planned Gift", "Refunded"),
        gift("closed gifts", "Stock Gift", "voided", 0),
        gift("organisation", "Stock Gift"),
        gift(None, "Donor Advised Fund"),
    ],
    "affiliations": [
        make_board_affiliation("c1"),
        make_board_affiliation("c2"),
        make_board_affiliation("c3", affiliation_status="Current"),
        make_board_affiliation("nobody"),
    ],
    "programs": [{"program_id": "p", "program_name": "Volunteer Team"}],
    "memberships": [
        {"contact_id": "c1", "program_id": "p"},
        {"contact_id": "c5", "program_id": "p", "end_date": date(2010, 1, 1)},
    ],
    "submissions": [
        answer("form0", "c1", "I have done so"),
        answer("form2", "c5", "I have done so"),
        answer("form1", "c5", "Have done so"),
        answer("form3", "c6", "I have another will"),
    ],
}
# Account ID -> (score, total across all fifteen rules).
EXPECTED_SCORES = {
    "highest": (110, 145),
    "lowest": (-15, -15),
    "blank": (0, 0),
    "lower edges": (29, 29),
    "near misses": (-14, -14),
    "wide separators": (35, 35),
    "upper edges": (30, 30),
    "closed gifts": (7, 7),
    "abroad": (5, 5),
    "two alumni": (20, 20),
    "unsummed": (0, 25),
    "another will": (0, 0),
    "not a number": (0, 0),
}


def test_scores_match_hand_calculated_values(spark, database):
    source_dir = database(**SAMPLE_TABLES)
    components = collect_by_key(score_components(spark, source_dir))
    assert {key: row[-2:] for key, row in components.items()} == EXPECTED_SCORES
    for all_rules in (False, True):
        expected = {key: totals[all_rules] for key, totals in EXPECTED_SCORES.items()}
        assert dict(score_total(spark, source_dir, all_rules).collect()) == expected


@pytest.mark.parametrize("other_id", ["organization_id", "board_record_type_id"])
def test_board_points_use_configured_charity_ids(spark, database, other_id):
    data = DonorData.from_folder(
        spark, database(**SAMPLE_TABLES), Charity(**{other_id: "other"})
    )
    assert dict(score_total(spark, data).collect())["abroad"] == 0


def test_rule_outcomes_sum_to_expected_score_bounds():
    scorecard = bequest_scorecard()
    assert sum(rule.outcomes[0] for rule in scorecard.rules) == -15
    assert sum(rule.outcomes[-1] for rule in scorecard.summed_only().rules) == 110
    assert sum(rule.outcomes[-1] for rule in scorecard.rules) == 145


def test_scores_are_unaffected_by_duplicates_and_row_order(spark, awkward):
    data = open_source(spark, awkward)
    duplicated_tables = {
        name: data[name]
        .union(data[name])
        .repartition(5)
        .sortWithinPartitions(F.rand(1))
        for name in ("opportunities", "affiliations", "memberships", "submissions")
    }
    assert collect_by_key(
        score_components(spark, data.replacing(**duplicated_tables))
    ) == collect_by_key(score_components(spark, data))


NUMBERS = st.none() | st.floats() | st.integers(-2, 34).map(lambda n: n / 2)
TEXTS = (
    st.none()
    | st.sampled_from(["Active", "Lapsed", "Active ", ""])
    | st.text(max_size=60)
)
ACCOUNTS = st.fixed_dictionaries(
    {
        **dict.fromkeys(
            ["rolling_status", "partner_status", "family_foundation"], TEXTS
        ),
        **dict.fromkeys(["consecutive_years", *YEARLY_GIFT_COUNTS], NUMBERS),
        "years_donated": st.none() | st.text(min_size=37, max_size=51),
        "first_close_date": st.none() | st.dates(),
    }
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(accounts=st.lists(ACCOUNTS, min_size=8, max_size=20))
def test_account_rules_match_reference_sql_for_arbitrary_values(
    spark, database, accounts
):
    source_dir = database(accounts=accounts)
    expected_sql = crosscheck.load_job_sql("account_history_points")
    assert_matches_sql(
        account_history_points(spark, source_dir), source_dir, expected_sql
    )
