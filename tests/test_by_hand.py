"""Test reports, extracts and streams on a small synthetic dataset against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bequestry.jobs import discover_jobs
from bequestry.learning.propensity import build_duration_features
from bequestry.learning.training import compute_ranking_auc
from tests.support import (
    assert_same_rows,
    make_board_affiliation,
    collect_by_key,
    contact,
    gift,
    make_household,
    planned_gift,
    write_tables,
)

JOBS = discover_jobs()


def day(month: int) -> datetime:
    return datetime(2024, month, 1)


def answer(submission_id: str, contact_id: str | None, text: str, month: int) -> dict:
    return {
        "submission_id": submission_id,
        "contact_id": contact_id,
        "bequest_answer": text,
        "submitted_at": day(month),
    }


@pytest.fixture(scope="module")
def donors(tmp_path_factory) -> str:
    """Write a dataset in which households a to d score 5 + 25 + 7, 15, 5 and 5.

    The account updates then delete b and raise d's score to 25.
    """
    stock_gift = gift(
        "a",
        "2024-01-01",
        opportunity_id="g1",
        gift_type="stock gift ",
        loaded_at=day(2),
    )
    return write_tables(
        tmp_path_factory.mktemp("donors"),
        accounts=[
            make_household("a", rolling_status="Active"),
            make_household("b", consecutive_years=8),
            make_household("c", rolling_status="active "),
            make_household("d", partner_status="Active"),
            make_household("uk", billing_country_code="GB"),
        ],
        contacts=[
            contact("ann", "a", business_owner="No"),
            contact("cy", "c"),
            contact("x", None),
        ],
        opportunities=[
            stock_gift,
            stock_gift,
            planned_gift("a", "2024-03-01", opportunity_id="g2"),
            gift("uk", "2024-01-01", -30, opportunity_id="g3", gift_type="Stock Gift"),
            gift(
                None, "2024-01-01", opportunity_id="g4", gift_type="Donor Advised Fund"
            ),
            planned_gift(
                "gone", "2024-03-01", opportunity_id="g5", stage_name="Closed Won"
            ),
        ],
        affiliations=[
            make_board_affiliation("cy"),
            make_board_affiliation("nobody"),
            make_board_affiliation("ann", affiliation_status="Current"),
            *(
                {"contact_id": contact_id, "organization_id": "club"}
                for contact_id in ("ann", "cy")
            ),
        ],
        submissions=[
            *[answer("s1", "ann", "I have", 2)] * 2,
            answer("s2", "ann", "Considering", 4),
            answer("s3", "ann", "I have not", 5),
            answer("s4", None, "I have", 2),
        ],
        account_updates=[
            {"account_id": "b", "change_type": "delete"},
            make_household("d", consecutive_years=15, changed_at=day(12)),
            make_household("d", changed_at=day(11)),
        ],
    )


EXPECTED = {
    "extract_board_members": [("cy", "cy", "c"), ("nobody", None, None)],
    "extract_business_owners": [("a",)],
    "extract_daf_donors": [(None,)],
    "extract_planned_gifts": [("a",)],
    "extract_stock_donors": [("a",), ("uk",)],
    "extract_survey_responses": [
        *[("ann", "s1", "I have", "a", "ann")] * 2,
        ("ann", "s2", "Considering", "a", "ann"),
    ],
    "household_score_ranks": [
        ("a", 37, 1, 1, 1, 1.0),
        ("b", 15, 2, 2, 3, 0.75),
        ("c", 5, 3, 3, 6, 0.5),
        ("d", 5, 3, 4, 8, 0.5),
    ],
    "score_gains_table": [
        (15, 1, 0, 0.25, 0.0, 0.0, 2 / 3),
        (12, 1, 1, 0.5, 1.0, 2.0, 2 / 3),
        (5, 2, 0, 1.0, 1.0, 1.0, 2 / 3),
    ],
    "planned_gift_affinity": [("a", True, 0.85 / 2 + 0.15), ("c", False, 0.85 / 2)],
    "spelling_repair_impact": [("c", "update", 5, 10)],
    "lost_signal_report": [
        ("board_member", "scored", 1, 0.5),
        ("board_member", "no_contact", 1, 0.5),
        ("business_owner", "scored", 1, 1.0),
        ("daf_gift", "no_account", 1, 1.0),
        ("planned_gift", "scored", 1, 1.0),
        ("stock_gift", "scored", 1, 0.5),
        ("stock_gift", "other_country", 1, 0.5),
        ("survey_intent", "scored", 2, 2 / 3),
        ("survey_intent", "no_contact", 1, 1 / 3),
    ],
    "stream_gift_ingest": [
        ("g1", "a", "stock gift ", "Closed Won", 100, day(1).date(), "accepted", True),
        ("g2", "a", "Planned Gift", "Pledged", 100, day(3).date(), "accepted", False),
        ("g3", "uk", "Stock Gift", "Closed Won", -30, day(1).date(), "accepted", False),
        (
            "g4",
            None,
            "Donor Advised Fund",
            "Closed Won",
            100,
            day(1).date(),
            "no_account",
            False,
        ),
        (
            "g5",
            "gone",
            "Planned Gift",
            "Closed Won",
            100,
            day(3).date(),
            "unknown_account",
            False,
        ),
    ],
    "stream_gift_type_points": [("a", 25, 7, 0, day(1)), ("uk", 0, 7, 0, day(1))],
    "stream_daily_gift_totals": [
        (date(2024, 1, 1), "stock_gift", 2, 70, 1),
        (date(2024, 1, 1), "daf_gift", 1, 100, 0),
        (date(2024, 3, 1), "planned_gift", 2, 100, 0),
    ],
    "stream_household_scores": [("a", 37, None), ("c", 5, None), ("d", 25, 1)],
    "stream_prospect_alerts": [("a", "g2", day(3), 12, 37)],
    "stream_survey_intent": [("a", 3, 20, day(5), 0, True)],
    "stream_survey_conversions": [("s1", "g2", "a", 29)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, donors, name):
    assert_same_rows(JOBS[name](spark, donors).collect(), EXPECTED[name])


def test_only_removing_planned_gift_rule_drops_top_household_from_shortlist(
    spark, donors
):
    impact = collect_by_key(JOBS["rule_removal_impact"](spark, donors), "rule_name")
    assert impact["planned_gift"][1:] == (1, 1, 0, 15)
    assert impact["stock_gift"][1:] == (1, 1, 1, 30)
    assert impact["alumni"][1:] == (0, 1, 1, 37)


def test_score_drift_uses_smoothed_proportions(spark, donors):
    drift = collect_by_key(JOBS["score_drift"](spark, donors), "measure_name")
    # Household counts for 0 and 5 partner points are 3 and 1 before the updates, 3 and 0 after.
    proportions = [(3.5 / 5, 3.5 / 4), (1.5 / 5, 0.5 / 4)]
    expected_psi = sum(
        (after - before) * math.log(after / before) for before, after in proportions
    )
    assert drift["partner_status"][1:] == pytest.approx((4, 3, 1.25, 0, expected_psi))
    assert drift["score"][3:5] == pytest.approx((62 / 4, 67 / 3))


def test_retention_cohorts_include_years_without_gifts(spark, database):
    gift_dates = {
        "a": ["2021-05-01", "2022-05-01", "2024-05-01"],
        "b": ["2021-01-01", "2021-02-01"],
    }
    folder = database(
        opportunities=[
            gift(account_id, gift_date)
            for account_id in gift_dates
            for gift_date in gift_dates[account_id]
        ]
    )
    assert sorted(JOBS["donor_retention_cohorts"](spark, folder).collect()) == [
        (2021, 2021, 2, 2, 2, 1.0, 300),
        (2021, 2022, 2, 1, 1, 0.5, 100),
        (2021, 2023, 2, 0, 0, 0.0, 0),
        (2021, 2024, 2, 1, 0, 0.5, 100),
    ]


def test_backtest_does_not_leak_backdated_gifts(spark, database):
    backdated_gift = gift(
        "a", "2020-12-01", gift_type="Planned Gift", created_at=datetime(2021, 2, 1)
    )
    folder = database(
        accounts=[make_household("a"), make_household("b")],
        opportunities=[
            backdated_gift,
            gift("b", "2020-06-01"),
            planned_gift("b", "2024-01-01"),
        ],
    )
    rows = sorted(
        row[:5] for row in JOBS["history_points_backtest"](spark, folder).collect()
    )
    assert rows == [(2020, 0, 1, 0, 0.0), (2021, 0, 1, 1, 1.0)]


def test_coincidental_duplicates_on_catch_all_account_have_zero_surplus(
    spark, database
):
    anonymous_gifts = [gift("unnamed", "2024-12-24", 1 + n % 100) for n in range(101)]
    folder = database(
        opportunities=[*anonymous_gifts, *[gift("a", "2024-12-24", 40)] * 3]
    )
    rows = JOBS["double_entered_gifts"](spark, folder).collect()
    actual = sorted(
        (r.account_id, r.entry_count, r.is_catch_all, r.surplus_amount) for r in rows
    )
    assert actual == [("a", 3, False, 80), ("unnamed", 2, True, 0)]


def test_households_leave_risk_set_after_censoring_or_planned_gift(spark, database):
    first_gift_dates = {
        account_id: date(year, 1, 1)
        for account_id, year in zip("abcd", (2022, 2022, 2024, 1900))
    }
    folder = database(
        accounts=[
            make_household(account_id, first_close_date=first_date)
            for account_id, first_date in first_gift_dates.items()
        ],
        opportunities=[
            planned_gift("a", "2023-01-01"),
            planned_gift("b", "2024-01-01"),
        ],
    )
    assert sorted(JOBS["time_to_planned_gift"](spark, folder).collect()) == [
        (0, 3, 0, 0.0, 0.0),
        (1, 2, 1, 0.5, 0.5),
        (2, 1, 1, 1.0, 1.0),
    ]


def test_auc_distinguishes_nearly_equal_predictions(spark):
    predictions_df = spark.createDataFrame(
        [(0.5 + n * 1e-12, n in (1, 3)) for n in range(4)], ["p", "hit"]
    )
    auc_df = compute_ranking_auc(
        predictions_df, "hit", {"close": F.col("p"), "tied": F.lit(1)}
    )
    assert sorted(auc_df.collect()) == [("close", 4, 2, 0.75), ("tied", 4, 2, 0.5)]


def test_long_durations_are_not_clipped_and_invalid_durations_are_flagged(spark):
    durations_df = spark.createDataFrame(
        [(80.0,), (-1.0,), (math.inf,), (math.nan,), (None,)], ["years"]
    )
    features = durations_df.select(
        *build_duration_features("streak", F.col("years")).values()
    ).collect()
    assert features == [(pytest.approx(math.log(81)), 0), *[(0, 1)] * 4]
