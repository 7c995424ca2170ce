"""Tests for account history jobs, using synthetic data with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from bequestry import Charity, DonorData
from bequestry.giving.rollups import giving_rollup_rebuild
from bequestry.giving.streaks import streaks_at_risk
from bequestry.outreach.programs import volunteer_service_spans
from bequestry.updates.history import score_history
from tests.support import contact, make_household


def make_closed_won_opportunity(account_id, close_date, amount=10, **overrides):
    return {
        "account_id": account_id,
        "stage_name": "Closed Won",
        "close_date": close_date,
        "amount": amount and Decimal(amount),
        **overrides,
    }


def test_rollups_are_relative_to_configured_giving_year(spark, database):
    gifts = [
        make_closed_won_opportunity("a", date(year, 6, 1))
        for year in (2016, 2018, 2019, 2019, 2021)
    ]
    source_dir = database(accounts=[make_household("a")], opportunities=gifts)

    def compute_rollups(giving_year):
        data = DonorData.from_folder(
            spark, source_dir, Charity(giving_year=giving_year)
        )
        return giving_rollup_rebuild(spark, data).first()[3:]

    assert compute_rollups(2020) == (4, 0, 2, 1, 0, 1, 0, "2016;2018;2019", 2, "Lapsed")
    assert compute_rollups(2021) == (
        5,
        1,
        0,
        2,
        1,
        0,
        1,
        "2016;2018;2019;2021",
        1,
        "Active",
    )
    assert compute_rollups(2023)[-2:] == (0, "Lapsed")


def test_streak_is_at_risk_until_current_year_gift_is_received(spark, database):
    streaks = {"tied": 7, "gave": 9, "fractional": 9.5, "mistyped": 14, "short": 6}
    prior_year_end = date(2023, 12, 31)
    source_dir = database(
        accounts=[
            make_household(k, consecutive_years=n, gifts_year_1=1)
            for k, n in streaks.items()
        ],
        opportunities=[
            make_closed_won_opportunity(
                "tied", prior_year_end, None, opportunity_id="b"
            ),
            make_closed_won_opportunity("tied", prior_year_end, 99, opportunity_id="C"),
            make_closed_won_opportunity("tied", date(2024, 1, 1), stage_name="Pledged"),
            make_closed_won_opportunity("gave", date(2024, 1, 1)),
            make_closed_won_opportunity("gave", date(2042, 1, 1)),
            make_closed_won_opportunity("mistyped", date(2042, 1, 1)),
        ],
    )
    assert sorted(streaks_at_risk(spark, source_dir).collect()) == [
        ("fractional", 9.5, 0, None, None),
        ("mistyped", 14, 25, None, None),
        ("tied", 7, 15, prior_year_end, None),
    ]


def test_overlapping_or_adjacent_memberships_are_merged(spark, database):
    intervals = [
        ("c1", 1, 20),
        ("c2", 3, 4),
        ("c1", 21, 22),
        ("c1", 24, None),
        ("c2", 23, 22),
    ]
    source_dir = database(
        contacts=[contact("c1", "a"), contact("c2", "a")],
        programs=[{"program_id": "p", "program_name": "Volunteers"}],
        memberships=[
            {
                "contact_id": contact_id,
                "program_id": "p",
                "start_date": date(2024, 12, start_day),
                "end_date": end_day and date(2024, 12, end_day),
            }
            for contact_id, start_day, end_day in intervals
        ],
    )
    assert sorted(volunteer_service_spans(spark, source_dir).collect()) == [
        ("a", date(2024, 12, 1), date(2024, 12, 22), 22, 3, 2, False),
        ("a", date(2024, 12, 24), date(2024, 12, 31), 8, 1, 1, True),
    ]


def test_score_period_ignores_score_neutral_updates_and_closes_on_delete(
    spark, database
):
    def make_timestamp(day):
        return datetime(2024, 12, day)

    updates = [
        make_household("a", changed_at=make_timestamp(1), billing_city="Orlo"),
        make_household("a", changed_at=make_timestamp(2), rolling_status="Lapsed"),
        make_household("a", changed_at=make_timestamp(2), rolling_status="Active"),
        make_household("a", changed_at=make_timestamp(4), rolling_status="Active"),
        {"account_id": "a", "changed_at": make_timestamp(3), "change_type": "delete"},
    ]
    history_df = score_history(
        spark, database(accounts=[make_household("a")], account_updates=updates)
    )
    assert sorted(history_df.collect()) == [
        ("a", 1, 0, None, make_timestamp(2)),
        ("a", 2, 5, make_timestamp(2), make_timestamp(3)),
        ("a", 3, 5, make_timestamp(4), None),
    ]
