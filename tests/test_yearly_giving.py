"""Tests for yearly gift aggregation: shuffle volume, data skew and dirty input rows."""

from datetime import date
from decimal import Decimal

import pytest

from bequestry import DonorData, crosscheck
from bequestry.giving import gifts
from bequestry.giving.cohorts import donor_retention_cohorts
from bequestry.giving.gifts import received_gifts, aggregate_yearly_giving
from bequestry.giving.rollups import giving_rollup_rebuild
from bequestry.giving.streaks import giving_streaks
from bequestry.jobs import discover_jobs
from bequestry.operators import sizing
from bequestry.sources import open_source
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    gift,
    make_household,
    count_rows_read,
    capture_task_metrics,
)

JOBS = discover_jobs()
YEARLY_JOBS = ["giving_rollup_rebuild", "giving_streaks", "donor_retention_cohorts"]


@pytest.fixture(params=[False, True], ids=["ordinary accounts", "catch-all accounts"])
def either_path(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(gifts, "CATCH_ALL_GIFTS", 1)


@pytest.fixture
def odd_gifts(database, either_path):
    # Synthetic data with intentionally duplicated or missing IDs and values.
    return database(
        accounts=[make_household(name) for name in ("a", "a", "", "never", None)],
        opportunities=[
            *[gift("a", "2021-03-01", 10, opportunity_id="copied")] * 3,
            gift("a", "2021-03-01", 10),
            gift("a", "2023-05-01", 1, opportunity_id="reused"),
            gift("a", "2023-05-01", 2, opportunity_id="reused"),
            gift("a", "2023-06-01", 2, opportunity_id="reused"),
            gift("unlisted", "2023-06-01", 2, opportunity_id="reused"),
            *[gift("a", "2024-01-01", -7, opportunity_id=None)] * 2,
            gift("a", "2024-12-31", 0, opportunity_id=None),
            gift("a", "2024-12-31", opportunity_id=None) | {"amount": None},
            *[gift("", "2021-01-01", opportunity_id="") | {"amount": None}] * 2,
            gift(None, "2022-01-01"),
            gift("a", "2022-01-01", close_date=None),
            gift("a", "2022-01-01", stage_name=None),
            gift("a", "2025-01-01"),
        ],
    )


@pytest.mark.parametrize("name", YEARLY_JOBS)
def test_gifts_are_shuffled_once(spark, sample, name):
    task_metrics = capture_task_metrics(
        spark, lambda: JOBS[name](spark, sample).collect()
    )
    shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert shuffled_records < 1.2 * received_gifts(open_source(spark, sample)).count()


@pytest.mark.parametrize("name", YEARLY_JOBS)
def test_results_match_sql_with_catch_all_accounts(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(gifts, "CATCH_ALL_GIFTS", 2)
    assert_matches_sql(
        JOBS[name](spark, awkward), awkward, crosscheck.load_job_sql(name)
    )


@pytest.mark.parametrize(
    "values", [{}, {"opportunity_id": "one"}], ids=["gifts", "copies"]
)
def test_catch_all_account_does_not_cause_partition_skew(
    spark, database, configure, values
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    catch_all_gifts = [gift("unnamed", "2024-12-31", **values)] * 30_000
    regular_gifts = [gift(f"donor {i}", "2024-12-31") for i in range(1000)]
    gifts_df = received_gifts(
        open_source(spark, database(opportunities=catch_all_gifts + regular_gifts))
    )
    task_metrics = capture_task_metrics(
        spark, lambda: aggregate_yearly_giving(gifts_df).collect()
    )
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )
    assert max_records_read < len(catch_all_gifts) / 4


def test_partition_count_scales_with_table_size(spark, sample, monkeypatch):
    gifts_df = received_gifts(open_source(spark, sample))
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        sizing.estimate_size_bytes(gifts_df) // min_partitions,
    )
    assert aggregate_yearly_giving(gifts_df).rdd.getNumPartitions() >= min_partitions


def test_joined_gifts_are_computed_once(spark, sample):
    data = open_source(spark, sample)
    estate_accounts_df = data["accounts"].where("account_type = 'Estate'")
    joined_df = received_gifts(data).join(estate_accounts_df, "account_id")
    rows_read = count_rows_read(
        spark, lambda: aggregate_yearly_giving(joined_df).collect()
    )
    assert rows_read < 1.5 * data["opportunities"].count()


def test_yearly_giving_is_unchanged_without_size_statistics(spark, small_sample):
    data = open_source(spark, small_sample)
    no_stats_df = spark.createDataFrame(
        data["opportunities"].rdd, data["opportunities"].schema
    )
    assert_same_rows(
        aggregate_yearly_giving(
            received_gifts(DonorData.from_frames({"opportunities": no_stats_df}))
        ).collect(),
        aggregate_yearly_giving(received_gifts(data)).collect(),
    )


def test_deduplicates_on_id_account_date_and_amount(spark, odd_gifts):
    assert sorted(
        aggregate_yearly_giving(received_gifts(open_source(spark, odd_gifts))).collect()
    ) == [
        ("", 2021, 1, Decimal(0), date(2021, 1, 1), date(2021, 1, 1)),
        ("a", 2021, 2, Decimal(20), date(2021, 3, 1), date(2021, 3, 1)),
        ("a", 2023, 3, Decimal(5), date(2023, 5, 1), date(2023, 6, 1)),
        ("a", 2024, 3, Decimal(-7), date(2024, 1, 1), date(2024, 12, 31)),
        ("unlisted", 2023, 1, Decimal(2), date(2023, 6, 1), date(2023, 6, 1)),
    ]


def test_rollups_cover_every_account_row_with_dirty_data(spark, odd_gifts):
    active_rollup = ("a", date(2021, 3, 1), date(2024, 12, 31), 8, 3, 3, 0, 2, 0, 0)
    assert_same_rows(
        giving_rollup_rebuild(spark, odd_gifts).collect(),
        [
            *[(*active_rollup, "2021;2023;2024", 2, "Active")] * 2,
            (
                "",
                date(2021, 1, 1),
                date(2021, 1, 1),
                1,
                0,
                0,
                0,
                1,
                0,
                0,
                "2021",
                0,
                "Lapsed",
            ),
            *[
                (name, None, None, *[0] * 7, None, 0, "Non-Donor")
                for name in ("never", None)
            ],
        ],
    )


def test_streaks_plan_has_one_shuffle_and_two_sorts(spark, sample):
    plan = get_executed_plan(giving_streaks(spark, sample))
    assert plan.count("Exchange ") == 1
    assert plan.count("Sort [") == 2


def test_dirty_data_does_not_merge_or_split_streaks(spark, odd_gifts):
    assert sorted(giving_streaks(spark, odd_gifts).collect()) == [
        ("", 2021, 2021, 1, 1, Decimal(0), False, True),
        ("a", 2021, 2021, 1, 2, Decimal(20), False, False),
        ("a", 2023, 2024, 2, 6, Decimal(-2), True, True),
        ("unlisted", 2023, 2023, 1, 1, Decimal(2), True, True),
    ]


def test_cohorts_include_years_without_gifts_with_dirty_data(spark, odd_gifts):
    assert sorted(donor_retention_cohorts(spark, odd_gifts).collect()) == [
        (2021, 2021, 2, 2, 2, 1.0, Decimal(20)),
        (2021, 2022, 2, 0, 0, 0.0, Decimal(0)),
        (2021, 2023, 2, 1, 0, 0.5, Decimal(5)),
        (2021, 2024, 2, 1, 0, 0.5, Decimal(-7)),
        (2023, 2023, 1, 1, 1, 1.0, Decimal(2)),
        (2023, 2024, 1, 0, 0, 0.0, Decimal(0)),
    ]
