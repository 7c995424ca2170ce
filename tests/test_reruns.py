"""Tests for job output after reruns and partial failures."""

import csv

import pytest
from pyspark.sql import functions as F

from bequestry import bequest_scorecard, crosscheck
from bequestry.giving.streaks import history_points_by_year
from bequestry.outreach.contacts import prospect_contact_list
from bequestry.scoring.households import household_score_export
from bequestry.sources import open_source
from bequestry.storage import files
from bequestry.storage.exports import EXPORT_MARKER
from bequestry.updates.accounts import account_snapshot_merge
from bequestry.updates.scores import filter_to_accounts
from tests.support import (
    assert_matches_sql,
    make_board_affiliation,
    contact,
    gift,
    make_household,
    planned_gift,
)


def read_csv_rows(directory):
    lines = [
        line
        for path in directory.glob("*.csv")
        for line in path.read_text().splitlines()
    ]
    return list(csv.reader(lines))


def inject_column_failure(data, table, column):
    error_expr = F.raise_error("stopped").cast("string")
    return data.replacing(**{table: data[table].withColumn(column, error_expr)})


def test_export_writes_import_header_and_overwrites_previous_output(
    spark, database, tmp_path
):
    header = ["AccountId", "Planned Giving Score"]
    household_score_export(spark, database(accounts=[make_household("old")]), tmp_path)
    assert read_csv_rows(tmp_path) == [header, ["old", "0"]]

    new_source_dir = database(accounts=[make_household("new", rolling_status="Active")])
    result_df = household_score_export(
        spark, new_source_dir, tmp_path, decimal_point=True
    )
    assert result_df.collect() == [("new", 5)]
    assert read_csv_rows(tmp_path) == [header, ["new", "5.0"]]


def test_export_can_be_rerun_after_marker_write_fails(
    spark, database, tmp_path, monkeypatch
):
    output_dir = tmp_path / "scores"
    original_write_text = files.write_text

    def fail_on_marker_write(session, path, text):
        if path.endswith(f"/{EXPORT_MARKER}"):
            raise RuntimeError("stopped")
        original_write_text(session, path, text)

    household_score_export(
        spark, database(accounts=[make_household("first")]), output_dir
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "write_text", fail_on_marker_write)
        household_score_export(
            spark, database(accounts=[make_household("second")]), output_dir
        )
    assert read_csv_rows(output_dir)[1:] == [["second", "0"]]
    household_score_export(
        spark, database(accounts=[make_household("third")]), output_dir
    )
    assert read_csv_rows(output_dir)[1:] == [["third", "0"]]
    assert list(tmp_path.iterdir()) == [output_dir]


def test_contact_list_rerun_removes_stale_partitions(spark, database, tmp_path):
    accounts = [make_household("a", rolling_status="Active", consecutive_years=15)]
    prospect_contact_list(spark, database(accounts=accounts), tmp_path)
    source_with_email = database(
        accounts=accounts, contacts=[contact("c", "a", email="c@mail.example")]
    )
    prospect_contact_list(spark, source_with_email, tmp_path)
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "channel=email"
    ]
    assert read_csv_rows(tmp_path / "channel=email") == [
        ["account_id", "score", "contact_id", "reach_at"],
        ["a", "30", "c", "c@mail.example"],
    ]


@pytest.mark.parametrize("kept_gifts", ["amount > 1", "false"])
def test_backfill_overwrites_only_requested_year(spark, awkward, tmp_path, kept_gifts):
    data = open_source(spark, awkward)
    original_rows = history_points_by_year(spark, data, tmp_path).collect()
    filtered_data = data.replacing(
        opportunities=data["opportunities"].where(kept_gifts)
    )
    history_points_by_year(spark, filtered_data, tmp_path, years=[2020])

    backfill_df = history_points_by_year(spark, filtered_data, years=[2020])
    expected = [
        row for row in original_rows if row.as_of_year != 2020
    ] + backfill_df.collect()
    stored_rows = (
        spark.read.parquet(str(tmp_path)).select(backfill_df.columns).collect()
    )
    assert sorted(stored_rows) == sorted(expected) != sorted(original_rows)


def test_snapshot_merge_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    data = open_source(spark, awkward)
    expected_sql = crosscheck.load_job_sql("account_snapshot_merge")

    def merge_updates(condition):
        updates_df = data["account_updates"].where(condition)
        return account_snapshot_merge(
            spark, data.replacing(account_updates=updates_df), tmp_path
        )

    merge_updates("year(changed_at) > 2022")
    assert_matches_sql(merge_updates("year(changed_at) <= 2023"), awkward, expected_sql)
    assert_matches_sql(merge_updates("true"), awkward, expected_sql)
    with pytest.raises(Exception, match="stopped"):
        account_snapshot_merge(
            spark,
            inject_column_failure(data, "account_updates", "account_id"),
            tmp_path,
        )
    assert_matches_sql(merge_updates("false"), awkward, expected_sql)


def test_rescoring_selects_only_qualifying_records_of_updated_accounts(
    spark, database, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    source_dir = database(
        contacts=[contact("ann", "a"), contact("bo", "b")],
        affiliations=[make_board_affiliation("ann"), make_board_affiliation("bo")],
        opportunities=[planned_gift("a"), gift("a", "2024-01-01"), planned_gift("b")],
    )
    updated_ids_df = spark.sql("SELECT 'a' AS account_id")
    data = filter_to_accounts(
        open_source(spark, source_dir), updated_ids_df, bequest_scorecard()
    )
    assert [row.contact_id for row in data["contacts"].collect()] == ["ann"]
    assert [row.contact_id for row in data["affiliations"].collect()] == ["ann"]
    assert [row.account_id for row in data["opportunities"].collect()] == ["a"]
