"""Tests for data sources: directories, catalogs, CSV dumps, SQL files and databases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bequestry import Charity, DonorData
from bequestry.extracts.records import extract_board_members
from bequestry.extracts.stored_queries import (
    source_sql_file,
    sql_file_extract_run,
)
from bequestry.quality.validation import source_validation_report
from bequestry.scoring.households import score_total
from bequestry.sources import SourceError, open_source
from bequestry.sources.schemas import SCHEMAS
from bequestry.storage import files
from tests.support import (
    assert_same_rows,
    make_board_affiliation,
    contact,
    make_household,
)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table accounts is missing"):
        score_total(spark, tmp_path)


def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, awkward, tmp_path
):
    accounts_df = open_source(spark, awkward)["accounts"]
    invalid_df = accounts_df.drop("years_donated").withColumn(
        "consecutive_years", F.lit("many")
    )
    invalid_df.write.parquet(f"{tmp_path}/accounts.parquet")
    expected_error = (
        "accounts: column years_donated is missing; column consecutive_years is string"
    )
    with pytest.raises(SourceError, match=expected_error):
        open_source(spark, tmp_path)["accounts"]
    with pytest.raises(SourceError, match=expected_error):
        open_source(spark, tmp_path).stream("accounts")


def test_compatible_types_are_cast_and_extra_columns_dropped(spark, database):
    raw_df = open_source(spark, database(accounts=[make_household("a")]))[
        "accounts"
    ].withColumns(
        {
            "CONSECUTIVE_YEARS": F.lit(8),
            "first_close_date": F.expr("TIMESTAMP_NTZ'2004-12-31 23:59:59'"),
            "extra": F.lit(1),
        }
    )
    accounts_df = DonorData.from_frames({"accounts": raw_df})["accounts"]
    assert accounts_df.schema.simpleString() == SCHEMAS["accounts"].simpleString()
    row = accounts_df.first()
    assert (row.consecutive_years, row.first_close_date) == (8, date(2004, 12, 31))


def test_sql_files_use_configured_charity_ids(spark, database):
    source_dir = database(
        contacts=[contact("ours", "a"), contact("theirs", "b")],
        affiliations=[
            make_board_affiliation("ours", organization_id="o", record_type_id="r"),
            make_board_affiliation("theirs"),
        ],
    )
    data = DonorData.from_folder(spark, source_dir, Charity("o", "r"))
    sql_rows = source_sql_file(spark, data, "extract_board_members").collect()
    assert (
        sql_rows
        == extract_board_members(spark, data).collect()
        == [("ours", "ours", "a")]
    )


def test_sql_files_run_by_name_and_missing_file_leaves_output_unchanged(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "results"

    def run_extracts(*names):
        return sql_file_extract_run(
            spark, awkward, output_dir, names, tmp_path
        ).collect()

    (tmp_path / "some.sql").write_text(
        "/* all */ SELECT program_id FROM programs; -- of them"
    )
    assert run_extracts("some") == [("some", 8, 8, 0)]
    (tmp_path / "some.sql").write_text("SELECT account_id FROM accounts WHERE false")
    with pytest.raises(FileNotFoundError, match="absent.sql"):
        run_extracts("some", "absent")
    assert spark.read.parquet(f"{output_dir}/some").count() == 8
    assert run_extracts("some") == [("some", 0, 0, 0)]


def test_invalid_rows_are_quarantined_with_check_name(spark, database, tmp_path):
    reversed_dates = {"start_date": date(2020, 1, 2), "end_date": date(2020, 1, 1)}
    source_dir = database(
        contacts=[contact("c", "nobody")],
        memberships=[{"membership_id": "m", "contact_id": "c", **reversed_dates}] * 3,
    )
    report_df = source_validation_report(spark, source_dir, tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").collect(), report_df.collect()
    )

    def read_quarantine(table):
        rows = spark.read.parquet(f"{tmp_path}/quarantine/{table}").collect()
        return sorted((row[0], row.check_name, row.failed_rows) for row in rows)

    assert read_quarantine("contacts") == [("c", "account_id_orphan", 1)]
    assert read_quarantine("memberships") == [
        *[("m", "ends_before_start", 1)] * 3,
        *[("m", "program_id_null", 1)] * 3,
        ("m", "repeated_row", 2),
    ]
