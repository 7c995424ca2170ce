"""Test the command-line interface."""

import pytest

from bequestry.cli import main
from bequestry.jobs import discover_jobs
from tests.support import make_board_affiliation, contact, make_household


@pytest.fixture
def run(spark, database, tmp_path):
    folder = database(
        accounts=[make_household("a"), make_household("b", consecutive_years=8)],
        contacts=[contact("c", "a", business_owner="Yes")],
        affiliations=[
            make_board_affiliation("c", organization_id="us", record_type_id="board")
        ],
    )
    id_args = ["--organization-id", "us", "--board-record-type-id", "board"]
    return lambda job, *extra_args: main(
        [job, "--input", folder, "--output", str(tmp_path), *id_args, *extra_args]
    )


def test_export_accepts_paths_ids_and_flags(spark, run, tmp_path):
    run("household_score_export", "--all-rules")
    assert dict(spark.read.csv(str(tmp_path), header=True).collect()) == {
        "a": "15",
        "b": "15",
    }


def test_report_respects_output_format_and_job_options(spark, run, tmp_path):
    run("top_prospects_by_state", "--per-state", "1", "--format", "csv")
    assert [
        row.account_id for row in spark.read.csv(str(tmp_path), header=True).collect()
    ] == ["b"]


def test_missing_table_exits_with_table_name_in_error(run, capsys, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run("score_total", "--input", str(tmp_path / "nowhere"))
    assert exc_info.value.code == 1
    assert "table accounts is missing" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_reads_source_tables_from_catalog(spark, database, tmp_path):
    folder = database(contacts=[contact("c", "a", alumni="Yes"), contact("d", "a")])
    spark.read.parquet(f"{folder}/contacts.parquet").createOrReplaceGlobalTempView(
        "contacts"
    )
    id_args = ["--organization-id", "us", "--board-record-type-id", "board"]
    main(
        [
            "cohort_alumni",
            "--catalog",
            "global_temp",
            "--output",
            str(tmp_path),
            *id_args,
        ]
    )
    assert [row.contact_id for row in spark.read.parquet(str(tmp_path)).collect()] == [
        "c"
    ]
