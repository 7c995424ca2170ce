"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter

import pytest

from bequestry import bequest_scorecard
from bequestry.jobs import discover_jobs
from bequestry.operators import graph, skew
from bequestry.scoring.households import score_components, score_total
from bequestry.sources import open_source
from bequestry.sources.schemas import SCORING_TABLES, record_id
from tests.support import (
    get_executed_plan,
    capture_spark_events,
    count_rows_read,
    capture_task_metrics,
)

JOBS = discover_jobs()


@pytest.fixture
def scans(configure):
    """Return a function that extracts a plan's Parquet scans as (table, description) pairs."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda plan: re.findall(r"FileScan parquet .*/(\w+)\.parquet\](.*)", plan)


def test_score_components_scans_each_table_once_without_python_udfs(
    spark, sample, scans
):
    plan = get_executed_plan(score_components(spark, sample))
    assert Counter(table for table, _ in scans(plan)) == Counter(SCORING_TABLES)
    assert "Python" not in plan


def test_score_total_prunes_columns_and_pushes_down_filters(spark, sample, scans):
    scans_by_table = dict(scans(get_executed_plan(score_total(spark, sample))))
    assert scans_by_table.keys() == {
        "accounts",
        "contacts",
        "opportunities",
        "affiliations",
    }
    assert scans_by_table["opportunities"].endswith(
        "struct<account_id:string,gift_type:string,stage_name:string,amount:decimal(18,2)>"
    )
    assert "EqualTo(organization_id" in scans_by_table["affiliations"]


def test_exact_matching_is_pushed_down_to_scan(spark, sample, scans):
    scores_df = bequest_scorecard().made_exact().scores(open_source(spark, sample))
    assert (
        "EqualTo(gift_type,Stock Gift)"
        in dict(scans(get_executed_plan(scores_df)))["opportunities"]
    )


def test_score_total_uses_four_shuffles_when_broadcast_is_disabled(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(score_total(spark, sample))
    assert plan.count("Exchange ") == 4
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "tables", "passes"),
    [
        ("spelling_repair_impact", bequest_scorecard().summed_only().tables, 1),
        ("source_validation_report", SCORING_TABLES, 3),
        ("stream_gift_ingest", ["opportunities", "accounts"], 3),
        ("giving_before_planned_gift", ["opportunities"], 2.1),
        ("approx_gift_quantiles", bequest_scorecard().summed_only().tables, 2),
    ],
)
def test_job_does_not_exceed_max_passes_over_input(spark, sample, name, tables, passes):
    input_row_count = sum(
        df.count() for df in open_source(spark, sample).open(tables).values()
    )
    rows_read = count_rows_read(spark, lambda: JOBS[name](spark, sample).collect())
    assert input_row_count / 2 < rows_read <= passes * input_row_count


def test_backtest_peak_memory_does_not_scale_with_year_count(spark, sample):
    def measure_peak_memory(year_count):
        job = JOBS["history_points_backtest"]
        tasks = capture_task_metrics(
            spark, lambda: job(spark, sample, year_count=year_count).collect()
        )
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(8) < 1.5 * measure_peak_memory(1)


@pytest.mark.parametrize("rows_per_lane", [1000, 10], ids=["even groups", "hot groups"])
def test_graph_diffusion_does_not_broadcast(spark, monkeypatch, rows_per_lane):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    memberships_df = spark.range(60).selectExpr(
        "id % 20 AS member", "id % 3 AS group", "1D AS start"
    )
    group_graph = graph.GroupGraph(memberships_df)
    events = capture_spark_events(
        spark, lambda: group_graph.diffuse("start", 0.85, steps=5)
    )
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    scopes = [
        rdd_info.get("Scope", "") for stage in stages for rdd_info in stage["RDD Info"]
    ]
    assert any("Exchange" in scope for scope in scopes)
    assert not any("BroadcastExchange" in scope for scope in scopes)
