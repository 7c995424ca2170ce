"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bequestry import DonorData, crosscheck
from bequestry.jobs import discover_jobs
from bequestry.sources.schemas import SCHEMAS
from bequestry.storage.tables import Versions
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_household,
    planned_gift,
    capture_task_metrics,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAM_SOURCES = ("opportunities", "submissions", "account_updates")
NUM_BATCHES = 3
# The last batch gets an old modification time to simulate files restored from an archive.
OLD_TIMESTAMP = 1e9


@pytest.fixture
def deliver(tmp_path):
    """Set up edge-case tables with empty stream sources; each call adds a random third of their rows."""
    tables = generate_edge_case_tables()
    for name, rows in tables.items():
        (tmp_path / f"{name}.parquet").mkdir()
        random.Random(name).shuffle(rows)
        if name not in STREAM_SOURCES:
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / f"{name}.parquet" / "all.parquet",
            )

    def write_batch(batch_index):
        for name in STREAM_SOURCES:
            arrow_table = make_arrow_table(name, tables[name][batch_index::NUM_BATCHES])
            staging_path = tmp_path / f"{name}-{batch_index}"
            pq.write_table(arrow_table, staging_path)
            if batch_index == NUM_BATCHES - 1:
                os.utime(staging_path, (OLD_TIMESTAMP, OLD_TIMESTAMP))
            staging_path.rename(tmp_path / f"{name}.parquet" / f"{batch_index}.parquet")

    return write_batch


@contextmanager
def stopped_after_first_write_of(batch):
    original_publish = Versions.publish

    def publish_then_fail(versions, write, is_full, number=None, absorbed=()):
        original_publish(versions, write, is_full, number, absorbed)
        if number == batch:
            raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Versions, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def test_small_micro_batches_do_not_rewrite_full_score_table(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    batches_by_table = {
        "accounts": [[make_household(f"h{n}") for n in range(50_000)]],
        "opportunities": [[planned_gift(f"h{n}")] for n in range(35)],
    }
    for name in SCHEMAS:
        (table_dir := tmp_path / f"{name}.parquet").mkdir()
        for batch_index, rows in enumerate(batches_by_table.get(name, [[]])):
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{batch_index}.parquet"
            )

    def run_stream():
        data = DonorData.from_folder(spark, str(tmp_path), files_per_batch=1)
        return STREAMING_JOBS["stream_household_scores"](
            spark, data, tmp_path / "output"
        )

    with stopped_after_first_write_of(batch=33):
        run_stream()
    assert dict(run_stream().groupBy("score").count().collect()) == {
        25: 35,
        0: 50_000 - 35,
    }
    versions = Versions(spark, f"{tmp_path}/output/scores").current()
    assert [(v.first, v.number) for v in versions] == [
        (0, 0),
        (1, 33),
        (34, 34),
        (35, 35),
    ]


def test_empty_stream_returns_initial_scores_and_restores_session_state(
    spark, tmp_path, deliver
):
    original_conf = spark.conf.getAll
    scores = STREAMING_JOBS["stream_household_scores"](spark, tmp_path).collect()
    assert scores and {row.last_update_id for row in scores} == {None}
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward, tmp_path, deliver
):
    job_name = "stream_gift_type_points"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            STREAMING_JOBS[job_name], spark, tmp_path, interval="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for batch_index in range(NUM_BATCHES):
                    deliver(batch_index)
                    query.processAllAvailable()
            finally:
                query.stop()
    assert_matches_sql(future.result(), awkward, crosscheck.load_job_sql(job_name))


def test_stream_reads_from_catalog_table(spark, awkward):
    job_name = "stream_daily_gift_totals"
    spark.sql("CREATE DATABASE feeds")
    spark.catalog.createTable("feeds.opportunities", schema=SCHEMAS["opportunities"])
    spark.read.parquet(f"{awkward}/opportunities.parquet").write.insertInto(
        "feeds.opportunities"
    )
    result_df = STREAMING_JOBS[job_name](spark, DonorData.from_catalog(spark, "feeds"))
    assert_matches_sql(result_df, awkward, crosscheck.load_job_sql(job_name))


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_skewed_backlog_is_ingested_in_small_tasks(
    spark, database, configure, monkeypatch, threshold
):
    configure({"spark.sql.shuffle.partitions": 1})
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr("bequestry.operators.sizing.STORED_BYTES_PER_TASK", 1000)
    monkeypatch.setattr("bequestry.operators.skew.ROWS_PER_LANE", 50)
    account_ids = [
        account_id for n in range(2000) for account_id in (f"h{n}", "h0", None)
    ]
    source_dir = database(
        accounts=[make_household(f"h{n}") for n in range(1500)],
        opportunities=[planned_gift(account_id) for account_id in account_ids],
    )
    job_name, results = "stream_gift_ingest", []
    tasks = capture_task_metrics(
        spark, lambda: results.append(STREAMING_JOBS[job_name](spark, source_dir))
    )
    sort_tasks = [task for task in tasks if task["Peak Execution Memory"]]
    records_written = [task["Output Metrics"]["Records Written"] for task in sort_tasks]
    assert sum(records_written) == len(account_ids)
    assert max(records_written) < len(account_ids) / 10
    assert_matches_sql(results[0], source_dir, crosscheck.load_job_sql(job_name))
