"""Tests for exports, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bequestry.sources import open_source
from bequestry.storage import files
from bequestry.storage.exports import write_csv, write_table
from bequestry.storage.scratch import (
    CHECKPOINT_SETTING,
    materialized_briefly,
    new_scratch_folder,
)
from bequestry.storage.tables import (
    DELETED_COLUMN,
    AppendTable,
    KeyedTable,
    read_current_rows,
)
from tests.support import assert_matches_sql

SCHEMA = "key string, value int"
CSV_TEXT_STRATEGY = st.none() | st.text(' ",\\\r\n\t#0aé🙂', max_size=6)


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("stopped").cast("int"))


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(
        st.tuples(CSV_TEXT_STRATEGY, CSV_TEXT_STRATEGY, CSV_TEXT_STRATEGY),
        min_size=30,
        max_size=60,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, database, tmp_path, texts):
    columns = ("program_id", "program_name", "record_type_id")
    source_dir = database(programs=[dict(zip(columns, values)) for values in texts])
    exported_df = write_csv(open_source(spark, source_dir)["programs"], str(tmp_path))
    assert_matches_sql(exported_df, source_dir, "SELECT * FROM programs")


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_export_rejects_path_with_unrelated_files(spark, tmp_path, write):
    write(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_does_not_overwrite_externally_written_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), f"{tmp_path}/theirs")
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 3


def test_keyed_table_preserves_upserts_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=2)
    assert not table.exists() and table.read().collect() == []
    expected, snapshots = {}, []
    changes = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"b": 4},
        {"a": 5, "c": None},
        {"z": None},
    ]
    for change in changes:
        updates_df = spark.createDataFrame(list(change.items()), SCHEMA)
        table.upsert(updates_df.withColumn(DELETED_COLUMN, F.col("value").isNull()))
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        snapshots.append((table.read(), expected))
    assert len(table.versions.current()) <= 3
    for snapshot_df, expected_rows in snapshots:
        assert sorted(snapshot_df.collect()) == sorted(expected_rows.items())
    assert dict(read_current_rows(spark, str(tmp_path), ["key"]).collect()) == expected
    with pytest.raises(ValueError, match="without its key"):
        read_current_rows(spark, str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.replace(df)
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write(with_failing_column(df))
        assert table.read().collect() == [("a", 1)]
    table.upsert(df.withColumn("value", F.lit(2)))
    assert table.read().collect() == [("a", 2)]


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 1, 2, 2):
        table.append(spark.createDataFrame([("a", version)], SCHEMA), version)
    assert sorted(read_current_rows(spark, str(tmp_path)).collect()) == [
        ("a", 1),
        ("a", 2),
    ]
    assert table.read(before=2).collect() == [("a", 1)]


def test_small_upserts_do_not_rewrite_large_base_and_recover_from_failure(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        spark.range(100_000).selectExpr("string(id) AS key", "0 AS value"), number=0
    )
    (base_version,) = table.versions.current()
    for version in range(1, 37):
        updates_df = spark.sql(f"SELECT '{version % 5}' AS key, {version} AS value")
        if version == 33:
            with pytest.raises(Exception, match="stopped"):
                table.upsert(with_failing_column(updates_df), version)
        table.upsert(
            updates_df.withColumn(DELETED_COLUMN, F.col("key") == "0"), version
        )
    assert table.versions.current()[0] == base_version
    assert len(table.versions.current()) < 10
    assert sorted(table.read().where("value > 0").collect()) == list(
        zip("1234", (36, 32, 33, 34))
    )
    assert table.read().count() == 99_999


def test_large_deltas_trigger_full_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_deltas=1)
    table.replace(spark.sql("SELECT 'old' AS key, 0 AS value"))
    for value in (1, 2):
        table.upsert(
            spark.range(1000).selectExpr("string(id) AS key", f"{value} AS value")
        )
    assert [version.is_full for version in table.versions.current()] == [True]
    assert dict(table.read().groupBy("value").count().collect()) == {0: 1, 2: 1000}


def test_append_table_compacts_deltas_and_preserves_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bequestry.storage.tables.MAX_DELTAS", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA, sorted_by="value")
    for version in [*range(1, 9), 8]:
        table.append(spark.sql(f"SELECT 'a' AS key, {version} AS value"), version)
        assert len(table.versions.current()) <= 3
    assert sorted(row.value for row in table.read().collect()) == list(range(1, 9))
    assert sorted(row.value for row in table.read(before=7).collect()) == list(
        range(1, 7)
    )


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized_briefly(spark, spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
        paths = materialized_df.inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_text_file_is_readable_after_external_edit(spark, tmp_path):
    path = tmp_path / "card.toml"
    files.write_text(spark, str(path), "points = 1")
    path.write_text("points = 2 # révisé")
    assert files.read_text(spark, str(path)) == "points = 2 # révisé"


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, applicationId="app", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dir_is_under_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert new_scratch_folder(cluster_session, "rows").startswith("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(make_stub_session(master, {}), "rows")


def test_local_session_creates_default_scratch_dir():
    local_session = make_stub_session("local[2]", {})
    assert Path(new_scratch_folder(local_session, "rows")).is_relative_to(
        local_session.sparkContext.folder
    )
