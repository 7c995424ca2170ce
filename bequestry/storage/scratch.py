"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bequestry.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return files.join(_get_scratch_root(spark), f"{prefix}-{uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder path."""
    return new_scratch_folder(spark, "output") if output is None else str(output)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage and return a DataFrame that reads them back.

    This truncates lineage like ``checkpoint()``, but also gives Spark the actual size of the result
    for planning downstream joins, whereas a checkpoint would propagate an estimate.
    """
    return _write_and_reload(
        rows.sparkSession, rows, new_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count, which comes from Parquet footers."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


class Workspace:
    """Context manager for materialized DataFrames, which are deleted on release or on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_folder(spark, "work")
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._root)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize rows in this workspace and read them back in the workspace's session."""
        folder = files.join(self._root, uuid4().hex)
        materialized_df = _write_and_reload(self._spark, rows, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, rows: DataFrame) -> None:
        """Delete the files backing ``rows`` if this workspace materialized them."""
        if rows in self._folders:
            self._remove(self._folders.pop(rows))

    def _remove(self, folder: str) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def materialized_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of rows, read in the given session and deleted on exit."""
    with Workspace(spark) as workspace:
        yield workspace.store(rows)


def _write_and_reload(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, rather than at garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bequestry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, f"bequestry-{sc.applicationId}")
