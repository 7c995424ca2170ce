"""Plain CSV and Parquet exports for downstream systems.

Each export replaces the previous one using Spark's overwrite mode and writes a marker file to its
folder. Paths containing any other data are rejected, so a mistyped output cannot destroy a source.

The new rows are fully materialized before the previous export is modified, so a failed computation
leaves it intact. A run that is interrupted later, while copying those rows, is safe to retry.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from bequestry.storage import files
from bequestry.storage.scratch import Workspace

# Spark ignores files with a leading underscore when reading a folder.
EXPORT_MARKER = "_BEQUESTRY_EXPORT"

# Name prefixes allowed in an export folder that is about to be overwritten.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-|_)|\.spark-staging-|\w+=")

# RFC 4180, with null as an empty field and an empty string as "". Whitespace is not trimmed.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_FILE_OPTIONS = {"header": True, "lineSep": "\n"}


def get_csv_read_options(**extra_options: str) -> dict[str, str]:
    # Spark reads both an empty field and "" as null unless nullValue is set to another string.
    options = {**_CSV_DIALECT, "nullValue": uuid4().hex, **extra_options}
    return {name: str(value) for name, value in options.items()}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, applying the schema by position and keeping empty strings non-null."""
    options = {**get_csv_read_options(), **_CSV_FILE_OPTIONS, "multiLine": True}
    return spark.read.schema(schema).options(**options).csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.names)


def write_csv(rows: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Export rows as CSV files with headers, and return a DataFrame that reads the export."""
    with _overwrite_export(rows, path, folders_by) as writer:
        writer.options(**_CSV_DIALECT, **_CSV_FILE_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema).select(rows.columns)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Export rows as a Parquet table, and return a DataFrame that reads the export."""
    with _overwrite_export(rows, path) as writer:
        writer.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_col: str, values: Sequence[int]
) -> None:
    """Overwrite the given partitions of a Parquet table, leaving the others unchanged."""
    spark = rows.sparkSession
    partition_paths = [files.join(path, f"{partition_col}={value}") for value in values]
    previous_files = {
        folder: set(files.list_names(spark, folder)) for folder in partition_paths
    }
    with _overwrite_export(rows, path, [partition_col]) as writer:
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
    for folder, names in previous_files.items():
        if names and names == set(files.list_names(spark, folder)):
            rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(folder)


@contextmanager
def _overwrite_export(
    rows: DataFrame, path: str, folders_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    spark = rows.sparkSession
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    # Overwriting deletes the folder's marker, so keep a temporary one beside it during the write.
    temp_marker = files.join(
        hadoop_path.getParent().toString(), f"._{hadoop_path.getName()}{EXPORT_MARKER}"
    )
    _require_only_export_files(spark, path, temp_marker)
    with Workspace(spark) as workspace:
        output_df = workspace.store(rows) if files.contains_data(spark, path) else rows
        files.write_text(spark, temp_marker, "")
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        yield writer.partitionBy(*folders_by) if folders_by else writer
    files.write_text(spark, files.join(path, EXPORT_MARKER), "")
    _, temp_marker_path = files.resolve_hadoop_path(spark, temp_marker)
    fs.delete(temp_marker_path, False)


def _require_only_export_files(
    spark: SparkSession, path: str, temp_marker: str
) -> None:
    names = list(files.list_names(spark, path))
    is_export = EXPORT_MARKER in names or files.exists(spark, temp_marker)
    for name in names:
        if not (is_export and _EXPORT_FILE_PATTERN.match(name)):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of an earlier export"
            )
