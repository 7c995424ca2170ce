"""Versioned tables, stored as numbered Parquet folders, that can be read during writes.

Each write goes to a new folder and is committed only once that folder has a success marker. An
interrupted write therefore leaves the table unchanged, and replaying a streaming batch with the
same version number is idempotent. Existing folders are never modified or deleted.

When a table has too many deltas, the next write compacts the newest ones. Compaction includes an
older version only if it is no larger than the total already selected, so each row is rewritten a
logarithmic number of times, and a small batch never rewrites a large table.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from bequestry.operators.groups import first_per_group
from bequestry.operators.joins import prefilter_by_keys
from bequestry.storage import files

DELETED_COLUMN = "_deleted"
MAX_DELTAS = 32

_VERSION_COLUMN = "_version"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(full|delta|since(\d+))-[0-9a-f]+")


class Version(NamedTuple):
    """A version folder covering the writes from ``first`` through ``number``."""

    number: int
    is_full: bool
    path: str
    first: int


class Versions:
    """Manage the numbered version folders under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_finished: set[str] = set()

    def current(self, before: int | None = None) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        active_versions = []
        for version in self._newest_first():
            if (before is None or version.number < before) and self._is_finished(
                version
            ):
                active_versions.append(version)
                before = version.first
        return active_versions[::-1]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in filter(self._is_finished, self._newest_first()):
            return version.path
        raise FileNotFoundError(f"no write to {self.path} has finished")

    def next_number(self) -> int:
        committed_versions = filter(self._is_finished, self._newest_first())
        return next((version.number + 1 for version in committed_versions), 0)

    def to_absorb(self, number: int, max_deltas: int) -> list[Version]:
        """Return the versions to compact into version ``number``, oldest first."""
        prior_versions = self.current(before=number)
        if sum(not version.is_full for version in prior_versions) < max_deltas:
            return []
        sizes = [files.size(self.spark, version.path) for version in prior_versions]
        start = len(prior_versions) - (max_deltas + 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return prior_versions[start:]

    def publish(
        self,
        write_fn: Callable[[str], object],
        is_full: bool,
        number: int | None = None,
        compacted_versions: Sequence[Version] = (),
    ) -> None:
        """Write and commit a version using ``write_fn``, unless ``number`` was already written."""
        next_number = self.next_number()
        if number is not None and number < next_number:
            return
        kind = (
            "full"
            if is_full
            else (
                f"since{compacted_versions[0].first}" if compacted_versions else "delta"
            )
        )
        name = (
            f"{next_number if number is None else number:010d}-{kind}-{uuid4().hex[:8]}"
        )
        folder = files.join(self.path, name)
        write_fn(folder)
        if not files.has_success_marker(self.spark, folder):
            files.write_text(self.spark, files.join(folder, files.SUCCESS_MARKER), "")

    def _is_finished(self, version: Version) -> bool:
        if version.path not in self._known_finished and files.has_success_marker(
            self.spark, version.path
        ):
            self._known_finished.add(version.path)
        return version.path in self._known_finished

    def _newest_first(self) -> list[Version]:
        names = sorted(files.list_names(self.spark, self.path), reverse=True)
        versions = []
        for match in filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, names)):
            is_full = match[2] == "full"
            first = 0 if is_full else int(match[3] or match[1])
            versions.append(
                Version(int(match[1]), is_full, files.join(self.path, match[0]), first)
            )
        return versions


class AppendTable:
    """An append-only table.

    Compaction sorts rows by ``sorted_by``, so filters on that column benefit from data
    skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.schema = _as_struct(schema)
        self.sorted_by = sorted_by
        self.versions = Versions(spark, path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those written before the given version."""
        return self._rows(self.versions.current(before))

    def append(
        self, df: DataFrame, number: int | None = None, **partition_cols: Column
    ) -> None:
        """Append rows, partitioned by the named expressions in ``partition_cols``."""
        number = self.versions.next_number() if number is None else number
        df = df.to(self.schema)
        if versions_to_compact := self.versions.to_absorb(number, MAX_DELTAS):
            df = df.unionByName(self._rows(versions_to_compact))
            df = df.orderBy(self.sorted_by) if self.sorted_by else df.hint("rebalance")
        writer = df.withColumns(partition_cols).write.partitionBy(*partition_cols)
        self.versions.publish(writer.parquet, False, number, versions_to_compact)

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(version.path for version in versions))


class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    An upsert writes only the changed rows as a delta, unless ``max_deltas`` deltas already exist.
    In that case it compacts, sorting rows by key so that point lookups benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_deltas: int | None = None,
    ):
        self.spark = spark
        self.schema = _as_struct(schema)
        self.key = list(key)
        self.max_deltas = max_deltas or MAX_DELTAS
        self.versions = Versions(spark, path)
        self._delta_schema = StructType(
            [
                *self.schema,
                StructField(DELETED_COLUMN, BooleanType()),
                StructField(_VERSION_COLUMN, LongType()),
            ]
        )

    def exists(self) -> bool:
        return self.versions.next_number() > 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given version.

        The result is a snapshot: later writes to the table do not change it.
        """
        return self._merged(self.versions.current(before))

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        self.versions.publish(
            df.to(self.schema).write.parquet, is_full=True, number=number
        )

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Insert or replace one row per key, or delete it where ``DELETED_COLUMN`` is true."""
        number = self.versions.next_number() if number is None else number
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        delta_df = df.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: F.lit(number)}
        ).to(self._delta_schema)
        if versions_to_compact := self.versions.to_absorb(number, self.max_deltas):
            if versions_to_compact == self.versions.current(before=number):
                return self.replace(
                    self._merged(versions_to_compact, delta_df).orderBy(self.key),
                    number,
                )
            delta_df = self._last_changes(versions_to_compact, delta_df).orderBy(
                self.key
            )
        self.versions.publish(
            delta_df.write.parquet, False, number, versions_to_compact
        )

    def accumulate(
        self, df: DataFrame, combine_fn: Callable[[DataFrame], DataFrame], number: int
    ) -> None:
        """Union new rows with the stored rows for their keys, apply ``combine_fn`` and upsert."""
        candidates_df = prefilter_by_keys(self.read(before=number), df, self.key[0])
        self.upsert(
            combine_fn(df.unionByName(candidates_df.join(df, self.key, "left_semi"))),
            number,
        )

    def _last_changes(
        self, versions: Sequence[Version], pending_df: DataFrame | None
    ) -> DataFrame:
        delta_paths = [version.path for version in versions if not version.is_full]
        deltas_df = self.spark.read.schema(self._delta_schema).parquet(*delta_paths)
        if pending_df is not None:
            deltas_df = deltas_df.unionByName(pending_df)
        needs_dedup = pending_df is not None or len(delta_paths) > 1
        return (
            first_per_group(deltas_df, self.key, [F.desc(_VERSION_COLUMN)])
            if needs_dedup
            else deltas_df
        )

    def _merged(
        self, versions: Sequence[Version], pending_df: DataFrame | None = None
    ) -> DataFrame:
        base_paths = [version.path for version in versions if version.is_full]
        base_df = self.spark.read.schema(self.schema).parquet(*base_paths)
        if len(base_paths) == len(versions) and pending_df is None:
            return base_df
        changes_df = self._last_changes(versions, pending_df)
        upserts_df = changes_df.where(~F.col(DELETED_COLUMN)).select(self.schema.names)
        if not base_paths:
            return upserts_df
        return upserts_df.unionByName(base_df.join(changes_df, self.key, "left_anti"))


def read_current_rows(
    spark: SparkSession, path: str, key: Sequence[str] = ()
) -> DataFrame:
    """Read the current snapshot of a versioned table. ``key`` is required for a keyed table."""
    schema = spark.read.parquet(
        Versions(spark, path).latest(), recursiveFileLookup=True
    ).schema
    if key:
        data_fields = [
            field
            for field in schema
            if field.name not in (DELETED_COLUMN, _VERSION_COLUMN)
        ]
        return KeyedTable(spark, path, StructType(data_fields), key).read()
    if DELETED_COLUMN in schema.names:
        raise ValueError(
            f"{path} holds a keyed table, so it cannot be read without its key"
        )
    return AppendTable(spark, path, schema).read()


def materialize_once(df: DataFrame, path: str, sorted_by: str) -> DataFrame:
    """Write sorted rows to ``path`` and read them back. Later calls reuse the first write."""
    versions = Versions(df.sparkSession, path)
    versions.publish(df.orderBy(sorted_by).write.parquet, is_full=True, number=0)
    return df.sparkSession.read.schema(df.schema).parquet(versions.latest())


def _as_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
