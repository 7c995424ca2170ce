"""Storage-independent access to a charity's donor tables."""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.charity import Charity
from bequestry.operators.joins import is_broadcastable
from bequestry.sources.schemas import (
    SCHEMAS,
    SCORING_TABLES,
    SourceError,
    conform_to_schema,
)
from bequestry.storage import files

# Limit the micro-batch size so that a large backlog is processed in restartable increments.
FILES_PER_BATCH = 1000
_MAX_BROADCAST_BYTES = 10_000_000


class DonorData:
    """Donor tables, accessed by name: ``data["accounts"]``.

    Tables are loaded and validated on first access, so a job requires only the tables it reads.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        charity: Charity = Charity(),
        read_stream: Callable[[str], DataFrame] | None = None,
    ):
        self.charity = charity
        self._read = read
        self._read_stream = read_stream
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        charity: Charity = Charity(),
        files_per_batch: int = FILES_PER_BATCH,
    ) -> Self:
        """Create a source from tables at ``<folder>/<name>.parquet``, each a file or a folder."""

        def resolve_table_path(name: str) -> str:
            path = files.join(folder, f"{name}.parquet")
            if not files.exists(spark, path):
                raise SourceError(f"table {name} is missing: nothing at {path}")
            return path

        def read(name: str) -> DataFrame:
            return conform_to_schema(name, spark.read.parquet(resolve_table_path(name)))

        def read_stream(name: str) -> DataFrame:
            path = resolve_table_path(name)
            if files.contains_data(spark, path):
                read(name)
            if not files.is_folder(spark, path):
                # A file stream requires a folder or a glob, so pass a single file as a glob.
                path = files.join(folder, f"{{{name}.parquet}}")
            # By default, Spark skips files more than a week older than the newest one it has seen.
            options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
            return (
                spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
            )

        return cls(read, charity, read_stream)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, charity: Charity = Charity()
    ) -> Self:
        """Create a source from catalog tables or views registered as ``<namespace>.<name>``."""

        def resolve_table_name(name: str) -> str:
            if not spark.catalog.tableExists(f"{namespace}.{name}"):
                raise SourceError(f"table {name} is missing from {namespace}")
            return f"{namespace}.{name}"

        return cls(
            lambda name: conform_to_schema(name, spark.table(resolve_table_name(name))),
            charity,
            lambda name: conform_to_schema(
                name, spark.readStream.table(resolve_table_name(name))
            ),
        )

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], charity: Charity = Charity()
    ) -> Self:
        """Create a source from DataFrames that the caller has already loaded from any format."""

        def read(name: str) -> DataFrame:
            if name not in frames:
                raise SourceError(f"table {name} is missing")
            return conform_to_schema(name, frames[name])

        return cls(read, charity)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise SourceError(f"unknown table {name}")
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def open(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the named tables concurrently, as file listing and schema reads are I/O-bound."""
        names = list(names)
        with ThreadPoolExecutor() as pool:
            return dict(zip(names, pool.map(self.__getitem__, names)))

    def stream(self, name: str) -> DataFrame:
        """Return a table as a streaming DataFrame."""
        if self._read_stream is None:
            raise SourceError(
                f"table {name} cannot be read as a stream from this source"
            )
        return self._read_stream(name)

    def replacing(self, **overrides: DataFrame) -> "DonorData":
        """Return a copy with the given tables overridden, for example with updated accounts."""
        return DonorData(
            lambda name: overrides[name] if name in overrides else self[name],
            self.charity,
            self._read_stream,
        )

    def needing_only(self, filters: Mapping[str, Sequence[Sequence]]) -> Self:
        """Return this source with optional predicate pushdown for the given tables.

        A row is required if it meets every condition in any of its table's condition groups. A
        source may skip the other rows when that saves work, but the job must still filter.
        """
        return self

    def run_query(self, name: str, query: str) -> DataFrame:
        """Run a named query on the source, in its native SQL dialect, and return the result."""
        raise SourceError(f"only a database can run {name} itself")

    def register_views(self, spark: SparkSession) -> None:
        """Register temp views for the seven scoring tables and a single-row ``charity`` view."""
        tables = self.open(SCORING_TABLES)
        # Without statistics, Spark would shuffle all memberships of a large program to one task.
        if not is_broadcastable(programs_df := tables["programs"]):
            size_row = programs_df.agg(
                F.sum(F.octet_length(F.concat_ws(",", *programs_df.columns)))
            ).first()
            if (size_row[0] or 0) <= _MAX_BROADCAST_BYTES:
                tables["programs"] = F.broadcast(programs_df)
        charity_cols = [
            F.lit(value).alias(name) for name, value in asdict(self.charity).items()
        ]
        tables["charity"] = F.broadcast(spark.range(0, 1, 1, 1).select(charity_cols))
        for name, df in tables.items():
            df.createOrReplaceTempView(name)


Source = DonorData | str | os.PathLike


def open_source(spark: SparkSession, source: Source) -> DonorData:
    """Resolve a job's source, either ``DonorData`` or a Parquet folder path, to ``DonorData``."""
    if isinstance(source, DonorData):
        return source
    return DonorData.from_folder(spark, os.fspath(source))
