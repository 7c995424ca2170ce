"""Run extracts defined in SQL files, so new ones can be added without code changes.

Each file contains one Spark SQL query over the seven source tables and ``charity``, a single-row
table of the charity's settings. See ``database_run`` for queries that run in the source database.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.extracts.records import SCORING_EXTRACTS
from bequestry.operators.frames import union_all
from bequestry.session import run_concurrently
from bequestry.sources import Source, open_source
from bequestry.sources.schemas import SCORING_TABLES
from bequestry.storage import files
from bequestry.storage.exports import write_csv, write_table
from bequestry.storage.scratch import resolve_output_folder

BUILT_IN_QUERIES = f"file:{Path(__file__).resolve().with_name('queries') / 'spark'}"
SCORING_QUERIES = tuple(extract.__name__ for extract in SCORING_EXTRACTS)


def read_query(spark: SparkSession, folder: str, name: str) -> str:
    """Read ``<folder>/<name>.sql``, raising ``FileNotFoundError`` with its path if missing."""
    return files.read_text(spark, files.join(folder, f"{name}.sql"))


def source_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Register the seven source tables as views and return their column and row counts."""
    data = open_source(spark, source)
    data.register_views(spark)
    return union_all(
        spark.table(name).select(
            F.lit(name).alias("table_name"),
            F.lit(len(data[name].columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name in SCORING_TABLES
    )


def source_sql_file(
    spark: SparkSession,
    source: Source,
    name: str = "extract_volunteers",
    folder: str = BUILT_IN_QUERIES,
) -> DataFrame:
    """Run a stored Spark SQL file, by default the volunteers extract."""
    query = read_query(spark, folder, name)
    open_source(spark, source).register_views(spark)
    return spark.sql(query)


def sql_file_csv_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "extract_contacts",
    folder: str = BUILT_IN_QUERIES,
) -> DataFrame:
    """Export the result of a stored SQL file as CSV, by default the contacts mailing list."""
    return write_csv(
        source_sql_file(spark, source, name, folder),
        resolve_output_folder(spark, output),
    )


def sql_file_extract_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    names: Sequence[str] = SCORING_QUERIES,
    folder: str = BUILT_IN_QUERIES,
) -> DataFrame:
    """Write each SQL file's result to ``<output>/<name>`` and return row and account counts.

    All files are read and analyzed before any is executed, so a missing file or invalid query
    fails before existing output is overwritten.
    """
    queries = {name: read_query(spark, folder, name) for name in names}
    open_source(spark, source).register_views(spark)
    results = {name: spark.sql(query) for name, query in queries.items()}
    output = resolve_output_folder(spark, output)

    def write_extract(name: str) -> DataFrame:
        return _summarize_extract(
            name, write_table(results[name], files.join(output, name))
        )

    return union_all(run_concurrently(spark, write_extract, results))


def _summarize_extract(name: str, df: DataFrame) -> DataFrame:
    account_id = (
        F.col("account_id")
        if "account_id" in df.columns
        else F.lit(None).cast("string")
    )
    return df.select(
        F.lit(name).alias("extract_name"),
        F.count("*").alias("row_count"),
        F.count_if(account_id.isNull()).alias("null_account_rows"),
        F.count_distinct(account_id).alias("account_count"),
    )
