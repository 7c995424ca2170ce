"""Push the stored extract queries down to the source database and fetch only their results."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.extracts.stored_queries import SCORING_QUERIES, read_query
from bequestry.operators.frames import union_all
from bequestry.scoring.households import EXPORT_HEADER
from bequestry.scoring.staged import score_extracts
from bequestry.sources import Source, open_source
from bequestry.storage.exports import write_csv
from bequestry.storage.scratch import materialize, resolve_output_folder

STANDARD_SQL_QUERIES = (
    f"file:{Path(__file__).resolve().with_name('queries') / 'database'}"
)


def database_extract_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    folder: str = STANDARD_SQL_QUERIES,
) -> DataFrame:
    """Filter, join and deduplicate the nine extracts in the database, then score the results.

    The files in ``folder`` are sent verbatim, so they must use the database's SQL dialect. Scores
    are written to ``output`` as in ``household_score_export``. Returns the ``row_count`` per
    extract and account, along with the total ``fetched_rows`` for each extract.
    """
    data = open_source(spark, source)
    queries = {name: read_query(spark, folder, name) for name in SCORING_QUERIES}
    extracts = {
        name: materialize(data.run_query(name, sql)) for name, sql in queries.items()
    }
    scores = score_extracts(extracts).select("account_id", "score")
    write_csv(scores.toDF(*EXPORT_HEADER), resolve_output_folder(spark, output))
    return union_all(
        df.groupBy(F.lit(name).alias("extract_name"), "account_id").agg(
            F.count("*").alias("row_count"),
            F.lit(df.count()).cast("long").alias("fetched_rows"),
        )
        for name, df in extracts.items()
    )
