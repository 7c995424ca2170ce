"""Run a scorecard defined in a configuration file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import row_sum
from bequestry.plans.config import DRAFT_SCORECARD, parse_scorecard
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import resolve_output_folder

# The leading underscore makes Spark ignore this file when reading the output directory.
CONFIG_COPY_FILENAME = "_scorecard.toml"


def configured_scorecard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    config: str = DRAFT_SCORECARD,
) -> DataFrame:
    """Score accounts using the scorecard in a TOML file, defaulting to the bundled draft.

    The config is validated before any table is opened, and a copy is saved alongside the scores.
    """
    config_text = files.read_text(spark, config)
    scorecard = parse_scorecard(config_text)
    rules_met = row_sum(
        (F.col(name) != 0).cast("int") for name in scorecard.points_columns
    )
    unsummed_cols = [rule.points_column for rule in scorecard.rules if not rule.summed]
    scores_df = scorecard.components(open_source(spark, source)).select(
        "account_id",
        F.col("score").alias("draft_score"),
        rules_met.alias("rules_met"),
        *unsummed_cols
    )
    output = resolve_output_folder(spark, output)
    written_df = write_table(scores_df, output)
    files.write_text(spark, files.join(output, CONFIG_COPY_FILENAME), config_text)
    return written_df
