"""Staged scoring for sources that are slow or expensive to read twice."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.extracts.records import SCORING_EXTRACTS
from bequestry.functions.numbers import row_sum
from bequestry.operators.joins import left_join_fill_zero
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.signals import extract_evidence, points_from_evidence
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage import files
from bequestry.storage.exports import read_csv, write_csv
from bequestry.storage.scratch import resolve_output_folder
from bequestry.storage.tables import Versions

_EXPORT_SCHEMA = "account_id string, score int, score_all_rules int"

_EXTRACT_BY_RULE = {
    "board_member": "extract_board_members",
    "alumni": "extract_contacts",
    "planned_gift": "extract_planned_gifts",
    "stock_gift": "extract_stock_donors",
    "daf_gift": "extract_daf_donors",
    "survey_intent": "extract_survey_responses",
    "business_owner": "extract_business_owners",
    "volunteer": "extract_programs",
}


def score_extracts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Compute each household's ``score`` and ``score_all_rules`` using only the nine extracts."""
    scorecard = bequest_scorecard()
    evidence_dfs = []
    for rule in scorecard.record_rules:
        extract_df = extracts[_EXTRACT_BY_RULE[rule.name]]
        # Conditions on columns that the extract omits were already applied during extraction.
        remaining_conditions = tuple(
            cond for cond in rule.where if cond.column in extract_df.columns
        )
        evidence_dfs.append(
            extract_evidence(extract_df, [replace(rule, where=remaining_conditions)])
        )

    account_scores_df = extracts["extract_households"].select(
        "account_id", scorecard.account_score().alias("own")
    )
    points_df = left_join_fill_zero(
        account_scores_df,
        [points_from_evidence(evidence_dfs, scorecard.record_rules)],
        "account_id",
    )
    summed_points = row_sum(
        rule.points_column for rule in scorecard.record_rules if rule.summed
    )
    all_points = row_sum(rule.points_column for rule in scorecard.record_rules)
    return points_df.select(
        "account_id",
        (F.col("own") + summed_points).alias("score"),
        (F.col("own") + all_points).alias("score_all_rules"),
    )


def read_latest_export(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores from the latest completed staged run in ``output``."""
    return read_csv(spark, _get_export_versions(spark, output).latest(), _EXPORT_SCHEMA)


def staged_score_run(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stage the nine extracts, score them and export CSV, resuming any interrupted run.

    Runs are numbered, and a run completes when its export is committed. Until then, a retry with
    the same ``output`` reuses the committed extracts, and the previous export remains the latest.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    export_versions = _get_export_versions(spark, output)
    run_number = export_versions.next_number()
    staged_extracts = {
        job.__name__: _stage_extract(spark, data, job, output, run_number)
        for job in SCORING_EXTRACTS
    }
    scores_df = score_extracts(staged_extracts)
    export_versions.publish(
        lambda path: write_csv(scores_df, path), is_full=True, number=run_number
    )
    return read_latest_export(spark, output)


def _stage_extract(
    spark: SparkSession,
    data: DonorData,
    extract_fn: Callable,
    output: str,
    run_number: int,
) -> DataFrame:
    versions = Versions(spark, files.join(output, "extracts", extract_fn.__name__))
    versions.publish(
        lambda path: extract_fn(spark, data).write.parquet(path),
        is_full=True,
        number=run_number,
    )
    return spark.read.parquet(versions.latest())


def _get_export_versions(spark: SparkSession, output: str) -> Versions:
    return Versions(spark, files.join(output, "export"))
