"""Generate the standard reports from a single pass over the source tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.charity import Charity
from bequestry.evaluation.ranking import band_moves, count_outcomes, compute_gains_table
from bequestry.evaluation.rules import outcome_profile, pair_overlap
from bequestry.operators.frames import union_all
from bequestry.outreach.ranking import best_by_state, distribution, ranks
from bequestry.outreach.territories import region_codes, region_summary
from bequestry.plans.bequest import bequest_scorecard
from bequestry.scoring.explain import main_reasons
from bequestry.scoring.households import compute_all_points
from bequestry.session import run_concurrently
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import resolve_output_folder


def get_standard_reports(
    charity: Charity,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each report's job name to the function that builds it from the points table."""
    scorecard = bequest_scorecard(charity)
    return {
        "household_score_ranks": ranks,
        "score_reasons": partial(main_reasons, rules=scorecard.summed_only().rules),
        "top_prospects_by_state": best_by_state,
        "score_distribution": distribution,
        "score_region_rollup": partial(
            region_summary, prospect_score=charity.prospect_score
        ),
        "score_gains_table": lambda points_df: compute_gains_table(
            count_outcomes(points_df), "base_score"
        ),
        "rule_outcome_profile": partial(outcome_profile, rules=scorecard.rules),
        "rule_pair_overlap": partial(pair_overlap, rules=scorecard.rules),
        "unsummed_rule_impact": band_moves,
    }


def score_report_pack(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score all households once, write the standard reports and return their row counts.

    To avoid rescoring for every report, points are materialized to ``<output>/points``. Each
    report reads that table and is written to ``<output>/<report name>``.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    points_df = write_table(
        compute_all_points(data, keep=region_codes()), files.join(output, "points")
    )
    reports = get_standard_reports(data.charity)

    def write_report(name: str) -> DataFrame:
        written_df = write_table(reports[name](points_df), files.join(output, name))
        return written_df.select(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count")
        )

    return union_all(run_concurrently(spark, write_report, reports))
