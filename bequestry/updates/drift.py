"""Drift in rule points and total score caused by account updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import score_band, sum_where
from bequestry.operators.frames import explode_records, with_zero_row
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.rules import Rule
from bequestry.sources import Source, open_source
from bequestry.updates.accounts import apply_updates

_SIDES = ("before", "after")
# Additive smoothing, which keeps the logarithm finite when a bin is empty on one side.
_PSEUDO_COUNT = 0.5


def compute_stability_index(points: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute the population stability index (PSI) of each rule and of the score.

    Compares the rows whose ``side`` is ``before`` with those whose ``side`` is ``after``.
    """
    profile_counts = points.groupBy(
        "score", *(rule.points_column for rule in rules)
    ).agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    measures = [
        (rule.name, F.col(rule.points_column), F.col(rule.points_column))
        for rule in rules
    ]
    measures.append(("score", F.col("score"), score_band("score")))
    per_measure = explode_records(
        dict(zip(("measure_name", "value", "bin"), m)) for m in measures
    )
    bins = (
        with_zero_row(profile_counts)
        .select(*_SIDES, per_measure)
        .groupBy("measure_name", "bin")
        .agg(
            *(F.sum(side).alias(side) for side in _SIDES),
            *(
                F.sum(F.col("value") * F.col(side)).alias(f"{side}_sum")
                for side in _SIDES
            ),
        )
    )

    is_populated = F.col("before") + F.col("after") > 0

    def bin_share(side: str) -> Column:
        smoothed_count = F.when(is_populated, F.col(side) + _PSEUDO_COUNT)
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("measure_name")
        )

    psi_term = (bin_share("after") - bin_share("before")) * F.ln(
        bin_share("after") / bin_share("before")
    )
    return (
        bins.withColumn("shift", psi_term)
        .groupBy("measure_name")
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in _SIDES),
            *(
                F.try_divide(F.sum(f"{side}_sum"), F.sum(side)).alias(f"{side}_mean")
                for side in _SIDES
            ),
            sum_where(is_populated, "shift").alias("stability_index"),
        )
    )


def score_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the drift of each rule and the score between the stored and the updated accounts."""
    data = open_source(spark, source)
    scorecard = bequest_scorecard(data.charity).summed_only()
    before = data["accounts"].withColumn("side", F.lit("before"))
    updated = apply_updates(data["accounts"], data["account_updates"])
    combined = before.unionByName(updated.withColumn("side", F.lit("after")))
    # Score both sides together so that the related tables are read only once.
    return compute_stability_index(
        scorecard.components(data.replacing(accounts=combined), keep=["side"]),
        scorecard.rules,
    )
