"""Ranking performance of the score and its sensitivity to individual rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero, score_band, sum_where, weighted_mean
from bequestry.operators.frames import explode_records
from bequestry.operators.ordering import number_rows
from bequestry.outreach.ranking import with_rank_counts
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.rules import Rule
from bequestry.scoring.households import (
    base_score,
    count_households,
    has_planned_gift,
    score_components,
    compute_summed_points,
)
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize

# The shortlist is the top 1/N of households, rounded up.
SHORTLIST_DIVISOR = 10


def count_outcomes(points: DataFrame) -> DataFrame:
    """Count ``households`` and ``positives`` (with an open planned gift) per ``base_score``."""
    return points.groupBy(base_score().alias("base_score")).agg(
        F.count("*").alias("households"),
        F.count_if(has_planned_gift()).alias("positives"),
    )


def compute_gains_table(counts: DataFrame, score: str) -> DataFrame:
    """Compute cumulative gains at each cutoff from per-score ``households`` and ``positives``.

    ``auc`` is the fraction of positive-negative pairs ranked correctly, counting ties as half.
    Unpartitioned windows are safe here because the input has only one row per score.
    """
    households = F.col("households")
    positives = F.col("positives")
    negatives = households - positives
    all_rows = Window.partitionBy()
    cumulative = Window.orderBy(F.desc(score))
    all_positives = F.sum(positives).over(all_rows)
    cum_positives = F.sum(positives).over(cumulative)
    concordance = F.try_divide(cum_positives - positives / 2, all_positives)
    gains = counts.select(
        score,
        households.alias("household_count"),
        positives.alias("positive_count"),
        (F.sum(households).over(cumulative) / F.sum(households).over(all_rows)).alias(
            "share_reached"
        ),
        F.try_divide(cum_positives, all_positives).alias("recall"),
        (F.try_divide(negatives, F.sum(negatives).over(all_rows)) * concordance).alias(
            "pairs_won"
        ),
    )
    return gains.withColumns(
        {
            "lift": F.col("recall") / F.col("share_reached"),
            "auc": F.sum("pairs_won").over(all_rows),
        }
    ).drop("pairs_won")


def get_shortlist_cutoffs(scores: DataFrame) -> DataFrame:
    """Return the ``score`` and ``account_id`` of the last shortlisted household per ``variant``.

    The cutoff score is derived from per-score counts, so only households tied at it are sorted.
    """
    size = F.expr(f"(total + {SHORTLIST_DIVISOR - 1}) div {SHORTLIST_DIVISOR}")
    cutoffs = (
        with_rank_counts(
            count_households(scores, "variant", "score"), within=["variant"]
        )
        .withColumns({"size": size, "places_left": size - F.col("higher")})
        .where(F.col("places_left").between(1, F.col("households")))
        .select("variant", "score", "size", "places_left")
    )
    # Safe to broadcast: there is only one cutoff row per variant.
    tied = scores.join(F.broadcast(cutoffs), ["variant", "score"])
    ranked = number_rows(tied, ["variant"], ["account_id"], "place")
    return ranked.where(F.col("place") == F.col("places_left")).drop(
        "place", "places_left"
    )


def compute_rule_ablation(points: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count the households that stay shortlisted when its points are removed."""
    columns = [rule.points_column for rule in rules]
    points = materialize(points.select("account_id", "score", *columns))
    variants = [
        F.col("score"),
        *(F.col("score") - F.col(rule.points_column) for rule in rules),
    ]
    per_variant = F.posexplode(F.array(*variants)).alias("variant", "score")
    cutoffs_df = get_shortlist_cutoffs(points.select("account_id", per_variant))
    # Collect the cutoff rows into one array, sorted by variant, for use as a scalar subquery.
    cutoff_array = F.sort_array(
        F.collect_list(F.struct("variant", "score", "account_id", "size"))
    )
    with_cutoffs = points.withColumn("lasts", cutoffs_df.select(cutoff_array).scalar())

    cutoffs = [F.get("lasts", variant) for variant in range(len(variants))]
    is_shortlisted = list(map(_ranks_at_or_above, variants, cutoffs))
    per_rule = explode_records(
        {
            "rule_name": rule.name,
            "households_changed": F.count_if(F.col(rule.points_column) != 0),
            "shortlist_size": or_zero(F.max(cutoffs[0]["size"])),
            "shortlist_kept": F.count_if(is_shortlisted[0] & is_shortlisted[variant]),
            "cutoff_score": F.max(cutoffs[variant]["score"]),
        }
        for variant, rule in enumerate(rules, 1)
    )
    return with_cutoffs.agg(per_rule)


def band_moves(points: DataFrame) -> DataFrame:
    """Summarize band transitions and rank changes from ``score`` to ``score_all_rules``."""
    counts = count_households(points, "score", "score_all_rules")
    baseline = with_rank_counts(counts, "score").withColumnRenamed(
        "higher", "higher_before"
    )
    rank_gain = F.col("higher_before") - F.col("higher")
    added_points = F.col("score_all_rules") - F.col("score")
    return (
        with_rank_counts(baseline, "score_all_rules")
        .groupBy(
            score_band("score").alias("score_band"),
            score_band("score_all_rules").alias("all_rules_band"),
        )
        .agg(
            F.sum("households").alias("household_count"),
            weighted_mean(added_points, "households").alias("mean_added_points"),
            sum_where(rank_gain > 0, "households").alias("moved_up"),
            sum_where(rank_gain < 0, "households").alias("moved_down"),
        )
    )


def score_gains_table(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well the score ranks planned-gift households, excluding planned-gift points."""
    return compute_gains_table(
        count_outcomes(compute_summed_points(open_source(spark, source))), "base_score"
    )


def rule_removal_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of the top-decile shortlist is retained when each summed rule is removed."""
    rules = bequest_scorecard().summed_only().rules
    return compute_rule_ablation(
        compute_summed_points(open_source(spark, source)), rules
    )


def unsummed_rule_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report band and rank changes if survey, owner and volunteer points were also summed."""
    return band_moves(score_components(spark, source))


def _ranks_at_or_above(score: Column, other: Column) -> Column:
    wins_tie = F.col("account_id") <= other["account_id"]
    return (score > other["score"]) | ((score == other["score"]) & wins_tie)
