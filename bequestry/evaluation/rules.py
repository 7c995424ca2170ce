"""Rule match frequency and co-occurrence reports.

Each report first aggregates households by combination of points, so the size of later stages is
bounded by the rules rather than by the number of households.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import row_sum, sum_where, weighted_mean
from bequestry.operators.frames import explode_records, with_zero_row
from bequestry.plans.bequest import PLANNED_GIFT, bequest_scorecard
from bequestry.plans.rules import Rule
from bequestry.scoring.households import (
    count_households,
    has_planned_gift,
    score_components,
)
from bequestry.sources import Source


def outcome_profile(points: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute household counts and planned-gift weight of evidence per rule and points value."""
    per_rule = explode_records(
        {"rule_name": rule.name, "points": F.col(rule.points_column)} for rule in rules
    )
    outcomes = (
        count_households(points, "score", *(rule.points_column for rule in rules))
        .select("*", per_rule)
        .groupBy("rule_name", "points")
        .agg(
            F.sum("households").alias("household_count"),
            sum_where(has_planned_gift(), "households").alias("positive_count"),
            weighted_mean(F.col("score"), "households").alias("mean_score"),
        )
    )
    households = F.col("household_count")
    positives = F.col("positive_count")
    by_rule = Window.partitionBy("rule_name")

    def smoothed_share(count: Column) -> Column:
        return (count + 0.5) / (F.sum(count).over(by_rule) + 1)

    woe = F.ln(smoothed_share(positives) / smoothed_share(households - positives))
    return outcomes.select(
        "rule_name",
        "points",
        households,
        (households / F.sum(households).over(by_rule)).alias("household_share"),
        positives,
        "mean_score",
        F.when(F.col("rule_name") != PLANNED_GIFT.name, woe).alias(
            "weight_of_evidence"
        ),
    )


def pair_overlap(points: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute matching household counts, lift and correlation for each pair of rules."""
    rules = sorted(rules, key=lambda rule: rule.name)
    names = F.lit([rule.name for rule in rules])
    columns = [rule.points_column for rule in rules]
    a, b, index_a, index_b = map(F.col, ("a", "b", "place_a", "place_b"))

    def weighted_sum(term: Column) -> Column:
        # Use decimal arithmetic so that a constant rule has a variance of exactly 0.
        return F.sum(term * F.col("households")).cast("decimal(18,0)")

    def scaled_cov(x: Column, y: Column) -> Column:
        scaled = weighted_sum(F.lit(1)) * weighted_sum(x * y) - weighted_sum(
            x
        ) * weighted_sum(y)
        return scaled.cast("double")

    count_a, count_b, count_both = (
        sum_where(matches, "households")
        for matches in (a != 0, b != 0, (a != 0) & (b != 0))
    )
    lift = F.try_divide(count_both, count_a) * F.try_divide(
        F.sum("households"), count_b
    )
    correlation = F.try_divide(
        scaled_cov(a, b), F.sqrt(scaled_cov(a, a) * scaled_cov(b, b))
    )
    return (
        with_zero_row(count_households(points, *columns))
        .select("*", F.posexplode(F.array(*columns)).alias("place_a", "a"))
        .select("*", F.posexplode(F.array(*columns)).alias("place_b", "b"))
        .where(index_a < index_b)
        .groupBy(names[index_a].alias("rule_a"), names[index_b].alias("rule_b"))
        .agg(
            count_a.alias("count_a"),
            count_b.alias("count_b"),
            count_both.alias("count_both"),
            lift.alias("lift"),
            correlation.alias("correlation"),
        )
    )


def find_frequent_itemsets(
    points: DataFrame, rules: Sequence[Rule], min_percent: int
) -> DataFrame:
    """Find sets of two or more rules all matched by at least ``min_percent`` of households."""
    bits = {
        name: 1 << index
        for index, name in enumerate(sorted(rule.name for rule in rules))
    }
    matched_mask = row_sum(
        F.when(F.col(rule.points_column) != 0, bits[rule.name]).otherwise(0)
        for rule in rules
    )
    mask = F.col("members")
    itemsets = points.groupBy(matched_mask.alias("members")).agg(
        F.count("*").alias("household_count"), F.sum("score").alias("score_sum")
    )
    # A household supports every subset of its itemset. Enumerate by keeping or clearing each bit.
    for bit in bits.values():
        subset_masks = F.array_distinct(F.array(mask, mask.bitwiseAND(~bit)))
        itemsets = itemsets.withColumn("members", F.explode(subset_masks))
    households = F.col("household_count")
    names = (F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in bits.items())
    return (
        itemsets.groupBy(mask)
        .agg(
            F.sum(households).alias("household_count"),
            F.sum("score_sum").alias("score_sum"),
        )
        # One row per itemset remains. All households match the empty set, so the max is the total.
        .withColumn("everyone", F.max(households).over(Window.partitionBy()))
        .where(
            (F.bit_count(mask) >= 2)
            & (100 * households >= min_percent * F.col("everyone"))
        )
        .select(
            F.concat_ws("+", *names).alias("rule_set"),
            F.bit_count(mask).alias("rule_count"),
            households,
            (F.col("score_sum") / households).alias("mean_score"),
        )
    )


def rule_outcome_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each rule outcome's household count and its association with planned gifts."""
    return outcome_profile(score_components(spark, source), bequest_scorecard().rules)


def rule_pair_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Identify redundant rules by pairwise overlap and correlation."""
    return pair_overlap(score_components(spark, source), bequest_scorecard().rules)


def frequent_rule_sets(
    spark: SparkSession, source: Source, min_percent: int = 1
) -> DataFrame:
    """Find frequently co-occurring rules, which describe typical donor profiles."""
    return find_frequent_itemsets(
        score_components(spark, source), bequest_scorecard().rules, min_percent
    )
