"""Learn a human-readable scorecard from the data, in a format that the library can run."""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.functions.numbers import or_zero, row_sum, sum_where
from bequestry.learning.training import (
    has_both_labels,
    is_held_out,
    build_logistic_pipeline,
    compute_ranking_auc,
    write_quality_report,
)
from bequestry.operators.frames import explode_records
from bequestry.operators.ordering import Running, with_running_in_slices
from bequestry.plans import bequest
from bequestry.plans.config import format_scorecard
from bequestry.plans.rules import Band, Bands
from bequestry.scoring.households import count_households, has_planned_gift
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.storage.scratch import materialize, resolve_output_folder

# The rules to fit bands for.
_CANDIDATE_RULES = (
    Bands(name="giving_streak", column="consecutive_years", bands=()),
    Bands(
        name="giving_years", column="years_donated", measure="listed_years", bands=()
    ),
    Bands(name="last_gift_year", column="last_close_date", measure="year", bands=()),
    Bands(name="first_gift_year", column="first_close_date", measure="year", bands=()),
)
# Candidate band edges are the integers that split a measure into this many quantiles.
_NUM_QUANTILES = 200

POINTS_TO_DOUBLE_ODDS = 10
_MIN_BAND_SHARE = 0.02
# Adjacent bands are merged unless their rates differ at the 5% significance level.
_MIN_CHI_SQUARE = 3.84
_REG_PARAM = 0.01


class Bin(NamedTuple):
    low: float
    households: int
    positives: int

    def absorbing(self, upper: "Bin") -> "Bin":
        return Bin(
            self.low,
            self.households + upper.households,
            self.positives + upper.positives,
        )


def compute_band_edges(bins: Sequence[Bin], max_bands: int) -> list[float]:
    """Return the lower edge of every band but the first, given outcome counts sorted by value.

    The most similar adjacent bins are merged until at most ``max_bands`` remain, each large enough
    and significantly different from its neighbours (Kerber, "ChiMerge", 1992).
    """
    bins = list(bins)
    min_size = _MIN_BAND_SHARE * sum(b.households for b in bins)
    while len(bins) > 1:
        both_large, chi_square, i = min(
            (
                min(left.households, right.households) >= min_size,
                _chi_square(left, right),
                i,
            )
            for i, (left, right) in enumerate(zip(bins, bins[1:]))
        )
        if both_large and chi_square >= _MIN_CHI_SQUARE and len(bins) <= max_bands:
            break
        bins[i] = bins[i].absorbing(bins.pop(i + 1))
    return [b.low for b in bins[1:]]


def learned_scorecard_bands(
    spark: SparkSession, source: Source, output: str | None = None, max_bands: int = 5
) -> DataFrame:
    """Propose bands and integer points for streak, giving years, recency and first gift.

    Ten points double the odds of an open planned gift, and a missing value scores zero. Each band
    is reported with its planned gift rate among the training and the held-out households.
    ``<output>/scorecard.toml`` can be run by ``configured_scorecard``, and ``<output>/quality``
    compares it with the built-in giving history rules.
    """
    output = resolve_output_folder(spark, output)
    scorecard = bequest.bequest_scorecard()
    baseline = scorecard.only(
        "giving_streak", "giving_years", "recent_giving", "early_donor"
    )
    rule_names = [rule.name for rule in _CANDIDATE_RULES]
    measures = [
        F.nanvl(rule.measured().cast("double"), F.lit(None)).alias(rule.name)
        for rule in _CANDIDATE_RULES
    ]
    households = materialize(
        scorecard.only(bequest.PLANNED_GIFT.name)
        .components(
            open_source(spark, source),
            [*measures, baseline.account_score().alias("own")],
        )
        .select(
            *rule_names,
            "own",
            is_held_out("account_id"),
            has_planned_gift().alias("planned"),
        )
    )
    held_out = F.col("is_held_out")
    label = F.col("planned").cast("int").alias("label")
    train_df = materialize(
        count_households(households.where(~held_out), *rule_names, label)
    )
    rules = _fit_band_points(_fit_band_edges(train_df, max_bands), train_df)

    scorecard_toml = format_scorecard(scorecard.with_rules(rules))
    files.write_text(spark, files.join(output, "scorecard.toml"), scorecard_toml)
    rankings = {
        "proposed_bands": row_sum(rule.rate(F.col(rule.name)) for rule in rules),
        "built_in_rules": F.col("own"),
    }
    write_quality_report(
        compute_ranking_auc(households.where(held_out), "planned", rankings), output
    )
    return _build_band_report(households, rules)


def _fit_band_edges(train_df: DataFrame, max_bands: int) -> list[Bands]:
    """Return the candidate rules with zero-point bands that cover all values."""
    rule_names = [rule.name for rule in _CANDIDATE_RULES]
    value = F.col("value")
    households = F.col("households")
    positives = sum_where(F.col("label") == 1, households)
    totals = {"households": F.sum(households), "positives": positives}
    # Flooring with pmod works for any double. Infinite values cannot be edges, but fall in a band.
    value_counts = (
        train_df.unpivot(["households", "label"], rule_names, "rule", "value")
        .where(F.abs(value) < math.inf)
        .groupBy("rule", (value - F.pmod(value, F.lit(1))).alias("low"))
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    running = {
        "below": Running("sum", households),
        "above": Running("sum", households, ahead=True),
    }
    share_below = or_zero("below") / row_sum([households, *map(or_zero, running)])
    counts = (
        with_running_in_slices(value_counts, ["rule"], ["low"], **running)
        .groupBy("rule", F.floor(_NUM_QUANTILES * share_below))
        .agg(F.rint(F.min("low")), *map(F.sum, totals))
        .collect()
    )

    def with_bands(rule: Bands) -> Bands:
        edges = compute_band_edges(
            sorted(Bin(*r[2:]) for r in counts if r.rule == rule.name), max_bands
        )
        bounds = zip(
            [None, *edges], [*(math.nextafter(edge, -math.inf) for edge in edges), None]
        )
        return replace(rule, bands=tuple(Band(0, low, high) for low, high in bounds))

    return [with_bands(rule) for rule in _CANDIDATE_RULES]


def _fit_band_points(rules: list[Bands], train_df: DataFrame) -> list[Bands]:
    """Fit the points of all bands jointly, so that correlated measures are not double-counted."""
    indicators = {
        f"{rule.name}_{i}": band.covers(F.col(rule.name)).eqNullSafe(True).cast("int")
        for rule in rules
        for i, band in enumerate(rule.bands)
    }
    weights = dict.fromkeys(indicators, 0.0)
    if has_both_labels(train_df):
        grouped = (
            train_df.withColumns(indicators)
            .groupBy(*indicators, "label")
            .sum("households")
        )
        pipeline = build_logistic_pipeline(
            indicators, weightCol="sum(households)", regParam=_REG_PARAM
        )
        weights = dict(
            zip(indicators, pipeline.fit(materialize(grouped)).stages[-1].coefficients)
        )

    def with_points(rule: Bands) -> Bands:
        scale = POINTS_TO_DOUBLE_ODDS / math.log(2)
        # Descending order with no upper bounds, so a fractional value cannot fall between bands.
        bands = [
            Band(round(scale * weights[f"{rule.name}_{i}"]), band.low)
            for i, band in enumerate(rule.bands)
        ]
        return replace(rule, bands=tuple(reversed(bands)))

    return [with_points(rule) for rule in rules]


def _build_band_report(households: DataFrame, rules: list[Bands]) -> DataFrame:
    def build_band_record(rule: Bands) -> dict[str, object]:
        value = F.col(rule.name)
        conditions = [band.covers(value) for band in rule.bands]
        lower_bounds = [F.lit(band.low).cast("double") for band in rule.bands]
        return {
            "measure": rule.name,
            "band": first_match(zip(conditions, range(len(lower_bounds), 0, -1))),
            "from_value": first_match(zip(conditions, lower_bounds), None),
            "below_value": first_match(
                zip(conditions, [lower_bounds[-1], *lower_bounds]), None
            ),
            "points": rule.rate(value),
        }

    def positive_rate(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("planned").cast("int")))

    held_out = F.col("is_held_out")
    return (
        households.select(
            held_out, "planned", explode_records(map(build_band_record, rules))
        )
        .groupBy("measure", "band", "from_value", "below_value", "points")
        .agg(
            F.count("*").alias("household_count"),
            positive_rate(~held_out).alias("training_rate"),
            positive_rate(held_out).alias("held_out_rate"),
        )
    )


def _chi_square(left: Bin, right: Bin) -> float:
    total = left.households + right.households
    positives = left.positives + right.positives
    margins = left.households * right.households * positives * (total - positives)
    determinant = left.positives * right.households - right.positives * left.households
    return total * determinant**2 / margins if margins else 0.0
