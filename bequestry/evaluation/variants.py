"""What-if analysis of scores under alternative rules or matching semantics.

When only the rules differ, the variants are added to the built-in scorecard as unsummed rules, so
both scores are computed in a single pass over the tables.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.functions.numbers import row_sum
from bequestry.functions.text import is_one_of
from bequestry.operators.frames import explode_records
from bequestry.outreach.ranking import with_rank_counts
from bequestry.plans import bequest
from bequestry.plans.conditions import Condition
from bequestry.plans.config import DRAFT_SCORECARD, parse_scorecard
from bequestry.plans.rules import Lookup, RecordRule, Rule
from bequestry.plans.scorecard import Scorecard
from bequestry.quality.audits import CATEGORY_COLUMNS, trim_whitespace
from bequestry.scoring.households import has_planned_gift
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.updates.scores import classify_score_changes

_FIVE_YEAR_GIVING_RULE = replace(
    bequest.RECENT_GIVING, columns=bequest.RECENT_GIVING.columns[:5]
)

_CATEGORICAL_COLUMNS = {
    column for columns in CATEGORY_COLUMNS.values() for column in columns
}


class _NormalizedCondition(Condition):
    """A condition that ignores case and surrounding whitespace in categorical columns."""

    def holds(self) -> Column:
        if self.column not in _CATEGORICAL_COLUMNS:
            return super().holds()
        matches = is_one_of(trim_whitespace(self.column), self.value)
        return ~matches if self.test.startswith("is_not") else matches


class _NormalizedLookup(Lookup):
    def listed(self) -> Column:
        text = trim_whitespace(self.column)
        return first_match(
            ((is_one_of(text, [key]), n) for key, n in self.points.items()), None
        )


def exact_matching_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return households that would be rescored or dropped under exact string matching."""
    data = open_source(spark, source)
    scorecard = bequest.bequest_scorecard(data.charity).summed_only()
    exact_scorecard = scorecard.made_exact()
    variants = [_as_unsummed_variant(rule) for rule in exact_scorecard.rules]
    points = scorecard.with_rules([*scorecard.rules, *variants]).components(
        data, keep=[exact_scorecard.covers().alias("still_scored")]
    )
    score = F.col("score")
    exact_score = F.col("exact_score")
    total = F.when(
        F.col("still_scored"), row_sum(rule.points_column for rule in variants)
    )
    effect = F.when(exact_score < score, "lower").when(exact_score > score, "higher")
    return (
        points.select("account_id", score, total.alias("exact_score"))
        .where(~exact_score.eqNullSafe(score))
        .withColumn("effect", effect.otherwise("dropped"))
    )


def score_as_documented(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the score as documented with the score as implemented.

    The documented model differs in three ways: it sums all fifteen rules, uses five recent years
    instead of six, and counts the listed giving years instead of using the list's string length.
    """
    data = open_source(spark, source)
    scorecard = bequest.bequest_scorecard(data.charity)
    recent_rule = _as_unsummed_variant(_FIVE_YEAR_GIVING_RULE)
    years_rule = _as_unsummed_variant(bequest.LISTED_GIVING_YEARS)
    deltas = {
        "unsummed_gap": row_sum(
            rule.points_column for rule in scorecard.rules if not rule.summed
        ),
        "recent_gap": _points_difference(recent_rule, bequest.RECENT_GIVING),
        "years_gap": _points_difference(years_rule, bequest.GIVING_YEARS),
    }
    return (
        scorecard.with_rules([*scorecard.rules, recent_rule, years_rule])
        .components(data)
        .withColumns(deltas)
        .select(
            "account_id",
            "score",
            *deltas,
            row_sum(["score", *deltas]).alias("documented_score"),
        )
    )


def scorecard_comparison(
    spark: SparkSession, source: Source, config: str = DRAFT_SCORECARD
) -> DataFrame:
    """Cross-tabulate accounts and planned gifts by decile under the current and draft scorecards.

    Decile 1 is the highest, tied scores share a decile, and the decile is null for accounts outside
    a scorecard's population. The comparison runs twice: with all rules, and ``blind``, excluding
    rules that reward planned gifts. Only the blind comparison is free of target leakage, so use it
    to judge which scorecard predicts planned gifts better.
    """
    draft = parse_scorecard(files.read_text(spark, config)).summed_only()
    data = open_source(spark, source)
    current = bequest.bequest_scorecard(data.charity).summed_only()
    variants = [_as_unsummed_variant(rule) for rule in draft.rules]
    points = Scorecard(population=(), rules=(*current.rules, *variants)).components(
        data,
        keep=[current.covers().alias("in_current"), draft.covers().alias("in_draft")],
    )

    def build_score_record(blind: bool) -> dict[str, object]:
        def sum_points(rules: Sequence[Rule]) -> Column:
            included = [
                rule for rule in rules if not (blind and _rewards_planned_gifts(rule))
            ]
            return row_sum(rule.points_column for rule in included)

        return {
            "blind": blind,
            "current": sum_points(current.rules),
            "draft": sum_points(variants),
        }

    counts = (
        points.where(F.col("in_current") | F.col("in_draft"))
        .select("*", explode_records(map(build_score_record, (False, True))))
        .groupBy("blind", "in_current", "in_draft", "current", "draft")
        .agg(
            F.count("*").alias("households"),
            F.count_if(has_planned_gift()).alias("planned"),
        )
    )
    decile = F.expr("1 + 10 * higher div total").cast("int")
    for version in ("current", "draft"):
        ranked = with_rank_counts(counts, version, within=["blind", f"in_{version}"])
        counts = ranked.withColumn(
            f"{version}_decile", F.when(F.col(f"in_{version}"), decile)
        )
    return counts.groupBy("blind", "current_decile", "draft_decile").agg(
        F.sum("households").alias("account_count"),
        F.sum("planned").alias("planned_gift_count"),
    )


def spelling_repair_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return households that would be added or rescored if categorical values were normalized.

    Values that differ from a known category only in case or surrounding whitespace, such as
    "active" or " Household", are treated as that category. The result lists the score changes that
    cleaning the source data would produce.
    """
    data = open_source(spark, source)
    scorecard = bequest.bequest_scorecard(data.charity).summed_only()
    variants = [_as_unsummed_variant(_normalize_rule(rule)) for rule in scorecard.rules]
    # Normalization only adds households, so the new population is a superset of the current one.
    points = Scorecard(
        _normalize_conditions(scorecard.population), (*scorecard.rules, *variants)
    ).components(data, keep=[scorecard.covers().alias("scored_now")])
    return classify_score_changes(
        points.select(
            "account_id",
            F.when(F.col("scored_now"), F.col("score")).alias("old_score"),
            row_sum(rule.points_column for rule in variants).alias("new_score"),
        )
    )


def _normalize_conditions(conditions: tuple[Condition, ...]) -> tuple[Condition, ...]:
    return tuple(_NormalizedCondition(**vars(condition)) for condition in conditions)


def _normalize_rule(rule: Rule) -> Rule:
    if isinstance(rule, RecordRule):
        return replace(rule, where=_normalize_conditions(rule.where))
    return _NormalizedLookup(**vars(rule)) if isinstance(rule, Lookup) else rule


def _rewards_planned_gifts(rule: Rule) -> bool:
    planned_condition = bequest.IS_PLANNED_GIFT
    return isinstance(rule, RecordRule) and any(
        planned_condition.value[0].lower() in map(str.lower, condition.value)
        for condition in rule.where
        if condition.column == planned_condition.column
        and condition.test in ("is", "is_exactly")
    )


def _as_unsummed_variant(rule: Rule) -> Rule:
    return replace(rule, name=f"variant_{rule.name}", summed=False)


def _points_difference(variant: Rule, original: Rule) -> Column:
    return F.col(variant.points_column) - F.col(original.points_column)
