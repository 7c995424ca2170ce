"""Attribute points to rules and records, and report qualifying records that go unscored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of, first_match
from bequestry.functions.numbers import or_zero, row_sum
from bequestry.functions.text import estimate_year_count
from bequestry.operators.frames import explode_records, union_all
from bequestry.plans import bequest
from bequestry.plans.rules import RecordRule, Rule
from bequestry.plans.signals import (
    group_rules_by_table,
    get_owner_column,
    get_related_records,
)
from bequestry.scoring.households import compute_summed_points
from bequestry.sources import DonorData, Source, open_source
from bequestry.sources.schemas import record_id


def aggregate_qualifying_records(
    data: DonorData, rules: Sequence[RecordRule]
) -> DataFrame:
    """Aggregate distinct qualifying records by ``rule_name``, ``account_id`` and ``worth``.

    Returns ``record_count`` and ``first_record_id`` per group. Records with no account are kept
    under a null ID, and ``contact_missing`` flags those whose contact could not be found.
    """
    account_dfs, contact_dfs = [], []
    for table, table_rules in group_rules_by_table(rules).items():
        records_df = _get_distinct_qualifying_records(data, table, table_rules)
        (
            account_dfs if get_owner_column(table) == "account_id" else contact_dfs
        ).append(records_df)

    dfs = [
        records_df.withColumn("contact_missing", F.lit(False))
        for records_df in account_dfs
    ]
    if contact_dfs:
        contact_missing = F.lit(False).alias("contact_missing")
        contacts_df = data["contacts"].select(
            "contact_id", "account_id", contact_missing
        )
        joined_df = _aggregate_by_owner(union_all(contact_dfs), "contact_id").join(
            contacts_df, "contact_id", "left"
        )
        dfs.append(joined_df.fillna(True, "contact_missing").drop("contact_id"))
    return _aggregate_by_owner(union_all(dfs), "account_id", "contact_missing")


def main_reasons(points: DataFrame, rules: Sequence[Rule], count: int = 3) -> DataFrame:
    """Break each score down into its top ``count`` contributions, penalties and the remainder."""
    # Negate the points so one ascending sort orders by points descending, then name ascending.
    entries = [
        F.struct(
            (-F.col(rule.points_column)).alias("negated"),
            F.lit(rule.name).alias("name"),
        )
        for rule in rules
    ]
    ranked_df = points.select(
        "account_id",
        "score",
        F.sort_array(F.array(*entries)).alias("ranked"),
        row_sum(F.least(rule.points_column, F.lit(0)) for rule in rules).alias(
            "penalty_points"
        ),
    )
    top_entries = [F.get("ranked", index) for index in range(count)]
    reasons = [F.when(entry["negated"] < 0, entry) for entry in top_entries]
    return ranked_df.select(
        "account_id",
        "score",
        *(
            reason["name"].alias(f"reason_{rank}")
            for rank, reason in enumerate(reasons, 1)
        ),
        (-row_sum(or_zero(reason["negated"]) for reason in reasons)).alias(
            "reason_points"
        ),
        "penalty_points",
    ).withColumn(
        "other_points",
        F.col("score") - F.col("reason_points") - F.col("penalty_points"),
    )


def score_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Explain each household's score by its top three contributing rules."""
    rules = bequest.bequest_scorecard().summed_only().rules
    return main_reasons(compute_summed_points(open_source(spark, source)), rules)


def account_history_points(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the seven account-level rules for all accounts, including intermediate values."""
    rules = bequest.bequest_scorecard().account_rules
    points_df = open_source(spark, source)["accounts"].select(
        "account_id",
        bequest.RECENT_GIVING.measured().alias("recent_years"),
        estimate_year_count("years_donated").alias("estimated_years"),
        *(rule.earned().alias(rule.points_column) for rule in rules),
    )
    return points_df.withColumn(
        "history_points", row_sum(rule.points_column for rule in rules)
    )


def survey_intent_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's survey points and whether its qualifying answers score differently."""
    qualifying_df = aggregate_qualifying_records(
        open_source(spark, source), [bequest.SURVEY_INTENT]
    )
    return (
        qualifying_df.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min("first_record_id").alias("submission_id"),
            _first_record_points().alias("points"),
            F.sum("record_count").alias("answer_count"),
            (F.min("worth") != F.max("worth")).alias("order_matters"),
        )
    )


def signal_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each household's points from related tables back to their source records."""
    data = open_source(spark, source)
    scorecard = bequest.bequest_scorecard(data.charity)
    return (
        aggregate_qualifying_records(data, scorecard.record_rules)
        .join(
            data["accounts"].where(scorecard.covers()).select("account_id"),
            "account_id",
        )
        .groupBy("account_id", "rule_name")
        .agg(_first_record_points().alias("points"), *_record_aggregates())
    )


def lost_signal_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count qualifying gifts, roles and answers per rule as scored or by exclusion reason."""
    data = open_source(spark, source)
    account_status = F.when(
        bequest.IS_HOUSEHOLD.holds(),
        F.when(bequest.HAS_DOMESTIC_BILLING.holds(), "scored").otherwise(
            "other_country"
        ),
    ).otherwise("not_household")
    account_status_df = data["accounts"].select(
        "account_id", account_status.alias("standing")
    )
    outcome = first_match(
        [
            (F.col("contact_missing"), "no_contact"),
            (F.col("account_id").isNull(), "no_account"),
            (F.col("standing").isNull(), "unknown_account"),
        ],
        F.col("standing"),
    )
    rule_total = F.sum("record_count").over(Window.partitionBy("rule_name"))
    return (
        aggregate_qualifying_records(
            data, bequest.bequest_scorecard(data.charity).record_rules
        )
        .join(account_status_df, "account_id", "left")
        .groupBy("rule_name", outcome.alias("outcome"))
        .agg(F.sum("record_count").alias("record_count"))
        .withColumn("rule_share", F.col("record_count") / rule_total)
    )


def _get_distinct_qualifying_records(
    data: DonorData, table: str, rules: list[RecordRule]
) -> DataFrame:
    points_per_rule = explode_records(
        {"rule_name": rule.name, "worth": F.when(rule.qualifies(), rule.worth())}
        for rule in rules
    )
    first_id = F.col(record_id(table)).alias("first_record_id")
    records_df = (
        get_related_records(data, table)
        .where(any_of(rule.qualifies() for rule in rules))
        .select(first_id, get_owner_column(table), points_per_rule)
        .where(F.col("worth").isNotNull())
    )
    # Contacts are already unique; the other tables can contain duplicate rows.
    deduplicated_df = records_df if table == "contacts" else records_df.distinct()
    return deduplicated_df.withColumn("record_count", F.lit(1).cast("long"))


def _aggregate_by_owner(records_df: DataFrame, *owner_cols: str) -> DataFrame:
    return records_df.groupBy(*owner_cols, "rule_name", "worth").agg(
        *_record_aggregates()
    )


def _record_aggregates() -> list[Column]:
    return [
        F.sum("record_count").alias("record_count"),
        F.min("first_record_id").alias("first_record_id"),
    ]


def _first_record_points() -> Column:
    return F.min_by("worth", "first_record_id")
