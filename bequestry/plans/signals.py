"""Aggregate gifts, roles and survey answers into account-level points."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of
from bequestry.functions.numbers import or_zero
from bequestry.operators.frames import union_all
from bequestry.operators.joins import lookup
from bequestry.plans.rules import RELATED_TABLE_SCHEMAS, RecordRule
from bequestry.sources import DonorData


def get_owner_column(table: str) -> str:
    """Return the join key that links a table to accounts, directly or through contacts."""
    return (
        "account_id"
        if "account_id" in RELATED_TABLE_SCHEMAS[table].names
        else "contact_id"
    )


def get_related_records(data: DonorData, table: str) -> DataFrame:
    """Return a table with every column its rules can reference, joining programs to memberships."""
    if table == "memberships":
        return lookup(
            data["memberships"], data["programs"], "program_id", read_once=True
        )
    return data[table]


def group_rules_by_table(rules: Iterable[RecordRule]) -> dict[str, list[RecordRule]]:
    rules_by_table: dict[str, list[RecordRule]] = {}
    for rule in rules:
        rules_by_table.setdefault(rule.table, []).append(rule)
    return rules_by_table


def compute_signal_points(data: DonorData, rules: Sequence[RecordRule]) -> DataFrame:
    """Return one row per account ID that matches any rule, with a points column per rule.

    Each table is scanned once and contacts are joined once, regardless of how many rules or
    tables need them. Records are aggregated to one row per owner key before the join, so
    catch-all contacts and accounts do not cause skew.
    """
    rules_by_table = group_rules_by_table(rules)
    contact_rules = rules_by_table.pop("contacts", [])
    account_dfs, contact_dfs = [], []
    for table, table_rules in rules_by_table.items():
        owner_col = get_owner_column(table)
        evidence_df = extract_evidence(
            get_related_records(data, table), table_rules, owner_col
        )
        (account_dfs if owner_col == "account_id" else contact_dfs).append(evidence_df)

    if contact_dfs:
        contact_evidence_df = _aggregate_evidence(union_all(contact_dfs), "contact_id")
        account_dfs.append(
            _roll_up_contact_evidence(data, contact_evidence_df, contact_rules)
        )
    elif contact_rules:
        account_dfs.append(extract_evidence(data["contacts"], contact_rules))
    return points_from_evidence(account_dfs, rules)


def extract_evidence(
    records_df: DataFrame, rules: Sequence[RecordRule], owner_col: str = "account_id"
) -> DataFrame:
    """Select the owner key and one evidence column per rule from records that match any rule."""
    predicates = [rule.qualifies() for rule in rules]
    return records_df.where(any_of(predicates)).select(
        owner_col, *map(_evidence_column, rules, predicates)
    )


def points_from_evidence(
    evidence_dfs: Iterable[DataFrame], rules: Sequence[RecordRule]
) -> DataFrame:
    """Compute each account's points from all of its evidence in a single aggregation."""
    points_cols = [
        or_zero(rule.decided_by(F.col(rule.points_column))).alias(rule.points_column)
        for rule in rules
    ]
    return _aggregate_evidence(union_all(evidence_dfs), "account_id").select(
        "account_id", *points_cols
    )


def _evidence_column(rule: RecordRule, qualifies: Column) -> Column:
    return F.when(qualifies, rule.evidence()).alias(rule.points_column)


def _aggregate_evidence(evidence_df: DataFrame, owner_col: str) -> DataFrame:
    min_exprs = [
        F.min(name).alias(name) for name in evidence_df.columns if name != owner_col
    ]
    return (
        evidence_df.where(F.col(owner_col).isNotNull())
        .groupBy(owner_col)
        .agg(*min_exprs)
    )


def _roll_up_contact_evidence(
    data: DonorData, contact_evidence_df: DataFrame, contact_rules: list[RecordRule]
) -> DataFrame:
    """Map contact-level evidence to accounts, adding evidence from rules on the contacts table."""
    contacts_df = data["contacts"].select(
        "contact_id",
        "account_id",
        *(_evidence_column(rule, rule.qualifies()) for rule in contact_rules),
    )
    if not contact_rules:
        return contacts_df.join(contact_evidence_df, "contact_id").drop("contact_id")
    joined_df = contacts_df.join(contact_evidence_df, "contact_id", "left").drop(
        "contact_id"
    )
    return joined_df.dropna(how="all", subset=joined_df.columns[1:])
