"""Check the source tables for duplicate rows, orphaned foreign keys and invalid values."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of
from bequestry.functions.numbers import MONEY_TOTAL_TYPE, or_zero
from bequestry.functions.text import normalize_for_collation
from bequestry.giving.gifts import deduplicate_opportunities, gift_year, received_gifts
from bequestry.operators.frames import explode_records, union_all
from bequestry.operators.joins import lookup
from bequestry.plans.bequest import HAS_AMOUNT
from bequestry.session import run_concurrently
from bequestry.sources import DonorData, Source, open_source
from bequestry.sources.schemas import SCORING_TABLES, record_id
from bequestry.storage import files
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import Workspace, materialize, resolve_output_folder

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "contacts": {"account_id": "accounts"},
    "opportunities": {"account_id": "accounts"},
    "affiliations": {"organization_id": "accounts", "contact_id": "contacts"},
    "memberships": {"contact_id": "contacts", "program_id": "programs"},
    "submissions": {"contact_id": "contacts"},
}

_DUPLICATE_ROW_CHECK = "repeated_row"
_ANY_ROW_CHECK = "any_row"


def build_row_checks(table: str) -> dict[str, Column]:
    """Return a table's row-level checks as predicates that are true for failing rows."""
    streak = F.col("consecutive_years")
    is_valid_count = (streak >= 0) & (streak < math.inf) & (streak == F.rint(streak))
    value_checks = {
        "accounts": {"odd_streak": ~is_valid_count},
        "memberships": {"ends_before_start": F.col("end_date") < F.col("start_date")},
    }
    null_checks = {
        f"{fk}_null": F.col(fk).isNull() for fk in FOREIGN_KEYS.get(table, {})
    }
    return null_checks | value_checks.get(table, {})


def get_check_names(table: str) -> list[str]:
    return [
        _DUPLICATE_ROW_CHECK,
        *build_row_checks(table),
        *(f"{fk}_orphan" for fk in FOREIGN_KEYS.get(table, {})),
    ]


def find_suspect_keys(data: DonorData) -> DataFrame:
    """Find duplicate IDs and orphaned foreign keys in one pass over all tables' key columns.

    Returns each failing ``key`` with its count in ``rows``, plus one extra row per non-empty
    table containing that table's total row count.
    """

    def extract_keys(table: str) -> DataFrame:
        checks = [
            (_ANY_ROW_CHECK, "", F.lit("")),
            (_DUPLICATE_ROW_CHECK, "", _id_key(table)),
        ]
        checks += [
            (f"{fk}_orphan", target, F.col(fk))
            for fk, target in FOREIGN_KEYS.get(table, {}).items()
        ]
        keys = explode_records(
            {"check_name": name, "target": target, "key": key}
            for name, target, key in checks
        )
        return data[table].select(F.lit(table).alias("table_name"), keys).dropna()

    target_tables = sorted(
        {target for fks in FOREIGN_KEYS.values() for target in fks.values()}
    )
    primary_keys_df = union_all(
        data[name].select(
            F.lit(name).alias("target"), F.col(record_id(name)).alias("key")
        )
        for name in target_tables
    )
    keys_df = union_all(map(extract_keys, SCORING_TABLES))
    return (
        keys_df.groupBy(keys_df.columns)
        .agg(F.count("*").alias("rows"))
        .where((F.col("check_name") != _DUPLICATE_ROW_CHECK) | (F.col("rows") > 1))
        .join(primary_keys_df, ["target", "key"], "left_anti")
    )


def find_suspect_rows(
    df: DataFrame, table: str, suspect_keys_df: DataFrame
) -> DataFrame:
    """Return each row once for every check it may fail, using a single scan of the table."""
    columns = df.columns
    checks = build_row_checks(table)
    keys = {_DUPLICATE_ROW_CHECK: _id_key(table)} | {
        f"{fk}_orphan": F.col(fk) for fk in FOREIGN_KEYS.get(table, {})
    }
    for name, key in keys.items():
        flagged_keys_df = suspect_keys_df.where(F.col("check_name") == name).select(
            "key", F.lit(True).alias(name)
        )
        df = lookup(df.withColumn("key", key), flagged_keys_df, "key")
        checks[name] = F.col(name)
    failed_checks = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in checks.items()))
    )
    flagged_df = df.where(any_of(checks.values()))
    return flagged_df.select(*columns, F.explode(failed_checks).alias("check_name"))


def confirm_failures(suspect_rows_df: DataFrame) -> DataFrame:
    """Confirm duplicates by comparing rows that share an ID on all columns, keeping one of each.

    ``failed_rows`` is the number of extra copies for a duplicate, and 1 for any other failure.
    """
    has_duplicate_id = F.col("check_name") == _DUPLICATE_ROW_CHECK
    extra_copies = (F.count("*") - 1).alias("failed_rows")
    duplicates_df = (
        suspect_rows_df.where(has_duplicate_id)
        .groupBy(suspect_rows_df.columns)
        .agg(extra_copies)
    )
    failure_dfs = [
        duplicates_df.where(F.col("failed_rows") > 0),
        suspect_rows_df.where(~has_duplicate_id),
    ]
    return union_all(failure_dfs).fillna(1, "failed_rows")


def _id_key(table: str) -> Column:
    return F.coalesce(record_id(table), F.lit(""))


def source_validation_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the seven source tables before scoring and count the rows that fail each check.

    Failing rows are copied to ``<output>/quarantine/<table>`` and the counts are written to
    ``<output>/report``. A schema mismatch in any table fails the run before anything is written.
    """
    data = open_source(spark, source)
    tables = data.open(SCORING_TABLES)
    output = resolve_output_folder(spark, output)

    def validate_table(table: str) -> DataFrame:
        table_keys_df = suspect_keys_df.where(F.col("table_name") == table)
        failures_df = confirm_failures(
            workspace.store(find_suspect_rows(tables[table], table, table_keys_df))
        )
        written_df = write_table(failures_df, files.join(output, "quarantine", table))
        return written_df.select(
            F.lit(table).alias("table_name"), "check_name", "failed_rows"
        )

    with Workspace(spark) as workspace:
        suspect_keys_df = workspace.store(find_suspect_keys(data))
        row_counts_df = suspect_keys_df.where(
            F.col("check_name") == _ANY_ROW_CHECK
        ).select("table_name", "rows")
        row_counts = dict(row_counts_df.collect())
        quarantined_dfs = run_concurrently(spark, validate_table, tables)

    all_checks = explode_records(
        {
            "table_name": table,
            "check_name": name,
            "checked_rows": row_counts.get(table, 0),
        }
        for table in tables
        for name in get_check_names(table)
    )
    count_exprs = (
        or_zero(F.sum(name)).alias(name) for name in ("checked_rows", "failed_rows")
    )
    results_df = union_all(
        [spark.range(0, 1, 1, 1).select(all_checks), *quarantined_dfs]
    )
    report_df = results_df.groupBy("table_name", "check_name").agg(*count_exprs)
    return write_table(report_df, files.join(output, "report"))


def double_entered_gifts(
    spark: SparkSession, source: Source, max_yearly_gifts: int = 100
) -> DataFrame:
    """Find likely duplicate received gifts: same account, date, type and amount, different IDs.

    Unlike exact duplicate rows, these inflate every count and total computed from individual
    gifts. ``surplus_amount`` is the total amount of all entries after the first.

    Accounts with more than ``max_yearly_gifts`` in any year are flagged ``is_catch_all``: they pool
    gifts from unrelated donors, which match by chance. Their groups are listed with zero surplus.
    """
    match_cols = ["account_id", "close_date", "gift_type", "amount"]
    gifts_df = received_gifts(open_source(spark, source)).where(HAS_AMOUNT.holds())
    groups_df = materialize(
        deduplicate_opportunities(
            gifts_df.withColumn("gift_type", normalize_for_collation("gift_type")),
            *match_cols,
        )
        .groupBy(match_cols)
        .agg(
            F.count("*").alias("entry_count"),
            F.when(F.count("*") > 1, F.min("opportunity_id")).alias(
                "first_opportunity_id"
            ),
            F.when(F.count("*") > 1, F.max("opportunity_id")).alias(
                "last_opportunity_id"
            ),
        )
    )
    yearly_counts_df = groups_df.groupBy("account_id", gift_year()).agg(
        F.sum("entry_count").alias("gifts")
    )
    over_limit_df = yearly_counts_df.where(F.col("gifts") > max_yearly_gifts)
    catch_all_df = over_limit_df.select(
        "account_id", F.lit(True).alias("is_catch_all")
    ).distinct()
    surplus = F.when(F.col("is_catch_all"), 0).otherwise(
        F.col("entry_count") - 1
    ) * F.col("amount")
    return (
        lookup(groups_df.where(F.col("entry_count") > 1), catch_all_df, "account_id")
        .fillna(False, "is_catch_all")
        .withColumn("surplus_amount", surplus.cast(MONEY_TOTAL_TYPE))
    )
