"""Incremental maintenance of a stored score table from account updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of, first_match
from bequestry.operators.joins import lookup
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.scorecard import Scorecard
from bequestry.plans.signals import group_rules_by_table, get_owner_column
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage import files
from bequestry.storage.exports import read_csv, write_csv
from bequestry.storage.scratch import materialize, resolve_output_folder
from bequestry.storage.tables import DELETED_COLUMN, KeyedTable, Versions
from bequestry.updates.accounts import get_updated_accounts


def get_score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``score_table_upsert`` maintains under ``output``."""
    path = files.join(output, "scores")
    return KeyedTable(spark, path, "account_id string, score int", ["account_id"])


def classify_score_changes(scores: DataFrame) -> DataFrame:
    """Return the accounts whose ``old_score`` and ``new_score`` differ, with the kind of change."""
    old_score = F.col("old_score")
    new_score = F.col("new_score")
    change_kind = first_match(
        [(old_score.isNull(), "insert"), (new_score.isNull(), "delete")], "update"
    )
    changed = scores.where(~old_score.eqNullSafe(new_score))
    return changed.select(
        "account_id", change_kind.alias("change_kind"), old_score, new_score
    )


def diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_scores`` into ``new_scores``."""
    before = old_scores.withColumnRenamed("score", "old_score")
    after = new_scores.withColumnRenamed("score", "new_score")
    return classify_score_changes(before.join(after, "account_id", "full"))


def score_table_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rescore only the updated accounts, and export the diff for loading back into the source.

    ``<output>/scores`` is initialized by scoring the full source. Each run adds a numbered folder
    of CSV files to ``<output>/differences``, so no diff is overwritten before it has been loaded.
    The feed must contain all updates since the source's accounts snapshot.
    """
    data = open_source(spark, source)
    scorecard = bequest_scorecard(data.charity)
    output = resolve_output_folder(spark, output)
    table = get_score_table(spark, output)
    if not table.exists():
        table.replace(scorecard.scores(data))

    updates = data["account_updates"]
    updated_ids = materialize(updates.select("account_id").distinct())
    updated_data = filter_to_accounts(data, updated_ids, scorecard).replacing(
        accounts=get_updated_accounts(updates)
    )
    stored_scores = table.read().join(updated_ids, "account_id", "left_semi")
    diff = diff_scores(stored_scores, scorecard.scores(updated_data))

    # Export before upserting: if the run fails in between, the next run recomputes the same diff.
    exports = Versions(spark, files.join(output, "differences"))
    exports.publish(lambda folder: write_csv(diff, folder), is_full=False)
    exported_diff = read_csv(spark, exports.latest(), diff.schema)
    score = F.col("new_score")
    table.upsert(
        exported_diff.withColumns({"score": score, DELETED_COLUMN: score.isNull()})
    )
    return exported_diff


def filter_to_accounts(
    data: DonorData, accounts: DataFrame, scorecard: Scorecard
) -> DonorData:
    """Filter the related tables to the contacts and qualifying records of the given accounts."""
    contacts = lookup(data["contacts"], accounts, "account_id", "left_semi")
    owner_ids = {"account_id": accounts, "contact_id": contacts.select("contact_id")}
    tables = {"contacts": contacts}
    for table, rules in group_rules_by_table(
        scorecard.summed_only().record_rules
    ).items():
        if table not in tables:
            qualifying = data[table].where(any_of(rule.qualifies() for rule in rules))
            join_key = get_owner_column(table)
            tables[table] = lookup(
                qualifying, owner_ids[join_key], join_key, "left_semi", read_once=True
            )
    return data.replacing(**tables)
