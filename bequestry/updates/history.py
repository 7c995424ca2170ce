"""Household score history with validity periods (SCD Type 2)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero
from bequestry.operators.frames import union_all
from bequestry.operators.ordering import Running, with_running, with_running_in_slices
from bequestry.operators.skew import HotKeys
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.scorecard import Scorecard
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage.exports import write_table
from bequestry.storage.scratch import materialize, resolve_output_folder
from bequestry.updates.accounts import is_delete


def build_account_versions(data: DonorData, scorecard: Scorecard) -> DataFrame:
    """Return one row per account version, with its account-level ``points`` and ``valid_from``.

    ``points`` is null while the account is deleted or not scored. The stored row is the first
    version, with a null ``valid_from``. Ties on change time are broken by the highest update id.
    """
    points = F.when(scorecard.covers(), scorecard.account_score())
    updated = (
        data["account_updates"]
        .withColumn("points", F.when(~is_delete(), points))
        .groupBy("account_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by("points", "update_id").alias("points"))
    )
    return union_all(
        [updated, data["accounts"].select("account_id", points.alias("points"))]
    )


def build_score_periods(
    versions: DataFrame,
    record_scores: DataFrame,
    add_running_aggs: Callable[..., DataFrame],
) -> DataFrame:
    """Merge consecutive versions with the same points into numbered periods.

    Points from related records are the same in every version, so they are added last.
    """
    window_keys = (["account_id"], ["valid_from"])
    points = F.col("points")
    changes = (
        add_running_aggs(
            versions,
            *window_keys,
            previous=Running("max", F.struct("valid_from", points)),
        )
        .where(~points.eqNullSafe(F.col("previous.points")))
        .drop("previous")
    )
    periods = add_running_aggs(
        changes,
        *window_keys,
        earlier_periods=Running("sum", points.isNotNull().cast("int")),
        valid_to=Running("min", F.col("valid_from"), ahead=True),
    )
    return (
        periods.where(points.isNotNull())
        .join(record_scores, "account_id", "left")
        .select(
            "account_id",
            (or_zero("earlier_periods") + 1).cast("int").alias("period_number"),
            (points + or_zero("record_score")).alias("score"),
            "valid_from",
            "valid_to",
        )
    )


def score_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each household's score history, with the validity period of each value."""
    data = open_source(spark, source)
    scorecard = bequest_scorecard(data.charity)
    versions = build_account_versions(data, scorecard)
    record_scores = scorecard.record_scores(data)
    period_dfs = []
    # Handle skew separately: a catch-all account may have more updates than one task can sort.
    if hot_keys := HotKeys(data["account_updates"], ["account_id"]):
        is_hot = hot_keys.include_row()
        record_scores = materialize(record_scores)
        # Safe to broadcast: one row each for at most MAX_HOT_KEYS accounts.
        hot_scores = F.broadcast(record_scores.where(is_hot))
        period_dfs.append(
            build_score_periods(
                versions.where(is_hot), hot_scores, with_running_in_slices
            )
        )
        versions = versions.where(~is_hot)
    period_dfs.append(build_score_periods(versions, record_scores, with_running))
    return write_table(union_all(period_dfs), resolve_output_folder(spark, output))
