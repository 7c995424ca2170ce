"""Streaming jobs for household scores and prospect alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero, row_sum
from bequestry.operators.frames import union_all
from bequestry.operators.joins import prefilter_by_keys
from bequestry.plans.bequest import GIFT_RULES, bequest_scorecard
from bequestry.plans.scorecard import Scorecard
from bequestry.plans.signals import extract_evidence
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage import files
from bequestry.storage.scratch import resolve_output_folder
from bequestry.storage.tables import DELETED_COLUMN, KeyedTable, materialize_once
from bequestry.streaming.gifts import filter_qualifying_gifts
from bequestry.streaming.runner import run_stream
from bequestry.updates.accounts import is_delete

_SCORES_SCHEMA = "account_id string, score int, last_update_id bigint"
_ALERTS_SCHEMA = (
    "account_id string, opportunity_id string, created_at timestamp_ntz, "
    "score_before int, score_after int"
)


def stream_household_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the score table from two streams: account updates and new opportunities.

    The state holds one row per account: its latest update, reduced to points, and its gift points.
    Deleted and unknown accounts also keep state, so rows count regardless of arrival order.
    Upserts into ``<output>/scores``, keyed by account.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    scorecard = _scorecard_without_gift_rules(data)
    account_points = F.when(scorecard.covers(), scorecard.account_score())
    static_points = materialize_once(
        data["accounts"]
        .select("account_id", account_points.alias("own_points"))
        .join(scorecard.record_scores(data), "account_id", "full")
        .fillna(0, "record_score"),
        files.join(output, "fixed_points"),
        sorted_by="account_id",
    )
    table = KeyedTable(
        spark, files.join(output, "scores"), _SCORES_SCHEMA, ["account_id"]
    )
    initial_scores = static_points.withColumn(
        "score", F.col("own_points") + F.col("record_score")
    )
    table.replace(initial_scores.dropna(subset="score"), number=0)

    gift_columns = [rule.points_column for rule in GIFT_RULES]

    def write_batch(batch: DataFrame, version: int) -> None:
        update = F.col("update")
        points = F.when(update.isNull(), F.col("own_points")).otherwise(
            update["own_points"]
        )
        score = points + row_sum(map(or_zero, ["record_score", *gift_columns]))
        columns = {
            "score": score,
            "last_update_id": update["update_id"],
            DELETED_COLUMN: points.isNull(),
        }
        joined = batch.join(
            prefilter_by_keys(static_points, batch, "account_id"), "account_id", "left"
        )
        table.upsert(joined.withColumns(columns), version)

    updated_points = F.when(~is_delete(), account_points).alias("own_points")
    update_struct = F.struct("changed_at", "update_id", updated_points)
    streams = [
        data.stream("account_updates").select(
            "account_id", update_struct.alias("update")
        ),
        extract_evidence(
            data.stream("opportunities").dropna(subset="account_id"), GIFT_RULES
        ),
    ]
    max_aggs = [F.max(name).alias(name) for name in ["update", *gift_columns]]
    run_stream(
        union_all(streams).groupBy("account_id").agg(*max_aggs),
        write_batch,
        output,
        interval,
    )
    return table.read()


def stream_prospect_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per household whose score an opportunity raises to the prospect threshold.

    The state holds each account's earliest opportunity per gift rule. A late-arriving row with an
    earlier event time replaces it, and the alert is recomputed. Upserts into ``<output>/alerts``,
    keyed by account.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    threshold = data.charity.prospect_score
    below_threshold = materialize_once(
        _scorecard_without_gift_rules(data)
        .scores(data)
        .where(F.col("score") < threshold),
        files.join(output, "starting_scores"),
        sorted_by="account_id",
    )
    table = KeyedTable(
        spark, files.join(output, "alerts"), _ALERTS_SCHEMA, ["account_id"]
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        joined = batch.join(
            prefilter_by_keys(below_threshold, batch, "account_id"), "account_id"
        )
        table.upsert(_find_threshold_crossings(joined, threshold), version)

    gift = F.struct("created_at", "opportunity_id")
    min_aggs = [
        F.min(F.when(rule.qualifies(), gift)).alias(rule.name) for rule in GIFT_RULES
    ]
    first_gifts = (
        filter_qualifying_gifts(data.stream("opportunities"))
        .groupBy("account_id")
        .agg(*min_aggs)
    )
    run_stream(first_gifts, write_batch, output, interval)
    return table.read()


def _scorecard_without_gift_rules(data: DonorData) -> Scorecard:
    return bequest_scorecard(data.charity).without(*(rule.name for rule in GIFT_RULES))


def _find_threshold_crossings(first_gifts: DataFrame, threshold: int) -> DataFrame:
    """Return the gift that raises each account's score to at least ``threshold``.

    ``first_gifts`` holds each account's initial ``score`` and its earliest gift per rule.
    """
    candidates = []
    for rule in GIFT_RULES:
        gift = F.col(rule.name)
        prior_points = [
            F.when(F.col(r.name) < gift, r.points).otherwise(0) for r in GIFT_RULES
        ]
        score_before = row_sum(["score", *prior_points])
        score_after = score_before + rule.points
        alert = gift.withField("score_before", score_before).withField(
            "score_after", score_after
        )
        candidates.append(
            F.when((score_before < threshold) & (score_after >= threshold), alert)
        )
    alerts = first_gifts.select("account_id", F.coalesce(*candidates).alias("alert"))
    return alerts.dropna(subset="alert").select("account_id", "alert.*")
