"""Streaming jobs for survey intent and survey-to-planned-gift conversions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero
from bequestry.operators.frames import union_all
from bequestry.operators.joins import join_within_days, lookup, prefilter_by_keys
from bequestry.plans.bequest import IS_PLANNED_GIFT, SURVEY_INTENT
from bequestry.sources import Source, open_source
from bequestry.storage import files
from bequestry.storage.scratch import materialized_briefly, resolve_output_folder
from bequestry.storage.tables import AppendTable, KeyedTable
from bequestry.streaming.runner import deduplicate_stream, run_stream

# The ``first`` and ``latest`` structs are partial aggregates that later batches merge into.
_INTENT_SCHEMA = (
    "account_id string, answer_count bigint, points int, latest_at timestamp_ntz, "
    "latest_points int, cooled boolean, first struct<submission_id: string, worth: int>, "
    "latest struct<submitted_at: timestamp_ntz, submission_id: string, worth: int>"
)
_LEADS_SCHEMA = "submission_id string, account_id string, submitted_at timestamp_ntz"
_PLANNED_GIFTS_SCHEMA = (
    "opportunity_id string, account_id string, created_at timestamp_ntz"
)
_CONVERSIONS_SCHEMA = (
    "submission_id string, opportunity_id string, account_id string, days_to_gift int"
)


def conversions(leads: DataFrame, planned_gifts: DataFrame, days: int) -> DataFrame:
    """Join each lead to the planned gifts of its account created within ``days`` after it."""
    submitted_at = F.col("submitted_at")
    created_at = F.col("created_at")
    pairs = join_within_days(
        leads, planned_gifts, "account_id", ("submitted_at", "created_at"), days
    )
    days_to_gift = F.extract(F.lit("DAY"), created_at - submitted_at).alias(
        "days_to_gift"
    )
    return pairs.select("submission_id", "opportunity_id", "account_id", days_to_gift)


def stream_survey_intent(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each account's survey points, and flag accounts whose latest answer scores lower.

    Writes to ``<output>/intent``, keyed by account.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark, files.join(output, "intent"), _INTENT_SCHEMA, ["account_id"]
    )
    contacts = data["contacts"].select("contact_id", "account_id").dropna()

    def write_batch(answers: DataFrame, version: int) -> None:
        per_answer = answers.select(
            "contact_id",
            F.lit(1).alias("answer_count"),
            F.when(F.col("worth") > 0, F.struct("submission_id", "worth")).alias(
                "first"
            ),
            F.struct("submitted_at", "submission_id", "worth").alias("latest"),
        )
        per_contact = _aggregate_answers(per_answer, "contact_id").join(
            contacts, "contact_id"
        )
        table.accumulate(
            _compute_account_intent(per_contact), _compute_account_intent, version
        )

    answers = (
        data.stream("submissions")
        .dropna(subset=["contact_id", "bequest_answer"])
        .select(
            "submission_id",
            "contact_id",
            "submitted_at",
            SURVEY_INTENT.rate().alias("worth"),
        )
    )
    run_stream(
        deduplicate_stream(answers, "submission_id"), write_batch, output, interval
    )
    return table.read().drop("first", "latest")


def stream_survey_conversions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    interval: str | None = None,
    days: int = 180,
) -> DataFrame:
    """Join qualifying survey answers to the planned gifts created within ``days`` after them.

    Either side may arrive first and arbitrarily late, so both are stored in tables sorted by event
    time. Each batch joins only its new rows to the relevant time range of the other side, so each
    pair is appended to ``<output>/conversions`` exactly once.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    leads = AppendTable(
        spark, files.join(output, "leads"), _LEADS_SCHEMA, "submitted_at"
    )
    gifts = AppendTable(
        spark, files.join(output, "planned_gifts"), _PLANNED_GIFTS_SCHEMA, "created_at"
    )
    pairs = AppendTable(spark, files.join(output, "conversions"), _CONVERSIONS_SCHEMA)
    contacts = data["contacts"].select("contact_id", "account_id").dropna()
    join_window = timedelta(days=days)

    def write_batch(batch: DataFrame, version: int) -> None:
        answers = batch.select("submission_id", "contact_id", "submitted_at").dropna()
        new_gifts = batch.select(gifts.schema.names).dropna()
        resolved = lookup(
            answers,
            prefilter_by_keys(contacts, answers, "contact_id"),
            "contact_id",
            "inner",
        )
        with materialized_briefly(
            spark, resolved.select(leads.schema.names)
        ) as new_leads:
            submitted_at = F.col("submitted_at")
            created_at = F.col("created_at")
            min_lead_ts, max_lead_ts = _period(new_leads, submitted_at)
            min_gift_ts, max_gift_ts = _period(new_gifts, created_at)
            old_gifts = gifts.read(version).where(
                created_at.between(min_lead_ts, max_lead_ts + join_window)
            )
            old_leads = leads.read(version).where(
                submitted_at.between(min_gift_ts - join_window, max_gift_ts)
            )
            new_lead_pairs = conversions(
                new_leads, old_gifts.unionByName(new_gifts), days
            )
            pairs.append(
                new_lead_pairs.unionByName(conversions(old_leads, new_gifts, days)),
                version,
            )
            leads.append(new_leads, version)
        gifts.append(new_gifts, version)

    qualifying_answers = data.stream("submissions").where(SURVEY_INTENT.qualifies())
    planned_gifts = data.stream("opportunities").where(IS_PLANNED_GIFT.holds())
    streams = [
        qualifying_answers.select(
            "submission_id", "contact_id", "submitted_at"
        ).dropna(),
        planned_gifts.select("opportunity_id", "account_id", "created_at").dropna(),
    ]
    events = deduplicate_stream(union_all(streams), "submission_id", "opportunity_id")
    run_stream(events, write_batch, output, interval)
    return pairs.read()


def _period(df: DataFrame, timestamp: Column) -> list[Column]:
    """Return the min and max of ``timestamp`` as literals, for Parquet predicate pushdown."""
    # Collect as strings, since a Python datetime would become a literal in the local time zone.
    bounds = df.agg(
        F.min(timestamp).cast("string"), F.max(timestamp).cast("string")
    ).first()
    return [F.lit(bound).cast("timestamp_ntz") for bound in bounds]


def _aggregate_answers(answers: DataFrame, group_key: str) -> DataFrame:
    return answers.groupBy(group_key).agg(
        F.sum("answer_count").alias("answer_count"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
    )


def _compute_account_intent(answers: DataFrame) -> DataFrame:
    points = or_zero("first.worth")
    latest = F.col("latest")
    return _aggregate_answers(answers, "account_id").withColumns(
        {
            "points": points,
            "latest_at": latest["submitted_at"],
            "latest_points": latest["worth"],
            "cooled": latest["worth"] < points,
        }
    )
