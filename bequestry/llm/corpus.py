"""Spark helpers for reading a corpus, keying its rows and sampling it for training."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.storage import files
from bequestry.storage.scratch import materialize, materialized_briefly

# Composite key that identifies and orders documents even when ids are null or duplicated.
KEY_COLUMNS = ["doc_rank", "doc_tag"]
KEY_SCHEMA = "doc_rank long, doc_tag int"
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Maximum classes in a training sample. With the per-class byte limit, this bounds the sample size.
MAX_CLASSES = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the text with malformed UTF-8 replaced by U+FFFD, for character-level operators."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def key_columns() -> list[Column]:
    """Build the ``KEY_COLUMNS``. Rows with a null id are ranked from 2**62 up, by text hash."""
    fallback_rank = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + (1 << 62)
    return [
        F.coalesce(doc_id(), fallback_rank).alias(KEY_COLUMNS[0]),
        F.hash(text_or_empty()).alias(KEY_COLUMNS[1]),
    ]


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``KEY_COLUMNS`` and a non-null ``text``."""
    return documents.select(doc_id(), *key_columns(), text_or_empty())


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full document row for each key that an operator has marked as ``kept``.

    ``keep_flags`` has one row per document row. Only the rejected keys are joined, so the join does
    not shuffle any text if they are few. Duplicate rows are dropped within each task before the
    join, which prevents key skew.
    """
    per_key = keep_flags.groupBy(KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_keys = materialize(per_key.where("NOT kept OR copies > 1"))
    packed_df = _pack_rows(documents)
    if not affected_keys.where("copies > 1").isEmpty():
        packed_df = packed_df.dropDuplicates(KEY_COLUMNS)
    return packed_df.join(
        affected_keys.where("NOT kept"), KEY_COLUMNS, "left_anti"
    ).select("row.*")


def drop_rejected_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the full document rows whose key is not in ``rejected``.

    The keys are materialized first, so Spark knows their size and, if they are few, broadcasts them
    instead of shuffling the text.
    """
    keys = materialize(rejected.select(KEY_COLUMNS))
    return _pack_rows(documents).join(keys, KEY_COLUMNS, "left_anti").select("row.*")


def _pack_rows(documents: DataFrame) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and pack all input columns in a struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("row"))


def sample_training_texts(
    documents: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> Mapping[object, list[bytes]]:
    """Sample at most ``max_rows`` full texts per label, totalling at most ``max_bytes`` per label.

    ``labelled`` has the ``KEY_COLUMNS``, ``n_bytes`` and ``label`` of the candidate documents.
    Sampling uses only those columns, before any text is shuffled. Rows are taken in key hash order,
    so the sample does not depend on partitioning. Labels are returned in ascending order.
    """
    eligible = labelled.where(
        F.col("label").isNotNull() & (F.col("n_bytes") <= max_bytes)
    )
    with materialized_briefly(documents.sparkSession, eligible) as materialized_df:
        sampled = _sample_per_label(materialized_df, max_rows)
        cumulative_bytes = F.sum("n_bytes").over(
            Window.partitionBy("label").orderBy("position")
        )
        within_budget = sampled.withColumn("spent", cumulative_bytes).where(
            F.col("spent") <= max_bytes
        )
        sampled_keys = within_budget.select(*KEY_COLUMNS, "label", "position").toArrow()

    keys_df = F.broadcast(documents.sparkSession.createDataFrame(sampled_keys))
    matched_df = select_keyed_text(documents).join(keys_df, KEY_COLUMNS)
    sample = (
        matched_df.select("label", "position", valid_utf8_text().cast("binary"))
        .distinct()
        .collect()
    )
    texts = {}
    for label, _, text in sorted(sample):
        texts.setdefault(label, []).append(bytes(text))
    return texts


def _sample_per_label(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows per label with the lowest key hashes, and their ``position``."""
    counts = labelled.groupBy("label").count().limit(MAX_CLASSES + 1).toArrow()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"cannot train on more than {MAX_CLASSES} different labels")
    unit_hash = F.xxhash64(*KEY_COLUMNS) / 2.0**64 + 0.5
    # Pre-filter to avoid skew: even a frequent label shuffles only a few times the rows it needs.
    candidates = labelled.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "label"
    )
    candidates = candidates.where(
        unit_hash * F.col("count") <= 2 * max_rows + 20
    ).distinct()
    position = F.row_number().over(
        Window.partitionBy("label").orderBy(unit_hash, *KEY_COLUMNS)
    )
    return candidates.withColumn("position", position).where(
        F.col("position") <= max_rows
    )


def sizes(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``KEY_COLUMNS`` and ``n_bytes`` of each document, plus any extra columns."""
    return documents.select(
        *key_columns(), F.octet_length(text_or_empty()).alias("n_bytes"), *columns
    )
