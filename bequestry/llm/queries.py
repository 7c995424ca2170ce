"""Per-document reports that run each operator on the full ``documents`` table in a directory.

Reports contain digests instead of texts, so they are small enough to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.llm.corpus import read_table
from bequestry.llm.decontamination import find_contamination
from bequestry.llm.exact_dedup import find_exact_duplicates
from bequestry.llm.language import identify_languages, train_language_model
from bequestry.llm.pieces import Vocabulary
from bequestry.llm.pii import detect_pii, train_tagger
from bequestry.llm.repeated_bytes import remove_repeated_bytes
from bequestry.llm.repeated_words import remove_repeated_words
from bequestry.llm.segmentation import encode_sampled
from bequestry.llm.simhash import find_near_duplicates
from bequestry.llm.token_counts import count_tokens
from bequestry.llm.toxicity import score_toxicity, train_toxicity_model

CONTEXT_TOKENS = 4096


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check if the string id's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _joined_sha256(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _total_removed_length() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", predicted
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's regex match counts and digest, and all spans as ``kind:start:end``."""
    documents = read_table(spark, sf_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return detect_pii(documents, train_tagger(documents)).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _joined_sha256(format_spans(pattern_spans)).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def exact_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, up to whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    components = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return components.select("doc_id", fingerprint, "component_id")


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, F.col("language").alias("lang_pred"), "score"
    )


def repeated_bytes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document removal of 100-byte substrings that also start earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document removal of 50-word n-grams also found in a document with a smaller id."""
    return remove_repeated_words(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_removed_length().alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_count_report(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(model_path)
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with ``benchmark``: words covered and items matched."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(F.array_sort(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a reproducibly sampled segmentation, verified by decoding."""
    encoded = encode_sampled(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(model_path)
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))
