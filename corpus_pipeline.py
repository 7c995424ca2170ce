"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the tables
``documents``, ``labels`` and ``benchmark``. All stages but the last return the retained rows of
``docs``, unchanged and with all their columns. Null texts are treated as empty, null ids sort last,
and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from bequestry.llm.corpus import (
    select_kept_documents,
    read_table,
    drop_rejected_documents,
)
from bequestry.llm.decontamination import find_contamination
from bequestry.llm.exact_dedup import find_exact_duplicates
from bequestry.llm.pieces import Vocabulary
from bequestry.llm.segmentation import encode_sampled
from bequestry.llm.simhash import find_near_duplicates
from bequestry.llm.toxicity import drop_toxic, train_toxicity_model
from bequestry.storage.scratch import Workspace, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. A no-op if there are no labels."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return drop_toxic(docs, train_toxicity_model(*tables))


def without_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences. Also removes fully identical rows."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return select_kept_documents(docs, find_near_duplicates(docs))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_rejected_documents(docs, contamination.where("n_hit > 0"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, sampled SentencePiece ``ids`` and a ``lossless`` flag."""
    return encode_sampled(docs, Vocabulary.load())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("sentencepiece_encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, last_filter, encode = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in filters:
            docs, previous_docs = workspace.store(stage(spark, docs, sf_dir)), docs
            workspace.release(previous_docs)
        # The returned DataFrame reads this copy lazily, so it must outlive the workspace.
        docs = materialize(last_filter(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
