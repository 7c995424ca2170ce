"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on the content, so identical spans in any two texts produce identical
chunks. Each distinct chunk gets an identifier that is verified against its bytes, and each text is
represented by the ordered list of its chunk identifiers. Chunks are shuffled once, after map-side
deduplication; whole documents are never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
)
from bequestry.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, select_keyed_text
from bequestry.llm.texts import to_list_array, iter_text_slices
from bequestry.operators.joins import lookup
from bequestry.storage.scratch import materialize, materialize_with_count

_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``mean_bytes``, ranging from 1/4 to 8 times that size.

    ``fingerprint_bits`` only affects how often hash collisions must be resolved by comparing bytes.
    """

    mean_bytes: int = 1024
    fingerprint_bits: int = 63

    def chunks(self, text: bytes) -> list[bytes]:
        window_hashes = uint64_windows(np.frombuffer(text, np.uint8)) * GOLDEN_RATIO_64
        candidate_boundaries = np.flatnonzero(
            window_hashes <= ((1 << 64) - 1) // self.mean_bytes
        )
        min_bytes = self.mean_bytes // 4
        max_bytes = self.mean_bytes * 8
        boundaries, start = [], 0
        for end in [*candidate_boundaries.tolist(), len(text)]:
            if end - start > min_bytes or end == len(text):
                boundaries.extend(range(start, end, max_bytes))
                start = end
        return [
            text[start:end]
            for start, end in zip(boundaries, [*boundaries[1:], len(text)])
        ]

    def fingerprints(self, chunks: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        return (hashes >> (64 - self.fingerprint_bits)).view(np.int64)


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Group texts that are identical ignoring ASCII whitespace, and mark one per group to keep.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text with whitespace removed) and the ``KEY_COLUMNS``. The row with the
    most code points is kept, with ties broken by smallest id, nulls last. Null, empty and blank
    texts form one group. Rows with the same id and text all count toward ``group_size``, and at
    most one of them is ``kept``.
    """
    texts = select_keyed_text(documents).withColumn("n_chars", F.length("text"))
    fingerprinted = materialize(_fingerprint_chunks(texts, chunker))
    dedup_keys = ["fingerprints"]
    collisions, n_collisions = materialize_with_count(
        _find_hash_collisions(_explode_chunks(texts, chunker))
    )
    if n_collisions:
        variants = _collect_collision_variants(
            _explode_chunks(texts, chunker), collisions
        )
        with_variants = lookup(fingerprinted, variants, KEY_COLUMNS)
        fingerprinted = materialize(
            with_variants.withColumn("variants", F.coalesce("variants", F.array()))
        )
        dedup_keys.append("variants")

    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"), *KEY_COLUMNS, "row", "doc_id"
    )
    groups = fingerprinted.groupBy(dedup_keys).agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    with_groups = lookup(
        fingerprinted, materialize(groups.where("group_size > 1")), dedup_keys
    )
    canonical = F.coalesce("keeper", sort_key)
    return with_groups.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["row"] == F.col("row")).alias("kept"),
        "text_sha256",
        *KEY_COLUMNS,
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes], np.ndarray]]:
    """Yield each batch with its whitespace-free texts, flattened chunks and per-text offsets."""
    for batch, _ in iter_text_slices(batches):
        raw_texts = batch["text"].cast(pa.binary()).to_pylist()
        texts = [text.translate(None, _WHITE_SPACE) for text in raw_texts]
        chunk_lists = [chunker.chunks(text) for text in texts]
        offsets = lengths_to_offsets([len(chunks) for chunks in chunk_lists])
        yield batch.drop_columns("text"), texts, [
            chunk for chunks in chunk_lists for chunk in chunks
        ], offsets


def _fingerprint_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Compute each row's chunk ``fingerprints`` and a ``row`` id that is stable once materialized."""

    def add_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, normalized_texts, chunks, offsets in _chunk_batches(
            batches, chunker
        ):
            digests = pa.array(
                [hashlib.sha256(text).hexdigest() for text in normalized_texts]
            )
            fingerprints = to_list_array(chunker.fingerprints(chunks), offsets)
            yield batch.append_column("text_sha256", digests).append_column(
                "fingerprints", fingerprints
            )

    schema = f"doc_id long, {KEY_SCHEMA}, n_chars int, text_sha256 string, fingerprints array<long>"
    return texts.mapInArrow(add_hashes, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _explode_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def generate_chunk_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, chunks, offsets in _chunk_batches(batches, chunker):
            keys = batch.select(KEY_COLUMNS).take(offsets_to_sequence_ids(offsets))
            columns = [concat_ranges(0, np.diff(offsets)), chunker.fingerprints(chunks)]
            yield pa.record_batch(
                [*keys.columns, *columns, pa.array(chunks, pa.binary())],
                [*KEY_COLUMNS, "position", "fingerprint", "chunk"],
            )

    return texts.mapInArrow(
        generate_chunk_rows,
        f"{KEY_SCHEMA}, position long, fingerprint long, chunk binary",
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return chunks whose fingerprint collides with that of a chunk that sorts before them.

    A chunk is identified by its fingerprint and ``variant``, its index among the sorted colliding
    chunks. Chunks that are not returned have variant 0.
    """
    # Group by fingerprint alone so a single shuffle both deduplicates chunks and finds collisions.
    distinct_chunks = chunks.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("chunks")
    )
    collisions = distinct_chunks.where(F.size("chunks") > 1)
    variants = collisions.select(
        "fingerprint", F.posexplode(F.array_sort("chunks")).alias("variant", "chunk")
    )
    return variants.where("variant > 0")


def _collect_collision_variants(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Collect the (position, variant) pairs of each document's colliding chunks as ``variants``."""
    variant_positions = F.collect_set(F.struct("position", "variant"))
    colliding_chunks = chunks.join(collisions, ["fingerprint", "chunk"])
    return colliding_chunks.groupBy(KEY_COLUMNS).agg(
        F.array_sort(variant_positions).alias("variants")
    )
