"""Cross-document word n-gram deduplication with a count-min sketch prefilter.

Most windows occur once, and an exact group-by over all of them would cost many times the corpus
size. Documents are therefore partitioned into blocks of a few megabytes and processed in three
passes:

1. Each block builds a sketch of its windows. The sketches are summed, and a window's estimated
   count is the minimum of its counters (Cormode and Muthukrishnan, "An improved data stream
   summary", 2005). The sketch never underestimates, so a window with an estimate of 1 is unique.
2. The remaining windows are grouped by a 128-bit digest, with one row per block and window.
3. Each block removes the windows that also occur in a document with a smaller id.

The sketch grows with the corpus, so it is sharded and never collected or broadcast. A block sends
each shard the counters it incremented and receives one flag per window.
"""

import hashlib
import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    covered_spans,
    mix64,
    lengths_to_offsets,
    run_offsets,
    span_mask,
    rolling_hashes,
)
from bequestry.llm.corpus import KEY_COLUMNS, SPANS_TYPE, select_keyed_text
from bequestry.llm.texts import NOT_WHITE_SPACE, Texts, Words, to_span_list_array
from bequestry.storage.scratch import (
    materialize,
    materialize_with_count,
    materialized_briefly,
)

SKETCH_DEPTH = 2

_CELL_BYTES = 3
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32
# At about six bytes per word, this much text fills about an eighth of a maximum-width sketch row.
_TEXT_BYTES_PER_SHARD = 12 << 20


def remove_repeated_words(
    documents: DataFrame,
    window: int = 50,
    block_bytes: int = 1 << 22,
    sketch_load: float = 0.125,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows never cross documents and are
    matched against the original input. ``block_bytes`` controls memory use per task, and
    ``sketch_load`` is the number of windows per counter; neither affects the result.

    Returns one row per input row with ``doc_id``, ``n_words``, the maximal ``removed`` spans as
    word offsets, and the ``kept`` words joined by single spaces. Null texts have no words, and
    texts shorter than a window keep all their words. Rows with the same id are not deduplicated
    against each other, and duplicate rows all get the same result. Null ids sort last, ordered by
    a hash of their text.
    """
    texts, total_bytes = _collapse_duplicate_rows(
        select_keyed_text(documents), block_bytes
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_count, shard_count = (
        num_partitions * (1 + total_bytes // (num_partitions * size))
        for size in (block_bytes, _TEXT_BYTES_PER_SHARD)
    )
    block_id = F.pmod(F.xxhash64(*KEY_COLUMNS, "lane"), F.lit(block_count)).cast("int")
    blocked_texts = texts.withColumn("block", block_id).drop("lane")

    def partition_and_group(rows: DataFrame, id_column: str) -> GroupedData:
        """Assign equal-sized groups to partitions round-robin, since hashing would cause skew."""
        return rows.repartitionById(num_partitions, id_column).groupBy(id_column)

    blocks = partition_and_group(blocked_texts, "block")
    sketches = partition_and_group(
        _build_block_sketches(blocks, window, shard_count), "shard"
    )
    flags = partition_and_group(
        materialize(_flag_repeated_entries(sketches, sketch_load)), "block"
    )
    min_doc_rank = F.min("doc_rank").over(Window.partitionBy("high", "low"))
    candidates = _find_candidate_windows(blocks, flags, window).withColumn(
        "earliest", min_doc_rank
    )
    duplicates = candidates.where("earliest < doc_rank").select("block", "number")
    deduped = _remove_duplicate_windows(
        blocks, partition_and_group(duplicates, "block"), window
    )
    return deduped.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).drop("copies")


def _collapse_duplicate_rows(
    texts: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a salt (``lane``) and a count (``copies``), and the total input size.

    All duplicates of a row would hash to the same block. If they exceed the block size, they are
    collapsed into one row per input partition, with the partition id as the salt.
    """
    row_bytes = F.octet_length("text") + _ROW_BYTES
    per_key = texts.groupBy(KEY_COLUMNS).agg(
        F.count("*").alias("copies"), F.sum(row_bytes).alias("size")
    )
    with materialized_briefly(texts.sparkSession, per_key) as key_stats:
        total_bytes = key_stats.agg(F.sum("size")).first()[0] or 0
        oversized = key_stats.where(
            (F.col("copies") > 1) & (F.col("size") > block_bytes)
        )
        hot_keys, hot_key_count = materialize_with_count(oversized.select(KEY_COLUMNS))

    unsalted = texts.withColumns({"lane": F.lit(0), "copies": F.lit(1)})
    if not hot_key_count:
        return unsalted, total_bytes
    salted = texts.withColumn("lane", F.spark_partition_id()).join(
        hot_keys, KEY_COLUMNS, "left_semi"
    )
    collapsed = salted.groupBy(salted.columns).agg(
        F.count("*").cast("int").alias("copies")
    )
    # Materialize so that every pass sees the same salts, regardless of input partitioning.
    return (
        unsalted.join(hot_keys, KEY_COLUMNS, "left_anti").unionByName(
            materialize(collapsed)
        ),
        total_bytes,
    )


class _Block:
    """The word windows of a block's documents, indexed in corpus order."""

    def __init__(self, rows: pa.Table, width: int):
        self.rows = rows.sort_by([(name, "ascending") for name in KEY_COLUMNS])
        self.width = width
        self.words = _normalize_whitespace(Texts.of(self.rows["text"].combine_chunks()))
        self.starts = self.words.window_starts(width)
        self.hashes = rolling_hashes(self.words.hashes(), width)[self.starts]

    @cached_property
    def doc_ranks(self) -> np.ndarray:
        window_counts = np.maximum(self.words.counts - self.width + 1, 0)
        return np.repeat(self.rows["doc_rank"].to_numpy(), window_counts)

    @cached_property
    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Window indices sorted by hash, and the number of windows per distinct hash."""
        order = np.argsort(self.hashes)
        return order, np.diff(run_offsets(self.hashes[order]))

    def digests(self, indices: np.ndarray) -> np.ndarray:
        """Return a 128-bit BLAKE2 digest of the words in each of the given windows."""
        text = self.words.texts.data.data
        first_words = self.starts[indices]
        spans = zip(
            self.words.starts[first_words].data,
            self.words.ends[first_words + self.width - 1].data,
        )
        digests = (hashlib.blake2b(text[start:end]).digest() for start, end in spans)
        return np.fromiter(digests, "S16", len(indices))

    def first_copies(self) -> np.ndarray:
        """Return the index of each window's first occurrence in this block."""
        order, counts = self.by_hash
        candidates = np.sort(order[np.repeat(counts > 1, counts)])
        _, first, inverse = np.unique(
            self.digests(candidates), return_index=True, return_inverse=True
        )
        first_indices = np.arange(len(order))
        first_indices[candidates] = candidates[first[inverse]]
        return first_indices


def _normalize_whitespace(texts: Texts) -> Words:
    """Split texts into words, rewriting the buffer so that exactly one space follows each word."""
    words = Words.of(texts, NOT_WHITE_SPACE)
    raw_texts = texts.excerpts(texts.offsets[:-1], texts.offsets[1:])
    buffer = b" ".join([*raw_texts, b""]).translate(
        bytes.maketrans(b"\t\n\v\f\r", b"     ")
    )
    while b"  " in buffer:
        buffer = buffer.replace(b"  ", b" ")
    starts = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = Texts(
        np.frombuffer(buffer.lstrip(b" "), np.uint8), starts[words.offsets]
    )
    return Words(normalized, starts[:-1], starts[1:] - 1, words.offsets)


def _build_block_sketches(
    blocks: GroupedData, window: int, shard_count: int
) -> DataFrame:
    """Build a sparse sketch per block, with one row of ``cells`` and ``counts`` per shard.

    Shards are ranges of window hashes, so a block's entries stay sorted by hash across shards.
    """
    entry_bytes = SKETCH_DEPTH * _CELL_BYTES

    def build_sketch(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = np.sort(_Block(rows, window).hashes)
        runs = run_offsets(hashes)
        hashes = hashes[runs[:-1]]
        counts = np.diff(runs).clip(max=255).astype(np.uint8)
        shards = ((hashes >> 32) * np.uint64(shard_count) >> 32).astype(np.int32)
        cells = mix64(hashes).view(np.uint8).reshape(-1, 8)[:, :entry_bytes].ravel()
        shard_offsets = run_offsets(shards)
        return pa.table(
            {
                "block": np.full(len(shard_offsets) - 1, key[0].as_py(), np.int32),
                "shard": shards[shard_offsets[:-1]],
                "cells": Texts(cells, shard_offsets * entry_bytes).to_arrow(),
                "counts": Texts(counts, shard_offsets).to_arrow(),
            }
        )

    schema = "block int, shard int, cells binary, counts binary"
    return blocks.applyInArrow(build_sketch, schema)


def count_min_estimates(
    cells: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Add entries to a count-min sketch of the given width and return their estimated counts.

    ``cells`` holds one hash per sketch row and entry.
    """
    estimates = np.full(len(counts), np.iinfo(np.uint32).max, np.uint32)
    for hashes in cells:
        counters = np.zeros(width, np.uint32)
        columns = hashes % width
        np.add.at(counters, columns, counts.astype(np.uint32))
        np.minimum(estimates, counters[columns], out=estimates)
    return estimates


def _flag_repeated_entries(sketches: GroupedData, load_factor: float) -> DataFrame:
    """Merge each shard's sketches and flag each block's entries that may be ``repeated``."""

    def merge_sketches(block_sketches: pa.Table) -> pa.Table:
        counts, block_offsets = Texts.of(block_sketches["counts"].combine_chunks())
        packed = Texts.of(block_sketches["cells"].combine_chunks()).data.reshape(
            -1, _CELL_BYTES
        )
        cells = np.pad(packed, [(0, 0), (0, 4 - _CELL_BYTES)]).view("<u4")
        width = min(math.ceil(len(counts) / load_factor), 1 << 8 * _CELL_BYTES)
        repeated = (
            count_min_estimates(cells.reshape(-1, SKETCH_DEPTH).T, counts, width) > 1
        )
        flags = Texts(repeated.view(np.uint8), block_offsets).to_arrow()
        return block_sketches.select(["block", "shard"]).append_column(
            "repeated", flags
        )

    return sketches.applyInArrow(
        merge_sketches, "block int, shard int, repeated binary"
    )


def _find_candidate_windows(
    blocks: GroupedData, flags: GroupedData, window: int
) -> DataFrame:
    """Return the digest (``high``, ``low``) of each flagged window's first occurrence per block."""

    def digest_candidates(
        key: tuple, rows: pa.Table, shard_flags: pa.Table
    ) -> pa.Table:
        block = _Block(rows, window)
        repeated = Texts.of(
            shard_flags.sort_by("shard")["repeated"].combine_chunks()
        ).data.view(bool)
        order, counts = block.by_hash
        indices = np.sort(order[np.repeat(repeated, counts)])
        indices = indices[block.first_copies()[indices] == indices]
        high, low = block.digests(indices).view(np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "high": high,
                "low": low,
                "doc_rank": block.doc_ranks[indices],
                "block": np.full(len(indices), key[0].as_py(), np.int32),
                "number": indices,
            }
        )

    schema = "high long, low long, doc_rank long, block int, number long"
    return blocks.cogroup(flags).applyInArrow(digest_candidates, schema)


def _remove_duplicate_windows(
    blocks: GroupedData, duplicates: GroupedData, window: int
) -> DataFrame:
    def deduplicate_block(rows: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        words = block.words
        first_indices = block.first_copies()
        is_duplicate = np.zeros(len(first_indices), bool)
        is_duplicate[block_duplicates["number"].to_numpy()] = True
        duplicate_starts = block.starts[
            is_duplicate[first_indices]
            | (block.doc_ranks[first_indices] < block.doc_ranks)
        ]
        starts, ends, span_offsets = covered_spans(
            duplicate_starts, duplicate_starts + 1, window, words.offsets
        )

        doc_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        byte_spans = (
            words.starts[doc_starts + starts],
            words.ends[doc_starts + ends - 1] + 1,
        )
        remaining = words.texts.without(span_mask(*byte_spans, len(words.texts.data)))
        kept_texts = remaining.excerpts(
            remaining.offsets[:-1], remaining.offsets[1:] - (remaining.lengths > 0)
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "removed": to_span_list_array(starts, ends, span_offsets),
                "kept": pa.array(kept_texts, pa.binary()).view(pa.string()),
                "copies": block.rows["copies"],
            }
        )

    schema = f"doc_id long, n_words long, removed {SPANS_TYPE}, kept string, copies int"
    return blocks.cogroup(duplicates).applyInArrow(deduplicate_block, schema)
