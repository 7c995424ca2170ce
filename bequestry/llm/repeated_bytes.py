"""Exact substring deduplication with sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, and arbitrary sharding would miss duplicates
across shards. Shards are therefore content-defined, so identical windows are always co-located:

1. A window's anchor is its minimizer: the minimum hash of the short substrings it contains.
   Identical windows have the same anchor, so only windows whose anchor occurs more than once can
   be duplicates.
2. Each such anchor gets a route (a partition key) derived from one of its occurrences. The anchors
   of a duplicated passage then share a route, so the passage is shuffled as a single record.
3. Routes are packed into shards, with one copy of each passage. In a shard's suffix array,
   identical windows are runs of adjacent suffixes with a long enough common prefix. The earliest
   in each run is the original, and every other routed window is a duplicate.

An anchor with too many occurrences for one shard is a hot key. To avoid skew, its windows are
partitioned by their own bytes and reduced to the first occurrence of each, which is also exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    covered_spans,
    uint64_windows,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    iter_batch_slices,
    concat_ranges,
    run_offsets,
    sliding_minimum,
    span_mask,
    rolling_hashes,
)
from bequestry.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, SPANS_TYPE, select_keyed_text
from bequestry.llm.suffix_array import permuted_lcp_array, suffix_array
from bequestry.llm.texts import Texts, to_span_list_array, iter_text_slices, unlisted
from bequestry.operators.frames import union_all
from bequestry.operators.joins import SaltedRecords, lookup
from bequestry.storage.scratch import materialize, materialized_briefly

# A run is the set of windows in one document whose start offsets are in ``[start, end)``.
_RUN_COLUMNS = [*KEY_COLUMNS, "start", "end"]
_RUN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_HASH_BATCH_BYTES = 1 << 16
# In periodic text an anchor can persist indefinitely, so its runs are split at about this interval.
_PERIODIC_RUN = 64
# Approximate shard space needed for one occurrence of an anchor.
_OCCURRENCE_BYTES = 128


def remove_repeated_bytes(
    documents: DataFrame, window: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every ``window``-byte UTF-8 substring that also starts earlier in the corpus.

    Earlier means a smaller id, or a smaller offset in the same document. Windows may overlap, never
    span documents, and are matched against the original input. ``shard_bytes`` bounds per-task
    memory and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.
    ``kept`` is binary because a removal may split a multi-byte character. Null texts are treated as
    empty, and texts shorter than a window are unchanged. Rows with the same id and text count as
    one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last.
    """
    if window < 8:
        raise ValueError("a window has at least 8 bytes")
    texts = select_keyed_text(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    with materialized_briefly(
        documents.sparkSession, _build_anchored_runs(texts, window)
    ) as anchored_runs:
        routed_runs = lookup(
            anchored_runs,
            materialize(_assign_anchor_routes(anchored_runs, shard_bytes)),
            "anchor",
            "inner",
        )
        sorted_runs = F.array_sort(F.collect_set(F.struct("start", "end", "route")))
        candidates = materialize(
            routed_runs.groupBy(KEY_COLUMNS).agg(sorted_runs.alias("runs"))
        )

    salted_texts = SaltedRecords(texts, KEY_COLUMNS)
    passages = materialize(_extract_passages(salted_texts.join(candidates), window))
    distinct_passages = materialize(
        _find_first_occurrences(passages, F.col("text"), F.col("start"))
    )
    is_hot = F.col("route").isNull()
    originals = _find_originals_by_suffix_array(
        distinct_passages.where(~is_hot), window, shard_bytes
    ).union(_find_hot_anchor_originals(distinct_passages.where(is_hot), window))
    runs = union_all(
        [
            passages.select(_RUN_COLUMNS),
            originals.withColumn("is_original", F.lit(True)),
        ]
    )
    marks = F.collect_set(F.struct("start", "end", "is_original")).alias("marks")
    return _remove_marked_windows(
        salted_texts.join(runs.groupBy(KEY_COLUMNS).agg(marks), "left"), window
    )


def _build_run_batch(
    batch: pa.RecordBatch, row_idx: np.ndarray, *bounds: np.ndarray
) -> pa.RecordBatch:
    keys = batch.select(KEY_COLUMNS).take(row_idx).columns
    return pa.record_batch(
        [*keys, *(bound.astype(np.int32) for bound in bounds)], _RUN_COLUMNS
    )


def _build_anchored_runs(texts: DataFrame, window: int) -> DataFrame:
    """Group all windows into runs that share an ``anchor``, splitting a run where it recurs."""
    num_blocks = max(1, window // 24)
    hashes_per_window = window - 8 * num_blocks + 1

    def compute_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (data, offsets) in iter_text_slices(batches, _HASH_BATCH_BYTES):
            hashes = rolling_hashes(
                mix64(uint64_windows(data).copy()), num_blocks, stride=8
            )
            minimizers = sliding_minimum(hashes, hashes_per_window)
            breakpoints = np.flatnonzero(
                (minimizers[1:] != minimizers[:-1])
                | (minimizers[1:] == hashes[hashes_per_window:])
            )
            starts = np.union1d(breakpoints + 1, offsets[offsets < len(data)])
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            limits = offsets[row_idx + 1] - window + 1
            starts, row_idx, limits = (
                values[starts < limits] for values in (starts, row_idx, limits)
            )

            group_offsets = run_offsets(
                row_idx,
                minimizers[starts],
                (starts - offsets[row_idx]) // _PERIODIC_RUN,
            )
            # Two runs per group are enough to show that their anchor occurs more than once.
            keep_mask = concat_ranges(0, np.diff(group_offsets)) < 2
            starts, row_idx, limits = (
                starts[keep_mask],
                row_idx[keep_mask],
                limits[keep_mask],
            )
            ends = np.minimum(np.append(starts, len(data))[1:], limits)
            shift = (batch["offset"].to_numpy() - offsets[:-1])[row_idx]
            runs = _build_run_batch(batch, row_idx, starts + shift, ends + shift)
            yield runs.append_column(
                "anchor", pa.array(minimizers[starts].view(np.int64))
            )

    # Hash long texts in overlapping chunks, so that each window falls in exactly one chunk.
    offset = F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(_HASH_BATCH_BYTES)))
    chunk = F.substring(
        "text", F.col("offset") + 1, _HASH_BATCH_BYTES + window - 1
    ).alias("text")
    chunks = texts.withColumn("offset", offset).select(*KEY_COLUMNS, "offset", chunk)
    return chunks.mapInArrow(compute_anchors, f"{_RUN_SCHEMA}, anchor long")


def _assign_anchor_routes(anchored_runs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``route`` to each anchor that occurs more than once, or null to hot anchors.

    A route identifies the document region containing the anchor's canonical occurrence (``home``).
    More frequent anchors get narrower regions, so a route's copies total about one shard at most.
    """
    position = F.shiftleft(F.hash(*KEY_COLUMNS).cast("long"), 31) + F.col("start")
    anchor_stats = anchored_runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(position).alias("home")
    )
    # Coarse count buckets keep a passage on one route when its copies differ slightly.
    log2_bucket = F.greatest(F.ceil((F.log2("n") - 1) / 3), F.lit(1)) * 3 + 1
    region_width = F.greatest(
        F.floor(shard_bytes / F.pow(F.lit(2), log2_bucket)), F.lit(1)
    )
    route = F.xxhash64(log2_bucket, F.col("home") - F.pmod("home", region_width))
    fits_in_shard = F.col("n") <= shard_bytes // _OCCURRENCE_BYTES
    return anchor_stats.where("n > 1").select(
        "anchor", F.when(fits_in_shard, route).alias("route")
    )


def _extract_passages(candidates: DataFrame, window: int) -> DataFrame:
    """Extract the ``text`` covered by each run, merging adjacent runs that share a route."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            runs, offsets = unlisted(batch["runs"])
            row_idx = offsets_to_sequence_ids(offsets)
            routes = runs.field("route")
            starts, ends = (runs.field(bound).to_numpy() for bound in ("start", "end"))
            is_hot = routes.is_null().to_numpy(zero_copy_only=False)
            cumulative_gaps = starts - lengths_to_offsets(ends - starts)[:-1]
            hot_run_ids = np.where(is_hot, starts, -1)
            group_offsets = run_offsets(
                row_idx, routes.fill_null(0).to_numpy(), cumulative_gaps, hot_run_ids
            )
            row_idx = row_idx[group_offsets[:-1]]
            starts = starts[group_offsets[:-1]]
            ends = ends[group_offsets[1:] - 1]
            base_offsets = texts.offsets[row_idx]
            passage_texts = pa.array(
                texts.excerpts(base_offsets + starts, base_offsets + ends + window - 1),
                "binary",
            )
            passages = _build_run_batch(batch, row_idx, starts, ends).append_column(
                "text", passage_texts
            )
            yield passages.append_column("route", routes.take(group_offsets[:-1]))

    return candidates.mapInArrow(
        extract_partition, f"{_RUN_SCHEMA}, text binary, route long"
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch route-sorted passages into shards of about ``target_bytes``, keeping routes whole."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        route_offsets = run_offsets(combined["route"].to_numpy())
        slices = iter_batch_slices(
            Texts.of(combined["text"]).offsets[route_offsets], target_bytes
        )
        shards = [
            combined[route_offsets[part.start] : route_offsets[part.stop]]
            for part in slices
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _find_first_occurrences(
    passages: DataFrame, text: Column, start: Column
) -> DataFrame:
    """Find the first occurrence of each distinct text per route, with map-side aggregation."""
    first_occurrence = F.min(F.struct(*KEY_COLUMNS, start.alias("start"))).alias(
        "place"
    )
    deduplicated = passages.groupBy("route", text.alias("text")).agg(first_occurrence)
    return deduplicated.select("route", "text", "place.*")


def _find_originals_by_suffix_array(
    passages: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that have no earlier duplicate in their shard's suffix array."""

    def find_originals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pack small routes into half-size shards, because small arrays stay in the CPU cache.
        for shard in _iter_shards(batches, shard_bytes // 2):
            # Sort into corpus order so that earlier windows have smaller offsets in the shard.
            sorted_shard = shard.sort_by(
                [(name, "ascending") for name in (*KEY_COLUMNS, "start")]
            )
            texts = Texts.of(sorted_shard["text"])
            suffixes = suffix_array(texts.data)
            starts_group = permuted_lcp_array(texts.data, suffixes) < window
            has_full_window = np.zeros(len(suffixes), bool)
            has_full_window[
                concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)
            ] = True
            is_window = has_full_window[suffixes]
            group_offsets = run_offsets(np.cumsum(starts_group[suffixes])[is_window])
            first_occurrences = np.sort(
                np.minimum.reduceat(suffixes[is_window], group_offsets[:-1])
            )

            starts, ends = merge_spans(first_occurrences, first_occurrences + 1)
            row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
            shift = sorted_shard["start"].to_numpy()[row_idx] - texts.offsets[row_idx]
            yield _build_run_batch(sorted_shard, row_idx, starts + shift, ends + shift)

    return (
        passages.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(find_originals, _RUN_SCHEMA)
    )


def _find_hot_anchor_originals(passages: DataFrame, window: int) -> DataFrame:
    """Return the first occurrence of each distinct window as a run of length one."""
    text = F.col("text")
    start = F.col("start")
    offset = F.col("offset")
    exploded = passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length(text) - window))
    )
    windows = _find_first_occurrences(
        exploded, F.substring(text, offset + 1, window), start + offset
    )
    return windows.select(*KEY_COLUMNS, start, (start + 1).alias("end"))


def _remove_marked_windows(marked_texts: DataFrame, window: int) -> DataFrame:
    """Remove windows covered by exactly one run in ``marks``. Originals are in two and are kept."""

    def remove_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            marks, offsets = unlisted(batch["marks"])
            base_offsets = texts.offsets[offsets_to_sequence_ids(offsets)]
            bounds = np.sort(
                [
                    base_offsets + marks.field(bound).to_numpy()
                    for bound in ("start", "end")
                ],
                None,
            )
            run_starts, run_ends = bounds.reshape(-1, 2)[bounds[::2] < bounds[1::2]].T

            starts, ends, span_offsets = covered_spans(
                run_starts, run_ends, window, texts.offsets
            )
            base_offsets = texts.offsets[offsets_to_sequence_ids(span_offsets)]
            removed_mask = span_mask(
                base_offsets + starts, base_offsets + ends, len(texts.data)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": texts.lengths,
                    "removed": to_span_list_array(starts, ends, span_offsets),
                    "kept": texts.without(removed_mask).to_arrow(),
                }
            )

    return marked_texts.mapInArrow(
        remove_duplicates,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )
