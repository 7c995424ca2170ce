"""Finding benchmark passages in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, each with its offset in the window. A stretch
of a document that contains enough of the set must contain one of its few rarest shingles, the
prefix (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). So only
prefixes are joined to the corpus. A candidate must leave room for the whole window on both sides,
and is then verified word for word.

Rarity is counted over the whole corpus. Documents are never shuffled: a Bloom filter of bounded
size keeps the shingles that cannot join from leaving their task.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import rolling_hashes
from bequestry.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    text_or_empty,
)
from bequestry.llm.texts import ALPHANUMERIC, Texts, Words, iter_text_slices
from bequestry.operators.joins import lookup
from bequestry.storage.scratch import materialize

_NORMALIZATION_TABLE = bytes(
    b if letter else ord(" ") for b, letter in enumerate(ALPHANUMERIC)
).lower()
_HASH_BATCH_BYTES = 1 << 18
# 16 MB. Beyond two million shingles the filter lets more through to the join, and loses none.
_MAX_FILTER_WORDS = 1 << 21
# Where a hash holds the numbers of its bits in a word of the filter, and that of the word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12, 18), 24


class _Shingles(NamedTuple):
    """Some shingles of a batch: their hashes, their rows, and their first words."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find where documents hold ``window`` consecutive words of a benchmark item.

    ``benchmark`` has an ``item_id`` and a ``text``. An item with fewer words is one window, and an
    item without words has none. Words are runs of ASCII letters and digits and of anything beyond
    ASCII, with A-Z in lower case. A stretch as long as a window is an occurrence of it if it has
    at least ``min_containment`` of the window's shingles in their places; at 1, it is equal.

    Returns per row ``doc_id``, ``n_words``, ``n_hit`` (the words inside an occurrence), the sorted
    ``item_ids`` with an occurrence, and the ``KEY``. Null texts have no words. Rows that repeat
    both id and text get the same result. Repeated items count once, and an item without an id
    hits words but is not listed.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window, shingle_words)
    )
    windows = item_windows.drop("item_id").distinct()
    tokens = windows.select(
        "words", "width", F.posexplode("shingles").alias("offset", "shingle")
    )
    widths = sorted(
        width for (width,) in item_windows.select("width").distinct().collect()
    )

    texts = select_keyed_text(documents)
    rarity = _count_corpus_shingles(texts, widths, _build_bloom_filter(tokens))
    prefixes = materialize(_select_prefix_shingles(tokens, rarity, min_containment))
    probes = materialize(
        _build_probes(texts, widths, _build_bloom_filter(prefixes), window)
    )

    candidates = lookup(
        probes.where(F.col("shingle").isNotNull()), prefixes, "shingle", "inner"
    )
    occurrences = materialize(_verify_candidates(candidates, min_containment))
    hit_words = F.explode(F.sequence("start", F.col("start") + F.size("words") - 1))
    hits = (
        occurrences.select(*KEY_COLUMNS, hit_words)
        .distinct()
        .groupBy(KEY_COLUMNS)
        .count()
    )
    sources = item_windows.select("words", "item_id")
    items = lookup(occurrences, sources, "words", "inner").groupBy(KEY_COLUMNS)
    listed = items.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return lookup(
        probes.where(F.col("shingle").isNull()),
        hits.join(listed, KEY_COLUMNS),
        KEY_COLUMNS,
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("count", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *KEY_COLUMNS,
    )


def _tokenize(texts: Texts) -> Words:
    return Words.of(texts.translated(_NORMALIZATION_TABLE), ALPHANUMERIC)


def _split_words(excerpt: str) -> Column:
    return F.split(F.col(excerpt).cast("string"), " +")


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """Each item's windows: their ``words``, and their ``shingles`` of ``width`` words, in order."""

    def slide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            words = _tokenize(texts)
            hashes = words.hashes()
            sizes = np.minimum(words.counts, window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                starts = words.window_starts(size)
                width = min(shingle_words, size)
                row = np.searchsorted(words.offsets, starts, "right") - 1
                starts = starts[sizes[row] == size]
                row = row[sizes[row] == size]
                spelled = words.texts.excerpts(
                    words.starts[starts], words.ends[starts + size - 1]
                )
                shingles = rolling_hashes(hashes, width)[
                    starts[:, None] + range(size - width + 1)
                ]
                yield pa.record_batch(
                    {
                        "item_id": rows["item_id"].take(row),
                        "words": pa.array(spelled, pa.binary()),
                        "width": np.full(len(row), width, np.int32),
                        "shingles": list(shingles.view(np.int64)),
                    }
                )

    items = benchmark.select("item_id", text_or_empty())
    schema = (
        f"item_id {items.dtypes[0][1]}, words binary, width int, shingles array<long>"
    )
    return items.mapInArrow(slide, schema).withColumn("words", _split_words("words"))


def _build_bloom_filter(tokens: DataFrame) -> Broadcast:
    """A filter with one 64-bit word for each ``shingle``, up to a fixed size."""
    size = min(1 << max(tokens.count().bit_length(), 16), _MAX_FILTER_WORDS)
    word = F.shiftrightunsigned("shingle", _WORD_FIELD).bitwiseAND(size - 1)
    bits = " | ".join(
        f"shiftleft(1L, int(shingle >>> {field} & 63))" for field in _BIT_FIELDS
    )
    places, values = tokens.groupBy(word).agg(F.bit_or(F.expr(bits))).toArrow().columns
    words = np.zeros(size, np.int64)
    words[places.to_numpy()] = values.to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(words)


def _filter_shingles(
    words: Words, widths: Sequence[int], bloom: np.ndarray
) -> Iterator[_Shingles]:
    """For each width, the shingles that the filter does not rule out."""
    word_hashes = words.hashes()
    for width in widths:
        hashes = rolling_hashes(word_hashes, width).view(np.int64)
        held = bloom.take(hashes >> _WORD_FIELD & (len(bloom) - 1))
        starts = np.flatnonzero(held)
        for field in _BIT_FIELDS:
            starts = starts[held[starts] >> (hashes[starts] >> field & 63) & 1 == 1]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        inside = starts + width <= words.offsets[rows + 1]
        yield _Shingles(hashes[starts[inside]], rows[inside], starts[inside])


def _count_corpus_shingles(
    texts: DataFrame, widths: Sequence[int], bloom: Broadcast
) -> DataFrame:
    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, portion in iter_text_slices(batches, _HASH_BATCH_BYTES):
            for found in _filter_shingles(_tokenize(portion), widths, bloom.value):
                shingles, counts = np.unique_counts(found.hashes)
                yield pa.record_batch({"shingle": shingles, "frequency": counts})

    tallies = texts.select("text").mapInArrow(tally, "shingle long, frequency long")
    return tallies.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _max_missing_shingles(min_containment: float) -> Column:
    shingles = F.size("words") - F.col("width") + 1
    return shingles - F.greatest(
        F.ceil(shingles * min_containment - 1e-9), F.lit(1)
    ).cast("int")


def _select_prefix_shingles(
    tokens: DataFrame, rarity: DataFrame, min_containment: float
) -> DataFrame:
    """The rarest shingles of each window, one more of them than an occurrence may lack."""
    rated = tokens.join(rarity, "shingle", "left").fillna(0, ["frequency"])
    by_rarity = F.array_sort(F.collect_list(F.struct("frequency", "shingle", "offset")))
    ordered = rated.groupBy("words", "width").agg(by_rarity.alias("tokens"))
    prefix = F.slice("tokens", 1, _max_missing_shingles(min_containment) + 1)
    return ordered.select("words", "width", F.inline(prefix)).where("frequency > 0")


def _build_probes(
    texts: DataFrame, widths: Sequence[int], bloom: Broadcast, window: int
) -> DataFrame:
    """One row per document, and one for each of its shingles that may be in a prefix.

    Those have their ``position`` and the words around it: a ``context`` from ``context_start`` on.
    """
    details = {
        "shingle": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
    }
    details["context"] = pa.binary()

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, portion in iter_text_slices(batches, _HASH_BATCH_BYTES):
            words = _tokenize(portion)
            rows = rows.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            names = [*rows.column_names, *details]
            blanks = [pa.nulls(len(rows), kind) for kind in details.values()]
            found = [pa.record_batch([*rows.columns, *blanks], names)]
            for hashes, row, at in _filter_shingles(words, widths, bloom.value):
                base = words.offsets[row]
                first = np.maximum(at - window + 1, base)
                last = np.minimum(at + window, words.offsets[row + 1]) - 1
                context = words.texts.excerpts(words.starts[first], words.ends[last])
                columns = [
                    hashes,
                    at - base,
                    first - base,
                    pa.array(context, pa.binary()),
                ]
                found.append(
                    pa.record_batch([*rows.take(row).columns, *columns], names)
                )
            yield pa.concat_batches(found)

    schema = (
        "n_words long, shingle long, position long, context_start long, context binary"
    )
    return texts.mapInArrow(probe, f"doc_id long, {KEY_SCHEMA}, {schema}")


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """The ``start`` and window ``words`` of the candidates that are occurrences."""
    size = F.size("words")
    width = F.col("width")
    start = F.col("start")
    bounded = (
        candidates.withColumn("start", F.col("position") - F.col("offset"))
        .where((size <= F.col("n_words")) & start.between(0, F.col("n_words") - size))
        .withColumn("first", (start - F.col("context_start") + 1).cast("int"))
    )
    agrees = F.zip_with(
        F.slice(_split_words("context"), "first", size), "words", lambda a, b: a == b
    )
    # Generating the comparison as a row keeps it from being redone for each shingle.
    compared = bounded.withColumn("agrees", F.explode(F.array(agrees)))
    missed = F.filter(
        F.sequence(F.lit(1), size - width + 1),
        lambda offset: F.array_contains(F.slice("agrees", offset, width), False),
    )
    return compared.where(
        F.size(missed) <= _max_missing_shingles(min_containment)
    ).select(*KEY_COLUMNS, "start", "words")
