"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", 2002)."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bequestry.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, select_keyed_text
from bequestry.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from bequestry.llm.texts import iter_text_slices
from bequestry.operators.graph import connected_components
from bequestry.operators.joins import lookup
from bequestry.storage.scratch import materialize

HASH_SEED = 42

# Small enough that a batch's per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's int64 SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces; duplicates are counted. A text
    with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    ngrams = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, the ``KEY_COLUMNS`` and the full text's ``fingerprint`` for each row."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_text_slices(batches):
            texts = rows["text"].cast(pa.binary()).to_pylist()
            fingerprints = pa.array(
                [simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield rows.drop_columns("text").append_column("fingerprint", fingerprints)

    return select_keyed_text(documents).mapInArrow(
        fingerprint_batches, f"doc_id long, {KEY_SCHEMA}, fingerprint long"
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents transitively, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest
    id in its connected component), ``kept`` (whether it is the document with that id) and the
    ``KEY_COLUMNS``. Only distinct fingerprints are searched, so exact duplicates add no edges. Null
    and blank texts have fingerprint 0 and are matched like any other text. Rows with the same id
    and text get the same result, and ``component_id`` is null only if all ids in the component are.
    """
    fingerprinted = materialize(fingerprint_documents(documents, shingle_words))
    row_key = F.struct(*KEY_COLUMNS, "doc_id")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(row_key).alias("first"))
    )
    components = connected_components(find_hamming_edges(distinct, max_distance))
    membership = components.select(F.col("node").alias("fingerprint"), "component")
    clustered = materialize(distinct.join(membership, "fingerprint"))
    canonical_by_component = clustered.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_by_fingerprint = lookup(
        clustered, canonical_by_component, "component"
    ).select("fingerprint", "keeper")
    resolved = distinct.join(canonical_by_fingerprint, "fingerprint", "left").select(
        "fingerprint", F.coalesce("keeper", "first").alias("keeper")
    )
    return lookup(fingerprinted, materialize(resolved), "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("keeper") == row_key).alias("kept"),
        *KEY_COLUMNS,
    )
