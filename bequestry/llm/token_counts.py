"""Per-document token counts, computed without tokenising the whole corpus.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Each distinct pre-token in the corpus is encoded once, and its piece count is joined to the
per-document pre-token frequencies. Token id sequences are never built for whole documents.

The most frequent pre-tokens would be hot keys in that join. A size-limited table of them is
broadcast and joined map-side, so only the remaining rare pre-tokens are shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bequestry.functions.numbers import or_zero
from bequestry.llm.arrays import offsets_to_sequence_ids, run_offsets
from bequestry.llm.corpus import doc_id, text_or_empty
from bequestry.llm.pieces import SPACE_MARK, Vocabulary, pre_tokenize
from bequestry.llm.texts import to_list_array, iter_text_slices
from bequestry.operators.joins import lookup
from bequestry.storage.scratch import materialize

_COUNT_BATCH_BYTES = 1 << 23
_MAX_FREQUENT_BYTES = 64


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, frequent_limit: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size ``n_bytes`` and SentencePiece count ``n_tokens`` for each row.

    No special tokens are added, and special-token strings in a text are treated as ordinary text.
    Null and empty texts have zero tokens, and duplicate rows are counted separately. At most
    ``frequent_limit`` pre-tokens of up to 64 bytes are broadcast; this does not affect the result.
    """
    texts = documents.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        # The tokenizer does not distinguish its whitespace marker from a literal space.
        F.replace(text_or_empty(), F.lit(SPACE_MARK), F.lit(" ")).alias("text"),
    )
    cut_table = vocabulary.cut_table()
    lexicon = materialize(
        _with_piece_counts(_count_pre_tokens(texts, cut_table), vocabulary)
    )
    frequent = _collect_frequent_pre_tokens(lexicon, frequent_limit)
    partial_counts = materialize(_count_pretokens(texts, cut_table, frequent))

    rare = lookup(
        partial_counts.select("row", F.inline("rare")), lexicon, "pre_token", "inner"
    )
    rare_tokens = F.sum(F.col("frequency") * F.col("n_pieces")).alias("rare_tokens")
    return partial_counts.join(
        rare.groupBy("row").agg(rare_tokens), "row", "left"
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_tokens") + or_zero("rare_tokens")).alias("n_tokens"),
    )


def _count_pre_tokens(texts: DataFrame, cut_table: np.ndarray) -> DataFrame:
    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, text_slice in iter_text_slices(batches, _COUNT_BATCH_BYTES):
            counts = pre_tokenize(text_slice, cut_table)[0].to_arrow().value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])

    counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token binary, occurrences long"
    )
    return counts.groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))


def _with_piece_counts(pre_tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    serialized = vocabulary.serialized
    # An out-of-vocabulary sentinel character absorbs the space that the tokenizer prepends to a text.
    vocab_bytes = b"".join(
        vocabulary.spellings[piece] for piece in vocabulary.ordinary_ids
    )
    sentinel = next(
        char
        for code in range(1, 0xD800)
        if (char := chr(code).encode()) not in vocab_bytes
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=serialized)
        sentinel_length = len(model.encode(sentinel))
        for batch in batches:
            prefixed = [sentinel + token for token in batch["pre_token"].to_pylist()]
            counts = [
                len(ids) - sentinel_length
                for ids in model.encode(prefixed, num_threads=1)
            ]
            yield batch.append_column("n_pieces", pa.array(counts, pa.int64()))

    return pre_tokens.mapInArrow(
        encode, "pre_token binary, occurrences long, n_pieces long"
    )


def _collect_frequent_pre_tokens(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short pre-tokens, using a histogram to pick the frequency cutoff."""
    candidates = lexicon.where(F.length("pre_token") <= _MAX_FREQUENT_BYTES)
    frequency_bin = F.floor(4 * F.log2("occurrences"))
    selected_bins, running_total = [], 0
    for bin_id, count in sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + count) <= limit:
            selected_bins.append(bin_id)
    return (
        candidates.where(frequency_bin.isin(selected_bins))
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _count_pretokens(
    texts: DataFrame, cut_table: np.ndarray, frequent: pa.Table
) -> DataFrame:
    """Sum each row's ``n_tokens`` over frequent pre-tokens, and list ``rare`` pre-token frequencies.

    The ``row`` ids are stable only after the result is materialized.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_slice in iter_text_slices(batches, _COUNT_BATCH_BYTES):
            pre_tokens, row_offsets = pre_tokenize(text_slice, cut_table)
            encoded = pre_tokens.to_arrow().dictionary_encode()
            packed_keys = np.sort(
                offsets_to_sequence_ids(row_offsets) << 32 | encoded.indices.to_numpy()
            )
            runs = run_offsets(packed_keys)
            packed_keys = packed_keys[runs[:-1]]
            frequency = np.diff(runs)
            row_idx = packed_keys >> 32
            token_idx = packed_keys & 0xFFFFFFFF

            lookup_idx = pc.index_in(encoded.dictionary, frequent_bc.value["pre_token"])
            n_pieces = (
                frequent_bc.value["n_pieces"]
                .take(lookup_idx)
                .fill_null(0)
                .to_numpy()[token_idx]
            )
            n_tokens = np.bincount(row_idx, frequency * n_pieces, len(batch)).astype(
                np.int64
            )
            rare_idx = np.flatnonzero(n_pieces == 0)
            fields = [encoded.dictionary.take(token_idx[rare_idx]), frequency[rare_idx]]
            rare = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
            rare_lists = to_list_array(
                rare, np.searchsorted(row_idx[rare_idx], np.arange(len(batch) + 1))
            )
            result = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )
            yield result.append_column("rare", rare_lists)

    rare_type = "array<struct<pre_token: binary, frequency: long>>"
    schema = f"doc_id long, n_bytes long, n_tokens long, rare {rare_type}"
    return texts.mapInArrow(count_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
