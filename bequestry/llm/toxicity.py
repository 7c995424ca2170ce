"""A fastText-style bag-of-subwords toxicity classifier.

Each word is represented by itself and its character n-grams. A text's vector is the average of
their embeddings, and a linear softmax layer maps it to two class probabilities (Joulin et al., "Bag
of tricks for efficient text classification", 2017). A misspelt insult shares most of its n-grams
with the correct spelling, so it gets a similar vector.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    iter_batch_slices,
    concat_ranges,
    run_offsets,
    sequence_sums,
)
from bequestry.llm.corpus import doc_id, sizes, sample_training_texts, text_or_empty
from bequestry.llm.texts import ALPHANUMERIC, Texts, Words

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22

_SCORING_BATCH_BYTES = 1 << 21
# Counting subwords needs about 100 times as much memory as the input text.
_COUNTING_BATCH_BYTES = 1 << 18
# A subword gets an embedding if its lift (rate in toxic texts over rate in clean texts) is high
# enough and the difference is significant under a G-test (p < 0.001).
_MIN_LIFT, _MIN_EVIDENCE = 10, 10.83
_VOCABULARY_BOUNDS = (64, 200_000)
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-6


class _Bags(NamedTuple):
    """Texts as dictionary-encoded word sequences, with a bag of hashed subwords per distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    subwords: np.ndarray
    subword_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Bags":
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            words.offsets,
            *_hash_subwords(Texts.of(encoded.dictionary)),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text, or 1 if it has none."""
        per_word = np.diff(self.subword_offsets)
        return np.maximum(
            sequence_sums(per_word[self.words], self.word_offsets, np.int64), 1
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which is aligned with ``subwords``, for each text."""
        per_word = sequence_sums(values, self.subword_offsets, np.float64)
        return sequence_sums(per_word[self.words], self.word_offsets, np.float64)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-subword count matrix in COO format (rows, columns, counts)."""
        per_word = np.diff(self.subword_offsets)[self.words]
        subwords = self.subwords[
            concat_ranges(self.subword_offsets[self.words], per_word)
        ]
        packed_keys = np.sort(
            np.repeat(offsets_to_sequence_ids(self.word_offsets), per_word)
            << BUCKET_BITS
            | subwords
        )
        runs = run_offsets(packed_keys)
        return *np.divmod(packed_keys[runs[:-1]], 1 << BUCKET_BITS), np.diff(runs)

    def only(self, bucket_mask: np.ndarray) -> "_Bags":
        """Filter the bags to the subwords selected by a boolean mask over all hash buckets."""
        subword_mask = bucket_mask[self.subwords]
        offsets = lengths_to_offsets(subword_mask)[self.subword_offsets]
        return self._replace(
            subwords=self.subwords[subword_mask], subword_offsets=offsets
        )


def _hash_subwords(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased, space-padded word and its n-grams; return buckets and word offsets."""
    delimited = np.insert(words.data, words.offsets, ord(" ")).tobytes()
    encoded = delimited.decode(errors="replace").lower().encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32).astype(np.uint64)
    spaces = np.flatnonzero(code_points == ord(" "))
    size = len(code_points) - 1
    max_width = NGRAM_SIZES[-1]
    chars_left = np.repeat(spaces[1:], np.diff(spaces)) - np.arange(size) + 1

    hashes = np.zeros((size, len(NGRAM_SIZES) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    padded = np.pad(code_points, (0, max_width))
    rolling_hash = np.zeros(size, np.uint64)
    for width in range(1, max_width + 1):
        rolling_hash = (
            (rolling_hash ^ (rolling_hash >> 32)) + padded[width - 1 : width - 1 + size]
        ) * GOLDEN_RATIO_64
        if width in NGRAM_SIZES:
            hashes[:, NGRAM_SIZES.index(width)] = rolling_hash >> (64 - BUCKET_BITS)
            is_valid[:, NGRAM_SIZES.index(width)] = chars_left >= width
    word_hashes = sequence_sums(
        mix64(code_points[:-1] + chars_left.view(np.uint64) * GOLDEN_RATIO_64),
        spaces,
        np.uint64,
    )
    hashes[spaces[:-1], -1] = word_hashes >> (64 - BUCKET_BITS)
    is_valid[spaces[:-1], -1] = True
    per_word = 1 + sum(
        np.maximum(np.diff(spaces) + 2 - width, 0) for width in NGRAM_SIZES
    )
    return hashes[is_valid], lengths_to_offsets(per_word)


def _iter_subword_bags(column: pa.Array, batch_bytes: int) -> Iterator[_Bags]:
    for batch_slice in iter_batch_slices(Texts.of(column).offsets, batch_bytes):
        yield _Bags.of(Texts.of(column[batch_slice]))


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, given the logit difference."""
    return np.exp(-np.logaddexp(0, -margins))


class ToxicityModel(NamedTuple):
    """The ``embeddings`` of selected subword ``buckets`` (others are zero) and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3_000,
    max_bytes: int = 12_000_000,
    dimensions: int = 16,
    steps: int = 200,
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer on the ``toxic`` column of ``labels``.

    The training sample is capped at ``max_rows`` whole texts and ``max_bytes`` per class, and the
    two classes are weighted equally. Null labels and labels without a document are ignored, and a
    document with conflicting labels counts as toxic. If no subword discriminates between the
    classes, for example when one class is empty, the model gives every text a score near 0.
    """
    doc_labels = labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    labelled = sizes(documents, doc_id()).join(doc_labels, "doc_id")
    sample = sample_training_texts(documents, labelled, max_rows, max_bytes)
    return fit_toxicity_model(
        sample.get(False, []), sample.get(True, []), dimensions, steps
    )


def fit_toxicity_model(
    clean: list[bytes], toxic: list[bytes], dimensions: int = 16, steps: int = 200
) -> ToxicityModel:
    """Fit the model on in-memory texts by minimising cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(0)
    output = rng.normal(0, 1, (dimensions, 2))
    texts_by_class = [pa.array(texts, pa.binary()) for texts in (clean, toxic)]
    buckets = _select_discriminative_buckets(texts_by_class)
    if not len(buckets):
        return ToxicityModel(
            buckets, np.zeros((0, dimensions)), output, np.array([20.0, 0.0])
        )

    rows, columns, term_freqs = _build_averaging_matrix(texts_by_class, buckets)
    targets = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    sample_weights = np.where(targets, 0.5 / len(toxic), 0.5 / len(clean))

    embeddings = np.zeros((len(buckets), dimensions))
    bias = np.zeros(2)
    parameters = embeddings, output, bias
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    signs = np.array([-1.0, 1.0])
    for step in range(1, steps + 1):
        # Averaging commutes with the output layer, so the sparse products only need scalars.
        projection = output @ signs
        margins = np.bincount(
            rows, term_freqs * (embeddings @ projection)[columns], len(targets)
        )
        errors = sample_weights * (_softmax(margins + bias @ signs) - targets)
        bucket_gradients = np.bincount(columns, term_freqs * errors[rows], len(buckets))
        gradients = (
            np.outer(bucket_gradients, projection) + _WEIGHT_DECAY * embeddings,
            np.outer(bucket_gradients @ embeddings, signs) + _WEIGHT_DECAY * output,
            errors.sum() * signs,
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
            parameter -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return ToxicityModel(buckets, embeddings, output, bias)


def _select_discriminative_buckets(texts_by_class: list[pa.Array]) -> np.ndarray:
    """Select the subword buckets most significantly associated with the second (toxic) class.

    With few labels, embeddings for the other buckets would only overfit the training texts.
    """
    frequencies = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for class_frequencies, texts in zip(frequencies, texts_by_class):
        for _, subwords, counts in map(
            _Bags.counts, _iter_subword_bags(texts, _COUNTING_BATCH_BYTES)
        ):
            # Scale sublinearly: repeats within one text are weaker evidence than use across texts.
            np.add.at(class_frequencies, subwords, np.sqrt(counts, dtype=np.float32))
    totals = frequencies.sum(axis=1, dtype=np.float64, keepdims=True)
    if not totals.all():
        return np.zeros(0, np.int64)
    candidates = np.flatnonzero(
        frequencies[1] > frequencies[0] * np.float32(_MIN_LIFT * totals[1] / totals[0])
    )
    observed = frequencies[:, candidates]
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(observed.clip(1e-9) / expected)).sum(axis=0)
    vocab_size = np.clip(
        np.count_nonzero(g_statistic >= _MIN_EVIDENCE), *_VOCABULARY_BOUNDS
    )
    return np.sort(candidates[np.argsort(-g_statistic, kind="stable")[:vocab_size]])


def _build_averaging_matrix(
    texts_by_class: list[pa.Array], buckets: np.ndarray
) -> list[np.ndarray]:
    """Return each bucket's relative frequency in each text, in COO format (rows, columns, values)."""
    bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    chunks, row_offset = [], 0
    for bags in chain.from_iterable(
        _iter_subword_bags(texts, _COUNTING_BATCH_BYTES) for texts in texts_by_class
    ):
        rows, subwords, counts = bags.only(bucket_mask).counts()
        term_freqs = counts / bags.sizes()[rows]
        chunks.append(
            (row_offset + rows, np.searchsorted(buckets, subwords), term_freqs)
        )
        row_offset += len(bags.word_offsets) - 1
    return [np.concatenate(arrays) for arrays in zip(*chunks)]


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    bucket_weights = np.zeros(1 << BUCKET_BITS, np.float32)
    bucket_weights[model.buckets] = model.embeddings @ (
        model.output[:, 1] - model.output[:, 0]
    )
    for batch in batches:
        bag_batches = _iter_subword_bags(batch, _SCORING_BATCH_BYTES)
        margins = [
            bags.sums(bucket_weights[bags.subwords]) / bags.sizes()
            for bags in bag_batches
        ]
        yield pa.array(
            _softmax(np.concatenate([[], *margins]) + model.bias[1] - model.bias[0])
        )


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. A text with no words is scored by bias alone."""
    model_bc = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _score_batches(ToxicityModel(*model_bc.value), batches)

    return toxicity_score(text_or_empty())


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the whole text and a ``toxic`` flag for each row.

    A null text is treated as empty, and a text with no words is scored by the bias alone.
    """
    scored = documents.select(
        doc_id(), toxicity(documents.sparkSession, model).alias("score")
    )
    return scored.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below the threshold, with all columns and without a shuffle."""
    return documents.where(toxicity(documents.sparkSession, model) < threshold)
