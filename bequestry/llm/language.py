"""Language identification by cross-parsing.

A text is greedily parsed into the longest phrases that occur in a language's sample. The number of
phrases times the logarithm of the sample length estimates the bits needed to encode the text with
that sample (Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993).
The language that needs the fewest bits is selected. Longest matches are found with a suffix
automaton.
"""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bequestry.llm.arrays import lengths_to_offsets, sequence_sums
from bequestry.llm.corpus import (
    doc_id,
    sizes,
    sample_training_texts,
    valid_utf8_text,
    text_or_empty,
)
from bequestry.llm.texts import Texts, iter_text_slices

UNDETERMINED_LANGUAGE = "und"

# Texts are split into segments of this length so parsing vectorizes over thousands of segments
# regardless of text length. This truncates one phrase per segment, equally for all languages.
SEGMENT_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_PARSE_BATCH_BYTES = 1 << 22
_PASSAGE_BYTES = 128
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


class Automaton(NamedTuple):
    """A sample's suffix automaton as a transition table, where a mismatch starts a new phrase.

    ``symbols`` maps bytes to table columns. Each entry in ``moves`` is twice the offset of the next
    state's row, plus 1 if the byte starts a phrase.
    """

    symbols: bytes
    moves: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> "Automaton":
        alphabet = sorted(set(sample))
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        symbols = np.full(256, unknown, np.uint8)
        symbols[[*alphabet, _PADDING_BYTE]] = [*range(unknown), padding]
        next_states = _build_suffix_automaton(
            sample.translate(symbols.tobytes()), width
        )
        transitions = np.where(
            next_states > 0, 2 * width * next_states, 2 * width * next_states[0] + 1
        )
        transitions[0] |= 1
        transitions[:, padding] = 0
        return cls(symbols.tobytes(), transitions.ravel(), len(sample))

    def phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        encoded = np.frombuffer(segments.tobytes().translate(self.symbols), np.uint8)
        states, counts = np.zeros((2, segments.shape[1]), np.int32)
        for symbols in encoded.reshape(segments.shape):
            transitions = self.moves.take(states + symbols)
            counts += transitions & 1
            states = transitions >> 1
        return counts


def _build_suffix_automaton(sample: bytes, width: int) -> np.ndarray:
    """Return the next state for each (state, symbol), or 0 (the start state) if there is none."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = edges[state][symbol]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[next_state]))
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(symbol) == next_state:
                edges[state][symbol] = clone
                state = suffix_links[state]
    table = np.zeros((len(edges), width), np.int32)
    for row, out_edges in zip(table, edges):
        for symbol, target in out_edges.items():
            row[symbol] = target
    return table


def _normalize_texts(column: pa.Array) -> Texts:
    """Lowercase texts and collapse each run of non-letter ASCII characters into one space."""
    texts = Texts.of(pc.utf8_lower(column)).translated(_LETTERS_ONLY_TABLE)
    is_repeated_space = np.zeros(len(texts.data) + 1, bool)
    is_space = texts.data == ord(" ")
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[texts.offsets] = False
    return texts.without(is_repeated_space[:-1])


def count_phrases(texts: Texts, automata: Iterable[Automaton]) -> np.ndarray:
    """Return phrase counts as a matrix of shape (texts, automata)."""
    padding = -texts.lengths % SEGMENT_BYTES
    padded = np.insert(texts.data, np.repeat(texts.offsets[1:], padding), _PADDING_BYTE)
    segments = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)
    counts = np.stack([automaton.phrases(segments) for automaton in automata], axis=1)
    return sequence_sums(
        counts, lengths_to_offsets((texts.lengths + padding) // SEGMENT_BYTES), np.int64
    )


def _sample(texts: list[bytes], max_bytes: int) -> bytes:
    """Sample short passages from across the texts so that no single topic dominates."""
    joined = _normalize_texts(pa.array([b" ".join(texts)], pa.string())).data.tobytes()
    passages = {
        joined[start : start + _PASSAGE_BYTES]
        for start in range(0, len(joined), _PASSAGE_BYTES)
    }
    return b"".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:max_bytes]


def train_language_model(
    documents: DataFrame, sample_bytes: int = 1 << 15, max_rows: int = 500
) -> dict[str, Automaton]:
    """Build one automaton for each non-null ``lang`` that has a text containing a letter.

    Training data is bounded. For each language, at most ``max_rows`` texts totaling 16 times
    ``sample_bytes`` are sampled, and the automaton is built from ``sample_bytes`` of their
    passages. It has fewer than two states per byte, or about 7 MB for an alphabetic script.
    """
    docs_with_letters = documents.where(text_or_empty().rlike(_LETTER_PATTERN))
    labeled_sizes = sizes(
        docs_with_letters, F.col("lang").cast("string").alias("label")
    )
    texts_by_lang = sample_training_texts(
        documents, labeled_sizes, max_rows, 16 * sample_bytes
    )
    return {
        lang: Automaton.of(_sample(texts, sample_bytes))
        for lang, texts in texts_by_lang.items()
    }


def identify_languages(
    documents: DataFrame, model: Mapping[str, Automaton]
) -> DataFrame:
    """Return ``doc_id``, ``language``, a ``score`` from 0 to 1, and ``bits_per_byte`` for each row.

    The score is the softmax probability of the predicted language, with differences in encoding
    cost scaled by their expected random variation. Ties are broken by language name. Texts that
    are null or have no letters get ``und``, a score of 0 and null ``bits_per_byte``, as do all
    texts if the model is empty.
    """
    languages = sorted(model)
    if not languages:
        defaults = {
            "language": UNDETERMINED_LANGUAGE,
            "score": 0.0,
            "bits_per_byte": F.expr("double(NULL)"),
        }
        return documents.select(
            doc_id(), *(F.lit(v).alias(name) for name, v in defaults.items())
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        [tuple(model[lang]) for lang in languages]
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(*fields) for fields in broadcast_model.value]
        bits_per_phrase = np.log2(
            [automaton.sample_bytes + 256 for automaton in automata]
        )
        for batch, _ in iter_text_slices(batches, _PARSE_BATCH_BYTES):
            texts = _normalize_texts(batch["text"])
            bits = count_phrases(texts, automata) * bits_per_phrase
            min_bits = bits.min(axis=1, keepdims=True)
            score = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits + 1)).sum(axis=1)
            is_identifiable = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "language": np.where(
                        is_identifiable,
                        np.take(languages, bits.argmin(axis=1)),
                        UNDETERMINED_LANGUAGE,
                    ),
                    "score": score * is_identifiable,
                    "bits_per_byte": pa.array(
                        min_bits[:, 0] / texts.lengths.clip(1), mask=~is_identifiable
                    ),
                }
            )

    has_letter = text_or_empty().rlike(_LETTER_PATTERN).alias("has_letter")
    schema = "doc_id long, language string, score double, bits_per_byte double"
    return documents.select(doc_id(), valid_utf8_text(), has_letter).mapInArrow(
        predict_batches, schema
    )
