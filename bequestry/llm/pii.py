"""Detect and mask personally identifiable information (PII).

Regexes match the standard formats. A semi-Markov conditional random field (CRF) covers the rest:
obfuscated email addresses, national phone numbers, card numbers adjacent to other digits, social
security numbers, dates of birth, street addresses, and names after a title. It scores whole spans
by shape, digit count, check digit and context, and predicts boundaries and PII kinds jointly.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bequestry.llm.corpus import doc_id, sizes, sample_training_texts, valid_utf8_text
from bequestry.llm.pii_examples import generate_synthetic_examples
from bequestry.llm.pii_features import (
    SIGNAL_PATTERN,
    TokenWindow,
    extract_candidates,
    iter_token_windows,
)
from bequestry.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from bequestry.llm.semi_markov import (
    Candidates,
    Segment,
    SegmentModel,
    fit_segment_model,
)
from bequestry.llm.texts import iter_text_slices

_TRAIN_BATCH_SIZE = 24
_DECODE_BATCH_SIZE = 96
_SCAN_BATCH_BYTES = 1 << 22
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def fit_tagger(
    examples: Iterable[tuple[str, Sequence[Span]]], epochs: int = 3
) -> SegmentModel:
    """Fit the tagger on texts with labeled PII spans, ignoring spans that are not candidates."""
    labeled_windows = [
        (window, spans)
        for text, spans in examples
        for window in iter_token_windows(text)
    ]
    labeled_windows.sort(key=lambda example: len(example[0].spans) // 8)
    batches = [
        _build_training_batch(*zip(*batch))
        for batch in batched(labeled_windows, _TRAIN_BATCH_SIZE)
    ]
    return fit_segment_model(batches, len(PII_KINDS) + 1, epochs)


def _build_training_batch(
    windows: Sequence[TokenWindow], labeled_spans: Sequence[Sequence[Span]]
) -> tuple[Candidates, list[Segment]]:
    candidates = extract_candidates(windows)
    entities = []
    for window_idx, (window, spans) in enumerate(zip(windows, labeled_spans)):
        starts, ends = zip(*window.spans)
        for kind, start, end in spans:
            if start in starts and end in ends:
                first, last = starts.index(start), ends.index(end)
                if last - first in np.flatnonzero(candidates.allowed[window_idx, last]):
                    entities.append(
                        Segment(window_idx, first, last + 1, PII_KINDS.index(kind) + 1)
                    )
    return candidates, entities


def train_tagger(
    documents: DataFrame, num_examples: int = 4_000, max_rows: int = 200
) -> SegmentModel:
    """Train the tagger on synthetic PII inserted between corpus words, so no labels are needed.

    The words come from a sample of at most ``max_rows`` texts and one megabyte.
    """
    sample = sample_training_texts(
        documents, sizes(documents, F.lit(0).alias("label")), max_rows, 1 << 20
    )
    return fit_tagger(
        generate_synthetic_examples(
            [text.decode() for text in sample.get(0, [])], num_examples
        )
    )


def predict_spans(model: SegmentModel, texts: Sequence[str]) -> list[list[Span]]:
    """Return the entity spans from the highest-scoring labeling of each text."""
    predictions: list[list[Span]] = [[] for _ in texts]
    windows = (
        (text_idx, window)
        for text_idx, text in enumerate(texts)
        for window in iter_token_windows(text)
    )
    for chunk in batched(windows, 16 * _DECODE_BATCH_SIZE):
        by_length = sorted(chunk, key=lambda item: len(item[1].spans))
        for batch in batched(by_length, _DECODE_BATCH_SIZE):
            for window_idx, first, end, label in model.decode(
                extract_candidates([item[1] for item in batch])
            ):
                text_idx, (_, spans, _, owned_range) = batch[window_idx]
                if first in owned_range:
                    predictions[text_idx].append(
                        Span(PII_KINDS[label - 1], spans[first][0], spans[end - 1][1])
                    )
    return predictions


def _merge_pattern_and_tagged_spans(
    text: str, tagged: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    """Return all regex spans plus non-overlapping tagged spans, sorted by kind and then start."""
    covered, spans = bytearray(len(text)), []
    for by_pattern, group in (
        (True, find_pattern_spans(text)),
        (False, sorted(tagged)),
    ):
        for kind, start, end in group:
            if by_pattern or not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end, by_pattern))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    documents: DataFrame, model: SegmentModel, mask: bool = False
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``) per row.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind in ``PII_KINDS``
    order, then by start. All regex matches are retained, and the model only adds spans that do not
    overlap them. If ``mask`` is set, the output also includes ``text`` with each span replaced by a
    placeholder such as ``<EMAIL>``. Null and empty texts have no spans, and rows are processed
    independently.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def detect_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, _SCAN_BATCH_BYTES):
            has_signal = pc.match_substring_regex(batch["text"], SIGNAL_PATTERN)
            texts = batch["text"].filter(has_signal).to_pylist()
            detected = list(
                map(
                    _merge_pattern_and_tagged_spans,
                    texts,
                    predict_spans(SegmentModel(*broadcast_model.value), texts),
                )
            )
            take_indices = np.cumsum(has_signal) * np.asarray(has_signal)
            spans = pa.array([[], *detected], pa.list_(_SPAN_TYPE)).take(take_indices)
            columns = {"doc_id": batch["doc_id"], "spans": spans}
            if mask:
                masked = pa.array(
                    list(map(_mask_spans, texts, detected)), batch["text"].type
                )
                columns["text"] = pc.replace_with_mask(
                    batch["text"], has_signal, masked
                )
            yield pa.record_batch(columns)

    spans_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    schema = f"doc_id long, spans {spans_type}" + (", text string" if mask else "")
    return documents.select(doc_id(), valid_utf8_text()).mapInArrow(
        detect_partition, schema
    )
