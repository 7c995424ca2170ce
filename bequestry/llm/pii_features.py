"""Generate candidate PII segments and extract their segment-level features."""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from bequestry.llm.arrays import GOLDEN_RATIO_64, merge_spans, mix64, concat_ranges
from bequestry.llm.pii_patterns import luhn_sum
from bequestry.llm.semi_markov import FEATURE_BITS, Candidates

MAX_ENTITY_TOKENS = 16
# Every entity contains or directly follows a signal: a digit, a literal or obfuscated "@", a
# spelled-out "dot", a title, or a phrase like "name is". The regex is valid in both Python and RE2.
SIGNAL_PATTERN = r"[0-9@]|[\[({] ?(?:at|AT) ?[\])}]| (?:dot|DOT) |(?:Mrs?|Ms|Dr|Prof)\.? |[Nn]ame(?: is|:) "

_SIGNAL_RE = re.compile(SIGNAL_PATTERN)
_TOKEN_RE = re.compile(r"[^\W_]+|\S")
# Number of context tokens on each side of a segment that are used for its features.
_CONTEXT_TOKENS = 3
_MARGIN_TOKENS = MAX_ENTITY_TOKENS + _CONTEXT_TOKENS
# Longer runs of signals are decoded in overlapping windows, each owning this many tokens.
_MAX_WINDOW_TOKENS = 256


class TokenWindow(NamedTuple):
    """A window of consecutive tokens that owns the entities starting in the ``own`` range."""

    text: str
    spans: list[tuple[int, int]]
    signals: np.ndarray
    own: range


def iter_token_windows(text: str) -> Iterator[TokenWindow]:
    """Yield token windows covering every region that may contain an entity, plus its context."""
    signal_offsets = [match.end() - 1 for match in _SIGNAL_RE.finditer(text)]
    spans = (
        [token.span() for token in _TOKEN_RE.finditer(text)] if signal_offsets else []
    )
    ends = [end for _, end in spans]
    signal_indices = np.unique(
        [bisect_left(ends, offset + 1) for offset in signal_offsets]
    ).astype(np.int64)
    signals = np.zeros(len(spans) + 1, bool)
    signals[signal_indices] = True
    starts, stops = merge_spans(
        signal_indices - _MARGIN_TOKENS, signal_indices + _MARGIN_TOKENS + 1
    )
    for start, stop in zip(
        starts.clip(0).tolist(), stops.clip(max=len(spans)).tolist()
    ):
        for owned_start in range(start, stop, _MAX_WINDOW_TOKENS):
            window = slice(
                max(owned_start - _MARGIN_TOKENS, start),
                min(owned_start + _MAX_WINDOW_TOKENS + _MARGIN_TOKENS, stop),
            )
            local_start = owned_start - window.start
            yield TokenWindow(
                text,
                spans[window],
                signals[window],
                range(local_start, local_start + _MAX_WINDOW_TOKENS),
            )


class _Token(NamedTuple):
    """Numeric attributes for feature extraction: scalars for one token, or arrays for many."""

    word: int
    shape: int
    sort: int
    digits: int
    luhn_even: int
    luhn_odd: int
    over_byte: int
    is_word: int
    is_at: int
    is_dot: int

    @classmethod
    def of(cls, token: str) -> "_Token":
        word, digits = token.lower(), ""
        if token.isascii() and token.isdigit():
            digits, token_class = token, "9"
            shape = f"9x{min(len(token), 20)}"
            word = shape + ("0" if token[0] == "0" else "")
        elif not token.isalnum() or word in ("at", "dot"):
            shape = token_class = word
        elif token.isalpha():
            token_class, shape = "a", (
                "Aa" if token.istitle() else "A" if token.isupper() else "a"
            )
        else:
            word = shape = "a9" if len(token) <= 12 else "a9a9"
            token_class = "a"
        return cls(
            *(zlib.crc32(value.encode()) for value in (word, shape, token_class)),
            len(digits),
            luhn_sum(digits[-20:]),
            luhn_sum(digits[-20:] + "0"),
            (len(digits), digits) > (3, "255"),
            token_class == "a",
            word in ("@", "at"),
            word in (".", "dot"),
        )


def _build_token_arrays(
    windows: Sequence[TokenWindow], padded_length: int
) -> tuple[_Token, np.ndarray, np.ndarray]:
    """Return padded arrays of tokens, preceding gaps (0 none, 1 space, 2 newline) and signals."""
    vocab: dict[str, int] = {}
    token_ids, gaps = [], []
    for text, spans, _, _ in windows:
        token_ids += [
            vocab.setdefault(text[start:end], len(vocab)) for start, end in spans
        ]
        prev_chars = [text[start - 1] if start else "\n" for start, _ in spans]
        gaps += [char.isspace() + (char == "\n") for char in prev_chars]
    lengths = np.array([len(window.spans) for window in windows])
    positions = concat_ranges(
        np.arange(len(windows)) * padded_length + _CONTEXT_TOKENS, lengths
    )
    table = np.zeros((len(_Token._fields) + 2, len(windows) * padded_length), np.uint64)
    table[:-2, positions] = np.array(list(map(_Token.of, vocab)), np.uint64)[
        token_ids
    ].T
    table[-2] = 2
    table[-2:, positions] = gaps, np.concatenate([window.signals for window in windows])
    return _Token(*table[:-2]), table[-2], table[-1]


def extract_candidates(windows: Sequence[TokenWindow]) -> Candidates:
    """Return the candidate segments that contain a signal, with their hashed features.

    Windows are padded to one token more than the longest, so each one ends outside an entity.
    """
    token_counts = np.array([len(window.spans) for window in windows])
    padded_length = token_counts.max() + 1 + 2 * _CONTEXT_TOKENS
    tokens, gaps, signals = _build_token_arrays(windows, padded_length)

    positions = np.arange(len(signals))
    signal_distance = positions - np.maximum.accumulate(
        np.where(signals, positions, -padded_length)
    )
    ends = np.arange(token_counts.max() + 1)[:, None]
    extents = np.arange(MAX_ENTITY_TOKENS)
    signal_distance = signal_distance.reshape(-1, padded_length, 1)[
        :, _CONTEXT_TOKENS:-_CONTEXT_TOKENS
    ]
    allowed = (
        (signal_distance <= extents)
        & (extents <= ends)
        & (ends < token_counts[:, None, None])
    )
    window_idx, last, extent = np.nonzero(allowed)
    last = last + window_idx * padded_length + _CONTEXT_TOKENS
    first, length = last - extent, extent + 1

    def segment_sum(values: np.ndarray, skip: int = 0) -> np.ndarray:
        prefix_sums = np.cumsum(values, dtype=np.uint64)
        return prefix_sums[last] - prefix_sums[first - 1 + skip]

    def segment_hash(values: np.ndarray) -> np.ndarray:
        """Hash each segment's values together with the gaps between them."""
        hashes, values_with_gaps = [values], values + gaps
        for _ in range(MAX_ENTITY_TOKENS - 1):
            hashes.append(np.roll(hashes[-1], 1) * GOLDEN_RATIO_64 + values_with_gaps)
        return np.stack(hashes)[extent, last]

    n_digits = segment_sum(tokens.digits)
    n_words = segment_sum(tokens.is_word)
    n_numbers = segment_sum(tokens.digits > 0)
    is_odd = np.cumsum(tokens.digits) % 2 == 1
    # Which digits the Luhn checksum doubles depends on how many follow them in the segment.
    luhn_sums = [
        segment_sum(np.where(is_odd == parity, tokens.luhn_even, tokens.luhn_odd))
        for parity in (0, 1)
    ]
    is_card = (
        (np.where(is_odd[last], luhn_sums[1], luhn_sums[0]) % 10 == 0)
        & (n_digits >= 13)
        & (n_digits <= 19)
    )
    shape_hash = segment_hash(tokens.shape)
    class_hash = segment_hash(tokens.sort)
    latest_word_idx = np.maximum.accumulate(np.where(tokens.is_word, positions, 0))
    prev_word_idx = latest_word_idx[first - 1]
    context_words = [
        tokens.word[idx] * (idx >= first - _CONTEXT_TOKENS)
        for idx in (prev_word_idx, latest_word_idx[prev_word_idx - 1])
    ]
    left_adjacent = (gaps[first] == 0) * (
        tokens.sort[first - 1] + (gaps[first - 1] == 0)
    )
    right_adjacent = (gaps[last + 1] == 0) * (
        tokens.sort[last + 1] + (gaps[last + 2] == 0)
    )
    feature_templates = [
        (shape_hash,),
        (class_hash,),
        (shape_hash, is_card, segment_sum(tokens.over_byte) > 0),
        (length,),
        (n_digits.clip(max=24), n_words > 0, is_card),
        (n_numbers, n_words, segment_sum(tokens.over_byte) > 0),
        (
            segment_sum(tokens.is_at),
            segment_sum(tokens.is_dot).clip(max=4),
            n_words > 0,
        ),
        (segment_sum(gaps > 0, skip=1), segment_sum(gaps > 1, skip=1) > 0, n_words > 0),
        (segment_sum(tokens.is_word & np.roll(tokens.is_word, 1), skip=1),),
        (tokens.word[first],),
        (tokens.word[last],),
        (tokens.shape[first], tokens.shape[last]),
        (tokens.sort[first], gaps[first + 1], tokens.sort[first + 1], length > 1),
        (tokens.sort[last], gaps[last], tokens.sort[last - 1], length > 1),
        (tokens.shape[first - 1], gaps[first]),
        (tokens.shape[last + 1], gaps[last + 1]),
        (left_adjacent, (gaps[first] + gaps[first - 1] == 0) * tokens.sort[first - 2]),
        (
            right_adjacent,
            (gaps[last + 1] + gaps[last + 2] == 0) * tokens.sort[last + 2],
        ),
        (context_words[0],),
        (context_words[1],),
        (context_words[0], class_hash),
        (length > 0,),
    ]
    features = np.empty((len(feature_templates), len(first)), np.int32)
    for template_idx, components in enumerate(feature_templates):
        hashes = np.full(len(first), template_idx + 1, np.uint64)
        for component in components:
            hashes = hashes * GOLDEN_RATIO_64 + component.astype(np.uint64)
        features[template_idx] = mix64(hashes) >> (64 - FEATURE_BITS)
    return Candidates(allowed, features.T)
