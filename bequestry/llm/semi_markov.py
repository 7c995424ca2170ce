"""A batched semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a sequence into segments of bounded length and assigns each a label. Its score
is the sum of the segment feature weights and the label transition weights, so a feature can
describe a whole segment. Label 0 marks a single token outside any entity.

Segment arrays are indexed by (sequence, last token, length - 1).
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 17

_LOG_ZERO = np.float32(-1e4)
_LEARNING_RATE = 0.3


class Candidates(NamedTuple):
    """A mask of candidate entity segments, with one row of hashed ``features`` per candidate."""

    allowed: np.ndarray
    features: np.ndarray


class Segment(NamedTuple):
    sequence: int
    start: int
    end: int
    label: int


class SegmentModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return the score of every segment for every label."""
        scores = np.full((*candidates.allowed.shape, len(self.transitions)), _LOG_ZERO)
        scores[candidates.allowed] = sum(
            self.weights[column] for column in candidates.features.T
        )
        scores[..., 0] = _LOG_ZERO
        scores[:, :, 0, 0] = 0
        return scores

    def decode(self, candidates: Candidates) -> Iterator[Segment]:
        """Yield each sequence's entities, using joint Viterbi decoding of boundaries and labels."""
        scores = self.scores(candidates)
        alpha_end, alpha_start = _forward(scores, self.transitions, np.max)
        sequences, labels = np.arange(len(scores)), alpha_end[:, -1].argmax(axis=1)
        ends = np.full(len(scores), scores.shape[1])
        lengths = np.arange(1, scores.shape[2] + 1)
        while len(sequences):
            starts = ends[:, None] - lengths
            prefix_scores = alpha_start[
                sequences[:, None], starts.clip(0), labels[:, None]
            ]
            path_scores = np.where(
                starts >= 0,
                prefix_scores + scores[sequences, ends - 1, :, labels],
                -np.inf,
            )
            starts = ends - 1 - path_scores.argmax(axis=1)
            entities = np.stack([sequences, starts, ends, labels], axis=1)[labels > 0]
            yield from map(Segment._make, entities.tolist())
            labels = (
                alpha_end[sequences, starts] + self.transitions[:, labels].T
            ).argmax(axis=1)
            sequences, ends, labels = (
                values[starts > 0] for values in (sequences, starts, labels)
            )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        _clipped_exp(values - max_values).sum(axis=axis)
    ) + max_values.squeeze(axis)


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Exponentiate log-probabilities, clipping them to avoid slow subnormal floats."""
    return np.exp(values.clip(-30, 0))


def _forward(
    scores: np.ndarray, transitions: np.ndarray, reduce_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward scores for ending and for starting each label at each token boundary."""
    batch_size, seq_len, max_segment_len, num_labels = scores.shape
    alpha_end = np.full((batch_size, seq_len + 1, num_labels), _LOG_ZERO)
    alpha_start = alpha_end.copy()
    alpha_end[:, 0, 0] = 0
    for pos in range(seq_len):
        alpha_start[:, pos] = reduce_fn(
            alpha_end[:, pos, :, None] + transitions, axis=1
        )
        path_scores = (
            alpha_start[:, pos::-1][:, :max_segment_len] + scores[:, pos, : pos + 1]
        )
        alpha_end[:, pos + 1] = reduce_fn(path_scores, axis=1)
    return alpha_end, alpha_start


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each labelled segment and expected transition counts."""
    alpha_end, alpha_start = _forward(scores, transitions, _logsumexp)
    segment_probs, transition_counts, start_probs = map(
        np.zeros_like, (scores, transitions, alpha_start)
    )
    max_segment_len = scores.shape[2]
    end_probs = _clipped_exp(
        alpha_end[:, -1] - _logsumexp(alpha_end[:, -1], axis=1)[:, None]
    )
    for pos in reversed(range(scores.shape[1])):
        path_scores = (
            alpha_start[:, pos::-1][:, :max_segment_len] + scores[:, pos, : pos + 1]
        )
        segment_probs[:, pos, : pos + 1] = end_probs[:, None] * _clipped_exp(
            path_scores - alpha_end[:, pos + 1, None]
        )
        start_probs[:, pos::-1][:, :max_segment_len] += segment_probs[:, pos, : pos + 1]
        transition_probs = _clipped_exp(
            alpha_end[:, pos, :, None] + transitions - alpha_start[:, pos, None]
        )
        transition_probs *= start_probs[:, pos, None]
        transition_counts += transition_probs.sum(axis=0)
        end_probs = transition_probs.sum(axis=2)
    return segment_probs, transition_counts


def fit_segment_model(
    batches: Sequence[tuple[Candidates, Sequence[Segment]]],
    num_labels: int,
    epochs: int,
) -> SegmentModel:
    """Maximise the conditional likelihood of the given entities using Adagrad."""
    shapes = [(1 << FEATURE_BITS, num_labels), (num_labels, num_labels)]
    model = SegmentModel(*(np.zeros(shape, np.float32) for shape in shapes))
    accumulators = SegmentModel(*(np.full(shape, 0.1, np.float32) for shape in shapes))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            features, *gradients = _compute_gradients(model, *batches[batch_index])
            for weights, sum_squares, rows, gradient in zip(
                model, accumulators, (features, ...), gradients
            ):
                sum_squares[rows] += gradient**2
                weights[rows] -= _LEARNING_RATE * gradient / np.sqrt(sum_squares[rows])
    return model


def _compute_gradients(
    model: SegmentModel, candidates: Candidates, entities: Sequence[Segment]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return active features, and feature and transition gradients (expected - observed counts)."""
    score_gradient, transition_gradient = compute_marginals(
        model.scores(candidates), model.transitions
    )
    gold_labels = np.zeros((len(score_gradient), score_gradient.shape[1] + 1), np.int64)
    is_start = np.ones(score_gradient.shape[:2], bool)
    for sequence, start, end, label in entities:
        score_gradient[sequence, end - 1, end - start - 1, label] -= 1
        gold_labels[sequence, start + 1 : end + 1] = label
        is_start[sequence, start + 1 : end] = False
    np.subtract.at(
        transition_gradient,
        (gold_labels[:, :-1][is_start], gold_labels[:, 1:][is_start]),
        1,
    )

    errors = score_gradient[candidates.allowed]
    errors[:, 0] = 0
    has_error = np.abs(errors).max(axis=1, initial=0) > 1e-4
    features, inverse = np.unique(candidates.features[has_error], return_inverse=True)
    feature_gradient = np.zeros((len(features), errors.shape[1]), np.float32)
    np.add.at(feature_gradient, inverse, errors[has_error, None])
    return features, feature_gradient, transition_gradient
