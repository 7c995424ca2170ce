"""Tests for PII patterns, the semi-Markov segment model and masking. All PII here is synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bequestry.llm.pii import detect_pii, fit_tagger, predict_spans
from bequestry.llm.pii_examples import generate_synthetic_examples
from bequestry.llm.pii_patterns import find_pattern_spans
from bequestry.llm.semi_markov import Candidates, SegmentModel, compute_marginals
from tests.llm import brute_force
from tests.llm.support import make_documents_df, prose

FRAGMENTS = [
    *"@.-+ (a1é",
    *"x.example 4111111111111111 255 256 007 1.2.3 555-0100".split(),
]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(generate_synthetic_examples([prose(1, 2000)], 4000))


@settings(max_examples=1500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == brute_force.find_pii_spans(text)


def test_patterns_run_in_linear_time_on_long_words_and_numbers():
    text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1 b@c.example@d.example"
    assert [text[start:end] for _, start, end in find_pattern_spans(text)] == [
        "b@c.example"
    ]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_exhaustive_enumeration(seed):
    num_tokens, max_segment_len, num_labels = 6, 3, 3
    rng = np.random.default_rng(seed)
    candidate_mask = (np.arange(max_segment_len) <= np.arange(num_tokens)[:, None])[
        None
    ]
    candidates = Candidates(candidate_mask, np.arange(candidate_mask.sum())[:, None])
    shapes = [(candidate_mask.sum(), num_labels), (num_labels, num_labels)]
    model = SegmentModel(
        *(rng.normal(size=shape).astype(np.float32) for shape in shapes)
    )
    scores = model.scores(candidates)

    def enumerate_labellings(start: int, prev_label: int):
        if start == num_tokens:
            yield 0.0, ()
        for end in range(start + 1, min(start + max_segment_len, num_tokens) + 1):
            for label in range(end - start > 1, num_labels):
                segment_score = scores[0, end - 1, end - start - 1, label]
                segment_score += model.transitions[prev_label, label]
                for score, rest in enumerate_labellings(end, label):
                    yield segment_score + score, ((0, start, end, label), *rest)

    labellings = list(enumerate_labellings(0, 0))
    assert sorted(model.decode(candidates)) == [
        segment for segment in max(labellings)[1] if segment[3]
    ]
    normalizer = sum(np.exp(score) for score, _ in labellings)
    expected_marginals = Counter()
    for score, segments in labellings:
        expected_marginals.update(dict.fromkeys(segments, np.exp(score) / normalizer))
    actual_marginals, _ = compute_marginals(scores, model.transitions)
    for (_, start, end, label), probability in expected_marginals.items():
        assert actual_marginals[0, end - 1, end - start - 1, label] == pytest.approx(
            probability, abs=1e-4
        )


def test_span_precision_and_recall_on_held_out_examples(tagger):
    texts, true_spans = zip(
        *generate_synthetic_examples([prose(2, 2000, 800)], 600, seed=1)
    )
    predicted_spans = predict_spans(tagger, texts)
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predicted_spans, true_spans)
    )
    assert (
        true_positives / sum(map(len, predicted_spans)) > 0.97
        and true_positives / sum(map(len, true_spans)) > 0.97
    )


def test_finds_all_spans_in_text_dense_with_phone_numbers(tagger):
    text = "call (415) 555-0132, " * 400
    spans = predict_spans(tagger, [text])[0]
    assert Counter(text[start:end] for _, start, end in set(spans)) == {
        "(415) 555-0132": 400
    }


def test_masks_pattern_and_model_spans_but_not_other_numbers(spark, tagger):
    masked_by_input = {
        "🙂 mail jo@x.example or jo.doe [at] example [dot] org now": "🙂 mail <EMAIL> or <EMAIL> now",
        "Dr. Mara Lopen, born 12 March 1984, lives at 221 Orlo Street; SSN 278-05-1120.": (
            "Dr. <NAME>, born <BIRTHDATE>, lives at <ADDRESS>; SSN <SSN>."
        ),
        "with 4111111111111111 4012888888881881 from 192.0.2.7": "with <CARD> <CARD> from <IP>",
        "In 2019 we sold 1,200 units at $19.99, version 2.4.1, on 2020-03-14 at 10:30.": None,
        prose(3, 50): None,
        None: "",
    }
    result_rows = detect_pii(
        make_documents_df(spark, list(enumerate(masked_by_input))), tagger, mask=True
    ).collect()
    result_rows.sort()
    assert [row.text for row in result_rows] == [
        text if masked is None else masked for text, masked in masked_by_input.items()
    ]
    assert result_rows[0].spans == [("email", 7, 19, True), ("email", 23, 52, False)]
