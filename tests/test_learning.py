"""Test the ML models against held-out labels and independently computed fits."""

import hashlib
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bequestry import crosscheck
from bequestry.learning.bands import Bin, compute_band_edges, learned_scorecard_bands
from bequestry.learning.intent import INTENTS, learned_survey_intent
from bequestry.learning.lapse import learned_lapse_risk
from bequestry.learning.propensity import (
    learned_bequest_propensity,
    learned_rule_weights,
)
from bequestry.learning.segments import learned_donor_segments
from bequestry.learning.training import is_held_out, load_model
from bequestry.scoring.configured import configured_scorecard
from bequestry.sources import open_source
from tests.support import collect_by_key, make_household, run_sql

PLANNED_GIFT_FIELDS = {
    "gift_type": "Planned Gift",
    "stage_name": "Pledged",
    "amount": Decimal(1),
}


def expected_rows(folder, sql):
    return run_sql(folder, crosscheck.expand_subqueries(sql))[1]


def held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "0123"


def auc(scores, labels):
    scores, labels = np.array(scores, float), np.array(labels, bool)
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return doubled_ranks.sum() / 2 / labels.sum() / len(negative_scores)


def test_held_out_planned_gifts_do_not_leak_into_propensity(spark, awkward):
    source = open_source(spark, awkward)
    is_held_out_planned_gift = is_held_out("account_id") & F.lower(
        "gift_type"
    ).contains("planned")
    masked_source = source.replacing(
        opportunities=source["opportunities"].where(
            ~is_held_out_planned_gift.eqNullSafe(True)
        )
    )
    baseline, masked = (
        collect_by_key(learned_bequest_propensity(spark, dataset))
        for dataset in (source, masked_source)
    )
    assert any(
        baseline[key].has_planned_gift != masked[key].has_planned_gift
        for key in baseline
    )
    for key, row in baseline.items():
        assert 0 <= row.probability <= 1
        assert row.probability == pytest.approx(masked[key].probability, abs=1e-6)


def test_zero_variance_rule_gets_no_weight(spark, database):
    accounts = [
        make_household(f"a{n}", rolling_status="Active", consecutive_years=n)
        for n in range(20)
    ]
    gifts = [{"account_id": f"a{n}", **PLANNED_GIFT_FIELDS} for n in (3, 12, 17, 19)]
    folder = database(accounts=accounts, opportunities=gifts)
    result = collect_by_key(learned_rule_weights(spark, folder), "term")
    assert {term for term, row in result.items() if row.weight} == {
        "intercept",
        "giving_streak",
    }


def test_all_negative_labels_give_no_weights_and_zero_propensity(spark, database):
    folder = database(
        accounts=[make_household(f"a{n}", consecutive_years=n) for n in range(12)]
    )
    assert learned_rule_weights(spark, folder).collect() == []
    predictions = learned_bequest_propensity(spark, folder).collect()
    assert [row.probability for row in predictions] == [0] * 12


def test_lapse_risk_outperforms_giving_years_baseline(spark, large_sample, tmp_path):
    rows = learned_lapse_risk(spark, large_sample, tmp_path).collect()
    expected = expected_rows(
        large_sample,
        """SELECT account_id, count(DISTINCT gift_year) FILTER (gift_year < 2024),
                  max(gift_year) = 2023
           FROM ${received_gifts} GROUP BY ALL HAVING bool_or(gift_year = 2023)""",
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    _, giving_years, lapsed, probabilities = zip(*rows)
    assert auc(probabilities, lapsed) > auc(np.negative(giving_years), lapsed)
    assert np.mean(probabilities) == pytest.approx(np.mean(lapsed), abs=0.02)
    assert load_model(spark, tmp_path).stages


def test_current_year_gifts_do_not_leak_into_lapse_risk(spark, awkward):
    source = open_source(spark, awkward)
    prior_gifts_df = source["opportunities"].where(
        F.col("close_date") < date(2024, 1, 1)
    )
    baseline, masked = (
        collect_by_key(learned_lapse_risk(spark, dataset))
        for dataset in (source, source.replacing(opportunities=prior_gifts_df))
    )
    assert len({row.probability for row in baseline.values()}) > 1
    assert {key: row.probability for key, row in masked.items()} == pytest.approx(
        {key: row.probability for key, row in baseline.items()}, abs=1e-6
    )


def test_intent_model_outperforms_substring_rules_on_held_out_answers(
    spark, sample, tmp_path
):
    result = collect_by_key(
        learned_survey_intent(spark, sample, tmp_path), "submission_id"
    )
    reference_rows = expected_rows(
        sample,
        """SELECT submission_id, coalesce(bequest_answer, ''), reviewed_intent,
                  CASE worth WHEN 20 THEN 'included' WHEN 10 THEN 'considering' ELSE 'declined' END
           FROM ${rated_submissions}""",
    )
    assert {key: row.is_held_out for key, row in result.items()} == {
        key: held_out(key) for key, *_ in reference_rows
    }
    answer_predictions = {
        (answer, result[key].predicted_intent) for key, answer, *_ in reference_rows
    }
    assert len(answer_predictions) == len({answer for answer, _ in answer_predictions})

    test_rows = [
        row for row in reference_rows if held_out(row[0]) and row[2] in INTENTS
    ]
    model_accuracy = np.mean(
        [result[key].predicted_intent == label for key, _, label, _ in test_rows]
    )
    rule_accuracy = np.mean(
        [rule_prediction == label for _, _, label, rule_prediction in test_rows]
    )
    assert model_accuracy > rule_accuracy + 0.15
    reported_metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(test_rows), model_accuracy, rule_accuracy)
    )


@pytest.mark.parametrize(
    ("taught", "expected"), [(None, "unclear"), ("included", "included")]
)
def test_held_out_labels_do_not_leak_into_intent_model(
    spark, database, taught, expected
):
    # Synthetic survey answers.
    submissions = [
        {
            "submission_id": key,
            "bequest_answer": answer,
            "reviewed_intent": "declined" if held_out(key) else taught,
        }
        for key, answer in zip("abcdefghijkl", ["No thanks", None, "🙂"] * 4)
    ]
    result = learned_survey_intent(
        spark, database(submissions=submissions * 2)
    ).collect()
    assert [row.predicted_intent for row in result] == [expected] * 12


def test_few_distinct_feature_vectors_get_one_segment_each(spark, database):
    accounts = [
        make_household("c", rolling_status="Active"),
        make_household("b", partner_status="Active"),
        make_household("d", partner_status="Active"),
        make_household("a"),
    ]
    result = learned_donor_segments(spark, database(accounts=accounts)).collect()
    assert sorted(result) == [
        ("a", 0, 3, 0),
        ("b", 5, 1, 0),
        ("c", 5, 2, 0),
        ("d", 5, 1, 0),
    ]


def test_band_edges_match_rate_change_points():
    rates = [10, 11, 9, 10, 50, 52, 49, 200, 198]
    assert compute_band_edges(
        [Bin(low, 1000, rate) for low, rate in enumerate(rates)], 5
    ) == [4, 7]
    assert compute_band_edges(
        [Bin(low, 1000, rate) for low, rate in enumerate(rates)], 2
    ) == [7]
    assert compute_band_edges([Bin(0, 1000, 0), Bin(1, 3, 3)], 5) == []
    assert compute_band_edges([], 5) == []


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_proposed_scorecard_reproduces_reported_points(
    spark, request, tables, tmp_path
):
    folder = request.getfixturevalue(tables)
    bands = learned_scorecard_bands(spark, folder, tmp_path).collect()
    scores = configured_scorecard(
        spark, folder, config=f"{tmp_path}/scorecard.toml"
    ).collect()

    households_per_measure = Counter()
    for band in bands:
        households_per_measure[band.measure] += band.household_count
    assert list(households_per_measure.values()) == [len(scores)] * 4
    assert sum(b.points * b.household_count for b in bands) == sum(
        s.draft_score for s in scores
    )
    if tables == "large_sample":
        metrics = collect_by_key(spark.read.parquet(f"{tmp_path}/quality"), "ranking")
        assert metrics["proposed_bands"].auc > metrics["built_in_rules"].auc


@pytest.mark.parametrize(
    "job",
    [
        learned_bequest_propensity,
        learned_donor_segments,
        learned_lapse_risk,
        learned_rule_weights,
        learned_scorecard_bands,
        learned_survey_intent,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
