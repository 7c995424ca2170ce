"""Test each report against reference results on sample, edge-case, blank and empty corpora."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from bequestry import crosscheck
from bequestry.llm import queries
from bequestry.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import read_stored_rows, sort_rows
from tests.support import run_sql

EXACT_REPORTS = [
    (queries.exact_duplicate_report, brute_force.exact_duplicates),
    (queries.near_duplicate_report, brute_force.near_duplicates),
    (queries.repeated_bytes_report, brute_force.repeated_bytes),
    (queries.repeated_words_report, brute_force.repeated_words),
    (queries.token_count_report, brute_force.token_counts),
]


@pytest.fixture
def results_of(spark, sample, odd_corpus, blank_corpus, empty_corpus):
    """Return a function that runs a report on all corpora concurrently, giving (path, rows) pairs."""
    corpus_dirs = [sample, odd_corpus, blank_corpus, empty_corpus]

    def run_report(report):
        with ThreadPoolExecutor() as pool:
            return zip(
                corpus_dirs,
                pool.map(
                    lambda corpus_dir: report(spark, corpus_dir).collect(), corpus_dirs
                ),
            )

    return run_report


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def run_reference_sql(report, corpus_dir: str) -> list[tuple]:
    return sort_rows(run_sql(corpus_dir, crosscheck.load_job_sql(report.__name__))[1])


@pytest.mark.parametrize(
    ("report", "expected"), EXACT_REPORTS, ids=lambda f: f.__name__
)
def test_report_matches_brute_force(results_of, report, expected):
    for corpus_dir, rows in results_of(report):
        assert sort_rows(rows) == sort_rows(expected(read_stored_rows(corpus_dir)))
        if crosscheck.has_job_sql(report.__name__):
            assert sort_rows(rows) == run_reference_sql(report, corpus_dir)


def test_contamination_report_matches_brute_force(results_of):
    for corpus_dir, rows in results_of(queries.contamination_report):
        items = read_stored_rows(corpus_dir, "benchmark", ["item_id", "text"])
        assert sort_rows(rows) == sort_rows(
            brute_force.contamination(read_stored_rows(corpus_dir), items)
        )
        assert sort_rows(rows) == run_reference_sql(
            queries.contamination_report, corpus_dir
        )


def test_pii_report_keeps_pattern_matches_and_rarely_flags_other_texts(results_of):
    for corpus_dir, rows in results_of(queries.personal_data_report):
        expected = brute_force.personal_data(read_stored_rows(corpus_dir))
        assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
        text_by_id = dict(read_stored_rows(corpus_dir))
        for row in rows:
            pattern_spans = brute_force.find_pii_spans(text_by_id[row.doc_id] or "")
            assert {":".join(map(str, span)) for span in pattern_spans} <= set(
                row.spans.split(",")
            )
        assert (
            sum(bool(row.spans) and not any(row[1:5]) for row in rows)
            <= len(rows) / 500
        )


def test_toxicity_report_scores_every_row(results_of):
    for corpus_dir, rows in results_of(queries.toxicity_report):
        expected = [
            (doc_id, in_fold(doc_id, 5, 0))
            for doc_id, _ in read_stored_rows(corpus_dir)
        ]
        assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )


def test_language_report_classifies_every_row_with_letters(results_of):
    for corpus_dir, rows in results_of(queries.language_report):
        expected = [
            (doc_id, in_fold(doc_id, 4, 2), any(map(str.isalpha, text or "")))
            for doc_id, text in read_stored_rows(corpus_dir)
        ]
        assert sort_rows(
            (*row[:2], row.lang_pred != "und") for row in rows
        ) == sort_rows(expected)
        assert all(0 <= row.score <= 1 for row in rows)


def test_sampled_segmentations_are_lossless(results_of):
    for corpus_dir, rows in results_of(queries.sampled_segmentations):
        expected = [
            (doc_id, bool(text), True) for doc_id, text in read_stored_rows(corpus_dir)
        ]
        actual = [(row.doc_id, row.n_tokens > 0, row.lossless) for row in rows]
        assert sort_rows(actual) == sort_rows(expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, large_sample
):
    labels = dict(read_stored_rows(large_sample, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_report(spark, large_sample).where("held_out").collect()
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if labels.get(r.doc_id) == label] for label in (0, 1)
    )
    assert sum(toxic_preds) / len(toxic_preds) > 0.9
    assert sum(clean_preds) / len(clean_preds) < 0.01


def test_language_accuracy_on_held_out_documents(spark, large_sample):
    true_languages = dict(read_stored_rows(large_sample, columns=["doc_id", "lang"]))
    rows = queries.language_report(spark, large_sample).where("held_out").collect()
    assert (
        sum(row.lang_pred == true_languages[row.doc_id] for row in rows) / len(rows)
        > 0.98
    )


def test_cli_writes_report(spark, odd_corpus, tmp_path):
    main(["exact_duplicate_report", "--input", odd_corpus, "--output", str(tmp_path)])
    expected = brute_force.exact_duplicates(read_stored_rows(odd_corpus))
    assert sort_rows(spark.read.parquet(str(tmp_path))) == sort_rows(expected)
