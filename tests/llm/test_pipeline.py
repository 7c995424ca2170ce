"""Tests that each pipeline stage drops only the rows it targets. All text is synthetic."""

import pytest

import corpus_pipeline
from bequestry.llm.corpus import read_table
from bequestry.llm.segmentation import decode
from bequestry.storage.scratch import materialize
from tests.llm.support import make_edge_case_rows, prose, sort_rows, write_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    clean_rows = [(n, prose(n, 2000 if n == 2 else 80)) for n in range(30)]
    toxic_rows = [(n, prose(n, 80) + " you nincompoop" * 3) for n in range(30, 45)]
    exact_duplicate = (50, clean_rows[1][1].replace(" ", "", 1))
    near_duplicate = (51, clean_rows[2][1] + " more")
    contaminated_row = (52, f"{prose(52, 40)} {prose(99, 12)}")
    labels = [(n, int(n >= 30)) for n in range(10, 40)]
    rows = [
        *clean_rows,
        clean_rows[0],
        *toxic_rows,
        exact_duplicate,
        near_duplicate,
        contaminated_row,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), rows, labels, [(1, prose(99, 30))]
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, planted):
    documents_df = read_table(spark, planted, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents_df, planted))
        assert (
            filtered_df.dtypes == documents_df.dtypes
            and filtered_df.exceptAll(documents_df).isEmpty()
        )
        dropped_ids[name] = sorted(
            row.doc_id for row in documents_df.exceptAll(filtered_df).collect()
        )
        documents_df = filtered_df
    assert dropped_ids == {
        "toxicity": list(range(30, 45)),
        "exact_dedup": [0, 50],
        "simhash_near_dedup": [51],
        "benchmark_decontamination": [52],
    }


def test_output_for_edge_case_rows_decodes_to_original_text(
    spark, tmp_path, vocabulary
):
    corpus_dir = write_corpus(
        tmp_path, make_edge_case_rows(), items=[(1, "two"), (None, None)]
    )
    decoded_rows = decode(corpus_pipeline.run(spark, corpus_dir), vocabulary).collect()
    assert set(map(tuple, decoded_rows)) <= set(make_edge_case_rows())
    assert sort_rows(row[:1] for row in decoded_rows) == sort_rows(
        (doc_id,) for doc_id in (-9, 3, 6, 7, 8, 8, 11, 12, 13, 14, 15, 2**40, None)
    )


def test_empty_input_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
