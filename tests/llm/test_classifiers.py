"""Tests for toxicity classification and language identification on small synthetic corpora."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bequestry.llm.corpus import sizes, sample_training_texts
from bequestry.llm.language import (
    SEGMENT_BYTES,
    Automaton,
    identify_languages,
    count_phrases,
    train_language_model,
)
from bequestry.llm.texts import Texts
from bequestry.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import make_documents_df, prose

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_flags_unseen_misspellings_anywhere_in_text(spark):
    rows = [
        (n, f"{prose(n, 20)} {INSULTS[n % 3] if n % 2 else ''}") for n in range(120)
    ]
    labels_df = make_labels_df(spark, ((n, n % 2) for n, _ in rows))
    model = train_toxicity_model(make_documents_df(spark, rows), labels_df)
    toxic_texts = [
        f"{prose(200, 10)} {word}"
        for word in ("BLOCKHEEAD", "nincompooop!", "sc0undrel")
    ]
    toxic_texts.append(prose(201, 30_000) + " scoundrel" * 3000)
    clean_texts = [prose(202, 20), "an unrelated sentence", "", None]
    scored_rows = sorted(
        score_toxicity(
            make_documents_df(spark, list(enumerate(toxic_texts + clean_texts))), model
        ).collect()
    )
    assert [row.toxic for row in scored_rows] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (2, 1)]], ids=["none", "one", "torn"]
)
def test_uninformative_labels_drop_no_documents(spark, labels):
    documents_df = make_documents_df(
        spark, [(1, "same words"), (2, "same words"), (3, None)]
    )
    filtered_df = drop_toxic(
        documents_df, train_toxicity_model(documents_df, make_labels_df(spark, labels))
    )
    assert sorted(filtered_df.collect()) == sorted(documents_df.collect())


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"{n:010d}", "short") for n in range(50)]
    rows += [(n, "x" * n, "long") for n in range(60, 130)]

    def draw_sample(partitions):
        documents_df = make_documents_df(spark, rows, partitions)
        return sample_training_texts(
            documents_df, sizes(documents_df, F.col("lang").alias("label")), 7, 100
        )

    sample = draw_sample(1)
    assert {label: len(texts) for label, texts in sample.items()} == {
        "long": 1,
        "short": 7,
    }
    assert draw_sample(5) == sample


@settings(max_examples=150, deadline=None, database=None)
@given(
    sample=st.text("ab ", min_size=1),
    texts=st.lists(st.text("abc "), min_size=1, max_size=4),
)
def test_phrase_counts_equal_greedy_longest_match(sample, texts):
    def count_greedy_phrases(segment: str) -> int:
        count, phrase = 0, "\0"
        for char in segment:
            can_extend = phrase + char in sample
            count = count + (not can_extend)
            phrase = phrase + char if can_extend else char
        return count

    texts.append(texts[0] * 40)
    expected = [
        sum(
            count_greedy_phrases(text[i : i + SEGMENT_BYTES])
            for i in range(0, len(text), SEGMENT_BYTES)
        )
        for text in texts
    ]
    counts = count_phrases(Texts.of(pa.array(texts)), [Automaton.of(sample.encode())])
    assert counts[:, 0].tolist() == expected


def test_language_uses_full_text_and_is_undetermined_without_letters(spark):
    def make_cyrillic_text(seed: int, num_words: int) -> str:
        return " ".join(
            random.Random(seed).choices("да нет мир дом кот река".split(), k=num_words)
        )

    training_rows = [
        (1, prose(1, 900), "xx"),
        (2, make_cyrillic_text(1, 100), "yy"),
        (3, "unlabelled", None),
    ]
    model = train_language_model(
        make_documents_df(spark, [*training_rows, (4, "123", "zz")])
    )
    mixed_text = f"{prose(3, 300)} {make_cyrillic_text(3, 9000)}"
    texts = [
        prose(2, 9).upper(),
        make_cyrillic_text(2, 9).upper(),
        mixed_text,
        "1 ?",
        None,
    ]
    predictions = sorted(
        identify_languages(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert model.keys() == {"xx", "yy"}
    assert [row.language for row in predictions] == ["xx", "yy", "yy", "und", "und"]
    assert [round(row.score) for row in predictions] == [1, 1, 1, 0, 0]


def test_language_ties_break_alphabetically_and_empty_model_is_undetermined(spark):
    documents_df = make_documents_df(spark, [(1, "abc")])
    automaton = Automaton.of(b"abc")
    assert identify_languages(documents_df, {"yy": automaton, "xx": automaton}).first()[
        1:3
    ] == ("xx", 0.5)
    assert identify_languages(documents_df, {}).collect() == [(1, "und", 0, None)]
