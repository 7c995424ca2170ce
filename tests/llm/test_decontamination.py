"""Edge-case tests for matching benchmark n-grams in documents."""

import random

from bequestry.llm import decontamination
from bequestry.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.support import make_documents_df, prose, sort_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def get_contamination_hits(spark, texts, items, **options):
    benchmark_df = spark.createDataFrame(items, "item_id string, text string")
    result_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts)), 1), benchmark_df, **options
    )
    return [(row.n_hit, row.item_ids) for row in sorted(result_df.collect())]


def test_match_requires_complete_ordered_ngram_within_one_document(spark):
    words = BENCHMARK_ITEM.split()
    texts = [
        f"So: {', '.join(words).upper()}!",
        " ".join(words[2:]),
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[5:] + words[:5]),
        "étÉ, to be",
        "ÉTÉ",
    ]
    assert get_contamination_hits(
        spark, texts, [("long", BENCHMARK_ITEM), ("short", "To be?"), ("word", "éTÉ")]
    ) == [
        (12, ["long"]),
        (10, ["long"]),
        (0, []),
        (0, []),
        (0, []),
        (3, ["short", "word"]),
        (0, []),
    ]


def test_lower_min_containment_tolerates_one_changed_word(spark):
    ngram = BENCHMARK_ITEM.rsplit(" ", 2)[0]
    texts = [
        ngram.replace("five", "5"),
        ngram.replace("three", "3").replace("seven", "7"),
    ]
    assert get_contamination_hits(
        spark, texts, [("a", ngram)], min_containment=0.6
    ) == [(10, ["a"]), (0, [])]


def test_saturated_filter_and_skewed_passage_do_not_affect_results(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    monkeypatch.setattr("bequestry.operators.skew.ROWS_PER_LANE", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    items = [(str(n), prose(n, rng.randint(2, 25), 6)) for n in range(30)]
    texts = [f"{prose(-n, 9, 6)} {rng.choice(items)[1][n:]}" for n in range(40)]
    texts += [items[0][1]] * 20
    expected = brute_force.contamination(list(enumerate(texts)), items)
    actual = [
        (n_hit, len(ids)) for n_hit, ids in get_contamination_hits(spark, texts, items)
    ]
    assert actual == [row[2:4] for row in expected]


def test_empty_benchmark_produces_no_hits(spark):
    assert sort_rows(get_contamination_hits(spark, [BENCHMARK_ITEM, None], [])) == [
        (0, []),
        (0, []),
    ]
