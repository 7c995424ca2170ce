"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMNS = "doc_rank doc_tag row label score kept start block fingerprint n_bytes ids seed".split()


def prose(seed: int, num_words: int, vocab_size: int = 400) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé no pri del us an ße ot wy ix ju be co fa".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        syllables[n % 20] + syllables[n // 20 % 20] + "n" * (n // 400) for n in word_ids
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, ties, duplicate rows and IDs, unusual characters and long texts."""
    shared_text = prose(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, shared_text),
        (4, shared_text),
        (5, shared_text),
        (6, shared_text.replace(" ", "  \n")),
        (7, f"{prose(2, 30)} {shared_text} {prose(3, 30)}"),
        (8, prose(4, 70)),
        (8, prose(5, 70)),
        (-9, "One"),
        (10, "ONE two"),
        (11, "😀 日本語 ▁mark <s> </s> <unk> \x00 ﬁ İ no break  "),
        (12, "a" * 70_000),
        (13, "ab " * 9_000),
        (14, prose(6, 60_000) + " " + shared_text),
        (15, "12345 ... !!!"),
        (2**40, prose(7, 60) * 3),
        (None, shared_text),
        (None, prose(8, 55)),
        (None, None),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, lang]) rows, adding ``COLLIDING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    return pa.table(
        columns | {name: pa.repeat(name, len(rows)) for name in COLLIDING_COLUMNS}
    )


def make_documents_df(spark, rows: list[tuple], partitions: int = 3):
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def write_corpus(corpus_dir: Path, rows=(), labels=(), items=()) -> str:
    def to_table(records, **column_types) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(column_types, record)) for record in records],
            pa.schema(column_types),
        )

    pq.write_table(make_documents_table(list(rows)), corpus_dir / "documents.parquet")
    pq.write_table(
        to_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        to_table(items, item_id=pa.int64(), text=pa.string()),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def read_stored_rows(
    corpus_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
