"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a ``select`` expression that explodes each row into one row per record.

    The records' keys become column names. Values are column expressions or literals.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def with_zero_row(counts: DataFrame) -> DataFrame:
    """Append a row of zeros to a table of counts, so that empty input still produces a report."""
    zeros = [F.lit(0).cast(field.dataType).alias(field.name) for field in counts.schema]
    return counts.unionByName(counts.sparkSession.range(0, 1, 1, 1).select(zeros))
