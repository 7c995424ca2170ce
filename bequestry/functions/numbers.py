"""Null-safe arithmetic on counts, points and money. Missing values never earn points."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

BAND_WIDTH = 10
MONEY_TOTAL_TYPE = "decimal(38,2)"


def at_least(value: Column, threshold: float) -> Column:
    """Return ``value >= threshold``, but false for NaN, which Spark orders above every number."""
    return (value >= threshold) & ~F.isnan(value)


def row_sum(terms: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the given columns, or 0 if there are none."""
    columns = [F.col(term) if isinstance(term, str) else term for term in terms]
    return reduce(operator.add, columns) if columns else F.lit(0)


def count_at_least(columns: Iterable[str], threshold: float) -> Column:
    """Count the columns in each row that are at least ``threshold``, ignoring null and NaN."""
    return row_sum(
        F.when(at_least(F.col(name), threshold), 1).otherwise(0) for name in columns
    )


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def score_band(score_col: str) -> Column:
    """Round a score down to a multiple of ten, e.g. -15 becomes -20."""
    return F.col(score_col) - F.pmod(score_col, BAND_WIDTH)


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Return the exact sum of amounts over a group or window, or 0 if all are null."""
    total = F.sum(amount) if over is None else F.sum(amount).over(over)
    return or_zero(total).cast(MONEY_TOTAL_TYPE)


def sum_where(condition: Column, weight: Column | str) -> Column:
    """Sum ``weight`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(weight) if isinstance(weight, str) else weight
    return or_zero(F.sum(F.when(condition, value)))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Return the group mean weighted by ``weight_col``, or null if the total weight is 0."""
    return F.try_divide(F.sum(value * F.col(weight_col)), F.sum(weight_col))
