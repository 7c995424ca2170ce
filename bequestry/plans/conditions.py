"""Declarative column predicates, so that scorecards can be inspected, validated and modified."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructType

from bequestry.functions.logic import all_of, any_of
from bequestry.functions.text import is_one_of, mentions
from bequestry.sources.schemas import SCHEMAS

# Each operator takes a list of strings. Null never matches, even for the negated operators.
_TEXT_OPERATORS = {
    "is": is_one_of,
    "is_not": lambda column, values: ~is_one_of(column, values),
    "is_exactly": lambda column, values: column.isin(*values),
    "is_not_exactly": lambda column, values: ~column.isin(*values),
    "mentions": mentions,
    "omits": lambda column, substrings: ~mentions(column, substrings),
    "mentions_exactly": lambda column, substrings: any_of(
        map(column.contains, substrings)
    ),
    "omits_exactly": lambda column, substrings: ~any_of(
        map(column.contains, substrings)
    ),
}

# Each operator takes one number. Null and NaN never match.
_NUMERIC_OPERATORS = {
    "above": operator.gt,
    "at_least": operator.ge,
    "at_most": operator.le,
    "below": operator.lt,
}

# Only these columns can be NaN. A NaN check on other columns would prevent predicate pushdown.
_FLOATING_COLUMNS = {
    field.name
    for schema in SCHEMAS.values()
    for field in schema
    if field.dataType == DoubleType()
}


class ScorecardError(ValueError):
    """Raised when a scorecard contains an unknown name or an invalid value."""


@dataclass(frozen=True)
class Condition:
    """A predicate on a single column.

    Text operators are case-insensitive, and ``is`` and ``is_not`` also ignore trailing spaces. The
    ``_exactly`` variants compare strings without normalization.
    """

    column: str
    test: str
    value: tuple[str, ...] | float

    def holds(self) -> Column:
        column = F.col(self.column)
        predicate = (_TEXT_OPERATORS | _NUMERIC_OPERATORS)[self.test](
            column, self.value
        )
        return (
            predicate & ~F.isnan(column)
            if self.column in _FLOATING_COLUMNS
            else predicate
        )

    def made_exact(self) -> Self:
        """Return the case- and space-sensitive variant, which supports predicate pushdown."""
        exact_operator = f"{self.test}_exactly"
        return (
            replace(self, test=exact_operator)
            if exact_operator in _TEXT_OPERATORS
            else self
        )

    def check(self, schema: StructType) -> None:
        if self.test in _TEXT_OPERATORS:
            require_column(schema, self.column, StringType)
            operands = self.value if isinstance(self.value, tuple) else ()
            if not operands or not all(
                isinstance(operand, str) for operand in operands
            ):
                raise ScorecardError(
                    f"test {self.test} on {self.column} takes a list of texts"
                )
        elif self.test in _NUMERIC_OPERATORS:
            require_column(schema, self.column, NumericType)
            require_number(self.value, f"test {self.test} on {self.column}")
        else:
            raise ScorecardError(f"unknown test {self.test}")


def combine_conditions(conditions: Iterable[Condition]) -> Column:
    return all_of(condition.holds() for condition in conditions)


def require_column(
    schema: StructType, name: str, expected_type: type[DataType] = DataType
) -> None:
    if name not in schema.names:
        raise ScorecardError(f"unknown column {name}")
    if not isinstance(schema[name].dataType, expected_type):
        actual_type = schema[name].dataType.simpleString()
        raise ScorecardError(
            f"column {name} is {actual_type}, but {expected_type.typeName()} is needed here"
        )


def require_number(value: object, context: str, whole: bool = False) -> None:
    if isinstance(value, bool) or not isinstance(value, int if whole else int | float):
        raise ScorecardError(
            f"{context} takes a {'whole ' if whole else ''}number, not {value!r}"
        )
