"""Rule types used to build a scorecard.

Each rule assigns an integer number of points once per account, defaulting to 0 when no case
matches. Missing values, including NaN, never satisfy a condition.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructType

from bequestry.functions.logic import first_match
from bequestry.functions.numbers import at_least, count_at_least
from bequestry.functions.text import listed_year_count
from bequestry.plans.conditions import (
    Condition,
    ScorecardError,
    combine_conditions,
    require_column,
    require_number,
)
from bequestry.sources.schemas import SCHEMAS, record_id

_ACCOUNTS_SCHEMA = SCHEMAS["accounts"]

# Measures supported by Bands, each mapped to its column function and required input type.
MEASURES = {
    "value": (F.col, NumericType),
    "length": (F.length, StringType),
    "listed_years": (listed_year_count, StringType),
    "year": (F.year, DateType),
}

# Schemas of the tables that record rules can read. Memberships are joined with programs.
RELATED_TABLE_SCHEMAS = {
    "opportunities": SCHEMAS["opportunities"],
    "contacts": SCHEMAS["contacts"],
    "affiliations": SCHEMAS["affiliations"],
    "submissions": SCHEMAS["submissions"],
    "memberships": StructType([*SCHEMAS["memberships"], *SCHEMAS["programs"][1:]]),
}


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """A named scoring rule. If ``summed`` is false, it is reported but excluded from the score."""

    name: str
    summed: bool = True

    @property
    def points_column(self) -> str:
        return f"points_{self.name}"

    @property
    def tables(self) -> set[str]:
        """The source tables that the rule reads."""
        return {"accounts"}

    @property
    def outcomes(self) -> list[int]:
        """All possible point values for the rule, in ascending order."""
        return sorted({0, *self._awards()})

    def made_exact(self) -> Self:
        """Return this rule with case- and whitespace-sensitive string comparisons."""
        return self

    def check(self) -> None:
        """Validate the rule against the table schemas, raising ``ScorecardError`` if invalid."""
        try:
            if not (isinstance(self.name, str) and self.name.isidentifier()):
                raise ScorecardError(
                    "a name is made of letters, digits and underscores"
                )
            self._check_inputs()
            for points in self._awards():
                require_number(points, "points", whole=True)
        except ScorecardError as exc:
            raise ScorecardError(f"rule {self.name}: {exc}") from None

    @abstractmethod
    def _awards(self) -> list[int]: ...

    @abstractmethod
    def _check_inputs(self) -> None: ...


class AccountRule(Rule):
    """A rule that reads only the accounts table."""

    @abstractmethod
    def earned(self) -> Column:
        """Return the points expression for an account row."""


@dataclass(frozen=True, kw_only=True)
class Lookup(AccountRule):
    """Map categories to points. Unmapped non-null strings, including empty ones, get ``other``."""

    column: str
    points: Mapping[str, int]
    other: int = 0
    exact: bool = False

    def listed(self) -> Column:
        """Return the points for the row's category, or null if it is unmapped."""
        operator = "is_exactly" if self.exact else "is"
        cases = [
            (Condition(self.column, operator, (category,)).holds(), points)
            for category, points in self.points.items()
        ]
        return first_match(cases, None)

    def earned(self) -> Column:
        default_points = first_match([(F.col(self.column).isNotNull(), self.other)])
        return F.coalesce(self.listed(), default_points)

    def made_exact(self) -> Self:
        return replace(self, exact=True)

    def _awards(self) -> list[int]:
        return [*self.points.values(), self.other]

    def _check_inputs(self) -> None:
        require_column(_ACCOUNTS_SCHEMA, self.column, StringType)
        if not isinstance(self.points, Mapping):
            raise ScorecardError(
                "a lookup takes its points as a table of category and points"
            )


class Band(NamedTuple):
    """Points for the inclusive range ``low`` to ``high``. A bound of ``None`` is unbounded."""

    points: int
    low: float | None = None
    high: float | None = None

    def covers(self, value: Column) -> Column:
        meets_lower_bound = at_least(value, -math.inf if self.low is None else self.low)
        return (
            meets_lower_bound
            if self.high is None
            else meets_lower_bound & (value <= self.high)
        )


@dataclass(frozen=True, kw_only=True)
class Bands(AccountRule):
    """Assign the points of the first band containing a column's measure (see ``MEASURES``)."""

    column: str
    bands: tuple[Band, ...]
    measure: str = "value"

    def measured(self) -> Column:
        return MEASURES[self.measure][0](self.column)

    def rate(self, value: Column) -> Column:
        """Map a numeric expression to points using these bands."""
        return first_match((band.covers(value), band.points) for band in self.bands)

    def earned(self) -> Column:
        return self.rate(self.measured())

    def _awards(self) -> list[int]:
        return [band.points for band in self.bands]

    def _check_inputs(self) -> None:
        if self.measure not in MEASURES:
            raise ScorecardError(f"unknown measure {self.measure}")
        require_column(_ACCOUNTS_SCHEMA, self.column, MEASURES[self.measure][1])
        for band in self.bands:
            bounds = [bound for bound in (band.low, band.high) if bound is not None]
            for bound in bounds:
                require_number(bound, "a band's edge")
            if bounds != sorted(bounds):
                raise ScorecardError(
                    f"the band from {band.low} to {band.high} covers nothing"
                )


@dataclass(frozen=True, kw_only=True)
class Presence(AccountRule):
    """Assign points if a column is non-null, regardless of its value."""

    column: str
    points: int

    def earned(self) -> Column:
        return first_match([(F.col(self.column).isNotNull(), self.points)])

    def _awards(self) -> list[int]:
        return [self.points]

    def _check_inputs(self) -> None:
        require_column(_ACCOUNTS_SCHEMA, self.column)


@dataclass(frozen=True, kw_only=True)
class Cutoff(AccountRule):
    """Assign points if a date column is on or before the cutoff date."""

    column: str
    on_or_before: date
    points: int

    def rate(self, date_col: Column) -> Column:
        """Map a date expression to points using this cutoff."""
        return first_match([(date_col <= self.on_or_before, self.points)])

    def earned(self) -> Column:
        return self.rate(F.col(self.column))

    def _awards(self) -> list[int]:
        return [self.points]

    def _check_inputs(self) -> None:
        require_column(_ACCOUNTS_SCHEMA, self.column, DateType)
        if type(self.on_or_before) is not date:
            raise ScorecardError(f"a cutoff takes a date, not {self.on_or_before!r}")


@dataclass(frozen=True, kw_only=True)
class Count(AccountRule):
    """Assign points if ``needed`` or more of the columns meet the ``at_least`` threshold."""

    columns: tuple[str, ...]
    at_least: float
    needed: int
    points: int

    def measured(self) -> Column:
        return count_at_least(self.columns, self.at_least)

    def rate(self, count: Column) -> Column:
        """Map a count expression to points."""
        return first_match([(count >= self.needed, self.points)])

    def earned(self) -> Column:
        return self.rate(self.measured())

    def _awards(self) -> list[int]:
        return [self.points]

    def _check_inputs(self) -> None:
        for column in self.columns:
            require_column(_ACCOUNTS_SCHEMA, column, NumericType)
        require_number(self.at_least, "at_least")
        require_number(self.needed, "needed", whole=True)


@dataclass(frozen=True, kw_only=True)
class RecordRule(Rule):
    """Assign points if any record of the account or its contacts matches all conditions.

    Each qualifying record produces an ``evidence`` value, and the minimum determines the points.
    Using a minimum allows map-side partial aggregation, so records are reduced before any shuffle.
    """

    table: str
    where: tuple[Condition, ...]
    points: int

    @property
    def tables(self) -> set[str]:
        fk_tables = {"contact_id": "contacts", "program_id": "programs"}
        return {
            self.table,
            *(fk_tables[c] for c in SCHEMAS[self.table].names if c in fk_tables),
        }

    def qualifies(self) -> Column:
        return combine_conditions(self.where)

    def worth(self) -> Column:
        """Return the points for a qualifying record."""
        return F.lit(self.points)

    def rate(self) -> Column:
        """Return the points for a single record, or 0 if it does not qualify."""
        return first_match([(self.qualifies(), self.worth())])

    def evidence(self) -> Column:
        """Return the value to aggregate for a qualifying record."""
        return self.worth()

    def decided_by(self, evidence: Column) -> Column:
        """Extract the points from the aggregated evidence, or null if there is none."""
        return evidence

    def made_exact(self) -> Self:
        return replace(
            self, where=tuple(condition.made_exact() for condition in self.where)
        )

    def _awards(self) -> list[int]:
        return [self.points]

    def _check_inputs(self) -> None:
        if self.table not in RELATED_TABLE_SCHEMAS:
            raise ScorecardError(f"unknown table {self.table}")
        for condition in self.where:
            condition.check(RELATED_TABLE_SCHEMAS[self.table])


@dataclass(frozen=True, kw_only=True)
class FirstRecordRule(RecordRule):
    """Score the qualifying record with the lowest ID: ``strong_points`` if it also matches
    ``strong_where``, otherwise ``points``.
    """

    strong_where: tuple[Condition, ...]
    strong_points: int

    def worth(self) -> Column:
        return first_match(
            [(combine_conditions(self.strong_where), self.strong_points)], self.points
        )

    def evidence(self) -> Column:
        id_col = F.col(record_id(self.table)).alias("record_id")
        return F.struct(id_col, self.worth().alias("worth"))

    def decided_by(self, evidence: Column) -> Column:
        return evidence["worth"]

    def made_exact(self) -> Self:
        strong_where = tuple(condition.made_exact() for condition in self.strong_where)
        return replace(super().made_exact(), strong_where=strong_where)

    def _awards(self) -> list[int]:
        return [self.points, self.strong_points]

    def _check_inputs(self) -> None:
        super()._check_inputs()
        for condition in self.strong_where:
            condition.check(RELATED_TABLE_SCHEMAS[self.table])
