"""Scorecard definition and the queries that compute its scores."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame

from bequestry.functions.numbers import row_sum
from bequestry.operators.joins import left_join_fill_zero
from bequestry.plans.conditions import Condition, ScorecardError, combine_conditions
from bequestry.plans.rules import AccountRule, RecordRule, Rule
from bequestry.plans.signals import group_rules_by_table, compute_signal_points
from bequestry.sources import DonorData
from bequestry.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Scorecard:
    """An account population filter and its scoring rules, validated on construction."""

    population: tuple[Condition, ...]
    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        for condition in self.population:
            condition.check(SCHEMAS["accounts"])
        seen_names = set()
        for rule in self.rules:
            rule.check()
            if rule.name.lower() in seen_names:
                raise ScorecardError(f"two rules are named {rule.name}")
            seen_names.add(rule.name.lower())

    def __getitem__(self, name: str) -> Rule:
        for rule in self.rules:
            if rule.name == name:
                return rule
        raise ScorecardError(f"unknown rule {name}")

    @property
    def points_columns(self) -> list[str]:
        return [rule.points_column for rule in self.rules]

    @property
    def tables(self) -> list[str]:
        """The source tables required for scoring."""
        return sorted({"accounts"}.union(*(rule.tables for rule in self.rules)))

    @property
    def account_rules(self) -> list[AccountRule]:
        return [rule for rule in self.rules if isinstance(rule, AccountRule)]

    @property
    def record_rules(self) -> list[RecordRule]:
        return [rule for rule in self.rules if isinstance(rule, RecordRule)]

    def with_rules(self, rules: Sequence[Rule]) -> Self:
        return replace(self, rules=tuple(rules))

    def only(self, *names: str) -> Self:
        return self.with_rules([self[name] for name in names])

    def without(self, *names: str) -> Self:
        excluded_rules = self.only(*names).rules
        return self.with_rules(
            [rule for rule in self.rules if rule not in excluded_rules]
        )

    def summed_only(self) -> Self:
        """Return a copy with only the summed rules, to avoid reading unneeded tables."""
        return self.with_rules([rule for rule in self.rules if rule.summed])

    def summing_all(self) -> Self:
        """Return a copy with every rule included in the score."""
        return self.with_rules([replace(rule, summed=True) for rule in self.rules])

    def made_exact(self) -> Self:
        """Return a copy with case- and whitespace-sensitive string comparisons."""
        return replace(
            self,
            population=tuple(condition.made_exact() for condition in self.population),
            rules=tuple(rule.made_exact() for rule in self.rules),
        )

    def covers(self) -> Column:
        """Return the predicate that selects accounts in the population."""
        return combine_conditions(self.population)

    def account_score(self) -> Column:
        """Return the score subtotal from account-level rules."""
        return row_sum(rule.earned() for rule in self.account_rules if rule.summed)

    def record_scores(self, data: DonorData) -> DataFrame:
        """Return ``record_score``, the subtotal from record rules, for each matching account ID."""
        scorecard = self.with_rules(self.record_rules).summed_only()
        total = row_sum(scorecard.points_columns).alias("record_score")
        if not scorecard.rules:
            return data["accounts"].select("account_id", total).limit(0)
        return compute_signal_points(data, scorecard.rules).select("account_id", total)

    def components(
        self, data: DonorData, keep: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return the ID, per-rule points and ``score`` for each account in the population.

        ``keep`` lists additional columns or expressions to select from the accounts table.
        """
        data = data.needing_only(self._wanted_rows())
        data.open(self.tables)
        account_points = [
            rule.earned().alias(rule.points_column) for rule in self.account_rules
        ]
        points_df = (
            data["accounts"]
            .where(self.covers())
            .select("account_id", *keep, *account_points)
        )
        passthrough_cols = points_df.columns[: 1 + len(keep)]
        if self.record_rules:
            points_df = left_join_fill_zero(
                points_df,
                [compute_signal_points(data, self.record_rules)],
                "account_id",
            )
        score = row_sum(self.summed_only().points_columns).alias("score")
        return points_df.select(*passthrough_cols, *self.points_columns, score)

    def scores(self, data: DonorData, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Return ``components`` without the per-rule points columns."""
        scorecard = self.summed_only()
        return scorecard.components(data, keep).drop(*scorecard.points_columns)

    def _wanted_rows(self) -> dict[str, list[tuple[Condition, ...]]]:
        row_filters = {"accounts": [self.population]}
        for table, rules in group_rules_by_table(self.record_rules).items():
            # Leave contacts unfiltered: any of them may be needed to join a record to its account.
            if table != "contacts":
                row_filters[table] = [rule.where for rule in rules]
        return row_filters
