"""Parse and serialize TOML scorecards, so that population, rules and points are configurable.

See ``draft_scorecard.toml`` in this package for an example of each part of the format.
"""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, fields
from pathlib import Path

from bequestry.plans.conditions import Condition, ScorecardError
from bequestry.plans.rules import (
    Band,
    Bands,
    Count,
    Cutoff,
    FirstRecordRule,
    Lookup,
    Presence,
    RecordRule,
    Rule,
)
from bequestry.plans.scorecard import Scorecard

DRAFT_SCORECARD = f"file:{Path(__file__).resolve().with_name('draft_scorecard.toml')}"

RULE_KINDS = {
    "lookup": Lookup,
    "bands": Bands,
    "presence": Presence,
    "cutoff": Cutoff,
    "count": Count,
    "any_record": RecordRule,
    "first_record": FirstRecordRule,
}


def parse_scorecard(text: str) -> Scorecard:
    """Parse a scorecard from TOML text, raising ``ScorecardError`` if it is invalid."""
    try:
        document = tomllib.loads(text)
    except tomllib.TOMLDecodeError as exc:
        raise ScorecardError(f"not valid TOML: {exc}") from None
    _require_keys(
        "the scorecard", document, required={"rules"}, optional={"population"}
    )
    return Scorecard(
        population=_parse_conditions(document.get("population", [])),
        rules=tuple(map(_parse_rule, _require_toml_tables(document["rules"], "rules"))),
    )


def format_scorecard(scorecard: Scorecard) -> str:
    """Serialize a scorecard to TOML text that round-trips through ``parse_scorecard``."""
    kind_by_type = {rule_type: kind for kind, rule_type in RULE_KINDS.items()}
    lines = [f"population = {_format_toml_value(scorecard.population)}"]
    for rule in scorecard.rules:
        lines += [
            "",
            "[[rules]]",
            f"kind = {_format_toml_value(kind_by_type[type(rule)])}",
        ]
        lines += [
            f"{field.name} = {_format_toml_value(value)}"
            for field in fields(rule)
            if (value := getattr(rule, field.name)) != field.default
        ]
    return "\n".join([*lines, ""])


def _format_toml_value(value: object) -> str:
    match value:
        case Condition():
            return _format_toml_value({"column": value.column, value.test: value.value})
        case Band():
            return _format_toml_value(
                {k: v for k, v in value._asdict().items() if v is not None}
            )
        case Mapping():
            return f"{{ {', '.join(f'{_format_toml_value(k)} = {_format_toml_value(v)}' for k, v in value.items())} }}"
        case tuple():
            return f"[{', '.join(map(_format_toml_value, value))}]"
        case str() | bool():
            return json.dumps(value, ensure_ascii=False)
        case _:
            return str(value)


def _parse_rule(entry: dict) -> Rule:
    context = f"rule {entry.get('name', 'without a name')}"
    settings = dict(entry)
    kind = str(settings.pop("kind", None))
    if kind not in RULE_KINDS:
        raise ScorecardError(
            f"{context}: unknown rule kind {kind}; use {', '.join(RULE_KINDS)}"
        )
    rule_fields = fields(RULE_KINDS[kind])
    _require_keys(
        context,
        settings,
        required={field.name for field in rule_fields if field.default is MISSING},
        optional={field.name for field in rule_fields},
    )
    parsers = {
        "where": _parse_conditions,
        "strong_where": _parse_conditions,
        "bands": _parse_bands,
        "columns": _as_tuple,
        "summed": _parse_bool,
        "exact": _parse_bool,
    }
    for key in parsers.keys() & settings.keys():
        settings[key] = parsers[key](settings[key])
    return RULE_KINDS[kind](**settings)


def _parse_conditions(entries: object) -> tuple[Condition, ...]:
    """Read entries such as ``{column = "amount", at_least = 10, below = 99}``, one per test."""
    conditions = []
    for entry in _require_toml_tables(entries, "conditions"):
        operands_by_op = {op: value for op, value in entry.items() if op != "column"}
        if "column" not in entry or not operands_by_op:
            raise ScorecardError(f"a condition needs a column and a test: {entry}")
        for op, value in operands_by_op.items():
            operand = _as_tuple(value) if isinstance(value, str | list) else value
            conditions.append(Condition(entry["column"], op, operand))
    return tuple(conditions)


def _parse_bands(entries: object) -> tuple[Band, ...]:
    for entry in _require_toml_tables(entries, "bands"):
        _require_keys("a band", entry, required={"points"}, optional={"low", "high"})
    return tuple(Band(**entry) for entry in entries)


def _parse_bool(value: object) -> bool:
    if not isinstance(value, bool):
        raise ScorecardError(f"expected true or false, not {value!r}")
    return value


def _as_tuple(value: object) -> tuple:
    return tuple(value) if isinstance(value, list) else (value,)


def _require_toml_tables(entries: object, context: str) -> list[dict]:
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ScorecardError(f"{context} must be a list of tables, not {entries!r}")
    return entries


def _require_keys(
    context: str, entry: dict, required: set[str], optional: set[str]
) -> None:
    if unknown := entry.keys() - required - optional:
        raise ScorecardError(f"{context}: unknown setting {', '.join(sorted(unknown))}")
    if missing := required - entry.keys():
        raise ScorecardError(f"{context}: missing setting {', '.join(sorted(missing))}")
