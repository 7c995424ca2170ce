"""Test serialization and validation of TOML scorecard configs."""

from pathlib import Path

import pytest

from bequestry import bequest_scorecard
from bequestry.plans.conditions import ScorecardError
from bequestry.plans.config import DRAFT_SCORECARD, format_scorecard, parse_scorecard
from bequestry.scoring.configured import configured_scorecard

DRAFT_TOML = Path(DRAFT_SCORECARD.removeprefix("file:")).read_text()


@pytest.mark.parametrize(
    "card", [bequest_scorecard(), parse_scorecard(DRAFT_TOML).made_exact()]
)
def test_scorecard_round_trips_through_toml(card):
    assert parse_scorecard(format_scorecard(card)) == card


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('kind = "presence"', 'kind = "hunch"', "unknown rule kind hunch"),
        (
            'table = "affiliations"',
            'table = "clubs"',
            "leadership_role: unknown table clubs",
        ),
        (
            'column = "title"',
            'column = "amount"',
            "leadership_role: unknown column amount",
        ),
        ('column = "account_type"', 'column = "kind"', "unknown column kind"),
        ('"gifts_year_2"]', '"gifts_year_9"]', "unknown column gifts_year_9"),
        (
            'column = "consecutive_years"',
            'column = "billing_city"',
            "billing_city is string",
        ),
        ("at_least = 1000", "near = 1000", "unknown test near"),
        ("at_least = 1000", 'at_least = "1000"', "takes a number"),
        ('is = "Household"', "is = 1", "takes a list of texts"),
        ("points = -10", "points = 1.5", "takes a whole number"),
        ("points = -10", "", "missing setting points"),
        ("points = -10", "points = -10\nweight = 2", "unknown setting weight"),
        ("points = -10", 'points = -10\nsummed = "no"', "expected true or false"),
        ("{ Active = 8, Lapsed = 2 }", "8", "table of category and points"),
        ("low = 15,", "low = 15, high = 3,", "covers nothing"),
        ("= 2009-12-31", '= "2009-12-31"', "takes a date"),
        (
            'name = "early_donor"',
            'name = "donor_status"',
            "two rules are named donor_status",
        ),
        (
            'name = "early_donor"',
            'name = "early donor"',
            "letters, digits and underscores",
        ),
        ("[[rules]]", "[[rules]", "not valid TOML"),
    ],
)
def test_invalid_config_raises_descriptive_error(right, wrong, complaint):
    assert right in DRAFT_TOML
    with pytest.raises(ScorecardError, match=complaint):
        parse_scorecard(DRAFT_TOML.replace(right, wrong))


def test_invalid_config_fails_before_reading_or_writing_data(spark, tmp_path):
    config_path = tmp_path / "card.toml"
    config_path.write_text(DRAFT_TOML.replace('"cutoff"', '"deadline"'))
    with pytest.raises(ScorecardError):
        configured_scorecard(
            spark, tmp_path / "no tables", tmp_path / "scores", config_path
        )
    assert not (tmp_path / "scores").exists()
