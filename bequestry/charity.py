"""Charity-specific settings, kept separate from the scoring model."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Charity:
    """Identifiers, reporting year and thresholds for one charity.

    Attributes:
        organization_id: the charity's own account ID, referenced by board affiliations.
        board_record_type_id: the record type ID of its board and staff affiliations.
        giving_year: the current giving year, which ``gifts_year_0`` refers to.
        prospect_score: the minimum score for a household to qualify as a prospect.
        max_sharing: the maximum number of accounts that can legitimately share an email address or
            phone number. Values found on more accounts are treated as placeholders.
    """

    organization_id: str = "acc000000000001AAA"
    board_record_type_id: str = "rty000000000001AAA"
    giving_year: int = 2024
    prospect_score: int = 30
    max_sharing: int = 5

    @property
    def year_end(self) -> date:
        return date(self.giving_year, 12, 31)
