"""Generator for a small, random donor database with many edge cases.

All people, addresses, answers and misspellings are synthetic. Low-cardinality columns make ties,
shared keys and band boundaries common. The data is also skewed: one account and one contact hold
about a third of the related rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import CHARITY

_STREETS = [
    "12 Elm Street",
    "12 ELM ST.",
    '7 Mill Road, "The Loft"',
    "3 Quay Lane c\\o the porter\\",
    "9 Oak Avenue\r\nSuite 300",
    "9 Oak Ave\nApt 2",
    "  5 Rue de l'Église 🙂 ",
    '"',
    "   ",
]
_YEAR_LISTS = [
    ";".join(map(str, range(2015, 2025))),
    ";".join(map(str, range(2017, 2025))),
    ", ".join(map(str, range(2018, 2025))),
    "2020;" * 12,
    "2009-2021 120045 1899 2100 x1999y ２０２０",
    "🙂" * 38,
    "🙂" * 39,
    " " * 49,
    "",
]
_ANSWERS = [
    "I have done so",
    "Have done so",
    "I would CONSIDER it",
    "We are considering\nit",
    "I have another will",
    "I haven’t yet",
    "I would not consider it",
    "No, I have no plans",
    "I cannot say",
    "How considerate",
    "'have' " + "la " * 3000 + "NOT",
    "behave",
    "",
]
_STAGES = ["Closed Won"] * 14 + [
    "Pledged",
    "Cultivating",
    "Prospecting",
    "Intent Documented",
    "Withdrawn",
    "Closed Lost",
    "Pledge Completed",
    "Contractual Posted",
    "Refunded",
    "Voided",
    "To Be Deleted",
]
_GIFT_TYPES = ["Donation"] * 14 + [
    "Planned Gift",
    "Planned Gift",
    "Stock Gift",
    "Stock Gift Fee",
    "Donor Advised Fund",
]
_AMOUNTS = [
    Decimal(text) for text in ("-5.00", "0.00", "0.01", "25.00", "999.99", "1000.00")
]
_STREAKS = [
    -1,
    0,
    5,
    7,
    7.5,
    8,
    9.5,
    10,
    10.5,
    11,
    14,
    14.5,
    15,
    40,
    math.nan,
    math.inf,
]
_DAY = timedelta(days=1)
_TICK = timedelta(microseconds=1)


class _EdgeCaseGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size
        # Mixed case and a non-ASCII letter distinguish code-point order from other collations.
        self.account_ids = [f"{'aAzZé'[n % 5]}cc{n:04d}" for n in range(size)]
        self.contact_ids = [f"{'cC'[n % 2]}on{n:04d}" for n in range(2 * size)]
        self.program_ids = [f"prg{n}" for n in range(8)]

    def pick(self, values, null: float = 0.08):
        return None if self.random.random() < null else self.random.choice(values)

    def typed(self, *values: str, null: float = 0.06) -> str | None:
        """Return a random category, sometimes null, empty, padded or in a different case."""
        text = self.pick(values, null)
        if text is None or self.random.random() < 0.8:
            return text
        padded = [text + "  ", " " + text, text + "\t", text + "\xa0"]
        return self.random.choice([text.lower(), text.upper(), *padded, ""])

    def link(self, ids: list[str]) -> str | None:
        """Return a foreign key: the hot key ``ids[0]``, a random id, or a null or dangling key."""
        draw = self.random.random()
        if draw < 0.06:
            return self.random.choice(
                [None, None, "", "gone", ids[1] + " ", ids[2].swapcase()]
            )
        return ids[0] if draw < 0.36 else self.random.choice(ids)

    def day(self, first_year: int = 2008) -> date | None:
        if self.random.random() < 0.06:
            edge_dates = [
                date(1900, 1, 1),
                date(2004, 12, 31),
                date(2005, 1, 1),
                date(2042, 6, 30),
            ]
            return self.pick([*edge_dates, date(2024, 12, 31), date(2025, 1, 1)], 0.2)
        return date(
            self.random.randint(first_year, 2024), self.random.choice([1, 7]), 1
        )

    def moment(self) -> datetime:
        offset = self.random.randrange(10) * 90 * _DAY
        return (
            datetime(2022, 3, 13, 2, 30)
            + offset
            + self.random.choice([0, 0, 1]) * _TICK
        )

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + self.random.choice(
            [0 * _DAY, _DAY, _DAY + _TICK, 45 * _DAY]
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + [rows[0]] * (len(rows) // 10)
        )
        self.random.shuffle(rows)
        return rows

    def account_values(self) -> dict:
        counts = [0, 0, 0.5, -1, 1, 1, 3, math.nan]
        return {
            "account_type": self.typed(*["Household"] * 9, "Organization", null=0.02),
            "rolling_status": self.typed("Active", "Lapsed", "Non-Donor"),
            "partner_status": self.typed("Active", "Paused", null=0.5),
            "sponsor_status": self.typed("Active", null=0.5),
            "family_foundation": self.typed("Yes", "False", null=0.8),
            "years_donated": self.pick(_YEAR_LISTS, 0.2),
            "consecutive_years": self.pick(_STREAKS, 0.3),
            "first_close_date": self.day(1998),
            "last_close_date": self.day(),
            "closed_gift_count": self.pick([0, 3, 1e300, -math.inf]),
            **{f"gifts_year_{n}": self.pick(counts) for n in range(6)},
            "billing_street": self.pick(_STREETS),
            "billing_city": self.typed("Orlo", "Sélva"),
            "billing_state_code": self.typed("NY", "NY", "NY", "NY", "QC"),
            "billing_postal_code": self.typed("02381", "02381-1853", "z3q 7w1", "1 2"),
            "billing_country_code": self.typed(
                *["US"] * 9, "CA", "CA", "USA", null=0.02
            ),
        }

    def accounts(self) -> list[dict]:
        # The last ids exist only in the update feed.
        return [
            {"account_id": key, **self.account_values()}
            for key in self.account_ids[:-8]
        ]

    def contacts(self) -> list[dict]:
        def make_contact_detail(*templates: str) -> str | None:
            number = self.random.choice(
                [0, *[self.random.randrange(2 * self.size)] * 6]
            )
            template = self.typed(*templates, null=0.35)
            return template and template.format(f"{number:04d}")

        return [
            {
                "contact_id": key,
                "account_id": (
                    self.account_ids[0] if index == 0 else self.link(self.account_ids)
                ),
                "phone": make_contact_detail(
                    "100-555-{}", "(100) 555 {}", "+1 100 555 {}", "１00555{}"
                ),
                "email": make_contact_detail(
                    "p{}@mail.example", "p{}@mail.example", "p{} at mail.example"
                ),
                "alumni": self.typed("Yes", "No", null=0.5),
                "business_owner": self.typed("Yes", "No", "Unknown", null=0.7),
                "mailing_street": self.pick(_STREETS, 0.3),
                "mailing_country": self.typed(
                    "United States", "United States", "Canada", "Peru"
                ),
            }
            for index, key in enumerate(self.contact_ids)
        ]

    def opportunities(self) -> list[dict]:
        rows = []
        for index in range(30 * self.size):
            created_at = self.moment()
            rows.append(
                {
                    "opportunity_id": f"{'oO'[index % 2]}pp{index:05d}",
                    "account_id": self.link(self.account_ids),
                    "gift_type": self.typed(*_GIFT_TYPES),
                    "stage_name": self.typed(*_STAGES),
                    "amount": self.pick(_AMOUNTS),
                    "close_date": (
                        created_at.date() if index % 20 == 0 else self.day(2012)
                    ),
                    "created_at": created_at,
                    "loaded_at": self.arrival(created_at),
                }
            )
        accounts_without_gifts = set(self.account_ids[5::9])
        return self.repeated(
            [row for row in rows if row["account_id"] not in accounts_without_gifts]
        )

    def affiliations(self) -> list[dict]:
        organization_ids = [
            CHARITY.organization_id,
            *self.account_ids[: self.size // 2],
        ]
        rows = [
            {
                "affiliation_id": f"{'aA'[index % 2]}ff{index:05d}",
                "contact_id": (self.pick if index % 4 else self.link)(self.contact_ids),
                "organization_id": self.link(organization_ids),
                "record_type_id": self.typed(CHARITY.board_record_type_id),
                "title": self.typed("Board Member", "Board Member", "Owner", "Staff"),
                "affiliation_status": self.typed("Former", "Current"),
            }
            for index in range(4 * self.size)
        ]
        return self.repeated(rows)

    def programs(self) -> list[dict]:
        names = [
            "Volunteer Crew",
            "event VOLUNTEERS",
            "Non-volunteer",
            "Café",
            "",
            None,
            "Crew",
        ]
        rows = [
            {"program_id": key, "program_name": n}
            for key, n in zip(self.program_ids, names)
        ]
        return [*rows, {"program_id": "unused", "program_name": "Volunteer Crew"}]

    def memberships(self) -> list[dict]:
        rows = []
        for index in range(3 * self.size):
            start = date(2023, 1, 1) + self.random.randrange(76) * 10 * _DAY
            rows.append(
                {
                    "membership_id": f"{'mM'[index % 2]}em{index:05d}",
                    "contact_id": self.link(self.contact_ids),
                    "program_id": self.link(self.program_ids),
                    "member_role": self.typed("Member", "Leader"),
                    "start_date": self.pick([start]),
                    "end_date": self.pick(
                        [start + n * _DAY for n in (-1, 0, 8, 9, 10, 45)], 0.02
                    ),
                }
            )
        return self.repeated(rows)

    def submissions(self) -> list[dict]:
        rows = []
        for index in range(4 * self.size):
            submitted_at = self.moment()
            rows.append(
                {
                    "submission_id": f"{'sS'[index % 2]}ub{index:05d}",
                    "contact_id": self.link(self.contact_ids),
                    "bequest_answer": self.pick(_ANSWERS),
                    "reviewed_intent": self.typed(
                        "included", "declined", "unclear", null=0.4
                    ),
                    "submitted_at": submitted_at,
                    "loaded_at": self.arrival(submitted_at),
                }
            )
        return self.repeated(rows)

    def account_updates(self) -> list[dict]:
        common_values = [self.account_values() for _ in range(3)]
        rows = []
        for index in range(3 * self.size):
            changed_at = self.moment()
            change_type = self.typed(*["upsert"] * 5, "delete", null=0)
            values = self.pick(common_values, 0.4) or self.account_values()
            rows.append(
                {
                    "update_id": 10**10 + index,
                    "account_id": self.link(self.account_ids[::2]) or "new",
                    "change_type": change_type,
                    "changed_at": changed_at,
                    "loaded_at": self.arrival(changed_at),
                    **({} if change_type == "delete" and index % 2 else values),
                }
            )
        return self.repeated(rows)


def generate_edge_case_tables(seed: int = 1, size: int = 160) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed, size)
    table_builders = (
        generator.accounts,
        generator.contacts,
        generator.opportunities,
        generator.affiliations,
        generator.programs,
        generator.memberships,
        generator.submissions,
        generator.account_updates,
    )
    return {build.__name__: build() for build in table_builders}
