"""Tests for outreach lists, using synthetic datasets small enough to verify by hand."""

from decimal import Decimal

from bequestry.outreach.contacts import prospect_contact_list
from bequestry.outreach.lookalikes import lookalike_households
from bequestry.outreach.portfolios import officer_portfolios
from tests.support import contact, make_household

PROSPECT_FIELDS = {"rolling_status": "Active", "consecutive_years": 15}
PLANNED_GIFT_FIELDS = {
    "gift_type": "Planned Gift",
    "stage_name": "Pledged",
    "amount": Decimal(1),
}


def test_prospects_are_assigned_in_snake_order_by_descending_score(spark, database):
    accounts = [
        make_household(key, billing_state_code="NY", **PROSPECT_FIELDS)
        for key in "abcdefg"
    ]
    accounts[-1]["partner_status"] = "Active"
    accounts += [
        make_household("h", billing_state_code="VT", **PROSPECT_FIELDS),
        make_household("no prospect"),
    ]
    assignments = officer_portfolios(
        spark, database(accounts=accounts), max_size=3
    ).collect()
    assert {row.account_id: row.portfolio for row in assignments} == dict(
        zip("gabcdefh", [1, 2, 3, 3, 2, 1, 1, 1])
    )


def test_placeholder_email_falls_back_to_next_channel(spark, database):
    placeholder = {"email": "none@mail.example"}
    source_dir = database(
        accounts=[make_household("a", **PROSPECT_FIELDS)],
        contacts=[
            contact("c1", "a", mailing_street="1 Quay Rd", **placeholder),
            contact("c2", "a", phone="(100) 555-0001"),
            *(
                contact(f"x{n}", f"other{n}", mailing_country="Peru", **placeholder)
                for n in range(5)
            ),
        ],
    )
    result = prospect_contact_list(spark, source_dir).collect()
    assert result == [("a", 30, "c2", "phone", "(100) 555-0001")]


def test_lookalikes_count_all_tied_nearest_neighbors(spark, database):
    accounts = [
        make_household("target"),
        make_household("m2", rolling_status="Active"),
        make_household("m1", partner_status="Active"),
        make_household("m0", **PROSPECT_FIELDS),
    ]
    without_donors = lookalike_households(
        spark, database(accounts=accounts[:1])
    ).collect()
    assert without_donors == [("target", None, None, 0)]

    gifts = [{"account_id": f"m{n}", **PLANNED_GIFT_FIELDS} for n in range(3)]
    nearest_df = lookalike_households(
        spark, database(accounts=accounts, opportunities=gifts)
    )
    assert nearest_df.collect() == [("target", "m1", 5, 2)]
