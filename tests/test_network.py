"""Test household deduplication and the shared-organization graph. All addresses are synthetic."""

import random
from collections import defaultdict
from datetime import date
from pathlib import PurePath

import pytest
from pyspark.sql import functions as F

from bequestry import crosscheck
from bequestry.network.addresses import (
    fuzzy_household_matching,
    link_matching_addresses,
)
from bequestry.network.duplicates import duplicate_household_clusters
from bequestry.network.merge import household_merge_run
from bequestry.network.organizations import board_introduction_distance
from bequestry.operators.graph import connected_components
from bequestry.sources import open_source
from bequestry.storage import files
from bequestry.storage.scratch import materialize, new_scratch_folder
from tests.support import (
    make_board_affiliation,
    collect_by_key,
    contact,
    gift,
    make_household,
    run_sql,
    capture_task_metrics,
)


def components_by_brute_force(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    nodes = random.Random(0).sample(range(1500), 1500)
    chain = nodes[:600]
    star = nodes[600:1100]
    remaining_nodes = nodes[1100:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [random.Random(seed).sample(remaining_nodes, 2) for seed in range(200)] * 2
    components_df = connected_components(
        spark.createDataFrame(list(map(tuple, edges)), "a int, b int")
    )
    expected = components_by_brute_force(edges)
    assert sorted(components_df.collect()) == sorted(
        (node, min(members), len(members)) for node, members in expected.items()
    )


def test_connected_components_cleans_up_intermediate_scratch_data(spark):
    scratch_root = str(PurePath(new_scratch_folder(spark, "unused")).parent)
    entries_before = set(files.list_names(spark, scratch_root))
    connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    assert len(set(files.list_names(spark, scratch_root)) - entries_before) == 1


def test_match_key_links_at_most_five_households(spark, database):
    account_ids = [f"{group}{n}" for group in "ab" for n in range(6)]
    accounts = [make_household(key) for key in account_ids]
    accounts[5]["account_type"] = "Organization"
    contacts = [
        contact(f"{key}{n}", key, email=f"{key[0]}@x.example")
        for key in account_ids
        for n in "12"
    ]
    folder = database(accounts=accounts, contacts=contacts)
    result = collect_by_key(duplicate_household_clusters(spark, folder))
    assert {key: row[1:] for key, row in result.items()} == {
        **{f"a{n}": ("a0", 5) for n in range(5)},
        **{f"b{n}": (f"b{n}", 1) for n in range(6)},
    }


def test_introduction_distance_picks_nearest_source_and_breaks_ties_by_lowest_id(
    spark, database
):
    account_ids = [f"h{n:02d}" for n in range(14)]
    chain_affiliations = [
        {"contact_id": account_ids[n + offset], "organization_id": f"club{n}"}
        for n in range(12)
        for offset in (0, 1)
    ]
    folder = database(
        accounts=[make_household(key) for key in account_ids],
        contacts=[contact(key, key) for key in account_ids],
        affiliations=[
            *chain_affiliations,
            make_board_affiliation("h00"),
            make_board_affiliation("h12"),
            make_board_affiliation("h13", title=""),
        ],
    )
    expected = [
        (account_ids[n], min(n, 12 - n), "h00" if n <= 6 else "h12") for n in range(13)
    ]
    result = board_introduction_distance(spark, folder).collect()
    assert sorted(result) == [*expected, ("h13", None, None)]


SAME_DWELLING_PAIRS = [
    ("12 Elm Street", "12 ELM ST."),
    ("12 Orlowick Road", "12 Orlowik Rd"),
    ("12 Orlowick Road", "12 Orlwoick Road"),
    ("12 Orlo Wick Avenue", "12 Orlowick Ave\r\nApt 3"),
    ("12 Église Lane, Unit 4", "Apt. 4, 12 Eglise Ln"),
    ('12 Mill Lane "The Loft"', "12 Mill Ln c\\o the porter"),
    ("12 Main St North", "12 Main Street N"),
    ("12 Broadway", "12 broadway #7"),
    ("12 Maple St", "12 Mapel St"),
    ("12 Elm", "12 Elm Street"),
    ("12 Harbour Street", "12 Harbour Stret"),
    ("12 Quay Avenue", "12 Quay Aveneu"),
    ("12 Pine Ct", "12 Pinne Court"),
    ("PO Box 12", "P.O. Box 12"),
    ("RR 2 Site 4", "RR 2 Site 4"),
    ("RR #2, Site 4", "rr 2 site 4"),
]
DIFFERENT_DWELLING_PAIRS = [
    ("12 Elm Street", "21 Elm Street"),
    ("12 Elm Street", "12a Elm Street"),
    ("12 Elm Street", "12 Elm Road"),
    ("12 Elm Street", "12 Elmhurst Street"),
    ("12 Elm Street Apt 1", "12 Elm Street Apt 2"),
    ("12 Main St N", "12 Main St S"),
    ("12 N Harbour St", "12 S Harbour St"),
    ("12 West 112th Street", "12 West 113th Street"),
    ("PO Box 12", "PO Box 13"),
    ("PO Box 12", "PO Box 112"),
    ("RR 2 Site 4", "RR 4 Site 2"),
    ("Lot 1 23", "Lot 12 3"),
    ("", " - "),
    (None, None),
]
# Different dwellings with similar addresses. They may be returned as candidate matches, but must
# rank below every true match.
SIMILAR_ADDRESS_PAIRS = [
    ("12 Elm Street", "12 Elk Street"),
    ("12 A Street", "12 B St"),
    ("unknown", "Unknown"),
]


def test_addresses_match_across_spellings_but_not_across_dwellings(spark, database):
    accounts = [
        make_household(
            f"{n:02d}{side}",
            billing_street=street,
            billing_postal_code=f"{n:05d}{zip_suffix}",
        )
        for n, streets in enumerate(
            SAME_DWELLING_PAIRS + DIFFERENT_DWELLING_PAIRS + SIMILAR_ADDRESS_PAIRS
        )
        for side, street, zip_suffix in zip("ab", streets, ("", "-1234"))
    ]
    result = sorted(
        fuzzy_household_matching(spark, database(accounts=accounts)).collect()
    )
    assert [
        (r.match_street, r.street) for r in result if r.similarity >= 0.85
    ] == SAME_DWELLING_PAIRS
    assert [
        (r.match_street, r.street) for r in result if r.similarity < 0.85
    ] == SIMILAR_ADDRESS_PAIRS
    assert [row.similarity for row in result][:2] == [1, pytest.approx(0.938)]


def test_fuzzy_matching_skips_households_transitively_linked_by_contact_details(
    spark, database
):
    address = {"billing_street": "1 Quay Rd", "billing_postal_code": "00001"}
    folder = database(
        accounts=[
            make_household("a", **address),
            make_household("b"),
            make_household("c", **address),
        ],
        contacts=[
            contact("a", "a", phone="100-555-0001"),
            contact("b", "b", phone="100-555-0001", email="b@x.example"),
            contact("c", "c", email="b@x.example"),
        ],
    )
    assert fuzzy_household_matching(spark, folder).collect() == []


def test_merge_combines_giving_streaks_and_preserves_all_records(
    spark, database, tmp_path
):
    duplicated_gift = gift("b", "2023-05-01", opportunity_id="twice")
    folder = database(
        accounts=[
            make_household("a", billing_street=" ", partner_status="Active"),
            make_household("b", billing_street="1 Quay Rd", billing_city="Orlo"),
            make_household("c", years_donated="1999", consecutive_years=0.5),
        ],
        contacts=[contact(key, key, phone="100-555-0001") for key in "ab"],
        opportunities=[
            gift("a", "2022-05-01"),
            duplicated_gift,
            duplicated_gift,
            gift("a", "2024-05-01"),
        ],
    )
    expected_giving_summary = (
        "Active",
        date(2022, 5, 1),
        date(2024, 5, 1),
        "2022;2023;2024",
        3,
    )
    assert sorted(household_merge_run(spark, folder, tmp_path).collect()) == [
        (
            "a",
            2,
            "b",
            "1 Quay Rd",
            "Orlo",
            None,
            None,
            "US",
            *expected_giving_summary,
            2,
            3,
        ),
        (
            "c",
            1,
            "c",
            None,
            None,
            None,
            None,
            "US",
            None,
            None,
            None,
            "1999",
            0.5,
            0,
            0,
        ),
    ]
    merged_source = open_source(spark, tmp_path)
    assert spark.read.parquet(f"{tmp_path}/crosswalk.parquet").collect() == [("b", "a")]
    assert [row.account_id for row in merged_source["opportunities"].collect()] == [
        "a"
    ] * 4
    survivor = collect_by_key(merged_source["accounts"])["a"]
    assert (survivor.partner_status, survivor.closed_gift_count) == ("Active", 3)


def test_shared_address_yields_one_candidate_per_household_unless_already_linked(
    spark, database
):
    address = {
        "billing_street": "1 Quay Rd",
        "billing_city": "Orlo",
        "billing_state_code": "NY",
    }
    folder = database(
        accounts=[make_household(f"h{n:03d}", **address) for n in range(200)],
        contacts=[contact(key, key, phone="100-555-0001") for key in ("h000", "h001")],
    )
    result = fuzzy_household_matching(spark, folder).collect()
    assert sorted(row[:2] for row in result) == [
        (f"h{n:03d}", "h000") for n in range(2, 200)
    ]


def test_address_matching_recalls_duplicates_found_by_contact_details(spark, sample):
    source = open_source(spark, sample)
    masked_contacts_df = source["contacts"].withColumns(
        {"email": F.lit(""), "phone": F.lit("")}
    )
    candidates_df = fuzzy_household_matching(
        spark, source.replacing(contacts=masked_contacts_df)
    )
    candidate_clusters = components_by_brute_force(
        row[:2] for row in candidates_df.collect()
    )
    members_sql = "SELECT list(account_id ORDER BY account_id) FROM ${duplicate_household_clusters}"
    _, expected_clusters = run_sql(
        sample, crosscheck.expand_subqueries(f"{members_sql} GROUP BY cluster_id")
    )
    pair_matched = [
        b in candidate_clusters.get(a, ())
        for (ids,) in expected_clusters
        for a, b in zip(ids, ids[1:])
    ]
    assert len(pair_matched) > 50
    assert sum(pair_matched) / len(pair_matched) > 0.95
    assert candidates_df.count() < 2 * len(pair_matched)


def make_parsed_addresses(spark, rows):
    """Build parsed addresses in one town from (ID, house number, street name, type, unit) rows."""
    columns = ("account_id", "house_number", "street_name", "street_kind", "unit")
    addresses_df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in columns)
    )
    return materialize(
        addresses_df.selectExpr("*", "'orlo,ny' AS town", "string(NULL) AS postal")
    )


def links_by_brute_force(rows):
    blocks = defaultdict(list)
    for row in rows:
        _, house_number, name, *_ = row
        deletion_variants = {
            name[:i] + name[i + 1 :] for i in range(len(name)) if name[i].isalpha()
        }
        for variant in {name, *deletion_variants}:
            blocks[house_number, variant].append(row)
    groups = list(blocks.values())
    for field_index in (3, 4):
        subgroups = defaultdict(list)
        for group_index, group in enumerate(groups):
            has_conflict = len({row[field_index] for row in group} - {None}) > 1
            for row in group:
                subgroups[group_index, has_conflict and row[field_index]].append(row)
        groups = list(subgroups.values())
    return {
        (row[0], min(group)[0])
        for group in groups
        for row in group
        if row != min(group)
    }


@pytest.mark.parametrize(
    "rows_per_lane", [1000, 20], ids=["even sites", "a crowded site"]
)
def test_address_links_match_brute_force_reference(spark, monkeypatch, rows_per_lane):
    monkeypatch.setattr("bequestry.operators.skew.ROWS_PER_LANE", rows_per_lane)
    rng = random.Random(0)
    rows = [
        (
            f"h{n:03d}",
            rng.choice([None, *[f"{rng.randrange(40)} "] * 3]),
            "".join(rng.choices("abé1", k=rng.randint(1, 4))),
            rng.choice([None, "st", "st", "rd"]),
            rng.choice([None, None, "1", "2"]),
        )
        for n in range(800)
    ]
    links_df = link_matching_addresses(make_parsed_addresses(spark, rows))
    assert sorted(links_df.collect()) == sorted(links_by_brute_force(rows))


def test_unshared_street_name_variants_are_not_shuffled_or_materialized(spark):
    rng = random.Random(0)
    street_names = ["".join(rng.choices("abcdefgh", k=30)) for _ in range(500)] * 2
    rows = [
        (f"h{n:03d}", f"{n % 10} ", name, "st", None)
        for n, name in enumerate(street_names)
    ]
    addresses_df = make_parsed_addresses(spark, rows)
    links = []
    task_metrics = capture_task_metrics(
        spark, lambda: links.extend(link_matching_addresses(addresses_df).collect())
    )
    assert sorted(links) == [(f"h{n + 500}", f"h{n:03d}") for n in range(500)]
    records_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    records_written = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )
    assert records_shuffled + records_written < 15 * len(rows)
