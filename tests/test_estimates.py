"""Test sketch-based estimates and sampling against exact results."""

import bisect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bequestry import crosscheck
from bequestry.functions.sketches import amount_quantile, amount_sketch
from bequestry.giving.estimates import approx_donor_reach
from bequestry.outreach.ranking import sample_by_band
from bequestry.plans.rules import RELATED_TABLE_SCHEMAS
from bequestry.plans.signals import get_owner_column
from bequestry.quality.profiles import (
    approx_catch_all_records,
    approx_source_profile,
    find_heavy_hitters,
)
from bequestry.sources.schemas import SCORING_TABLES
from tests.support import run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, sql):
    return run_sql(folder, crosscheck.expand_subqueries(sql))[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_donor_reach(spark, folder):
    exact_rows = exact(
        folder,
        """WITH gifts AS (SELECT *, lower(rtrim(gift_type, ' ')) AS kind FROM ${received_gifts})
           SELECT kind, gift_year, count(*), count(DISTINCT account_id),
                  (SELECT count(DISTINCT account_id) FROM gifts AS past
                   WHERE past.kind IS NOT DISTINCT FROM gifts.kind
                     AND gifts.gift_year - past.gift_year BETWEEN 0 AND 5)
           FROM gifts GROUP BY kind, gift_year""",
    )
    assert {
        row[:2]: row[2:] for row in approx_donor_reach(spark, folder).collect()
    } == {
        (gift_type, year): (
            gift_count,
            approx_count(donor_count),
            approx_count(recent_donor_count),
        )
        for gift_type, year, gift_count, donor_count, recent_donor_count in exact_rows
    }


def test_quantiles_of_many_amounts_exceeding_double_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    row_count = 400_000
    amounts_df = spark.range(0, row_count, 1, 16).selectExpr(
        f"{max_amount} - 7 * id AS amount"
    )
    sketch_df = amounts_df.agg(amount_sketch("amount").alias("sketch"))
    for quantile in (0.5, 0.99):
        estimate = sketch_df.select(amount_quantile("sketch", quantile)).first()[0]
        rank_from_top = (max_amount - estimate) / 7
        assert rank_from_top % 1 == 0
        assert int(rank_from_top) == pytest.approx(
            (1 - quantile) * row_count, abs=0.002 * row_count
        )


def test_source_profile(spark, folder):
    expected = {}
    for table in SCORING_TABLES:
        columns, rows = run_sql(folder, f"SELECT * FROM {table}")
        for index, (column_name, _) in enumerate(columns):
            non_null_values = [row[index] for row in rows if row[index] is not None]
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ")
                for value in non_null_values
            )
            distinct_count = approx_count(len(set(map(repr, non_null_values))))
            expected[table, column_name] = (
                len(rows),
                len(rows) - len(non_null_values),
                blank_count,
                distinct_count,
            )
    assert {
        row[:2]: row[2:] for row in approx_source_profile(spark, folder).collect()
    } == expected


def test_catch_all_records(spark, folder):
    result = approx_catch_all_records(spark, folder).collect()
    for table in RELATED_TABLE_SCHEMAS:
        owner_column = get_owner_column(table)
        counts = dict(
            exact(
                folder,
                f"SELECT {owner_column}, count({owner_column}) FROM {table} GROUP BY ALL",
            )
        )
        total = sum(counts.values())
        reported = {row.record_id: row for row in result if row.table_name == table}
        assert reported.keys() >= {
            key for key, n in counts.items() if n >= 0.002 * total
        }
        for key, row in reported.items():
            assert counts[key] >= 0.001 * total
            assert row[2:] == (pytest.approx(counts[key], abs=0.001 * total), total)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    record_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 480 = 1 THEN 'enough' "
    )
    record_id_expr += (
        "WHEN id % 1050 = 2 THEN 'too few' ELSE string(id) END AS record_id"
    )
    ids_df = spark.range(0, 600_000, 1, 12).selectExpr(
        "'gifts' AS table_name", record_id_expr
    )
    assert {
        row.record_id: row.estimated_rows
        for row in find_heavy_hitters(ids_df).collect()
    } == {
        "third": pytest.approx(200_000, abs=600),
        "enough": pytest.approx(1250, abs=600),
    }


def test_sampling_is_deterministic_per_seed_and_unbiased(spark):
    scores_df = spark.range(2000).select(
        F.format_string("a%04d", "id").alias("account_id")
    )
    scores_df = scores_df.withColumn("score", F.lit(-15))

    def sample_account_ids(df, seed):
        return {row.account_id for row in sample_by_band(df, 500, seed).collect()}

    first_sample = sample_account_ids(scores_df, 1)
    second_sample = sample_account_ids(scores_df, 2)
    assert (
        sample_account_ids(
            scores_df.repartition(5).sortWithinPartitions(F.desc("account_id")), 1
        )
        == first_sample
    )
    assert len(first_sample & second_sample) == pytest.approx(125, abs=40)
    assert sum(account_id < "a1000" for account_id in first_sample) == pytest.approx(
        250, abs=40
    )
