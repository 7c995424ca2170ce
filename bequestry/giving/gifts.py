"""Received gifts and their aggregation to one row per account and year.

This aggregation protects the giving jobs from skew caused by catch-all accounts: however many gifts
an account has, downstream windows and arrays see at most one row per calendar year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import sum_money
from bequestry.operators.groups import first_per_group
from bequestry.operators.sizing import (
    repartition_by_keys,
    is_materialized,
    estimate_num_partitions,
)
from bequestry.operators.skew import HotKeys
from bequestry.plans.bequest import IS_RECEIVED
from bequestry.sources import DonorData
from bequestry.storage.scratch import materialize

# Accounts with more gifts than this (about one a day for thirty years) are treated as catch-alls.
CATCH_ALL_GIFTS = 10_000


def received_gifts(data: DonorData) -> DataFrame:
    """Return gifts received from an account by the end of the giving year, including duplicates."""
    return data["opportunities"].where(
        F.col("account_id").isNotNull()
        & (F.col("close_date") <= data.charity.year_end)
        & IS_RECEIVED.holds()
    )


def deduplicate_opportunities(
    opportunities: DataFrame, *columns: Column | str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Select the id and ``columns``, then deduplicate. Only these columns are shuffled.

    With ``sort_by``, the deduplication key is those columns plus the id. Duplicates are found by
    sorting in that order, so downstream windows over the leading columns can reuse the sort.
    """
    projected = opportunities.select("opportunity_id", *columns)
    if sort_by:
        return first_per_group(
            projected, [*sort_by, "opportunity_id"], ["opportunity_id"]
        )
    return projected.distinct()


def gift_year() -> Column:
    return F.year("close_date").alias("year")


def aggregate_yearly_giving(gifts: DataFrame) -> DataFrame:
    """Compute the gift count, total, and first and last dates per ``account_id`` and ``year``.

    Deduplication, the yearly totals and the caller's per-account operations share one shuffle by
    account and one sort. The totals use window functions because ``groupBy`` would lose the sort
    order and buffer the rows in memory again.
    """
    keys = ["account_id", "year"]
    sort_keys = [*keys, "close_date", "amount"]
    partitioned = _repartition_by_account(gifts).withColumn("year", gift_year())
    deduplicated = deduplicate_opportunities(
        partitioned, *sort_keys, "gifts", "subtotal", "last_day", sort_by=sort_keys
    )
    date_window = Window.partitionBy(keys).orderBy("close_date")
    year_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "gift_count": F.sum("gifts").over(year_window),
        "total_amount": sum_money(F.coalesce("subtotal", "amount"), over=year_window),
        "first_close_date": F.min("close_date").over(year_window),
        "last_close_date": F.max(F.coalesce("last_day", "close_date")).over(
            year_window
        ),
    }
    return first_per_group(
        deduplicated.withColumns(totals), keys, ["close_date"]
    ).select(*keys, *totals)


def _repartition_by_account(gifts: DataFrame) -> DataFrame:
    """Repartition gifts by account, with a ``gifts`` column counting the gifts in each row.

    A catch-all account would skew its partition, so its gifts are pre-aggregated across all tasks
    to one row per year: their ``subtotal`` from ``close_date`` to ``last_day``. Detecting and
    aggregating them takes two extra passes, so input from a database or join is materialized first.
    """
    columns = ["account_id", "close_date", "amount"]
    if not is_materialized(gifts):
        gifts = materialize(gifts.select("opportunity_id", *columns))
    # A task holds both its gifts and their yearly aggregates, which can double the row count.
    num_partitions = estimate_num_partitions(gifts, growth=2)
    is_catch_all = HotKeys(
        gifts, ["account_id"], CATCH_ALL_GIFTS, min_tasks=num_partitions
    ).include_row()
    regular_gifts = gifts.where(~is_catch_all).select(
        "opportunity_id", *columns, F.lit(1).alias("gifts")
    )
    catch_all_totals = (
        deduplicate_opportunities(gifts.where(is_catch_all), *columns)
        .groupBy("account_id", gift_year())
        .agg(
            F.count("*").alias("gifts"),
            sum_money("amount").alias("subtotal"),
            F.min("close_date").alias("close_date"),
            F.max("close_date").alias("last_day"),
        )
        .drop("year")
    )
    return repartition_by_keys(
        regular_gifts.unionByName(catch_all_totals, allowMissingColumns=True),
        num_partitions,
        "account_id",
    )


def with_streak_start(years: DataFrame) -> DataFrame:
    """Add ``streak_start``, the first year of each row's streak. Expects one row per account-year."""
    account_window = Window.partitionBy("account_id").orderBy("year")
    is_consecutive = F.lag("year").over(account_window).eqNullSafe(F.col("year") - 1)
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_starts = years.withColumn(
        "streak_start", F.when(~is_consecutive, F.col("year"))
    )
    return with_starts.withColumn(
        "streak_start", F.max("streak_start").over(running_window)
    )


def gift_recency_struct() -> Column:
    """Build a struct for selecting the latest gift with ``F.max``, breaking date ties by id."""
    return F.struct("close_date", "opportunity_id", "amount")
