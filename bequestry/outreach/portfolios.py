"""Assign prospects to gift officer portfolios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.operators.joins import lookup
from bequestry.operators.ordering import number_rows
from bequestry.outreach.territories import region_codes
from bequestry.scoring.households import has_planned_gift, compute_summed_points
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize


def assign_portfolios(prospects_df: DataFrame, max_size: int) -> DataFrame:
    """Assign each prospect a ``portfolio`` within its state, using as few as ``max_size`` allows.

    Prospects are assigned by descending score in snake draft order, so a state's portfolios
    differ in size by at most one and none gets the top prospect in every round.
    """
    state_keys = ["country_code", "state_code"]
    sortable_df = prospects_df.select(
        "account_id", *state_keys, "score", (-F.col("score")).alias("negated")
    )
    ranked_df = materialize(
        number_rows(sortable_df, state_keys, ["negated", "account_id"], "place")
    )
    portfolio_counts_df = ranked_df.groupBy(state_keys).agg(
        F.ceil(F.count("*") / max_size).alias("portfolios")
    )
    cycle_length = 2 * F.col("portfolios")
    cycle_offset = (F.col("place") - 1) % cycle_length
    portfolio = F.least(cycle_offset + 1, cycle_length - cycle_offset).alias(
        "portfolio"
    )
    return lookup(ranked_df, portfolio_counts_df, state_keys, "inner").select(
        "account_id", *state_keys, portfolio, "score"
    )


def officer_portfolios(
    spark: SparkSession, source: Source, max_size: int = 100
) -> DataFrame:
    """Split each state's prospects without an open planned gift into score-balanced portfolios."""
    data = open_source(spark, source)
    is_prospect = (F.col("score") >= data.charity.prospect_score) & ~has_planned_gift()
    return assign_portfolios(
        compute_summed_points(data, keep=region_codes()).where(is_prospect), max_size
    )
