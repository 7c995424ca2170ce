"""Household rankings, top-N lists and stratified samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.numbers import score_band
from bequestry.operators.groups import top_per_group
from bequestry.operators.ordering import cut_into_slices, number_rows
from bequestry.outreach.territories import region_codes
from bequestry.scoring.households import (
    count_households,
    has_planned_gift,
    score_total,
    compute_summed_points,
)
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize

PROSPECTS_PER_STATE = 25


def with_rank_counts(
    counts_df: DataFrame, score_column: str = "score", within: Sequence[str] = ()
) -> DataFrame:
    """Add the number scoring ``higher`` and the ``total`` to per-score ``households`` counts.

    Deriving ranks and shares from this small aggregate avoids a global sort of the households.
    """
    group_window = Window.partitionBy(*within)
    higher_window = group_window.orderBy(F.desc(score_column)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rank_counts = {
        "higher": F.sum("households").over(higher_window),
        "total": F.sum("households").over(group_window),
    }
    return counts_df.withColumns(rank_counts).fillna(0, "higher")


def ranks(scores: DataFrame) -> DataFrame:
    """Compute each household's rank, overall list position, decile and percentile."""
    sliced_df = cut_into_slices(
        scores.select("account_id", "score"), ["score", "account_id"]
    )
    # Small enough to broadcast: at most one row per possible score.
    rank_counts_df = F.broadcast(with_rank_counts(count_households(sliced_df, "score")))
    return (
        number_rows(sliced_df, ["score"], ["account_id"], "among_ties")
        .join(rank_counts_df, "score")
        .withColumn("list_position", F.col("higher") + F.col("among_ties"))
        .select(
            "account_id",
            "score",
            (F.col("higher") + 1).alias("score_rank"),
            "list_position",
            F.expr("1 + 10 * (list_position - 1) div total")
            .cast("int")
            .alias("decile"),
            ((F.col("total") - F.col("higher")) / F.col("total")).alias(
                "share_at_or_below"
            ),
        )
    )


def distribution(scores: DataFrame) -> DataFrame:
    """Count the households at and above each score, by ``country_code`` and for ``ALL``."""
    counts_df = (
        count_households(scores, "country_code", "score")
        .withColumn("country_code", F.explode(F.array("country_code", F.lit("ALL"))))
        .groupBy("country_code", "score")
        .agg(F.sum("households").alias("households"))
    )
    cumulative_count = F.col("higher") + F.col("households")
    return with_rank_counts(counts_df, within=["country_code"]).select(
        "country_code",
        "score",
        F.col("households").alias("household_count"),
        cumulative_count.alias("count_at_or_above"),
        (cumulative_count / F.col("total")).alias("share_at_or_above"),
    )


def best_by_state(points: DataFrame, per_state: int = PROSPECTS_PER_STATE) -> DataFrame:
    """Return the highest-scoring households without an open planned gift, by country and state."""
    state_keys = ["country_code", "state_code"]
    without_gift_df = points.where(~has_planned_gift())
    candidates_df = materialize(
        without_gift_df.select("account_id", *state_keys, "score")
    )
    sort_order = [F.desc("score"), "account_id"]
    top_df = top_per_group(
        candidates_df, state_keys, sort_order, per_state, "state_position"
    )
    counts_df = candidates_df.groupBy(state_keys).agg(
        F.count("*").alias("candidate_count")
    )
    return top_df.join(counts_df, state_keys).select(
        "account_id", *state_keys, "state_position", "score", "candidate_count"
    )


def sample_by_band(scores: DataFrame, per_band: int, seed: int) -> DataFrame:
    """Sample up to ``per_band`` households from each score band, with their sampling weights.

    Rows with the lowest hashes of seed and account ID are selected, so the sample is independent
    of row order and file layout.
    """
    banded_df = materialize(
        scores.select("account_id", "score", score_band("score").alias("score_band"))
    )
    sample_hash = F.xxhash64(F.lit(seed).cast("long"), "account_id")
    sample_df = top_per_group(
        banded_df, ["score_band"], [sample_hash, "account_id"], per_band
    )
    band_size = F.col("households")
    return sample_df.join(
        count_households(banded_df, "score_band"), "score_band"
    ).select(
        "account_id",
        "score",
        "score_band",
        band_size.alias("band_size"),
        (band_size / F.least(band_size, F.lit(per_band))).alias("sample_weight"),
    )


def household_score_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all households by score and assign them to deciles."""
    return ranks(score_total(spark, source))


def score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count households reaching each score, per country and overall, to choose a mailing cutoff."""
    return distribution(
        compute_summed_points(open_source(spark, source), keep=region_codes())
    )


def top_prospects_by_state(
    spark: SparkSession, source: Source, per_state: int = PROSPECTS_PER_STATE
) -> DataFrame:
    """Return the top-scoring households without an open planned gift in each state or province."""
    return best_by_state(
        compute_summed_points(open_source(spark, source), keep=region_codes()),
        per_state,
    )


def score_review_sample(
    spark: SparkSession, source: Source, per_band: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of households, stratified by score band, for manual review."""
    return sample_by_band(score_total(spark, source), per_band, seed)
