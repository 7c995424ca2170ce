"""Predict donor lapse: which of one year's donors will not give in the next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.giving.gifts import (
    received_gifts,
    with_streak_start,
    aggregate_yearly_giving,
)
from bequestry.learning.training import (
    compute_ranking_auc,
    fit_and_predict,
    write_quality_report,
)
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import materialize, resolve_output_folder

_REG_PARAM = 0.001
_FEATURES = [
    "loyalty",
    "tenure",
    "streak",
    "recent_years",
    "is_new",
    "frequency",
    "generosity",
]


def build_donor_year_features(gifts: DataFrame) -> DataFrame:
    """Return year-end features and the next year's ``lapsed`` label per account and giving year."""
    year = F.col("year")
    account_window = Window.partitionBy("account_id").orderBy(year)
    giving_years = F.row_number().over(account_window)
    return with_streak_start(aggregate_yearly_giving(gifts)).select(
        "account_id",
        year,
        giving_years.alias("giving_years"),
        (~F.lead(year).over(account_window).eqNullSafe(year + 1)).alias("lapsed"),
        F.ln(giving_years).alias("loyalty"),
        F.log1p(year - F.min(year).over(account_window)).alias("tenure"),
        F.log1p(year - F.col("streak_start")).alias("streak"),
        F.count("*").over(account_window.rangeBetween(-5, 0)).alias("recent_years"),
        (giving_years == 1).cast("int").alias("is_new"),
        F.ln("gift_count").alias("frequency"),
        F.log1p(F.greatest("total_amount", F.lit(0))).alias("generosity"),
    )


def learned_lapse_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    training_years: int = 5,
) -> DataFrame:
    """Predict which of last year's donors give nothing this year, using only earlier years.

    The model is trained on the donors of the ``training_years`` before last year, whose outcomes
    were all known when last year ended. This year's gifts are used only for evaluation.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    year = F.col("year")
    last_year = data.charity.giving_year - 1
    donor_years = materialize(
        build_donor_year_features(received_gifts(data)).where(
            year.between(last_year - training_years, last_year)
        )
    )
    train_df = donor_years.where(year < last_year).withColumn(
        "label", F.col("lapsed").cast("int")
    )
    scored = fit_and_predict(
        donor_years.where(year == last_year), train_df, _FEATURES, _REG_PARAM, output
    )
    rankings = {
        "model": F.col("probability"),
        "fewest_giving_years": -F.col("giving_years"),
    }
    write_quality_report(compute_ranking_auc(scored, "lapsed", rankings), output)
    return scored.select("account_id", "giving_years", "lapsed", "probability")
