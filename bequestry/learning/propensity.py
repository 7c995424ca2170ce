"""Propensity, rule weight and calibration models trained on open planned gifts."""

import math
from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bequestry.evaluation.ranking import count_outcomes
from bequestry.functions.numbers import row_sum, weighted_mean
from bequestry.functions.text import listed_year_count
from bequestry.learning.training import (
    has_both_labels,
    is_held_out,
    build_logistic_pipeline,
    compute_ranking_auc,
    fit_and_predict,
    write_quality_report,
)
from bequestry.operators.frames import explode_records
from bequestry.plans import bequest
from bequestry.plans.rules import Rule
from bequestry.scoring.households import (
    compute_all_points,
    base_score,
    count_households,
    has_planned_gift,
    score_components,
    compute_summed_points,
)
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)

# All rules except the prediction target.
_INPUT_RULES = bequest.bequest_scorecard().without(bequest.PLANNED_GIFT.name).rules
_PROPENSITY_REG_PARAM = 0.01


def fit_rule_weights(
    points: DataFrame, rules: Sequence[Rule], penalty: float
) -> DataFrame:
    """Fit a logistic regression minimising mean log loss plus ``penalty`` times squared weights.

    Households with identical points are aggregated into one weighted row, so training iterations
    do not rescan the households.
    """
    features = [rule.points_column for rule in rules]
    label = has_planned_gift().cast("double").alias("label")
    profiles = materialize(count_households(points, *features, label))
    if not has_both_labels(profiles):
        schema = "term string, weight double, objective double, household_count bigint"
        return profiles.limit(0).to(StructType.fromDDL(schema))

    # Spark halves the L2 penalty and, by default, applies it to standardised features.
    pipeline = build_logistic_pipeline(
        features,
        weightCol="households",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    model = pipeline.fit(profiles).stages[-1]
    weights = model.coefficients.toArray().tolist()

    margin = model.intercept + row_sum(
        w * F.col(name) for w, name in zip(weights, features)
    )
    loss = F.log1p(F.exp(margin)) - F.col("label") * margin
    objective = weighted_mean(loss, "households") + penalty * sum(
        w * w for w in weights
    )
    terms = {"intercept": model.intercept} | {
        rule.name: w for rule, w in zip(rules, weights)
    }
    summary = profiles.agg(
        objective.alias("objective"), F.sum("households").alias("household_count")
    )
    return summary.select(
        explode_records({"term": t, "weight": w} for t, w in terms.items()), "*"
    )


def fit_calibration(points: DataFrame) -> DataFrame:
    """Estimate the open planned gift probability per ``base_score`` by isotonic regression."""
    counts, score_count = materialize_with_count(count_outcomes(points))
    rates = counts.withColumns(
        {
            "features": F.col("base_score").cast("double"),
            "label": F.col("positives") / F.col("households"),
        }
    )
    if score_count:
        fitted = IsotonicRegression(weightCol="households").fit(rates).transform(rates)
    else:
        fitted = rates.withColumnRenamed("label", "prediction")
    return fitted.select(
        "base_score",
        F.col("households").alias("household_count"),
        F.col("positives").alias("positive_count"),
        F.col("prediction").alias("probability"),
    )


def build_duration_features(name: str, years: Column) -> dict[str, Column]:
    """Return ``log1p(years)`` and a missing indicator for null, negative or non-finite values."""
    is_valid = (years >= 0) & (years < math.inf)
    return {
        name: F.when(is_valid, F.log1p(years)).otherwise(0),
        f"{name}_missing": F.when(is_valid, 0).otherwise(1),
    }


def learned_bequest_propensity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each household's probability of an open planned gift, as a challenger to the score.

    The features are the other rules' points and the underlying giving roll-ups. The model is saved
    to ``<output>/model``. Its held-out AUC and the score's are written to ``<output>/quality``.
    """
    data = open_source(spark, source)
    output = resolve_output_folder(spark, output)
    years_since_gift = data.charity.giving_year - F.year("last_close_date")
    history = {
        **build_duration_features("streak", F.col("consecutive_years")),
        **build_duration_features("pause", years_since_gift),
        "listed_years": F.log1p(listed_year_count("years_donated")),
        "recent_years": bequest.RECENT_GIVING.measured(),
    }
    points = compute_all_points(
        data, keep=[value.alias(name) for name, value in history.items()]
    )
    features = [*history, *(rule.points_column for rule in _INPUT_RULES), "base_score"]
    households = materialize(
        points.withColumn("base_score", base_score()).select(
            "account_id",
            is_held_out("account_id"),
            has_planned_gift().alias("has_planned_gift"),
            *features,
        )
    )

    held_out = F.col("is_held_out")
    label = F.col("has_planned_gift").cast("int")
    train_df = households.where(~held_out).withColumn("label", label)
    scored = fit_and_predict(
        households, train_df, features, _PROPENSITY_REG_PARAM, output
    )
    rankings = {"model": F.col("probability"), "hand_made_score": F.col("base_score")}
    write_quality_report(
        compute_ranking_auc(scored.where(held_out), "has_planned_gift", rankings),
        output,
    )
    return scored.select("account_id", held_out, "has_planned_gift", "probability")


def learned_rule_weights(
    spark: SparkSession, source: Source, penalty: float = 0.005
) -> DataFrame:
    """Fit a weight per rule from observed planned gifts, to show which points are miscalibrated."""
    return fit_rule_weights(score_components(spark, source), _INPUT_RULES, penalty)


def learned_score_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Calibrate the score to a non-decreasing probability of an open planned gift."""
    return fit_calibration(compute_summed_points(open_source(spark, source)))
