"""Classify the intent of survey answers with a text model instead of substring matching."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.learning.training import (
    is_held_out,
    load_model,
    save_model,
    write_quality_report,
)
from bequestry.plans.bequest import SURVEY_INTENT
from bequestry.sources import Source, open_source
from bequestry.storage.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)

# The labels assigned by reviewers. A model's prediction is an index into this list.
INTENTS = ["unclear", "declined", "considering", "included"]

_NUM_HASH_FEATURES = 2**14


def build_intent_pipeline() -> Pipeline:
    """Build a classifier from ``answer`` to ``prediction`` on unigrams and bigrams ("not yet")."""
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="answer", outputCol="words", pattern=r"[^\p{L}\p{N}\p{So}]+"
            ),
            NGram(inputCol="words", outputCol="pairs", n=2),
            SQLTransformer(
                statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
            ),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                family="multinomial",
                weightCol="submissions",
                regParam=0.001,
                standardization=False,
                maxIter=40,
            ),
        ]
    )


def intent_by_substring() -> Column:
    """Return the intent label implied by the scorecard's survey rule."""
    points = SURVEY_INTENT.rate()
    cases = [
        (points == SURVEY_INTENT.strong_points, "included"),
        (points > 0, "considering"),
    ]
    return first_match(cases, "declined")


def learned_survey_intent(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train on the answers labelled by reviewers and classify all answers by intent.

    The model is saved to ``<output>/model``. Its held-out accuracy and that of the substring rule
    are written to ``<output>/quality``.
    """
    output = resolve_output_folder(spark, output)
    answers = open_source(spark, source)["submissions"].select(
        "submission_id",
        is_held_out("submission_id"),
        F.coalesce("bequest_answer", F.lit("")).alias("answer"),
        "reviewed_intent",
        intent_by_substring().alias("substring_intent"),
    )
    held_out = F.col("is_held_out")
    reviewed = F.col("reviewed_intent")
    train_df, train_count = materialize_with_count(
        answers.where(reviewed.isin(INTENTS) & ~held_out)
        .groupBy(
            "answer", (F.array_position(F.lit(INTENTS), reviewed) - 1).alias("label")
        )
        .agg(F.count_distinct("submission_id").alias("submissions"))
    )
    if train_count:
        save_model(spark, build_intent_pipeline().fit(train_df), output)
        predictions = load_model(spark, output).transform(answers)
    else:
        predictions = answers.withColumn("prediction", F.lit(INTENTS.index("unclear")))

    # Deduplicate after predicting, so that the answer text is not shuffled.
    intent = F.lit(INTENTS)[F.col("prediction").cast("int")].alias("predicted_intent")
    classified = materialize(
        predictions.select(
            "submission_id", held_out, intent, reviewed, "substring_intent"
        ).distinct()
    )
    accuracy = classified.where(reviewed.isin(INTENTS) & held_out).agg(
        F.count("*").alias("row_count"),
        F.avg((F.col("predicted_intent") == reviewed).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("substring_intent") == reviewed).cast("int")).alias(
            "substring_accuracy"
        ),
    )
    write_quality_report(accuracy, output)
    return classified.select("submission_id", held_out, "predicted_intent")
