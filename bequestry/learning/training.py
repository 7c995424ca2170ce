"""Shared training utilities: the held-out split, model persistence and quality reports."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.numbers import or_zero
from bequestry.operators.frames import explode_records
from bequestry.operators.ordering import Running, with_running_in_slices
from bequestry.storage import files
from bequestry.storage.exports import write_table
from bequestry.storage.tables import Versions


def is_held_out(id_column: str) -> Column:
    """Flag a hash-based 25% of ids as held out, deterministically across runs and engines."""
    return (F.md5(id_column) < "4").alias("is_held_out")


def save_model(spark: SparkSession, model: PipelineModel, output: str) -> None:
    """Save a new model version under ``<output>/model``, keeping earlier versions."""
    Versions(spark, files.join(output, "model")).publish(model.save, is_full=True)


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model version from ``<output>/model``."""
    return PipelineModel.load(Versions(spark, files.join(output, "model")).latest())


def build_logistic_pipeline(features: Sequence[str], **params) -> Pipeline:
    """Build a logistic regression pipeline that predicts ``label`` from numeric feature columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(family="binomial", **params)])


def has_both_labels(df: DataFrame) -> bool:
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def fit_and_predict(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    reg_param: float,
    output: str,
) -> DataFrame:
    """Fit a model on ``train_df``, save it, and add the saved model's ``probability`` to ``df``.

    If ``train_df`` has a single class, no model is fitted and every row gets that label as its
    probability. If it is empty, every row gets 0.
    """
    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if positive_rate in (0, 1):
        return df.withColumn("probability", F.lit(positive_rate))
    pipeline = build_logistic_pipeline(features, regParam=reg_param, tol=1e-5)
    save_model(df.sparkSession, pipeline.fit(train_df), output)
    predictions = load_model(df.sparkSession, output).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_ranking_auc(
    df: DataFrame, label_column: str, rankings: dict[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each named ``ranking`` against a boolean label column."""
    values = explode_records(
        {"ranking": name, "value": ranking.cast("double")}
        for name, ranking in rankings.items()
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = (
        df.select(label_column, values)
        .groupBy("ranking", "value")
        .agg(
            F.count_if(label_column).alias("positives"),
            F.count_if(~F.col(label_column)).alias("negatives"),
        )
    )
    ranked = with_running_in_slices(
        counts, ["ranking"], ["value"], below=Running("sum", negatives)
    )
    u_statistic = F.sum(positives * (or_zero("below") + negatives / 2))
    return ranked.groupBy("ranking").agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positive_count"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def write_quality_report(report: DataFrame, output: str) -> None:
    write_table(report, files.join(output, "quality"))
