"""Audits that show where rule heuristics misinterpret manually entered text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.operators.frames import union_all
from bequestry.plans import bequest
from bequestry.sources import Source, open_source

# Categorical columns that the rules compare with fixed values.
CATEGORY_COLUMNS = {
    "accounts": [
        "account_type",
        "billing_country_code",
        "rolling_status",
        "partner_status",
    ],
    "contacts": ["alumni", "business_owner", "mailing_country"],
    "opportunities": ["gift_type", "stage_name"],
    "affiliations": ["title", "affiliation_status"],
}

# Space, tab and no-break space.
_WHITESPACE_CHARS = " \t\xa0"

# Whole-word version of the survey rule. The first pattern to match any word determines the points.
_WORD_POINTS = (
    ("no|not|cannot", 0),
    ("[a-z']*n't", 0),
    ("have", 20),
    ("consider|considering", 10),
)


def word_points() -> Column:
    """Score a survey answer by whole-word matching, where a word is a run of a-z and apostrophes."""
    answer = F.replace(F.lower("bequest_answer"), F.lit("’"), F.lit("'"))
    return first_match(
        (answer.rlike(f"(?<![a-z'])(?:{pattern})(?![a-z'])"), points)
        for pattern, points in _WORD_POINTS
    )


def trim_whitespace(column: str) -> Column:
    return F.btrim(column, F.lit(_WHITESPACE_CHARS))


def category_spelling_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List every spelling in the rules' categorical columns with its most frequent variant."""
    data = open_source(spark, source)
    spellings_df = union_all(
        data[table]
        .select(F.lit(table).alias("table_name"), *columns)
        .unpivot("table_name", columns, "column_name", "spelling")
        for table, columns in CATEGORY_COLUMNS.items()
    )
    frequency_window = Window.partitionBy(
        "table_name", "column_name", "plain_form"
    ).orderBy(F.desc("row_count"), "spelling")
    return (
        spellings_df.dropna(subset="spelling")
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain_form", F.lower(trim_whitespace("spelling")))
        .withColumn("main_spelling", F.first("spelling").over(frequency_window))
    )


def years_donated_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare giving-years points based on string length with those based on the listed years."""
    length_rule = bequest.GIVING_YEARS
    list_rule = bequest.LISTED_GIVING_YEARS
    return (
        open_source(spark, source)["accounts"]
        .where(F.col("years_donated").isNotNull())
        .select(
            "account_id",
            length_rule.measured().alias("text_length"),
            list_rule.measured().alias("listed_years"),
        )
        .withColumn("points_by_length", length_rule.rate(F.col("text_length")))
        .withColumn("points_by_list", list_rule.rate(F.col("listed_years")))
        .withColumn("points_gap", F.col("points_by_length") - F.col("points_by_list"))
    )


def survey_wording_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the survey rule's substring matching with whole-word matching and reviewer labels."""
    # Score answers before deduplicating to avoid shuffling the answer text.
    scored_df = open_source(spark, source)["submissions"].select(
        "submission_id",
        bequest.SURVEY_INTENT.rate().alias("substring_points"),
        word_points().alias("word_points"),
        "reviewed_intent",
    )
    return (
        scored_df.distinct()
        .groupBy("substring_points", "word_points", "reviewed_intent")
        .agg(
            F.count("*").alias("submission_count"),
            F.min("submission_id").alias("example_id"),
        )
    )
