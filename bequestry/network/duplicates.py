"""Duplicate household detection based on shared e-mail addresses and phone numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.functions.numbers import row_sum
from bequestry.functions.text import normalize_email, normalize_phone
from bequestry.operators.graph import connected_components
from bequestry.operators.groups import filter_small_groups
from bequestry.operators.joins import lookup
from bequestry.plans.bequest import bequest_scorecard
from bequestry.plans.rules import Rule
from bequestry.scoring.households import compute_summed_points
from bequestry.sources import DonorData, Source, open_source


def extract_match_keys(data: DonorData) -> DataFrame:
    """Return each household's distinct e-mails and phones as ``key``, excluding placeholders."""
    contacts = data["contacts"].select("account_id", "email", "phone")
    match_keys = (
        lookup(
            contacts, households(data).select("account_id"), "account_id", "left_semi"
        )
        .withColumn(
            "key",
            F.explode(F.array(normalize_email("email"), normalize_phone("phone"))),
        )
        .select("account_id", "key")
        .where(F.col("key").isNotNull())
        .distinct()
    )
    return filter_small_groups(
        match_keys, ["key"], ["account_id"], data.charity.max_sharing
    )


def cluster_households(data: DonorData) -> DataFrame:
    """Return the ``cluster_id`` and ``cluster_size`` of each household that is linked to another."""
    # Linking every account to the lowest id with the same key is enough to connect them all.
    min_account_id = F.min("account_id").over(Window.partitionBy("key"))
    edges = extract_match_keys(data).select(
        min_account_id.alias("a"), F.col("account_id").alias("b")
    )
    return connected_components(edges).toDF("account_id", "cluster_id", "cluster_size")


def score_clusters(
    members: DataFrame, rules: Sequence[Rule], prospect_score: int
) -> DataFrame:
    """Score each cluster as one household, using its members' highest award or penalty per rule."""
    rule_points = [
        (
            F.max(rule.points_column)
            if rule.outcomes[-1] > 0
            else F.min(rule.points_column)
        )
        for rule in rules
    ]
    merged_score = row_sum(rule_points)
    best_score = F.max("score")
    return members.groupBy("cluster_id", "cluster_size").agg(
        best_score.alias("best_member_score"),
        merged_score.alias("merged_score"),
        ((merged_score >= prospect_score) & (best_score < prospect_score)).alias(
            "hidden_prospect"
        ),
    )


def duplicate_household_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster households that are transitively linked by shared e-mail addresses or phones."""
    data = open_source(spark, source)
    return (
        households(data)
        .select("account_id")
        .join(cluster_households(data), "account_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "account_id"))
        .fillna(1, "cluster_size")
    )


def merged_household_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score duplicates as one household to find prospects whose points are split across records."""
    data = open_source(spark, source)
    members = compute_summed_points(data).join(cluster_households(data), "account_id")
    rules = bequest_scorecard().summed_only().rules
    return score_clusters(members, rules, data.charity.prospect_score)
