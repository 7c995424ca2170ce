"""Graph proximity between households, based on shared organisation affiliations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.operators.graph import GroupGraph
from bequestry.operators.joins import lookup
from bequestry.plans.bequest import PLANNED_GIFT, bequest_scorecard, board_member_rule
from bequestry.scoring.households import has_planned_gift
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage.scratch import materialize


def build_organization_graph(data: DonorData, accounts: DataFrame) -> GroupGraph:
    """Build the bipartite graph of the given accounts and their contacts' organisations.

    All account columns are preserved. The charity itself is excluded, because everyone in the
    database is connected to it.
    """
    affiliations = (
        data["affiliations"]
        .where(F.col("organization_id") != data.charity.organization_id)
        .select("contact_id", F.col("organization_id").alias("group"))
    )
    contacts = data["contacts"].select("contact_id", "account_id")
    account_groups = lookup(affiliations, contacts, "contact_id", "inner").select(
        "account_id", "group"
    )
    memberships = lookup(
        materialize(account_groups.distinct()), accounts, "account_id", "inner"
    )
    return GroupGraph(memberships.withColumnRenamed("account_id", "member"))


def board_introduction_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each household's fewest hops to a former board member via shared organisations."""
    data = open_source(spark, source)
    rule = board_member_rule(data.charity)
    household_ids = households(data).select("account_id")
    board_members = (
        bequest_scorecard().with_rules([rule]).scores(data).where(F.col("score") != 0)
    )
    nearest = build_organization_graph(data, household_ids).nearest_sources(
        board_members.select(F.col("account_id").alias("member"))
    )
    distances = nearest.select("member", "hops", "source").toDF(
        "account_id", "hops", "introducer_id"
    )
    return household_ids.join(distances, "account_id", "left")


def planned_gift_affinity(
    spark: SparkSession, source: Source, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Rank households by proximity, via shared organisations, to those with open planned gifts."""
    data = open_source(spark, source)
    points = bequest_scorecard().only(PLANNED_GIFT.name).components(data)
    initial_weights = points.select(
        "account_id", has_planned_gift().cast("double").alias("start")
    )
    return (
        build_organization_graph(data, initial_weights)
        .diffuse("start", damping, steps)
        .select(
            F.col("member").alias("account_id"),
            (F.col("start") > 0).alias("is_seed"),
            F.col("weight").alias("affinity"),
        )
    )
