"""Select a contact and outreach channel for each prospect household."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.functions.logic import first_match
from bequestry.functions.text import normalize_phone
from bequestry.operators.frames import explode_records
from bequestry.operators.groups import first_per_group, filter_small_groups
from bequestry.plans.bequest import HAS_DOMESTIC_MAILING
from bequestry.scoring.households import score_total
from bequestry.sources import Source, open_source
from bequestry.storage.exports import write_csv
from bequestry.storage.scratch import resolve_output_folder

# From most to least preferred.
CHANNELS = ("email", "phone", "mail", "none")


def select_best_contacts(contacts_df: DataFrame, max_sharing: int) -> DataFrame:
    """Return each account's US or Canadian contact with the best channel, and its ``reach_at``.

    Email addresses and phone numbers shared by more than ``max_sharing`` accounts are excluded.
    """
    linked_df = contacts_df.where(F.col("account_id").isNotNull())
    email, phone = F.col("email"), F.col("phone")
    contact_details = explode_records(
        [
            {"channel": "email", "reach_at": F.when(email.contains("@"), email)},
            {
                "channel": "phone",
                "reach_at": F.when(normalize_phone(phone).isNotNull(), phone),
            },
        ]
    )
    # Foreign contacts are never selected, but their accounts still count towards max_sharing.
    domestic_contact_id = F.when(
        HAS_DOMESTIC_MAILING.holds(), F.col("contact_id")
    ).alias("contact_id")
    details_df = (
        linked_df.select("account_id", domestic_contact_id, contact_details)
        .dropna(subset="reach_at")
        .groupBy("channel", "reach_at", "account_id")
        .agg(F.min("contact_id").alias("contact_id"))
    )
    personal_df = filter_small_groups(
        details_df, ["channel", "reach_at"], ["account_id"], max_sharing
    )

    has_street = F.trim("mailing_street") != ""
    postal_df = linked_df.where(HAS_DOMESTIC_MAILING.holds()).select(
        "account_id",
        "contact_id",
        F.when(has_street, "mail").otherwise("none").alias("channel"),
        F.when(has_street, F.col("mailing_street")).alias("reach_at"),
    )
    candidates_df = postal_df.unionByName(personal_df.dropna(subset="contact_id"))
    channel_rank = first_match(
        (F.col("channel") == name, rank) for rank, name in enumerate(CHANNELS)
    )
    return first_per_group(candidates_df, ["account_id"], [channel_rank, "contact_id"])


def prospect_contact_list(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export one contact and channel per high-scoring household, as CSV partitioned by channel."""
    data = open_source(spark, source)
    prospects_df = score_total(spark, data).where(
        F.col("score") >= data.charity.prospect_score
    )
    best_contacts_df = select_best_contacts(data["contacts"], data.charity.max_sharing)
    outreach_df = prospects_df.join(best_contacts_df, "account_id", "left").fillna(
        "none", "channel"
    )
    return write_csv(
        outreach_df, resolve_output_folder(spark, output), folders_by=["channel"]
    )
