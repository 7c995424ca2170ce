"""Projections and simple transformations of the source tables for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.extracts.records import extract_stock_donors
from bequestry.functions.text import estimate_year_count
from bequestry.operators.groups import first_per_group
from bequestry.plans import bequest
from bequestry.sources import Source, open_source


def billing_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Select each account's billing address."""
    accounts = open_source(spark, source)["accounts"]
    return accounts.select("account_id", accounts.colRegex("`billing_.*`"))


def mailing_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Select each contact's mailing address, with the unprefixed column names a mail merge expects."""
    contacts = open_source(spark, source)["contacts"]
    address_columns = [name for name in contacts.columns if name.startswith("mailing_")]
    rename_map = {name: name.removeprefix("mailing_") for name in address_columns}
    return contacts.select(
        "contact_id", "account_id", *address_columns
    ).withColumnsRenamed(rename_map)


def contacts_without_direct_details(spark: SparkSession, source: Source) -> DataFrame:
    """Drop phone, email and street address from contacts, for analysts who do not need them."""
    return open_source(spark, source)["contacts"].drop(
        "phone", "email", "mailing_street"
    )


def stock_donor_awards(spark: SparkSession, source: Source) -> DataFrame:
    """List stock donors with the points they would earn as a household."""
    rule = bequest.STOCK_GIFT
    return extract_stock_donors(spark, source).withColumn(
        rule.points_column, rule.worth()
    )


def accounts_with_interim_values(spark: SparkSession, source: Source) -> DataFrame:
    """Add each account's recent giving year count and replace its year list with an estimated count."""
    derived_columns = {
        "recent_years": bequest.RECENT_GIVING.measured(),
        "years_donated": estimate_year_count("years_donated"),
    }
    return open_source(spark, source)["accounts"].withColumns(derived_columns)


def accounts_with_opportunities(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct account ids referenced by opportunities, including null if present."""
    return open_source(spark, source)["opportunities"].select("account_id").distinct()


def first_submissions(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the submission with the lowest id per contact, treating null contact ids as one group."""
    submissions = open_source(spark, source)["submissions"]
    return first_per_group(submissions, ["contact_id"], [F.asc("submission_id")])
