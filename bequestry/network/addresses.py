"""Fuzzy address matching to find duplicate households that share no e-mail address or phone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bequestry.extracts.records import households
from bequestry.functions.addresses import (
    normalize_address_text,
    normalize_postal_code,
    parse_street,
)
from bequestry.functions.numbers import row_sum
from bequestry.network.duplicates import cluster_households
from bequestry.operators.frames import union_all
from bequestry.operators.groups import first_per_group
from bequestry.operators.joins import SaltedRecords, lookup
from bequestry.operators.sizing import repartition_by_keys, estimate_num_partitions
from bequestry.operators.skew import HotKeys
from bequestry.sources import DonorData, Source, open_source
from bequestry.storage.scratch import materialize, materialize_with_count

# Similarity weight of each matching component. Half of it applies if one side is null.
_COMPONENT_WEIGHTS = {"postal": 0.25, "town": 0.15, "unit": 0.1}
_STREET_WEIGHT = 0.5
# Street weight multipliers for when one side has no street type, or neither side has a digit.
_WITHOUT_KIND, _WITHOUT_DIGITS = 0.85, 0.3

# Approximate number of variants per street name. Only used to choose the partition count.
_VARIANTS_PER_NAME = 12

# Maps each address field to its (accounts, contacts) column names.
_ADDRESS_FIELDS = {
    "street": ("billing_street", "mailing_street"),
    "city": ("billing_city", "mailing_city"),
    "state": ("billing_state_code", "mailing_state"),
    "postal_code": ("billing_postal_code", "mailing_postal_code"),
}


def get_household_addresses(data: DonorData) -> DataFrame:
    """Return each household's billing address, filling nulls from its first contact with a street."""
    contacts_with_street = data["contacts"].where(F.col("mailing_street").isNotNull())
    first_contacts = first_per_group(
        contacts_with_street, ["account_id"], ["contact_id"]
    )
    fields = [
        F.coalesce(*columns).alias(name) for name, columns in _ADDRESS_FIELDS.items()
    ]
    return (
        households(data)
        .join(first_contacts, "account_id", "left")
        .select("account_id", *fields)
    )


def parse_addresses(addresses: DataFrame) -> DataFrame:
    """Parse addresses into normalised components, dropping those without a street name."""
    town = F.concat(
        F.nullif(normalize_address_text("city"), F.lit("")),
        F.lit(","),
        normalize_address_text("state"),
    )
    normalized = addresses.select(
        "account_id",
        "street",
        normalize_address_text("street").alias("words"),
        normalize_postal_code("postal_code").alias("postal"),
        town.alias("town"),
    )
    # Materialize before filtering, or Spark would parse each street again to evaluate the filter.
    parsed = materialize(
        normalized.withColumns(parse_street(F.col("words"))).drop("words")
    )
    return parsed.where(F.col("street_name").isNotNull())


def link_matching_addresses(addresses: DataFrame) -> DataFrame:
    """Link each ``account_id`` to ``match_account_id``, the lowest id at the same dwelling.

    Two addresses share a block if their house numbers match or are both missing, their postal
    district or town matches, and their street names are equal after deleting at most one letter
    from each. Every such variant is a blocking key, so no pairwise comparison is needed. A block is
    then split by street type and by unit, each only if it has several distinct non-null values.
    """
    candidates, row_count = materialize_with_count(_build_blocking_keys(addresses))
    dwelling_keys = ["place"]
    for component in ("street_kind", "unit"):
        split_flags = candidates.groupBy(dwelling_keys).agg(
            (F.min(component) < F.max(component)).alias("is_divided")
        )
        candidates = materialize(
            SaltedRecords(candidates, dwelling_keys, row_count=row_count)
            .join(split_flags)
            .withColumn(
                component,
                F.coalesce(F.when(F.col("is_divided"), F.col(component)), F.lit("")),
            )
            .drop("is_divided")
        )
        dwelling_keys.append(component)
    return (
        SaltedRecords(candidates, dwelling_keys, row_count=row_count)
        .join(
            candidates.groupBy(dwelling_keys).agg(
                F.min("account_id").alias("match_account_id")
            )
        )
        .where(F.col("account_id") != F.col("match_account_id"))
        .select("account_id", "match_account_id")
        .distinct()
    )


def fuzzy_household_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate duplicates by fuzzy address match, where no e-mail or phone is shared.

    A dwelling with n records yields n - 1 candidate pairs rather than all pairs, excluding those
    already in the same e-mail or phone cluster. ``similarity``, at most 1, measures how closely the
    two addresses match, so staff can review the most confident pairs first. A typo is penalised
    more in a short street name, and false positives are rare at 0.85 and above.
    """
    data = open_source(spark, source)
    parsed = parse_addresses(get_household_addresses(data))
    links, link_count = materialize_with_count(link_matching_addresses(parsed))

    clusters = cluster_households(data).select("account_id", "cluster_id")
    addresses = parsed.join(clusters, "account_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "account_id")
    )
    matches = addresses.toDF(*(f"match_{name}" for name in addresses.columns))
    return (
        SaltedRecords(links, "match_account_id", row_count=link_count)
        .join(matches)
        .join(addresses, "account_id")
        .where(F.col("cluster_id") != F.col("match_cluster_id"))
        .select(
            "account_id",
            "match_account_id",
            _address_similarity().alias("similarity"),
            "street",
            "match_street",
        )
    )


def _build_blocking_keys(addresses: DataFrame) -> DataFrame:
    """Return each address's blocking keys as ``place``, limited to keys another address may share."""
    locality = F.explode(F.array("postal", "town"))
    with_site = (
        addresses.withColumn("locality", locality)
        .where(F.col("locality").isNotNull())
        .withColumn("site", F.concat_ws("|", "locality", "house_number"))
        .select("site", "street_name", "street_kind", "unit", "account_id")
    )
    join_keys = ["site", "street_name"]
    name_counts = materialize(
        with_site.groupBy(join_keys).agg(F.count("*").alias("entries"))
    )
    candidates = lookup(
        with_site, materialize(_find_shared_blocks(name_counts)), join_keys, "inner"
    )
    return candidates.select("place", "street_kind", "unit", "account_id")


def _find_shared_blocks(name_counts: DataFrame) -> DataFrame:
    """Map each ``site`` and ``street_name`` to its blocks (``place``) with more than one address.

    A variant forms a block if several street names share it. Variants unique to one name all cover
    the same addresses, so they collapse into one block, or none if the name has a single record.

    A site's variants are generated and filtered within one task. Only the variants of a hot site,
    such as a city's post-office boxes, are shuffled, to avoid skew.
    """
    num_partitions = estimate_num_partitions(name_counts, _VARIANTS_PER_NAME)
    hot_sites = HotKeys(name_counts, ["site"])
    by_site = repartition_by_keys(
        name_counts.where(~hot_sites.include_row()), num_partitions, "site"
    )
    variant_dfs = [_generate_name_variants(by_site, _has_multiple_street_names("site"))]
    if hot_sites:
        hot_variants = _generate_name_variants(
            name_counts.where(hot_sites.include_row()), F.lit(True)
        )
        variant_dfs.append(
            repartition_by_keys(hot_variants, num_partitions, "site", "reading")
        )
    fuzzy_key = F.concat_ws("|", "site", "reading")
    exact_key = F.concat_ws("=", "site", "street_name")
    block_key = F.when(_has_multiple_street_names("site", "reading"), fuzzy_key).when(
        F.col("entries") > 1, exact_key
    )
    blocks = union_all(
        df.select("site", "street_name", block_key.alias("place")) for df in variant_dfs
    )
    return blocks.where(F.col("place").isNotNull()).distinct()


def _generate_name_variants(
    name_counts: DataFrame, include_deletions: Column
) -> DataFrame:
    """Emit each name as ``reading``, plus its one-letter deletions where ``include_deletions``."""
    name = F.col("street_name")
    delete_pos = F.col("gap")
    variant = F.when(delete_pos == 0, name).otherwise(
        F.overlay(name, F.lit(""), delete_pos, 1)
    )
    return (
        name_counts.withColumn(
            "last_gap", F.when(include_deletions, F.length(name)).otherwise(0)
        )
        .withColumn("gap", F.explode(F.sequence(F.lit(0), "last_gap")))
        # Delete letters only: West 112th Street is not a misspelling of West 113th Street.
        .where((delete_pos == 0) | name.substr(delete_pos, F.lit(1)).rlike(r"\p{L}"))
        .select(*name_counts.columns, variant.alias("reading"))
    )


def _has_multiple_street_names(*keys: str) -> Column:
    window = Window.partitionBy(*keys)
    return F.min("street_name").over(window) < F.max("street_name").over(window)


def _address_similarity() -> Column:
    names = left, right = F.col("street_name"), F.col("match_street_name")
    left_chars, right_chars = (F.array_sort(F.split(name, "")) for name in names)
    # Count a transposition of two letters as a single edit.
    edit_distance = F.when((left != right) & (left_chars == right_chars), 1).otherwise(
        F.levenshtein(*names)
    )
    same_kind = F.col("street_kind").eqNullSafe(F.col("match_street_kind"))
    street_score = (
        (1 - edit_distance / F.greatest(*map(F.length, names)))
        * F.when(same_kind, 1).otherwise(_WITHOUT_KIND)
        * F.when(F.col("street").rlike("[0-9]"), 1).otherwise(_WITHOUT_DIGITS)
    )
    component_scores = []
    for component, weight in _COMPONENT_WEIGHTS.items():
        left = F.col(component)
        right = F.col(f"match_{component}")
        agreement = (
            F.when(left.eqNullSafe(right), 1).when(left != right, 0).otherwise(0.5)
        )
        component_scores.append(weight * agreement)
    return F.round(row_sum([_STREET_WEIGHT * street_score, *component_scores]), 3)
