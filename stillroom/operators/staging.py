"""Stage raw feed records as typed rows with a validation status that determines if they load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, lit, when

from stillroom.catalog import FLAVOR, VENDOR, Feeds
from stillroom.functions.densities import parse_density
from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import (
    find_duplicate_keys,
    get_first_per_key,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.schemas import FEED_ORDER, MAX_CODE_LENGTH, MAX_TEXT_LENGTH
from stillroom.scratch import materialize, save_tables

STAGED = "staged"
SKIPPED = "skipped"

# The columns that a validated flavor keeps only to explain its status.
RAW_VALUE_COLUMNS = ("raw_density", "confirmed", "rejected")


@dataclass(frozen=True)
class ValidatedFeeds:
    """The materialized results of ``validate_vendors`` and ``validate_flavors``."""

    vendors: DataFrame
    flavors: DataFrame

    def records(self) -> DataFrame:
        return union_entities(self.vendors, self.flavors)


def is_active() -> Column:
    """Return whether a flavor record is confirmed and not rejected by the source. Never null."""
    return col("confirmed").eqNullSafe(True) & ~col("rejected").eqNullSafe(True)


def is_staged() -> Column:
    return col("status") == STAGED


def is_invalid() -> Column:
    return ~col("status").isin(STAGED, SKIPPED)


def status_category() -> Column:
    """Classify the status as ``staged``, ``skipped`` or ``invalid``."""
    return when(is_invalid(), "invalid").otherwise(col("status"))


def filter_confirmed(flavors: DataFrame) -> DataFrame:
    return flavors.filter(is_active())


def project_flavors(flavor_feed: DataFrame) -> DataFrame:
    """Flatten flavor records and rename their columns to match the catalog."""
    flattened = flavor_feed.withColumn("vendor_identifier", col("vendor.mix_sid")).drop(
        "vendor"
    )
    return flattened.withColumnRenamed("mix_sid", "identifier")


def project_vendors(vendor_feed: DataFrame) -> DataFrame:
    """Rename the vendor feed's columns to match the catalog."""
    return vendor_feed.withColumnsRenamed(
        {"mix_sid": "identifier", "abbreviation": "code"}
    )


def get_listed_vendors(vendor_feed: DataFrame) -> DataFrame:
    """Return the distinct ``vendor_identifier`` values in the vendor feed."""
    return vendor_feed.select(col("mix_sid").alias("vendor_identifier")).distinct()


def get_referenced_vendors(feeds: Feeds) -> DataFrame:
    """Return the first record of each vendor referenced by an active flavor."""
    referenced_ids = filter_confirmed(feeds.flavors).select(
        col("vendor.mix_sid").alias("identifier")
    )
    records = project_vendors(feeds.vendors).select(
        "identifier", *VENDOR.attributes, *FEED_ORDER
    )
    deduplicated = get_first_per_key(records, ["identifier"], FEED_ORDER)
    return deduplicated.join(referenced_ids.distinct(), "identifier")


def find_orphaned_flavors(feeds: Feeds) -> DataFrame:
    """Return the active flavor records that reference a vendor missing from the vendor feed."""
    active = drop_nulls(
        filter_confirmed(project_flavors(feeds.flavors)), ["vendor_identifier"]
    )
    return skew_safe_join(
        active, get_listed_vendors(feeds.vendors), ["vendor_identifier"], "left_anti"
    )


def find_duplicate_identifiers(flavor_feed: DataFrame) -> DataFrame:
    """Return the identifiers shared by multiple active flavor records.

    The result is usually small. Once materialized, its size is known and it can be broadcast, which
    avoids shuffling the full records.
    """
    active = filter_confirmed(project_flavors(flavor_feed))
    return materialize(find_duplicate_keys(active, ["identifier"]))


def validate_vendors(feeds: Feeds) -> DataFrame:
    """Return the vendor records that a load needs, each with its validation ``status``.

    The status is the first rule the record fails, or ``staged`` if it passes all of them.
    """
    rules = {
        "no_name": col("name").isNull(),
        "no_code": col("code").isNull(),
        "too_long": _exceeds_max_length("name", "slug")
        | (length("code") > MAX_CODE_LENGTH),
    }
    return get_referenced_vendors(feeds).withColumn(
        "status", first_matching_label(rules, otherwise=STAGED)
    )


def validate_flavors(feeds: Feeds) -> DataFrame:
    """Return every flavor record with a parsed density and its validation ``status``.

    The status is ``skipped`` for an inactive record, otherwise the first rule it fails, or
    ``staged`` if none. All active records with a duplicate identifier are invalid, since there is
    no way to tell which is correct. ``raw_density`` and the flags are retained for debugging
    invalid records.
    """
    duplicate_ids = find_duplicate_identifiers(feeds.flavors)
    return validate_flavors_with_lookups(
        feeds.flavors, duplicate_ids, get_listed_vendors(feeds.vendors)
    )


def validate_flavors_with_lookups(
    flavor_feed: DataFrame, duplicate_ids: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Validate like ``validate_flavors`` using the given lookups. Adds the ``vendors`` columns."""
    flavors = skew_safe_join(
        project_flavors(flavor_feed), duplicate_ids, ["identifier"]
    )
    vendor_lookup = vendors.withColumn("vendor_listed", lit(True))
    parsed = skew_safe_join(flavors, vendor_lookup, ["vendor_identifier"]).withColumns(
        {"raw_density": col("density"), "density": parse_density(col("density"))}
    )
    rules = {
        SKIPPED: ~is_active(),
        "no_identifier": col("identifier").isNull(),
        "repeated_identifier": col("copies").isNotNull(),
        "no_vendor": col("vendor_listed").isNull(),
        "no_name": col("name").isNull(),
        "too_long": _exceeds_max_length("name", "slug", "vendor_identifier"),
        "bad_density": col("raw_density").isNotNull() & col("density").isNull(),
    }
    return parsed.select(
        *FEED_ORDER,
        "identifier",
        *vendors.columns,
        *FLAVOR.attributes,
        first_matching_label(rules, otherwise=STAGED).alias("status"),
        *RAW_VALUE_COLUMNS,
    )


def union_entities(vendors: DataFrame, flavors: DataFrame) -> DataFrame:
    """Union vendor and flavor records, adding an ``entity`` discriminator column."""
    entity_dfs = [(FLAVOR, flavors), (VENDOR, vendors)]
    return union_by_name(
        df.withColumn("entity", lit(entity.name)) for entity, df in entity_dfs
    )


def validate_feeds(feeds: Feeds) -> ValidatedFeeds:
    """Validate and materialize both feeds, for loads that need all statuses before merging."""
    tables = save_tables(
        {"vendors": validate_vendors(feeds), "flavors": validate_flavors(feeds)}
    )
    return ValidatedFeeds(**tables)


def invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the failed rule's name as ``reason``."""
    return validated.filter(is_invalid()).withColumnRenamed("status", "reason")


def _exceeds_max_length(*columns: str) -> Column:
    return greatest(*map(length, columns)) > MAX_TEXT_LENGTH
