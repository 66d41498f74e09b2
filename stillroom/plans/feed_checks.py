"""Pre-import jobs that check a feed for internal consistency and against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from stillroom.catalog import FLAVOR, VENDOR, Catalog, EntitySpec
from stillroom.functions.rules import first_matching_label
from stillroom.operators.graphs import resolve_chains
from stillroom.operators.keys import (
    find_duplicate_keys,
    get_first_per_key,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.operators.links import (
    get_first_linked_record,
    resolve_vendor_ids,
    filter_supplier_links,
)
from stillroom.operators.numbering import rank_duplicates
from stillroom.operators.reports import first_position_aggregates
from stillroom.operators.staging import (
    validate_flavors_with_lookups,
    filter_confirmed,
    is_active,
    is_staged,
    get_listed_vendors,
    find_orphaned_flavors,
    project_flavors,
    find_duplicate_identifiers,
)
from stillroom.schemas import FEED_ORDER, FEED_SUPPLIER
from stillroom.scratch import materialize
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_feeds, read_table

# Columns that distinguish variants of records with the same identifier.
_CONTENT_COLUMNS = {
    FLAVOR: ("name", "slug", "density", "confirmed", "rejected", "vendor.mix_sid"),
    VENDOR: ("id", "name", "slug", "abbreviation"),
}


def duplicate_feed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate identifiers in each feed with their number of distinct variants.

    A single variant is an exact duplicate, as happens when pagination shifts during a download.
    Multiple variants mean that the record was edited between fetches.
    """
    feeds = read_feeds(spark, data_dir)
    return union_by_name(
        [
            _summarise_duplicates(FLAVOR, feeds.flavors),
            _summarise_duplicates(VENDOR, feeds.vendors),
        ]
    )


def rank_duplicate_flavors(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """Rank the confirmed records that share a catalog vendor and a name, and identify the winner.

    An import links only the first record in feed order. Records are grouped by vendor id, so a
    group can span multiple identifiers of one vendor. Records with an unlinked vendor are excluded.
    """
    flavors = filter_confirmed(
        project_flavors(read_table(spark, data_dir, "flavor_feed"))
    )
    vendor_links = read_catalog(spark, data_dir).vendor_identifier
    resolved = resolve_vendor_ids(flavors, vendor_links, supplier)
    key_columns = ["vendor_id", "name"]
    records = drop_nulls(resolved, key_columns).select(
        *FEED_ORDER, "identifier", *key_columns
    )
    return rank_duplicates(records, key_columns, FEED_ORDER, of_winner=["identifier"])


def orphan_vendor_references(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """List the vendors referenced by confirmed flavors but missing from the vendor feed.

    Each is joined to its catalog row, if any. An import rejects these flavors even if the vendor
    exists in the catalog. A catalog match usually means that a vendor page was lost.
    """
    orphans = (
        find_orphaned_flavors(read_feeds(spark, data_dir))
        .groupBy("vendor_identifier")
        .agg(
            count("*").alias("records"),
            count_distinct("identifier").alias("flavors"),
            *first_position_aggregates(),
        )
    )
    catalog = read_catalog(spark, data_dir)
    links = filter_supplier_links(catalog.vendor_identifier, supplier)
    vendors = catalog.vendor.withColumnRenamed("id", "vendor_id")
    vendor_lookup = (
        skew_safe_join(links, vendors, ["vendor_id"], "inner")
        .groupBy(col("identifier").alias("vendor_identifier"))
        .agg(
            F.min("vendor_id").alias("vendor_id"),
            min_by("name", "vendor_id").alias("vendor_name"),
        )
    )
    return orphans.join(vendor_lookup, "vendor_identifier", "left")


def cross_supplier_collisions(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """List the catalog rows that match a feed identifier only through another supplier's link.

    With the match scope ``any``, an import would overwrite these rows with an unrelated record.
    """
    catalog = read_catalog(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    return union_by_name(
        _find_collisions(entity, feed, catalog, supplier)
        for entity, feed in [(FLAVOR, feeds.flavors), (VENDOR, feeds.vendors)]
    )


def preview_flavor_changes(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """Return a field-level diff between the feed and the linked catalog flavors.

    ``vendor_id`` differences are included, although an import never changes a flavor's vendor.
    """
    catalog = read_catalog(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    vendors = resolve_vendor_ids(
        get_listed_vendors(feeds.vendors), catalog.vendor_identifier, supplier
    )
    validated = validate_flavors_with_lookups(
        feeds.flavors, find_duplicate_identifiers(feeds.flavors), vendors
    )
    fields = ("name", "slug", "density", "vendor_id")
    records = validated.filter(is_staged()).select(
        "identifier", *FEED_ORDER, struct(*fields).alias("new")
    )
    links = filter_supplier_links(catalog.flavor_identifier, supplier)
    matched = get_first_linked_record(records, links, "flavor_id").join(
        catalog.flavor, "id"
    )
    comparisons = [
        struct(
            lit(field).alias("field"),
            "identifier",
            col(field).cast("string").alias("old_value"),
            col("new")[field].cast("string").alias("new_value"),
        )
        for field in fields
    ]
    old, new = col("old_value"), col("new_value")
    change_type = first_matching_label(
        {"filled": old.isNull(), "erased": new.isNull()}, otherwise="changed"
    )
    return (
        matched.select(col("id").alias("flavor_id"), inline(array(comparisons)))
        .filter(
            ~old.eqNullSafe(new) & (new.isNotNull() | (col("field") != "vendor_id"))
        )
        .withColumn("kind", change_type)
    )


def stale_flavor_links(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """List the linked flavors that no longer have an active record in the feed.

    They remain in the catalog because imports never delete. The ``reason`` is ``absent`` if the
    feed has none of a flavor's identifiers, ``rejected`` if any matching record is rejected, and
    ``unconfirmed`` otherwise.
    """
    feed_status = (
        read_table(spark, data_dir, "flavor_feed")
        .groupBy(col("mix_sid").alias("identifier"))
        .agg(
            bool_or(is_active()).alias("kept"),
            bool_or("rejected").alias("rejected"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    catalog = read_catalog(spark, data_dir)
    links = filter_supplier_links(catalog.flavor_identifier, supplier).distinct()
    reason_rules = {
        "current": bool_or("kept"),
        "absent": count("kept") == 0,
        "rejected": bool_or("rejected"),
    }
    flavor_status = (
        skew_safe_join(links, feed_status, ["identifier"])
        .groupBy("flavor_id")
        .agg(
            count("*").alias("identifiers"),
            first_matching_label(reason_rules, otherwise="unconfirmed").alias("reason"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    flavors = catalog.flavor.select(col("id").alias("flavor_id"), "vendor_id", "name")
    return flavors.join(flavor_status.filter(col("reason") != "current"), "flavor_id")


def rename_chains(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """Group the feed's renames into dependency-ordered waves to avoid name collisions.

    A rename depends on its blocker, the flavor that currently has the target name. Its status is
    ``free`` if the dependency chain ends in a rename to an unused name, ``blocked`` if it ends at a
    flavor that is not being renamed, and ``ring`` if it reaches a cycle.
    """
    flavor_feed = read_table(spark, data_dir, "flavor_feed")
    renames = materialize(
        _find_pending_renames(flavor_feed, read_catalog(spark, data_dir), supplier)
    )
    edges = drop_nulls(renames, ["blocker_id"]).withColumnRenamed("blocker_id", "next")
    is_unblocked = col("blocker_id").isNull()
    unblocked_ends = (
        renames.filter(is_unblocked).select("id", lit(True)).toDF("end", "frees")
    )
    chains = skew_safe_join(resolve_chains(edges), unblocked_ends, ["end"])
    wave = when(is_unblocked, 0).when(col("frees"), col("hops"))
    status = first_matching_label(
        {"free": wave.isNotNull(), "ring": col("end").isNull()}, "blocked"
    )
    return renames.join(chains, "id", "left").select(
        col("id").alias("flavor_id"),
        "old_name",
        "new_name",
        "blocker_id",
        status.alias("status"),
        wave.cast("int").alias("wave"),
    )


def _summarise_duplicates(entity: EntitySpec, feed: DataFrame) -> DataFrame:
    """Aggregate the records of each duplicate identifier in a feed.

    Duplicate keys are found first, so that full records are shuffled only for those keys.
    """
    duplicates = skew_safe_join(
        feed, find_duplicate_keys(feed, ["mix_sid"]), ["mix_sid"], "left_semi"
    )
    group_keys = [lit(entity.name).alias("entity"), col("mix_sid").alias("identifier")]
    return duplicates.groupBy(group_keys).agg(
        count("*").alias("records"),
        count_distinct("src_file").alias("pages"),
        count_distinct(struct(*_CONTENT_COLUMNS[entity])).alias("variants"),
        *first_position_aggregates(),
        min_by("name", struct(*FEED_ORDER)).alias("first_name"),
    )


def _find_pending_renames(
    flavor_feed: DataFrame, catalog: Catalog, supplier: int
) -> DataFrame:
    named_flavors = project_flavors(drop_nulls(filter_confirmed(flavor_feed), ["name"]))
    records = named_flavors.select(
        "identifier", *FEED_ORDER, col("name").alias("new_name")
    )
    new_names = get_first_linked_record(
        get_first_per_key(records, ["identifier"], FEED_ORDER),
        filter_supplier_links(catalog.flavor_identifier, supplier),
        "flavor_id",
    )
    renames = catalog.flavor.join(new_names, "id").filter(
        ~col("name").eqNullSafe(col("new_name"))
    )
    blockers = catalog.flavor.groupBy("vendor_id", col("name").alias("new_name")).agg(
        F.min("id").alias("blocker_id")
    )
    return skew_safe_join(renames, blockers, ["vendor_id", "new_name"]).select(
        "id", col("name").alias("old_name"), "new_name", "blocker_id"
    )


def _find_collisions(
    entity: EntitySpec, feed: DataFrame, catalog: Catalog, supplier: int
) -> DataFrame:
    links = catalog.links(entity).withColumnRenamed(entity.link_column, "entity_id")
    feed_names = feed.groupBy(col("mix_sid").alias("identifier")).agg(
        min_by("name", struct(*FEED_ORDER)).alias("feed_name")
    )
    other_links = links.filter(col("data_supplier_id") != supplier)
    matched_links = skew_safe_join(
        other_links, feed_names, ["identifier"], "inner"
    ).distinct()
    supplier_links = (
        filter_supplier_links(links, supplier)
        .select("entity_id", "identifier")
        .distinct()
    )
    catalog_names = catalog.rows(entity).select(
        col("id").alias("entity_id"), col("name").alias("catalog_name")
    )
    collisions = matched_links.join(
        supplier_links, ["entity_id", "identifier"], "left_anti"
    )
    return skew_safe_join(collisions, catalog_names, ["entity_id"], "inner").select(
        lit(entity.name).alias("entity"),
        "identifier",
        "data_supplier_id",
        "entity_id",
        "catalog_name",
        "feed_name",
    )
