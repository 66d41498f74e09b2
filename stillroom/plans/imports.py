"""Jobs that load feeds or sheets and publish the catalog. ``output`` is the catalog location."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from stillroom.catalog import Catalog, EntitySpec
from stillroom.functions.densities import parse_density
from stillroom.functions.rules import first_matching_label
from stillroom.loading import (
    APPENDED_RECORD,
    LoadRefused,
    append_vendor_feed,
    import_download,
    import_feeds,
    import_sheet_folder,
    merge_pages,
)
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.operators.links import with_identifiers, with_vendor_code
from stillroom.operators.merge import MergeOptions
from stillroom.operators.reports import count_rows, first_position_aggregates
from stillroom.operators.staging import validate_feeds
from stillroom.operators.sync import rerun_sync, sync_catalog
from stillroom.operators.unique_keys import UniqueKey
from stillroom.schemas import FEED_ORDER, FEED_SUPPLIER
from stillroom.scratch import LoopCheckpointer, scratch_folder
from stillroom.session import run_concurrently
from stillroom.sources.archives import restore_download, restore_sheets
from stillroom.sources.catalog_store import CatalogStore, open_seeded_store
from stillroom.sources.sheets import DELIMITED, MARKDOWN
from stillroom.sources.tables import read_feeds, read_table, create_small_table

log = logging.getLogger(__name__)

# Flavor names (case-insensitive) and slugs must each be unique within a vendor.
FLAVOR_UNIQUE_KEYS = "name=vendor_id,lower(name); slug=vendor_id,slug"

_RUN_SCHEMA = (
    "run_no int, entity string, inserted bigint, changed bigint, links_added bigint, "
    "rows_after bigint"
)


def import_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    supplier: int = FEED_SUPPLIER,
) -> DataFrame:
    """Import the latest download into the catalog and return each record's outcome.

    Bad pages and invalid records are quarantined with a reason. Everything else is loaded.
    """
    store = open_seeded_store(spark, data_dir, output)
    download = restore_download(spark, data_dir)
    result = import_download(
        spark, download.folder, store.location, MergeOptions(supplier)
    )
    return result.outcomes.drop("vendor_identifier")


def import_catalog_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the feeds only if every record is valid, and count records by entity and status.

    Any invalid record leaves the whole catalog unchanged. ``committed`` shows whether the import
    was committed, and the table row counts are read back from the store afterwards.
    """
    store = open_seeded_store(spark, data_dir, output)
    validated = validate_feeds(read_feeds(spark, data_dir))
    try:
        import_feeds(store, validated, strict=True)
        committed = True
    except LoadRefused as exc:
        log.warning("%s", exc)
        committed = False
    catalog = store.read()
    row_counts = count_rows(
        {"vendors_after": catalog.vendor, "flavors_after": catalog.flavor}
    )
    return (
        validated.records()
        .groupBy("entity", "status")
        .agg(
            F.count("*").alias("records"),
            *first_position_aggregates(),
            lit(committed).alias("committed"),
            *(
                lit(row_count).cast("bigint").alias(name)
                for name, row_count in row_counts.items()
            ),
        )
    )


def concurrent_imports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run two overlapping imports and return each catalog row with the load that created it.

    The ``latest`` download is merged first, but the ``earlier`` one commits first. The loads use
    optimistic concurrency: the stale one detects the conflict at commit time and retries its merge.
    """
    store = open_seeded_store(spark, data_dir, output)
    pending_import = merge_pages(store, *restore_download(spark, data_dir).feeds())
    earlier = import_feeds(store, read_feeds(spark, data_dir)).load
    latest = pending_import.commit().load

    catalog = store.read()
    vendors, flavors = (
        _with_origins(catalog, first.entity, first.first_new_id, second.first_new_id)
        for first, second in [
            (earlier.vendors, latest.vendors),
            (earlier.flavors, latest.flavors),
        ]
    )
    flavors_with_code = with_vendor_code(flavors, catalog.vendor)
    return union_by_name(
        [vendors.withColumnRenamed("code", "vendor_code"), flavors_with_code]
    ).select(
        "entity",
        "id",
        when(col("made_by") == "given", col("id")).alias("old_id"),
        "made_by",
        "vendor_code",
        "name",
        "slug",
        "density",
        "identifiers",
        zeroifnull("link_rows").alias("link_rows"),
    )


def skip_flavor_conflicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    unique_keys: str = FLAVOR_UNIQUE_KEYS,
) -> DataFrame:
    """Import the feeds, skipping new flavors that violate a unique key.

    Returns all new flavors, whether inserted or skipped. ``unique_keys`` is semicolon-separated.
    Each ``conflict`` row lists its ``broken_keys`` and the existing flavor or earlier record it
    conflicts with. Conflicts are also published with the catalog as ``key_conflicts``.
    """
    store = open_seeded_store(spark, data_dir, output)
    options = MergeOptions(
        unique_keys=tuple(map(UniqueKey.parse, unique_keys.split(";")))
    )
    result = import_feeds(store, read_feeds(spark, data_dir), options)
    merge = result.load.flavors
    flavor_count = store.read(result.version).flavor.count()
    return union_by_name(
        [merge.inserted, merge.conflicts.withColumn("outcome", lit("conflict"))]
    ).select(
        "identifier",
        "vendor_identifier",
        "name",
        "slug",
        "outcome",
        "broken_keys",
        "blocker_id",
        "blocker_identifier",
        lit(flavor_count).cast("bigint").alias("flavors_after"),
    )


def first_catalog_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a catalog from the feeds alone, assigning ids from 1 in natural key order.

    The ids are contiguous and deterministic. Returns each flavor with its vendor and the
    identifier of the record that created it.
    """
    store = CatalogStore(spark, output or scratch_folder(spark, "catalog"))
    load = import_feeds(
        store, read_feeds(spark, data_dir), MergeOptions(id_order="key")
    ).load
    vendors = load.vendors.inserted.select(
        col("id").alias("vendor_id"),
        col("name").alias("vendor_name"),
        col("code").alias("vendor_code"),
    )
    return skew_safe_join(load.flavors.inserted, vendors, ["vendor_id"]).select(
        col("id").alias("flavor_id"),
        *vendors.columns,
        "identifier",
        "name",
        "slug",
        "density",
    )


def onboard_supplier(
    spark: SparkSession, data_dir: str, output: str | None = None, supplier: int = 7
) -> DataFrame:
    """Import the feeds as a new data supplier and return the flavor links added for it.

    Only the supplier's own links can trigger updates, so its first import links existing rows by
    name and overwrites nothing, even if another supplier uses the same identifiers.
    """
    store = open_seeded_store(spark, data_dir, output)
    options = MergeOptions(supplier, match_scope="supplier")
    load = import_feeds(store, read_feeds(spark, data_dir), options).load
    return load.flavors.new_links.select(
        "identifier",
        "flavor_id",
        load.flavors.old_id("flavor_id").alias("old_id"),
        load.vendors.old_id("vendor_id").alias("old_vendor_id"),
        "vendor_identifier",
        "name",
    )


def import_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None, max_runs: int = 10
) -> DataFrame:
    """Repeat an import until it converges or hits ``max_runs``, and return change counts per run.

    One run is not enough, because a row matched by natural key is updated from the feed only after
    it has been linked. Only the final catalog is published.
    """
    store = open_seeded_store(spark, data_dir, output)
    base_version = store.latest()
    checkpointer = LoopCheckpointer()
    load = sync_catalog(store.read(base_version), read_feeds(spark, data_dir))
    history = []
    for run_no in count(1):
        counts = run_concurrently(spark, load.vendors.counts, load.flavors.counts)
        history += [(run_no, *entity_counts) for entity_counts in counts]
        if run_no >= max_runs or not any(
            c.inserted or c.changed or c.links_added for c in counts
        ):
            break
        load = rerun_sync(load, checkpointer)
    store.publish(base_version, load.catalog().tables())
    return create_small_table(spark, history, _RUN_SCHEMA)


def append_vendors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the latest download's vendors with their source ids, skipping records that fail.

    Unlike an import, this does no name matching and adds no links. It is idempotent.
    """
    feed = restore_download(spark, data_dir, feeds=["vendors"]).read(
        "vendors", APPENDED_RECORD
    )
    return append_vendor_feed(feed, open_seeded_store(spark, data_dir, output))


def import_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import products from vendor sheet files and return each product's outcome.

    Vendors come from ``vendor_directory``, so products whose vendor is missing there are invalid.
    """
    products, result = import_sheet_folder(
        restore_sheets(spark, data_dir, DELIMITED, MARKDOWN),
        read_table(spark, data_dir, "vendor_directory"),
        open_seeded_store(spark, data_dir, output).location,
    )
    outcomes = result.outcomes.filter(col("entity") == "flavor")
    density = parse_density(col("density")).alias("density")
    return products.join(outcomes, list(FEED_ORDER)).select(
        "vendor_code", "name_key", "name", density, "outcome"
    )


def _with_origins(
    catalog: Catalog, entity: EntitySpec, earlier_start_id: int, latest_start_id: int
) -> DataFrame:
    """Return an entity's rows with their identifiers, link counts and the load that created them.

    The load is inferred from the id range, since each load assigns ids above all existing ones.
    """
    links_by_id = catalog.links(entity).groupBy(col(entity.link_column).alias("id"))
    link_counts = links_by_id.agg(F.count("*").alias("link_rows"))
    origin_rules = {
        "given": col("id") < earlier_start_id,
        "earlier": col("id") < latest_start_id,
    }
    origin_columns = {
        "entity": lit(entity.name),
        "made_by": first_matching_label(origin_rules, otherwise="latest"),
    }
    return (
        with_identifiers(catalog, entity)
        .join(link_counts, "id", "left")
        .withColumns(origin_columns)
    )
