"""Dry-run jobs that preview an import without publishing the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stillroom.operators.differences import diff_merge
from stillroom.operators.links import with_vendor_code
from stillroom.operators.merge import MergeResult, MergeOptions
from stillroom.operators.sync import OUTCOMES, LoadResult, sync_catalog, sync_vendors
from stillroom.schemas import FEED_SUPPLIER
from stillroom.scratch import save_table, save_tables
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_feeds


def merge_vendors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vendor table after upserting the feed, with each row's action.

    ``old_id`` is null for a new vendor.
    """
    merge = _run_vendor_merge(spark, data_dir)
    return save_table("vendor", merge.rows_with_action(), output).select(
        "id", merge.old_id("id").alias("old_id"), "name", "slug", "code", "action"
    )


def link_vendors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vendor links and return those added for new vendors and natural key matches.

    ``old_id`` is the matched vendor's id, or null for a link to a new vendor.
    """
    merge = _run_vendor_merge(spark, data_dir)
    save_table("vendor_identifier", merge.links(), output)
    return merge.new_links.select(
        "identifier",
        "data_supplier_id",
        "vendor_id",
        merge.old_id("vendor_id").alias("old_id"),
        "name",
        "code",
    )


def merge_flavors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flavor table after upserting the feed, with each row's action.

    ``unloaded_records`` lists the valid records that had no vendor link, or whose name conflicts
    with another flavor's updated name.
    """
    load = _load(spark, data_dir)
    unloaded = load.outcomes().filter(col("outcome").isin("unresolved", "conflict"))
    tables = {"flavor": load.flavors.rows_with_action(), "unloaded_records": unloaded}
    saved_tables = save_tables(tables, output)
    return with_vendor_code(saved_tables["flavor"], load.vendors.rows()).select(
        "id",
        "vendor_id",
        load.flavors.old_id("id").alias("old_id"),
        load.vendors.old_id("vendor_id").alias("old_vendor_id"),
        "vendor_code",
        "name",
        "slug",
        "density",
        "action",
    )


def link_flavors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flavor links and return those added for new flavors and natural key matches.

    ``old_id`` is the matched flavor's id, or null for a link to a new flavor.
    """
    merge = _load(spark, data_dir).flavors
    save_table("flavor_identifier", merge.links(), output)
    return merge.new_links.select(
        "identifier",
        "data_supplier_id",
        "flavor_id",
        merge.old_id("flavor_id").alias("old_id"),
        "vendor_identifier",
        "name",
    )


def load_report_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's flavor records by outcome in a dry-run import.

    Records are grouped by the feed's vendor identifier, with nulls grouped under the empty string.
    The outcome counts in each row sum to ``records``.
    """
    outcomes = _load(spark, data_dir).outcomes().filter(col("entity") == "flavor")
    vendor_key = coalesce("vendor_identifier", lit("")).alias("vendor_identifier")
    return outcomes.groupBy(vendor_key).agg(
        count("*").alias("records"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )


def scoped_load_report(
    spark: SparkSession, data_dir: str, supplier: int = FEED_SUPPLIER
) -> DataFrame:
    """Count the outcomes of an import in which only the supplier's own links trigger updates."""
    outcomes = _load(
        spark, data_dir, MergeOptions(supplier, match_scope="supplier")
    ).outcomes()
    return outcomes.groupBy("entity", "outcome").agg(count("*").alias("records"))


def import_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value and link that an import would add or overwrite, with the previous value.

    Catalog tables keep no history, so use this log to review an import or to roll it back.
    """
    load = _load(spark, data_dir)
    return diff_merge(load.vendors).unionByName(diff_merge(load.flavors))


def _run_vendor_merge(spark: SparkSession, data_dir: str) -> MergeResult:
    catalog = read_catalog(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    _, merge = sync_vendors(catalog, feeds, MergeOptions())
    return merge


def _load(
    spark: SparkSession, data_dir: str, options: MergeOptions = MergeOptions()
) -> LoadResult:
    return sync_catalog(
        read_catalog(spark, data_dir), read_feeds(spark, data_dir), options
    )
