"""Jobs that publish the catalog and sheets for downstream systems and users.

Each publication is written to a new folder and then made current, so it contains no stale files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stillroom.catalog import ENTITIES, FLAVOR, VENDOR, Catalog, EntitySpec
from stillroom.operators.keys import skew_safe_join
from stillroom.operators.links import filter_supplier_links
from stillroom.operators.reports import count_rows
from stillroom.schemas import DELIMITED_LAYOUTS, DENSITY_TYPE, FEED_SUPPLIER
from stillroom.scratch import scratch_folder
from stillroom.sources.catalog_store import CatalogStore, read_catalog
from stillroom.sources.folders import Folder
from stillroom.sources.id_ranges import is_range_partitioned
from stillroom.sources.markdown import read_published_tables, write_pipe_tables
from stillroom.sources.pages import (
    FLAVOR_RECORD,
    page_number,
    read_json_pages,
    write_json_pages,
)
from stillroom.sources.tables import read_table, create_small_table
from stillroom.sources.versions import Version, VersionedFolder, retry_on_conflict


def export_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    supplier: int = FEED_SUPPLIER,
) -> DataFrame:
    """Export flavors as numbered JSON pages in the feed format, and return the exported records.

    Flavors are written in id order, using the supplier's minimum identifier for each flavor and
    vendor. The pages replace the contents of ``flavors/`` in ``output``, so ``output`` can be
    imported as a download. If the job is interrupted, readers get the previous export, the new one
    or an error. The result is read back from the written files.
    """
    records_df = catalog_to_feed(read_catalog(spark, data_dir), supplier)
    output_folder = Folder(spark, output or scratch_folder(spark, "export"))
    with output_folder.replacing("flavors") as folder:
        write_json_pages(records_df, folder, ["id"])
    written_pages = read_json_pages(
        spark, f"{output_folder.path}/flavors", f"id bigint, {FLAVOR_RECORD}"
    )
    return written_pages.records().select(
        "id",
        page_number("src_file").alias("page"),
        col("src_pos").alias("pos"),
        "mix_sid",
        col("vendor.mix_sid").alias("vendor_mix_sid"),
        "name",
        "slug",
        col("density").cast(DENSITY_TYPE),
    )


def catalog_to_feed(catalog: Catalog, supplier: int) -> DataFrame:
    """Convert flavors to confirmed feed records, using the supplier's minimum identifiers."""
    flavors_df = catalog.flavor.withColumn("flavor_id", col("id")).join(
        _get_min_identifiers(catalog, FLAVOR, supplier), "flavor_id", "left"
    )
    return skew_safe_join(
        flavors_df, _get_min_identifiers(catalog, VENDOR, supplier), ["vendor_id"]
    ).select(
        "id",
        col("flavor_identifier").alias("mix_sid"),
        "name",
        "slug",
        col("density").cast("string"),
        lit(True).alias("confirmed"),
        lit(False).alias("rejected"),
        struct(col("vendor_identifier").alias("mix_sid")).alias("vendor"),
    )


def publish_markdown_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each vendor's delimited sheets as Markdown tables, and return their lines.

    Cell values are preserved, except that pipes are escaped and line breaks become spaces. The
    result is read back from the written files.
    """
    output_folder = VersionedFolder(spark, output or scratch_folder(spark, "markdown"))
    with output_folder.publishing("sheets") as folder:
        write_pipe_tables(
            read_table(spark, data_dir, "sheet_rows"), DELIMITED_LAYOUTS, folder
        )
    return read_published_tables(spark, folder)


def publish_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalog, simulate an interrupted write, then publish a cleaned version.

    The simulation mimics a writer crashing midway: it writes two of four tables and no manifest.
    The result holds the row counts visible to readers after each step, demonstrating on the real
    storage that uncommitted writes are not visible.
    """
    store = CatalogStore(spark, output or scratch_folder(spark, "catalog"))
    store.publish(store.latest(), read_catalog(spark, data_dir).tables())
    counts_before = count_rows(store.read().tables())

    cleaned_catalog = remove_duplicate_and_orphan_links(store.read())
    store.write(
        {
            "vendor": cleaned_catalog.vendor,
            "vendor_identifier": cleaned_catalog.vendor_identifier,
        }
    )
    counts_after_crash = count_rows(store.read().tables())

    publish_cleaned_catalog(store)
    counts_after = count_rows(store.read().tables())
    return create_small_table(
        spark,
        [
            (name, counts_before[name], counts_after_crash[name], counts_after[name])
            for name in counts_before
        ],
        "table_name string, rows_before bigint, rows_after_stop bigint, rows_after bigint",
    )


def publish_cleaned_catalog(store: CatalogStore) -> Version:
    """Republish the current catalog with cleaned links, leaving range-partitioned tables as is."""

    def try_publish() -> Version:
        base_version = store.latest()
        tables = (
            remove_duplicate_and_orphan_links(store.read(base_version)).tables().items()
        )
        tables_to_rewrite = {
            name: df
            for name, df in tables
            if not is_range_partitioned(store, base_version, name)
        }
        return store.publish(base_version, tables_to_rewrite)

    return retry_on_conflict(try_publish)


def remove_duplicate_and_orphan_links(catalog: Catalog) -> Catalog:
    """Deduplicate the catalog's links and drop those that reference missing rows."""
    tables = catalog.tables()
    for entity in ENTITIES:
        ids_df = catalog.rows(entity).select(col("id").alias(entity.link_column))
        links_df = catalog.links(entity).distinct()
        tables[entity.link_table] = skew_safe_join(
            links_df, ids_df, [entity.link_column], "left_semi"
        )
    return Catalog(**tables)


def _get_min_identifiers(
    catalog: Catalog, entity: EntitySpec, supplier: int
) -> DataFrame:
    grouped_links = filter_supplier_links(catalog.links(entity), supplier).groupBy(
        entity.link_column
    )
    return grouped_links.agg(F.min("identifier").alias(f"{entity.name}_identifier"))
