"""Tables maintained incrementally from the stream of flavor records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.links import resolve_vendor_ids
from stillroom.operators.staging import filter_confirmed, is_active, project_flavors
from stillroom.schemas import FEED_ORDER, FEED_SUPPLIER
from stillroom.scratch import materialize, scratch_folder
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import stream_table
from stillroom.streaming.sinks import Changes, StreamStore, StreamTable

LATEST_RECORDS = StreamTable(
    "newest_records",
    "mix_sid string, name string, slug string, density string, vendor_mix_sid string, "
    "fetched_at timestamp_ntz, active boolean, versions bigint, first_fetched_at timestamp_ntz",
    key=("mix_sid",),
)
ANNOUNCEMENTS = StreamTable(
    "announcements", "vendor_id bigint, name string, identifier string"
)


def stream_flavor_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each identifier and return the updated table.

    An identifier whose latest record is unconfirmed or rejected stays in the table, with
    ``active`` set to false.
    """
    store = StreamStore(spark, output or scratch_folder(spark, "flavor-updates"))
    records = stream_table(spark, data_dir, "flavor_feed", files_per_batch)
    store.consume(
        newest_records(records), lambda batch: {LATEST_RECORDS: batch}, mode="update"
    )
    return store.read(LATEST_RECORDS)


def newest_records(flavor_feed: DataFrame) -> DataFrame:
    """Return the last fetched record per identifier, so late pages never overwrite newer data."""
    record = struct(
        "name",
        "slug",
        "density",
        col("vendor.mix_sid").alias("vendor_mix_sid"),
        "fetched_at",
        is_active().alias("active"),
    )
    return (
        drop_nulls(flavor_feed, ["mix_sid"])
        .groupBy("mix_sid")
        .agg(
            max_by(record, struct("fetched_at", *FEED_ORDER)).alias("newest"),
            count("*").alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select("mix_sid", "newest.*", "versions", "first_fetched_at")
    )


def stream_new_flavors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    supplier: int = FEED_SUPPLIER,
) -> DataFrame:
    """Emit one announcement per confirmed product of a known vendor that is not in the catalog.

    Previous announcements are the only state. Each batch is pre-aggregated by product before the
    shuffle, whereas streaming deduplication would shuffle every copy of a heavily duplicated
    record. The catalog is then filtered by those products during the scan, so a small batch never
    causes a catalog shuffle.
    """
    store = StreamStore(spark, output or scratch_folder(spark, "new-flavors"))
    catalog = read_catalog(spark, data_dir)
    product_key = ["vendor_id", "name"]

    def find_new_products(batch: DataFrame) -> Changes:
        resolved = resolve_vendor_ids(batch, catalog.vendor_identifier, supplier)
        grouped = drop_nulls(resolved, [*product_key, "identifier"]).groupBy(
            product_key
        )
        products = materialize(grouped.agg(F.min("identifier").alias("identifier")))
        existing = union_by_name([catalog.flavor, store.read(ANNOUNCEMENTS)]).select(
            product_key
        )
        matched = skew_safe_join(
            existing, products, product_key, "left_semi"
        ).distinct()
        return {ANNOUNCEMENTS: products.join(matched, product_key, "left_anti")}

    records = stream_table(spark, data_dir, "flavor_feed", files_per_batch)
    store.consume(filter_confirmed(project_flavors(records)), find_new_products)
    return store.read(ANNOUNCEMENTS)
