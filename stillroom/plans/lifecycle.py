"""Jobs that track source entries across downloads and archive withdrawn ones."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stillroom.archiving import archive_withdrawn
from stillroom.catalog import Feeds
from stillroom.functions.densities import parse_density
from stillroom.operators.history import collapse_versions
from stillroom.operators.keys import union_by_name
from stillroom.operators.staging import is_active
from stillroom.schemas import FEED_ORDER, FEED_SUPPLIER
from stillroom.scratch import materialize, save_table
from stillroom.session import parsing_json
from stillroom.sources.archives import read_archived_pages, restore_download
from stillroom.sources.catalog_store import CatalogStore, open_seeded_store
from stillroom.sources.pages import FLAVOR_RECORD, Feed, get_bad_pages, decode_pages
from stillroom.sources.tables import read_feeds, read_table

# A change in any of these columns starts a new version of a flavor record.
VERSION_CONTENT_COLUMNS = ("name", "slug", "density", "vendor_mix_sid", "active")


def archive_withdrawn_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: str | None = None,
    report: str | None = None,
    supplier: int = FEED_SUPPLIER,
) -> DataFrame:
    """Move entries withdrawn by the source to an archive and return each row's ``action``.

    A row is retained if the source never linked it or still lists it, if another supplier links it,
    or if it is the vendor of a retained flavor. Pages that yielded no records are written to
    ``report``, and their entries fall back to the earlier download. ``output`` is the catalog
    location, and by default also holds the ``archive`` and each run's report.
    """
    store = open_seeded_store(spark, data_dir, output)
    vendors, flavors = restore_download(spark, data_dir).feeds()
    report = report or f"{store.location}/reports/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    save_table("bad_pages", get_bad_pages(vendors, flavors), report)
    downloads = [
        read_feeds(spark, data_dir),
        Feeds(vendors.records(), flavors.records()),
    ]
    archive_store = CatalogStore(spark, archive or f"{store.location}/archive")
    return archive_withdrawn(store, archive_store, downloads, supplier)


def flavor_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each flavor identifier's history, showing renames, vendor changes and rejections."""
    pages = read_archived_pages(spark, data_dir, ["flavors"])
    with parsing_json(spark):
        downloads = {
            "earlier": read_table(spark, data_dir, "flavor_feed"),
            "latest": Feed(
                decode_pages(pages, FLAVOR_RECORD, keep=["fetched_at"])
            ).records(),
        }
        return save_table("flavor_history", flavor_history(downloads), output)


def flavor_history(downloads: Mapping[str, DataFrame]) -> DataFrame:
    """Build the version history of each ``mix_sid`` from named flavor feeds, given oldest first.

    Within a download, records are ordered by fetch time. Each version takes the ``download`` and
    ``fetched_at`` of its first record. Densities are compared numerically, and absence from a
    download does not close a version.
    """
    records = union_by_name(
        feed.select(
            "mix_sid",
            "name",
            "slug",
            parse_density(col("density")).alias("density"),
            col("vendor.mix_sid").alias("vendor_mix_sid"),
            is_active().alias("active"),
            lit(download_name).alias("download"),
            lit(download_no).alias("download_no"),
            "fetched_at",
            *FEED_ORDER,
        )
        for download_no, (download_name, feed) in enumerate(downloads.items())
    )
    order_by = ["download_no", "fetched_at", *FEED_ORDER]
    return collapse_versions(
        materialize(records), "mix_sid", order_by, VERSION_CONTENT_COLUMNS
    ).select(
        "mix_sid",
        "version",
        *VERSION_CONTENT_COLUMNS,
        "download",
        "fetched_at",
        "records",
        "is_current",
    )
