"""Audit a download against its expected pages and backfill records from lost pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    regexp_replace,
    sequence,
    when,
)

from stillroom.catalog import Feeds
from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import get_first_per_key, union_by_name, drop_nulls
from stillroom.schemas import FEED_ORDER, PAGE_SIZE
from stillroom.scratch import materialize, save_tables
from stillroom.sources.pages import PAGE_PREFIX, Download, page_number
from stillroom.sources.tables import create_small_table

# Number of pages a download requests per feed.
EXPECTED_PAGE_COUNTS = {"flavors": 80, "vendors": 1}

# Folder prefix added to the src_file of backfilled records so that they sort last in feed order.
_EARLIER_FOLDER = "previous"
_PAGES_PER_BLOCK = 10_000


def audit_pages(
    pages: DataFrame,
    expected_pages: int | Mapping[str, int] = 1,
    page_size: int = PAGE_SIZE,
    prefix: str = PAGE_PREFIX,
) -> DataFrame:
    """Return the status of each page, up to the feed's highest observed or expected page number.

    An integer ``expected_pages`` applies only to feeds that have pages. A per-feed mapping also
    covers feeds that have none.
    """
    numbered_pages = pages.withColumn("page", page_number("file_name", prefix))
    return _audit(numbered_pages, expected_pages, page_size)


def backfill_download(
    download: Download,
    previous_feeds: Feeds,
    expected_pages: Mapping[str, int],
    output_dir: str | None = None,
    prefix: str = PAGE_PREFIX,
) -> DataFrame:
    """Write ``flavor_feed``, ``vendor_feed`` and ``lost_pages``; return each record's ``origin``.

    The contents of a lost page are unknown, so a feed with any lost pages is backfilled with the
    first record in ``previous_feeds`` for every missing ID. Other feeds are not backfilled. JSON
    files not named ``<prefix>N.json`` are skipped and reported in ``ignored_files``.
    """
    latest_feeds = dict(zip(("vendors", "flavors"), download.feeds()))
    pages = union_by_name(
        feed.pages().withColumn("feed", lit(name))
        for name, feed in latest_feeds.items()
    )
    record_count = when(col("fault").isNull(), col("records"))
    page_num = page_number("src_file", prefix)
    numbered_pages = materialize(
        pages.withColumns({"page": page_num, "records": record_count})
    )
    lost_pages = _audit(numbered_pages, expected_pages, PAGE_SIZE).filter(
        col("records").isNull()
    )
    reports = {
        "lost_pages": lost_pages.select("feed", "page", "status"),
        "ignored_files": numbered_pages.filter(page_num.isNull()).select(
            "feed", "src_file", "records"
        ),
    }
    lost_page_counts = dict(
        save_tables(reports, output_dir)["lost_pages"].groupBy("feed").count().collect()
    )

    backfilled_feeds = {}
    for name, feed in latest_feeds.items():
        records = feed.records().filter(page_num.isNotNull())
        records_by_origin = {"latest": records}
        if name in lost_page_counts:
            records_by_origin["earlier"] = _find_missing_records(
                records, getattr(previous_feeds, name)
            )
        combined = union_by_name(
            df.withColumn("origin", lit(origin))
            for origin, df in records_by_origin.items()
        )
        backfilled_feeds[f"{name.removesuffix('s')}_feed"] = combined
    return union_by_name(
        records.select(
            lit(name).alias("feed"),
            "origin",
            regexp_replace("src_file", rf"\A{_EARLIER_FOLDER}/", "").alias("src_file"),
            "src_pos",
            "mix_sid",
            "name",
            "slug",
            lit(lost_page_counts.get(name, 0)).cast("bigint").alias("lost_pages"),
        )
        for name, records in zip(
            latest_feeds, save_tables(backfilled_feeds, output_dir).values()
        )
    )


def _find_missing_records(latest_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    records_with_id = drop_nulls(previous_df, ["mix_sid"]).select(latest_df.columns)
    deduplicated = get_first_per_key(records_with_id, ["mix_sid"], FEED_ORDER)
    missing = deduplicated.join(
        latest_df.select("mix_sid").distinct(), "mix_sid", "left_anti"
    )
    return missing.withColumn(
        "src_file", concat(lit(f"{_EARLIER_FOLDER}/"), "src_file")
    )


def _audit(
    pages: DataFrame, expected_pages: int | Mapping[str, int], page_size: int
) -> DataFrame:
    spark = pages.sparkSession
    actual_df = materialize(
        drop_nulls(pages, ["page"]).select("feed", "page", "fault", "records")
    )
    if isinstance(expected_pages, int):
        expected_counts = actual_df.withColumn("page", lit(expected_pages))
    else:
        expected_counts = create_small_table(
            spark, list(expected_pages.items()), "feed string, page bigint"
        )
    last_page = col("last")
    block_start = col("start")
    record_count = col("records")
    # Generate page numbers in blocks so that one very high page number does not cause task skew.
    expected_df = (
        union_by_name([actual_df, expected_counts.filter(col("page") > 0)])
        .groupBy("feed")
        .agg(F.max("page").alias("last"))
        .withColumn(
            "start", explode(sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK)))
        )
        .repartition(spark.sparkContext.defaultParallelism, "start")
        .withColumn("end", least(last_page, block_start + _PAGES_PER_BLOCK - 1))
        .withColumn("page", explode(sequence(block_start, "end")))
    )
    status_rules = {
        "missing": record_count.isNull(),
        "empty": record_count == 0,
        "short": record_count < page_size,
    }
    status = coalesce("fault", first_matching_label(status_rules, otherwise="full"))
    return expected_df.join(actual_df, ["feed", "page"], "left").select(
        "feed",
        "page",
        status.alias("status"),
        "records",
        ((col("page") == last_page) & (status == "full")).alias("maybe_cut_off"),
    )
