"""Hourly health metrics for a running download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    substring_index,
    timestamp_add,
    to_date,
)

from stillroom.schemas import FEEDS
from stillroom.scratch import scratch_folder
from stillroom.session import parsing_json
from stillroom.sources.pages import parse_pages
from stillroom.sources.tables import stream_table
from stillroom.streaming.sinks import StreamStore, StreamTable

# A page is late if it lands more than this long after it was requested.
LATENESS_THRESHOLD = "10 minutes"

HOURLY_COUNTS = StreamTable(
    "hourly_counts",
    "feed string, hour_start timestamp_ntz, pages bigint, bad_pages bigint, records bigint, "
    "late_pages bigint, last_landed_at timestamp_ntz",
    key=("feed", "hour_start"),
)

_PAGE_PATH = rf"\A({'|'.join(FEEDS)})/[^/]*\.json\z"


def stream_page_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the hourly counts of pages, records, bad pages and late pages.

    Pages are grouped by request hour. Rising counts of bad or late pages give early warning that
    the source is overloaded, while there is still time to throttle the download.
    """
    store = StreamStore(spark, output or scratch_folder(spark, "page-monitor"))
    pages = stream_table(spark, data_dir, "feed_pages", files_per_batch)
    with parsing_json(spark):
        store.consume(
            count_by_hour(pages), lambda batch: {HOURLY_COUNTS: batch}, mode="update"
        )
    return store.read(HOURLY_COUNTS)


def count_by_hour(feed_pages: DataFrame) -> DataFrame:
    """Count pages by feed and request hour.

    There is no watermark, so late pages are never dropped, but state grows by two rows per hour.
    """
    pages = parse_pages(feed_pages.filter(col("file_path").rlike(_PAGE_PATH)))
    fetched_at = col("fetched_at")
    # Avoid date_trunc: it converts through the session time zone, where DST can skip an hour.
    hour = timestamp_add(
        "HOUR", F.hour(fetched_at), to_date(fetched_at).cast("timestamp_ntz")
    )
    is_late = col("landed_at") > fetched_at + expr(f"interval {LATENESS_THRESHOLD}")
    feed = substring_index("file_path", "/", 1)
    return pages.groupBy(feed.alias("feed"), hour.alias("hour_start")).agg(
        count("*").alias("pages"),
        count("fault").alias("bad_pages"),
        coalesce(F.sum(array_size("elements")), lit(0)).alias("records"),
        count_if(is_late).alias("late_pages"),
        F.max("landed_at").alias("last_landed_at"),
    )
