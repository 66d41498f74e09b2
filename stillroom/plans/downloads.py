"""Jobs that read and validate the page files of a download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode_outer,
    struct,
    when,
)

from stillroom.functions.densities import parse_density
from stillroom.functions.json_values import json_type
from stillroom.functions.rules import all_matching_labels, first_matching_label
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.numbering import with_preceding_totals
from stillroom.schemas import FEED_ORDER
from stillroom.scratch import materialize, save_table, save_tables
from stillroom.session import parsing_json
from stillroom.sources.archives import read_archived_pages, restore_download
from stillroom.sources.page_audit import (
    EXPECTED_PAGE_COUNTS,
    audit_pages,
    backfill_download,
)
from stillroom.sources.pages import (
    FLAVOR_RECORD,
    UNREADABLE,
    Feed,
    decode_pages,
    parse_pages,
    take_until_unreadable,
)
from stillroom.sources.tables import read_feeds, read_table


def read_flavor_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the flavor pages into records with their feed position, and write the bad pages.

    A page that is not a single complete JSON array yields no records; it is never partially parsed.
    """
    feed = restore_download(spark, data_dir, feeds=["flavors"]).flavors()
    save_table("bad_pages", feed.bad_pages(), output)
    return (
        feed.records()
        .withColumn("vendor_mix_sid", col("vendor.mix_sid"))
        .drop("vendor")
    )


def audit_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expected_pages: int = 1,
) -> DataFrame:
    """Report the status of each page number in a download, and write the pages to refetch.

    A feed whose last page is full may be truncated, so the next page is listed too.
    """
    audit = audit_pages(restore_download(spark, data_dir).pages(), expected_pages)
    needs_refetch = col("records").isNull()
    pages_to_fetch = audit.filter(needs_refetch | col("maybe_cut_off")).select(
        "feed",
        when(needs_refetch, col("page")).otherwise(col("page") + 1).alias("page"),
        when(needs_refetch, col("status"))
        .otherwise("after_full_last_page")
        .alias("reason"),
    )
    save_table("pages_to_fetch", pages_to_fetch, output)
    return audit


def repair_download(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    flavor_pages: int = EXPECTED_PAGE_COUNTS["flavors"],
    vendor_pages: int = EXPECTED_PAGE_COUNTS["vendors"],
) -> DataFrame:
    """Backfill feeds with missing or bad pages from the previous download and return all records.

    ``flavor_pages`` and ``vendor_pages`` are the number of pages requested for each feed.
    """
    expected_pages = {"flavors": flavor_pages, "vendors": vendor_pages}
    latest = restore_download(spark, data_dir)
    previous = read_feeds(spark, data_dir)
    return backfill_download(latest, previous, expected_pages, output)


def read_pages_until_bad(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each feed's records up to its first unreadable page, and report each page's status.

    Pages are processed in file name order and marked ``read``, ``failed`` or ``not_reached``. A
    page containing a JSON error object has no records, but does not stop processing.
    """
    feeds = dict(zip(("vendors", "flavors"), restore_download(spark, data_dir).feeds()))
    save_tables(
        {name: take_until_unreadable(feed).records() for name, feed in feeds.items()},
        output,
    )

    pages = union_by_name(
        feed.pages().withColumn("feed", lit(name)) for name, feed in feeds.items()
    )
    is_unreadable = col("fault").eqNullSafe(UNREADABLE)
    counts = {"records_before": col("records"), "failures": is_unreadable.cast("int")}
    status = first_matching_label(
        {"not_reached": col("failures") > 0, "failed": is_unreadable}, "read"
    )
    return with_preceding_totals(pages, ["feed"], ["src_file"], counts).select(
        "feed",
        "src_file",
        col("records").cast("int"),
        status.alias("status"),
        "records_before",
    )


def profile_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the feed records to detect schema drift."""
    with parsing_json(spark):
        return profile_fields(parse_pages(read_archived_pages(spark, data_dir)))


def profile_fields(pages: DataFrame) -> DataFrame:
    """Compute the record count, page count and share of records per feed, field and JSON type.

    Each object is counted at its first field, which avoids a second scan of the pages for totals.
    """
    elements = pages.select(
        "feed", "file_name", explode_outer("elements").alias("element")
    )
    objects = elements.withColumn(
        "fields", col("element").try_cast("map<string, variant>")
    )
    fields = drop_nulls(objects, ["fields"]).select(
        "feed",
        "file_name",
        posexplode_outer("fields").alias("position", "field", "value"),
    )
    is_first_field = coalesce("position", lit(0)) == 0
    page_stats = fields.groupBy(
        "feed", "file_name", "field", json_type(col("value")).alias("json_type")
    ).agg(count("*").alias("records"), count_if(is_first_field).alias("objects"))
    profile = materialize(
        page_stats.groupBy("feed", "field", "json_type").agg(
            F.sum("records").alias("records"),
            count("*").alias("pages"),
            F.sum("objects").alias("objects"),
        )
    )
    totals = profile.groupBy("feed").agg(F.sum("objects").alias("total"))
    joined = skew_safe_join(drop_nulls(profile, ["field"]), totals, ["feed"])
    return joined.withColumn("share", col("records") / col("total")).drop(
        "objects", "total"
    )


def compare_feed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flavor records added, removed or edited since the previous download.

    Densities are compared numerically. Records missing because of a bad page count as removed.
    """
    pages = read_archived_pages(spark, data_dir, ["flavors"])
    with parsing_json(spark):
        new_feed = Feed(decode_pages(pages, FLAVOR_RECORD)).records()
        return materialize(
            compare_feeds(read_table(spark, data_dir, "flavor_feed"), new_feed)
        )


def compare_feeds(old_feed: DataFrame, new_feed: DataFrame) -> DataFrame:
    """Diff two flavor feeds on the first record per identifier, using a single shuffle."""
    fields = {
        "confirmed": col("confirmed").eqNullSafe(True),
        "rejected": col("rejected").eqNullSafe(True),
        "density": parse_density(col("density")),
        "name": col("name"),
        "slug": col("slug"),
        "vendor": col("vendor.mix_sid"),
    }
    values = struct([value.alias(name) for name, value in fields.items()])
    record = struct(*FEED_ORDER, values.alias("values"))
    records = union_by_name(
        drop_nulls(feed, ["mix_sid"]).select("mix_sid", record.alias(side))
        for side, feed in [("old", old_feed), ("new", new_feed)]
    )
    first_records = records.groupBy("mix_sid").agg(
        *(F.min(side)["values"].alias(side) for side in ("old", "new"))
    )
    old, new = col("old"), col("new")
    change = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="edited"
    )
    changed_fields = all_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in fields}
    )
    return first_records.filter(~old.eqNullSafe(new)).select(
        "mix_sid",
        change.alias("change"),
        when(change == "edited", array_join(changed_fields, ",")).alias(
            "changed_fields"
        ),
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
    )
