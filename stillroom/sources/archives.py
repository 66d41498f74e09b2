"""Restore folders from archive tables that store one row per file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, split

from stillroom.schemas import FEEDS
from stillroom.scratch import materialize, scratch_folder
from stillroom.session import run_concurrently
from stillroom.sources.files import write_files
from stillroom.sources.pages import Download
from stillroom.sources.sheets import SheetFolder, SheetFormat
from stillroom.sources.tables import read_table


def read_archived_pages(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Read the pages of ``feeds`` from ``feed_pages``, adding ``feed`` and ``file_name``."""
    path = col("file_path")
    in_feeds = reduce(or_, (path.startswith(f"{feed}/") for feed in feeds))
    pages_df = read_table(spark, data_dir, "feed_pages").filter(
        in_feeds & path.endswith(".json")
    )
    parts = split(path, "/")
    return pages_df.filter(size(parts) == 2).withColumns(
        {"feed": parts[0], "file_name": parts[1]}
    )


def restore_download(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    feeds: Sequence[str] = FEEDS,
) -> Download:
    """Restore the archived pages of ``feeds`` as files in ``folder`` or a scratch folder."""
    folder = folder or scratch_folder(spark, "download")
    write_files(read_archived_pages(spark, data_dir, feeds), folder)
    return Download(spark, folder)


def restore_sheets(
    spark: SparkSession, data_dir: str, *formats: SheetFormat
) -> SheetFolder:
    """Restore ``sheet_files`` as files in a scratch folder, optionally filtered by ``formats``."""
    folder = scratch_folder(spark, "sheets")
    archive_df = read_table(spark, data_dir, "sheet_files")
    if formats:
        archive_df = archive_df.filter(reduce(or_, (fmt.applies() for fmt in formats)))
    _, index_df = run_concurrently(
        spark,
        lambda: write_files(
            archive_df.withColumnRenamed("file_name", "file_path"), folder
        ),
        lambda: materialize(archive_df.drop("body")),
    )
    return SheetFolder(spark, folder, index_df)
