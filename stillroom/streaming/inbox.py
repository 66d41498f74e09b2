"""Staging area for a download's decoded flavor pages, partitioned by landing day."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    to_date,
    unix_seconds,
)

from stillroom.scratch import write_table
from stillroom.session import parsing_json, settings
from stillroom.sources.listing import (
    Listing,
    is_ignored_file,
    listing_settings,
    stream_listing,
)
from stillroom.sources.pages import (
    FLAVOR_RECORD,
    PAGE_PATTERN,
    Feed,
    decode_pages,
    list_pages,
)
from stillroom.sources.versions import Version
from stillroom.streaming.sinks import StreamStore

_RECORD_SCHEMA = f"src_file string, src_pos int, {FLAVOR_RECORD}, fault string"
_IGNORED = "passed_over"


class Inbox(StreamStore):
    """A store with one append-only table of deliveries per day. Each page is ingested only once."""

    def take_in(
        self,
        folder: str,
        landing_log: DataFrame | None,
        files_per_batch: int | None = None,
    ) -> None:
        """Ingest new pages from a folder, including files that Spark's streaming source ignores."""

        def build_listing(files: DataFrame) -> Listing:
            return Listing.of(folder, _with_landing_day(files, landing_log))

        def write_partitions(listing: Listing, base: Version) -> dict[str, list[str]]:
            pages = decode_pages(listing, FLAVOR_RECORD, keep=["day"])
            path = self.new_folder()
            day_rows = (
                write_table(pages, path, ["day"]).select("day").distinct().collect()
            )
            days = [row.day.isoformat() for row in day_rows]
            return {
                day: [*base.folders.get(day, ()), f"{path}/day={day}"] for day in days
            }

        def publish_batch(files: DataFrame, batch_id: int, base: Version) -> None:
            self.commit(
                base, write_partitions(build_listing(files), base), {"batch": batch_id}
            )

        ignored_files = list_pages(self.spark, folder).files.filter(is_ignored_file())
        if not self.identity():
            self.commit(self.latest(), {}, {"identity": uuid.uuid4().hex})
        file_stream = stream_listing(self.spark, folder, PAGE_PATTERN, files_per_batch)
        with parsing_json(self.spark):
            with settings(self.spark, listing_settings(self.spark)):
                self.follow(file_stream, publish_batch)
            base = self.latest()
            processed = self.table(base, _IGNORED, "file_name string")
            pending = build_listing(
                ignored_files.join(processed, "file_name", "left_anti")
            )
            if pending.count:
                folders = self.write_changes(
                    base, {}, {_IGNORED: pending.files.select("file_name")}
                )
                self.commit(base, write_partitions(pending, base) | folders)

    def identity(self) -> str | None:
        """Return this inbox's unique ID. An inbox recreated at the same location gets a new ID."""
        return self.latest().notes.get("identity")

    def deliveries(self) -> dict[date, int]:
        """Return the number of appends to each day's table, without reading any records."""
        tables = sorted(self.latest().folders.items())
        return {
            date.fromisoformat(day): len(paths)
            for day, paths in tables
            if day != _IGNORED
        }

    def pages_of(self, day: date) -> Feed:
        return Feed(self.table(self.latest(), day.isoformat(), _RECORD_SCHEMA))


def _with_landing_day(files: DataFrame, landing_log: DataFrame | None) -> DataFrame:
    modified_on = date_from_unix_date(
        floor(unix_seconds("modified_at") / 86_400).cast("int")
    )
    if landing_log is None:
        return files.withColumn("day", modified_on)
    paths = files.withColumn("file_path", concat(lit("flavors/"), "file_name"))
    joined = paths.join(
        landing_log.select("file_path", "landed_at"), "file_path", "left"
    )
    return joined.withColumn("day", coalesce(to_date("landed_at"), modified_on))
