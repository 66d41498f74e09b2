"""Incrementally merge flavor pages into the catalog, with one load per landing day.

A file stream decodes each page once and writes it to an inbox. Completed days are then loaded in
order. Each load publishes one catalog version and records its pages in the catalog's ``ledger``.

If a page arrives late for a day that is already loaded, the loads from that day onward are replayed
in a draft and published as a single new version. The result therefore does not depend on where the
job was interrupted, and readers never see a rollback. A replay never starts before a version
published by another job, because that would undo the other job's changes. Earlier loads are kept,
and only the new pages are applied.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from stillroom.catalog import FLAVOR, Catalog
from stillroom.loading import Import, merge_pages
from stillroom.operators.links import filter_supplier_links, with_vendor_code
from stillroom.operators.merge import MergeOptions, get_next_id
from stillroom.schemas import FEED_SUPPLIER
from stillroom.scratch import materialize
from stillroom.sources.archives import restore_download
from stillroom.sources.catalog_store import (
    CatalogStore,
    read_catalog,
    open_seeded_store,
)
from stillroom.sources.pages import Download, Feed
from stillroom.sources.tables import read_table
from stillroom.sources.versions import Version, retry_on_conflict
from stillroom.streaming.inbox import Inbox
from stillroom.streaming.ledger import LEDGER, Ledger


def stream_import_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest download one landing day at a time and return the final flavors.

    The pages and the checkpoint are stored alongside the catalog in ``output``, so a later call
    resumes where the previous one stopped.
    """
    first_new_id = get_next_id(read_catalog(spark, data_dir), FLAVOR)
    return _final_flavors(
        _sync_from_archive(spark, data_dir, output).read(), first_new_id
    )


def stream_page_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the streamed catalog and return the flavor pages applied to it.

    Each page has one row with its load ``day`` and its ``records`` count or ``fault``. When given
    the ``output`` of ``stream_import_catalog``, only pages added since that run are loaded.
    """
    store = _sync_from_archive(spark, data_dir, output)
    return Ledger(store, store.latest()).entries().drop("checksum")


def sync_stream(
    spark: SparkSession,
    feed_folder: str,
    catalog_location: str,
    progress_location: str,
    options: MergeOptions = MergeOptions(),
    *,
    landing_log: DataFrame | None = None,
    today: date | None = None,
    files_per_batch: int | None = None,
) -> list[Import]:
    """Ingest new flavor pages, load each day before ``today``, and return the published imports.

    A page's landing time is its file modification time in UTC, unless ``landing_log`` has a
    ``landed_at`` for its ``file_path``. The page is assigned to that day however late it arrives.
    """
    today = today or datetime.now(UTC).date()
    download = Download(spark, feed_folder)
    if not download.has("flavors"):
        return []
    store = CatalogStore(spark, catalog_location)
    inbox = Inbox(spark, progress_location)
    inbox.take_in(f"{feed_folder}/flavors", landing_log, files_per_batch)
    loader = _DailyLoader(inbox, download, options, today)
    retry_on_conflict(lambda: loader.catch_up(store))
    return loader.published


@dataclass(frozen=True)
class _StreamProgress:
    """Progress metadata stored in each version that a stream publishes. Days are ISO dates.

    ``deliveries`` maps each day to the number of inbox deliveries loaded. ``bases`` maps each day
    to the line and number of its base version, and is valid only until another writer publishes.
    """

    inbox: str
    version: int = 0
    deliveries: dict[str, int] = field(default_factory=dict)
    bases: dict[str, tuple[str, int]] = field(default_factory=dict)

    @classmethod
    def noted_in(cls, version: Version, inbox: str) -> _StreamProgress:
        saved = cls(**version.notes.get("stream", {"inbox": inbox}))
        if saved.inbox != inbox:
            return cls(inbox)
        return saved if saved.version == version.number else replace(saved, bases={})

    def notes_after(self, base: Version) -> dict[str, Any]:
        return {"stream": asdict(replace(self, version=base.number + 1))}

    def without(self, days: list[str]) -> _StreamProgress:
        deliveries, bases = (
            {day: value for day, value in by_day.items() if day not in days}
            for by_day in (self.deliveries, self.bases)
        )
        return replace(self, deliveries=deliveries, bases=bases)


class _DailyLoader:
    def __init__(
        self, inbox: Inbox, pages: Download, options: MergeOptions, today: date
    ) -> None:
        self._inbox = inbox
        self._download = pages
        self._options = options
        self._deliveries = {day.isoformat(): n for day, n in inbox.deliveries().items()}
        self._today = today.isoformat()
        self.published: list[Import] = []

    def catch_up(self, store: CatalogStore) -> None:
        """Load all pending days. Raise ``VersionConflict`` on a concurrent write."""
        current = store.latest()
        progress = _StreamProgress.noted_in(current, self._inbox.identity())
        pending_days = [
            day
            for day, delivery_count in self._deliveries.items()
            if day < self._today or day in progress.deliveries
            if delivery_count != progress.deliveries.get(day)
        ]
        replay_days = sorted(
            day for day in progress.bases if pending_days and day >= pending_days[0]
        )
        if replay_days:
            line, version_number = progress.bases[replay_days[0]]
            draft = store.draft_from(store.on_line(line).version(version_number))
            days = sorted(
                {*replay_days, *(day for day in pending_days if day <= replay_days[-1])}
            )
            replayed = []
            progress = progress.without(replay_days)
            head, progress = self._load(draft, draft.latest(), progress, days, replayed)
            current = store.commit(
                current, head.folders, head.notes | progress.notes_after(current)
            )
            self.published += replayed
            pending_days = [day for day in pending_days if day > replay_days[-1]]
        self._load(store, current, progress, pending_days, self.published)

    def _load(
        self,
        store: CatalogStore,
        base: Version,
        progress: _StreamProgress,
        days: list[str],
        imports: list[Import],
    ) -> tuple[Version, _StreamProgress]:
        """Publish a version per day with unapplied pages and append each result to ``imports``."""
        for iso_day in days:
            day = date.fromisoformat(iso_day)
            ledger = Ledger(store, base)
            delivery_counts = progress.deliveries | {iso_day: self._deliveries[iso_day]}
            progress = replace(progress, deliveries=delivery_counts)
            if unapplied := ledger.unapplied(
                self._inbox.pages_of(day), day, self._options.supplier
            ):
                pages, entries = unapplied
                bases = progress.bases | {iso_day: (store.line, base.number)}
                progress = replace(progress, bases=bases)
                metadata = ledger.notes_after(day) | progress.notes_after(base)
                pending_import = merge_pages(
                    store, self._vendors, pages, self._options, base=base
                )
                imports.append(pending_import.publish({LEDGER: entries}, metadata))
                base = imports[-1].version
        return base, progress

    @cached_property
    def _vendors(self) -> Feed:
        return self._download.vendors()


def _sync_from_archive(
    spark: SparkSession, data_dir: str, output: str | None
) -> CatalogStore:
    store = open_seeded_store(spark, data_dir, output)
    download = restore_download(spark, data_dir, f"{store.location}/download")
    landing_log = materialize(read_table(spark, data_dir, "feed_pages").drop("body"))
    locations = download.folder, store.location, f"{store.location}/inbox"
    sync_stream(spark, *locations, landing_log=landing_log, today=date.max)
    return store


def _final_flavors(catalog: Catalog, first_new_id: int) -> DataFrame:
    links = filter_supplier_links(catalog.flavor_identifier, FEED_SUPPLIER)
    counts = links.groupBy(col("flavor_id").alias("id")).agg(
        count_distinct("identifier").alias("identifiers")
    )
    return with_vendor_code(
        catalog.flavor.join(counts, "id", "left"), catalog.vendor
    ).select(
        "id",
        when(col("id") < first_new_id, col("id")).alias("old_id"),
        "vendor_code",
        "name",
        "slug",
        "density",
        coalesce("identifiers", lit(0)).alias("identifiers"),
    )
