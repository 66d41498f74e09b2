"""Track the pages that streams have applied to a catalog.

The ledger is versioned with the catalog, so a page's entry is committed atomically with its
changes. It persists independently of a stream's checkpoint folder and is carried forward in
versions published by other jobs. Pages are keyed by supplier, day, file name and content checksum,
because a later download may reuse a file name.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import materialize
from stillroom.sources.pages import Feed
from stillroom.sources.versions import Version, VersionedFolder

LEDGER = "applied_pages"
LEDGER_SCHEMA = "data_supplier_id int, day date, src_file string, checksum bigint, records bigint, fault string"

_PAGE_KEY = ["data_supplier_id", "day", "src_file", "checksum"]
_LAST_DAY = "last_applied_day"


@dataclass(frozen=True)
class Ledger:
    """A snapshot of the ledger at one catalog version."""

    store: VersionedFolder
    version: Version

    def entries(self) -> DataFrame:
        return self.store.table(self.version, LEDGER, LEDGER_SCHEMA)

    def unapplied(
        self, pages: Feed, day: date, supplier: int
    ) -> tuple[Feed, DataFrame] | None:
        """Return a day's unapplied pages and their ledger entries, or None if all are applied."""
        entries = _build_entries(pages, day, supplier)
        if day.isoformat() > self._last_day:
            return pages, entries
        applied = self.entries().filter(col("day") == day)
        new_entries = materialize(entries.join(applied, _PAGE_KEY, "left_anti"))
        if new_entries.isEmpty():
            return None
        return (
            Feed(
                materialize(
                    skew_safe_join(pages.rows, new_entries, ["src_file"], "left_semi")
                )
            ),
            new_entries,
        )

    def notes_after(self, day: date) -> dict[str, Any]:
        """Return the version metadata to commit with the entries for ``day``."""
        return {_LAST_DAY: max(self._last_day, day.isoformat())}

    @property
    def _last_day(self) -> str:
        return self.version.notes.get(_LAST_DAY, "")


def _build_entries(pages: Feed, day: date, supplier: int) -> DataFrame:
    summaries = pages.rows.groupBy("src_file").agg(
        bit_xor(xxhash64(*pages.rows.columns)).alias("checksum"),
        count("src_pos").alias("records"),
        F.max("fault").alias("fault"),
    )
    return summaries.select(
        lit(supplier).alias("data_supplier_id"), lit(day).alias("day"), "*"
    )
