"""Read and publish the catalog as Parquet tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import SparkSession

from stillroom.catalog import CATALOG_TABLES, Catalog
from stillroom.schemas import TABLES
from stillroom.scratch import scratch_folder
from stillroom.sources.folders import Folder
from stillroom.sources.tables import table_path
from stillroom.sources.versions import Version, VersionConflict, VersionedFolder

# Key in ``Version.notes`` that stores ``Catalog.retired_ids``.
RETIRED_IDS = "retired_ids"


class CatalogStore(VersionedFolder):
    """Storage for all published versions of a catalog.

    Version 0 consists of any unversioned ``<name>.parquet`` tables at the store's location. These
    are never modified, and missing tables are read as empty.
    """

    def version(self, number: int) -> Version:
        if number:
            return super().version(number)
        paths = {name: table_path(self.location, name) for name in CATALOG_TABLES}
        return Version(
            0, {n: [p] for n, p in paths.items() if Folder(self.spark, p).exists()}
        )

    def read(self, version: Version | None = None) -> Catalog:
        """Read the catalog at ``version``, defaulting to the latest."""
        version = version or self.latest()
        tables = (self.table(version, name, TABLES[name]) for name in CATALOG_TABLES)
        return Catalog(*tables, retired_ids=version.notes.get(RETIRED_IDS, {}))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the latest catalog in ``data_dir``, raising ``FileNotFoundError`` if there is none."""
    store = CatalogStore(spark, data_dir)
    latest_version = store.latest()
    if not latest_version.folders:
        raise FileNotFoundError(f"No catalog in {data_dir}")
    return store.read(latest_version)


def open_seeded_store(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> CatalogStore:
    """Open a store. If it is new, seed it with a reference to the catalog in ``data_dir``."""
    store = CatalogStore(spark, location or scratch_folder(spark, "catalog"))
    latest_version = store.latest()
    if not latest_version.folders:
        seed_version = CatalogStore(spark, data_dir).latest()
        with suppress(VersionConflict):
            store.commit(latest_version, seed_version.folders, seed_version.notes)
    return store
