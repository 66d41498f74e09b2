"""Move withdrawn rows from a published catalog to an archive, which is a separate catalog.

The two locations cannot be updated atomically, so rows are first staged in the archive as a *batch*
that is not yet visible to readers. The commit point is the catalog version that deletes the rows
and records the batch id. The batch is then published in the archive; if the run is interrupted, a
later run completes this step. Rows are always stored in the archive before they leave the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stillroom.catalog import CATALOG_TABLES, ENTITIES, EntitySpec, Feeds
from stillroom.operators.withdrawal import ARCHIVED, Withdrawal, find_withdrawn
from stillroom.schemas import FEED_SUPPLIER
from stillroom.scratch import save_tables
from stillroom.session import run_concurrently
from stillroom.sources.catalog_store import RETIRED_IDS, CatalogStore
from stillroom.sources.folders import Folder
from stillroom.sources.id_ranges import merge_rows
from stillroom.sources.tables import table_path
from stillroom.sources.versions import Version, retry_on_conflict

_ARCHIVE_BATCHES_TABLE = "archive_batches"


def archive_withdrawn(
    store: CatalogStore,
    archive: CatalogStore,
    downloads: Sequence[Feeds],
    supplier: int = FEED_SUPPLIER,
) -> DataFrame:
    """Archive the rows from ``find_withdrawn`` and return the action taken per vendor and flavor.

    If there is nothing to archive, neither location changes. Archived ids are never reused.
    """

    def stage_and_commit() -> DataFrame:
        base = store.latest()
        catalog = store.read(base)
        withdrawal = find_withdrawn(catalog, downloads, supplier)
        archived_df = withdrawal.actions().filter(col("action") == ARCHIVED)
        if max_ids := archived_df.groupBy("entity").agg(F.max("entity_id")).collect():
            batch_id, retired_ids = uuid.uuid4().hex, dict(catalog.retired_ids)
            retired_ids |= {
                name: max(max_id, retired_ids.get(name, max_id))
                for name, max_id in max_ids
            }
            save_tables(withdrawal.leaving().tables(), _batch_path(archive, batch_id))
            metadata = {
                _ARCHIVE_BATCHES_TABLE: [
                    *base.notes.get(_ARCHIVE_BATCHES_TABLE, ()),
                    batch_id,
                ],
                RETIRED_IDS: retired_ids,
            }
            store.commit(base, _write_remaining_rows(store, base, withdrawal), metadata)
        return withdrawal.actions()

    actions_df = retry_on_conflict(stage_and_commit)
    retry_on_conflict(lambda: _publish_archive_batches(store, archive))
    return actions_df


def _write_remaining_rows(
    store: CatalogStore, base: Version, withdrawal: Withdrawal
) -> dict[str, list[str]]:
    """Write the retained links and rewrite the id ranges that contain archived rows."""
    retained = withdrawal.staying()
    archived = withdrawal.leaving()

    def delete_rows(entity: EntitySpec) -> dict[str, list[str]]:
        archived_df = archived.rows(entity)
        return {
            entity.name: merge_rows(
                store, base, entity.name, archived_df.limit(0), removed=archived_df
            )
        }

    links = {entity.link_table: retained.links(entity) for entity in ENTITIES}
    delete_tasks = [partial(delete_rows, entity) for entity in ENTITIES]
    written_folders = run_concurrently(
        store.spark, partial(store.write_changes, base, links, {}), *delete_tasks
    )
    return reduce(or_, written_folders)


def _publish_archive_batches(store: CatalogStore, archive: CatalogStore) -> None:
    """Publish this archive's staged batches whose deletes are committed in the catalog."""
    base = archive.latest()
    published_ids = base.notes.get(_ARCHIVE_BATCHES_TABLE, [])
    unpublished_ids = [
        batch_id
        for batch_id in store.latest().notes.get(_ARCHIVE_BATCHES_TABLE, ())
        if batch_id not in published_ids
    ]
    pending_ids = [
        batch_id
        for batch_id in unpublished_ids
        if Folder(archive.spark, _batch_path(archive, batch_id)).exists()
    ]
    if pending_ids:
        batch_paths = [_batch_path(archive, batch_id) for batch_id in pending_ids]
        folders = {
            name: [
                *base.folders.get(name, ()),
                *(table_path(folder, name) for folder in batch_paths),
            ]
            for name in CATALOG_TABLES
        }
        archive.commit(
            base, folders, {_ARCHIVE_BATCHES_TABLE: [*published_ids, *pending_ids]}
        )


def _batch_path(archive: CatalogStore, batch_id: str) -> str:
    return f"{archive.location}/batches/{batch_id}"
