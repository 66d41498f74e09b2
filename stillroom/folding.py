"""Deduplicate a published catalog by merging duplicate rows into their surviving records.

Like a load, deduplication rewrites only the id ranges with deleted or updated rows, and retries if
another writer commits first. Removed ids are never reused, since applications may still reference
them. ``folded_ids`` maps each removed id to its current survivor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from stillroom.catalog import FLAVOR, VENDOR, Catalog, EntitySpec
from stillroom.functions.text import fold, null_if_empty
from stillroom.operators.graphs import resolve_chains
from stillroom.operators.identity import find_survivors, redirect
from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import materialize
from stillroom.session import run_concurrently
from stillroom.sources.catalog_store import RETIRED_IDS, CatalogStore
from stillroom.sources.id_ranges import merge_rows
from stillroom.sources.versions import retry_on_conflict

# Columns in which a surviving flavor's nulls are backfilled from its duplicates.
INHERITED_COLUMNS = ("slug", "density")

_FOLDS = "folded_ids"
_FOLDS_SCHEMA = "entity string, id bigint, survivor_id bigint"


@dataclass(frozen=True)
class DeduplicationResult:
    """The catalog before and after deduplication, and the ``survivor_id`` per removed ``id``."""

    before: Catalog
    after: Catalog
    survivors: DataFrame


def deduplicate_vendors(store: CatalogStore) -> DeduplicationResult:
    """Merge vendors connected by shared identifiers or a case-insensitive name and code match.

    Flavors and links are reassigned to the survivor, which keeps its own values.
    """

    def normalize_vendor_keys(catalog: Catalog) -> DataFrame:
        return catalog.vendor.withColumns(
            {c: null_if_empty(fold(c)) for c in VENDOR.natural_key}
        )

    return retry_on_conflict(
        partial(
            _deduplicate_and_publish,
            store,
            VENDOR,
            normalize_vendor_keys,
            _reassign_flavors,
        )
    )


def deduplicate_flavors(store: CatalogStore) -> DeduplicationResult:
    """Merge flavors connected by shared identifiers or the same vendor and name.

    Links are reassigned to the survivor. Its nulls are backfilled from the lowest id with a value.
    """
    return retry_on_conflict(
        partial(
            _deduplicate_and_publish,
            store,
            FLAVOR,
            lambda catalog: catalog.flavor,
            _backfill_survivors,
        )
    )


def folded_ids(store: CatalogStore, entity: EntitySpec) -> DataFrame:
    """Map each ``id`` removed by any deduplication run to its final ``survivor_id``."""
    merge_history_df = store.table(store.latest(), _FOLDS, _FOLDS_SCHEMA)
    edges_df = merge_history_df.filter(col("entity") == entity.name).withColumnRenamed(
        "survivor_id", "next"
    )
    return resolve_chains(edges_df).select("id", col("end").alias("survivor_id"))


def _deduplicate_and_publish(
    store: CatalogStore,
    entity: EntitySpec,
    comparable: Callable[[Catalog], DataFrame],
    changed_flavors: Callable[[DataFrame, DataFrame], DataFrame],
) -> DeduplicationResult:
    base = store.latest()
    before = store.read(base)
    survivors = materialize(
        find_survivors(entity, comparable(before), before.links(entity))
    )
    links_df = redirect(before.links(entity), entity.link_column, survivors).distinct()
    merge_history_df = survivors.select(
        lit(entity.name).alias("entity"), "id", "survivor_id"
    )

    def write_flavors() -> dict[str, list[str]]:
        updates_df = materialize(
            changed_flavors(before.flavor, survivors).select(before.flavor.columns)
        )
        removed_df = survivors if entity is FLAVOR else None
        return {
            "flavor": merge_rows(store, base, "flavor", updates_df, removed=removed_df)
        }

    def write_vendors() -> dict[str, list[str]]:
        if entity is not VENDOR:
            return {}
        empty_df = before.vendor.limit(0)
        return {
            "vendor": merge_rows(store, base, "vendor", empty_df, removed=survivors)
        }

    def compute_retired_ids() -> dict[str, int]:
        max_retired_id = greatest(
            F.max("id"), lit(before.retired_ids.get(entity.name, 0))
        )
        return {
            **before.retired_ids,
            entity.name: survivors.agg(max_retired_id).first()[0],
        }

    write_links = partial(
        store.write_changes,
        base,
        {entity.link_table: links_df},
        {_FOLDS: merge_history_df},
    )
    flavor_folders, vendor_folders, other_folders, retired_ids = run_concurrently(
        store.spark, write_flavors, write_vendors, write_links, compute_retired_ids
    )
    version = store.commit(
        base,
        flavor_folders | vendor_folders | other_folders,
        {RETIRED_IDS: retired_ids},
    )
    return DeduplicationResult(before, store.read(version), survivors)


def _reassign_flavors(flavors: DataFrame, survivors: DataFrame) -> DataFrame:
    affected_df = skew_safe_join(
        flavors, survivors.withColumnRenamed("id", "vendor_id"), ["vendor_id"], "inner"
    )
    return affected_df.withColumn("vendor_id", col("survivor_id"))


def _backfill_survivors(flavors: DataFrame, survivors: DataFrame) -> DataFrame:
    """Backfill survivors' nulls from their duplicates and return only the updated rows."""
    fallback_columns = {column: f"spare_{column}" for column in INHERITED_COLUMNS}
    fallback_aggs = [
        min_by(c, when(isnotnull(c), col("id"))).alias(fallback_columns[c])
        for c in fallback_columns
    ]
    fallback_df = (
        flavors.join(survivors, "id")
        .groupBy(col("survivor_id").alias("id"))
        .agg(*fallback_aggs)
    )
    backfill_flags = array(
        [
            isnull(column) & isnotnull(fallback)
            for column, fallback in fallback_columns.items()
        ]
    )
    to_backfill_df = flavors.join(fallback_df, "id").filter(
        array_contains(backfill_flags, True)
    )
    return to_backfill_df.withColumns(
        {
            column: coalesce(column, fallback_columns[column])
            for column in fallback_columns
        }
    )
