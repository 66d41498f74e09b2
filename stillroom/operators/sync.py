"""End-to-end load. Vendors are merged first so that flavors can reference newly created vendors."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stillroom.catalog import FLAVOR, VENDOR, Catalog, Feeds
from stillroom.operators.key_filter import (
    split_by_key_filter,
    should_prefilter,
    hash_keys,
    prefilter_by_keys,
)
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.links import resolve_vendor_ids
from stillroom.operators.merge import (
    MergeResult,
    MergeOptions,
    MergeRerun,
    merge_records,
)
from stillroom.operators.staging import (
    RAW_VALUE_COLUMNS,
    ValidatedFeeds,
    union_entities,
    validate_flavors_with_lookups,
    is_staged,
    status_category,
    get_listed_vendors,
    find_duplicate_identifiers,
    validate_vendors,
)
from stillroom.scratch import LoopCheckpointer, materialize
from stillroom.session import run_concurrently

# Possible record outcomes, in order of precedence.
OUTCOMES = (
    "skipped",
    "invalid",
    "unresolved",
    "updated",
    "duplicate",
    "conflict",
    "inserted",
    "adopted",
    "unchanged",
)

OUTCOME_SCHEMA = (
    "entity string, src_file string, src_pos int, identifier string, vendor_identifier string, "
    "outcome string"
)


@dataclass(frozen=True)
class LoadResult:
    """The result of merging feeds into a catalog, before anything is published.

    ``vendor_records`` and ``flavor_records`` hold the feed records with their staging ``status``.
    """

    vendor_records: DataFrame
    flavor_records: DataFrame
    vendors: MergeResult
    flavors: MergeResult

    def validated(self) -> DataFrame:
        return union_entities(self.vendor_records, self.flavor_records)

    def feeds(self) -> ValidatedFeeds:
        """Return the records without ``vendor_id``, so they can be merged into another catalog."""
        return ValidatedFeeds(
            self.vendor_records, self.flavor_records.drop("vendor_id")
        )

    def catalog(self) -> Catalog:
        vendors, flavors = self.vendors, self.flavors
        return Catalog(vendors.rows(), vendors.links(), flavors.rows(), flavors.links())

    def changes(self) -> Catalog:
        """Return only the inserted and updated rows of ``catalog``."""
        return Catalog(
            self.vendors.changed_rows(),
            self.vendors.added_links(),
            self.flavors.changed_rows(),
            self.flavors.added_links(),
        )

    def outcomes(self) -> DataFrame:
        """Return one of ``OUTCOMES`` for each flavor record and each referenced vendor record."""
        is_unresolved = (col("entity") == FLAVOR.name) & col("vendor_id").isNull()
        outcome = when(is_staged(), "unresolved").otherwise(status_category())
        excluded = self.validated().filter(~is_staged() | is_unresolved)
        merged = union_entities(self.vendors.decisions, self.flavors.decisions)
        return union_by_name([excluded.withColumn("outcome", outcome), merged]).select(
            "entity",
            "src_file",
            "src_pos",
            "identifier",
            "vendor_identifier",
            "outcome",
        )


def sync_vendors(
    catalog: Catalog, feeds: Feeds, options: MergeOptions
) -> tuple[DataFrame, MergeResult]:
    """Return the validated vendor records and the result of merging the staged ones."""
    validated = materialize(validate_vendors(feeds))
    return validated, merge_records(
        VENDOR, validated.filter(is_staged()), catalog, options
    )


def sync_catalog(
    catalog: Catalog, feeds: Feeds, options: MergeOptions = MergeOptions()
) -> LoadResult:
    """Validate and merge both feeds, excluding flavors whose vendor has no link after the merge.

    The flavor feed is much larger, so it is validated only after the vendors are merged. A single
    join can then both check that a record's vendor is listed and look up that vendor's id.
    """
    (vendor_records, vendors), duplicate_ids = run_concurrently(
        feeds.flavors.sparkSession,
        lambda: sync_vendors(catalog, feeds, options),
        lambda: find_duplicate_identifiers(feeds.flavors),
    )
    vendor_lookup = _with_vendor_ids(
        get_listed_vendors(feeds.vendors), vendor_records, vendors
    )
    flavor_records = materialize(
        validate_flavors_with_lookups(feeds.flavors, duplicate_ids, vendor_lookup),
        compact=True,
    )
    flavors = _merge_flavors(flavor_records, catalog, options)
    return LoadResult(vendor_records, flavor_records, vendors, flavors)


def sync_validated(
    catalog: Catalog,
    feeds: ValidatedFeeds,
    options: MergeOptions,
    stale_load: LoadResult | None = None,
) -> LoadResult:
    """Merge already validated feeds in the same way as ``sync_catalog``.

    Given a ``stale_load`` of the same feeds, reuse its vendor ids that still hold in this catalog.
    """
    vendors = merge_records(VENDOR, feeds.vendors.filter(is_staged()), catalog, options)
    if stale_load:
        records = _refresh_vendor_ids(stale_load, vendors)
    else:
        records = _with_vendor_ids(feeds.flavors, feeds.vendors, vendors)
    return LoadResult(
        feeds.vendors, records, vendors, _merge_flavors(records, catalog, options)
    )


def rerun_sync(
    load: LoadResult, checkpointer: LoopCheckpointer | None = None
) -> LoadResult:
    """Merge a load's records into its resulting catalog, without revalidating them.

    A loop that reuses the same ``checkpointer`` keeps only one copy of the catalog on disk.
    Links are append-only, so only the new ones are written.
    """
    merges = (load.vendors, load.flavors)
    rows = {merge.entity.name: merge.rows() for merge in merges}
    tables, *added_links = run_concurrently(
        load.flavor_records.sparkSession,
        partial((checkpointer or LoopCheckpointer()).advance_all, rows),
        *(partial(materialize, merge.added_links()) for merge in merges),
    )
    for merge, links in zip(merges, added_links):
        tables[merge.entity.link_table] = merge.before.links(merge.entity).unionByName(
            links
        )
    catalog = replace(load.vendors.before, **tables)
    options = load.vendors.options
    vendors = merge_records(
        VENDOR, load.vendor_records.filter(is_staged()), catalog, options
    )
    records = load.flavor_records
    if not vendors.decisions.filter("gains_link").isEmpty():
        records = _refresh_vendor_ids(load, vendors)
    unresolved = load.flavor_records.filter(is_staged() & col("vendor_id").isNull())
    flavors = _merge_flavors(
        records, catalog, options, MergeRerun(load.flavors, unresolved)
    )
    return LoadResult(load.vendor_records, records, vendors, flavors)


def _refresh_vendor_ids(load: LoadResult, vendors: MergeResult) -> DataFrame:
    """Return a load's flavor records with vendor ids updated from a new vendor merge.

    The lookup only needs repeating for records whose vendor's id has changed.
    """
    identifiers = load.vendor_records.select(
        col("identifier").alias("vendor_identifier")
    )
    resolve = partial(_with_vendor_ids, identifiers, load.vendor_records)
    old_ids, new_ids = run_concurrently(
        identifiers.sparkSession,
        partial(resolve, load.vendors),
        partial(resolve, vendors),
    )
    changed_ids = materialize(new_ids.subtract(old_ids))
    if changed_ids.isEmpty():
        return load.flavor_records
    affected, unaffected = split_by_key_filter(
        load.flavor_records, "vendor_identifier", changed_ids
    )
    resolved = skew_safe_join(
        affected.drop("vendor_id"), new_ids, ["vendor_identifier"]
    )
    return materialize(unaffected.unionByName(resolved), compact=True)


def _with_vendor_ids(
    rows: DataFrame, vendor_records: DataFrame, vendors: MergeResult
) -> DataFrame:
    """Look up ``vendor_id`` for the rows and materialize the result.

    Rows that reference a vendor outside ``vendor_records`` may be left unresolved.
    """
    links = vendors.links()
    filter_keys = [["identifier"]]
    if should_prefilter(vendors.before.vendor_identifier, vendor_records):
        links = prefilter_by_keys(
            links, filter_keys, hash_keys(vendor_records, filter_keys)
        )
    return materialize(resolve_vendor_ids(rows, links, vendors.options.supplier))


def _merge_flavors(
    records: DataFrame,
    catalog: Catalog,
    options: MergeOptions,
    rerun: MergeRerun | None = None,
) -> MergeResult:
    loadable = drop_nulls(records.filter(is_staged()), ["vendor_id"]).drop(
        "status", *RAW_VALUE_COLUMNS
    )
    return merge_records(FLAVOR, loadable, catalog, options, rerun)
