"""Upsert staged records into one catalog table and its link table.

A record updates the rows that its identifier is linked to. Failing that, it is linked to the
existing row with the same natural key (the ``adopted`` outcome), or else inserted as a new row.
Matching uses the pre-merge snapshot, so a record with a row's old name still matches after a rename
in the same load. Adoption only adds a link; the row receives the record's values in the next load.
Nothing is deleted.

For a small batch, a large catalog is prefiltered at scan time to the rows that could match, so
shuffle volume scales with the batch rather than the catalog. Similarly, if most records are already
linked, only the remaining ones are matched by natural key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stillroom.catalog import FLAVOR, Catalog, EntitySpec
from stillroom.functions.rules import first_matching_label
from stillroom.operators.key_filter import (
    split_by_key_filter,
    should_prefilter,
    hash_keys,
    prefilter_by_keys,
    without,
)
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.links import get_first_linked_record, filter_supplier_links
from stillroom.operators.numbering import assign_ids
from stillroom.operators.reports import count_rows
from stillroom.operators.unique_keys import UniqueKey, find_conflicts
from stillroom.schemas import FEED_ORDER, FEED_SUPPLIER
from stillroom.scratch import materialize
from stillroom.session import run_concurrently

MATCH_SCOPES = ("any", "supplier")
ID_ORDERS = ("feed", "key")

# Splitting off the records that links do not resolve is worthwhile only when more than this
# fraction of all records update a row.
MIN_SETTLED_SHARE = 0.75

_IDENTIFIER = [["identifier"]]


@dataclass(frozen=True)
class MergeOptions:
    """Options for identifier matching and id assignment.

    ``supplier`` owns the new links. ``match_scope`` selects which links can trigger an update:
    those of ``any`` supplier, which overwrites an unrelated row if two suppliers use the same
    identifier, or only those of this ``supplier``. ``id_order`` assigns new ids in ``feed`` order
    or natural ``key`` order. A new flavor that would violate one of ``unique_keys`` is skipped as
    a conflict; updates are not checked against these constraints.
    """

    supplier: int = FEED_SUPPLIER
    match_scope: Literal["any", "supplier"] = "any"
    id_order: Literal["feed", "key"] = "feed"
    unique_keys: tuple[UniqueKey, ...] = ()

    def __post_init__(self) -> None:
        if self.match_scope not in MATCH_SCOPES:
            raise ValueError(
                f"match_scope must be one of {MATCH_SCOPES}: {self.match_scope!r}"
            )
        if self.id_order not in ID_ORDERS:
            raise ValueError(f"id_order must be one of {ID_ORDERS}: {self.id_order!r}")
        allowed_columns = {*FLAVOR.natural_key, *FLAVOR.attributes}
        if not all(key.columns <= allowed_columns for key in self.unique_keys):
            raise ValueError(f"Unique keys can only use {sorted(allowed_columns)}")
        if len({key.name for key in self.unique_keys}) < len(self.unique_keys):
            raise ValueError("Each unique key needs a name of its own")


class MergeCounts(NamedTuple):
    """Row counts for a merge. No-op updates do not count as changed."""

    entity: str
    inserted: int
    changed: int
    links_added: int
    rows_after: int


@dataclass(frozen=True)
class MergeResult:
    """The changes that a merge makes to one entity's tables.

    ``updates`` holds the new state of each updated row, and ``decisions`` holds every record with
    its ``outcome``. If unique keys are configured, ``conflicts`` holds the records that violate
    them. Ids for new rows are assigned lazily, on first access.
    """

    entity: EntitySpec
    options: MergeOptions
    before: Catalog
    first_new_id: int
    updates: DataFrame
    decisions: DataFrame
    conflicts: DataFrame | None = None

    @cached_property
    def inserted(self) -> DataFrame:
        """The records to insert, each with its assigned ``id``."""
        order_by = (
            FEED_ORDER if self.options.id_order == "feed" else self.entity.natural_key
        )
        return assign_ids(self._creating(), order_by, start=self.first_new_id)

    @cached_property
    def new_links(self) -> DataFrame:
        """The records that get a new link, each with that link's columns."""
        return build_new_links(
            self.entity, self.decisions, self.inserted, self.options.supplier
        )

    def old_id(self, column: str) -> Column:
        """Return the id in ``column``, or null if this merge assigned it."""
        return when(col(column) < self.first_new_id, col(column))

    def rows_with_action(self) -> DataFrame:
        """Return the merged table with an ``action`` column: updated, inserted or kept."""
        existing_rows = apply_updates(
            self.entity, self.before.rows(self.entity), self.updates
        )
        new_rows = self.inserted.withColumn("action", lit("inserted"))
        return existing_rows.unionByName(new_rows.select(existing_rows.columns))

    def rows(self) -> DataFrame:
        """Return the merged table. Unchanged rows need no shuffle."""
        changed_ids = self.updates.filter("changed").select("id")
        candidates, unaffected = split_by_key_filter(
            self.before.rows(self.entity), "id", changed_ids
        )
        return union_by_name(
            [unaffected, without(candidates, "id", changed_ids), self.changed_rows()]
        )

    def changed_rows(self) -> DataFrame:
        """Return the subset of ``rows`` that was inserted or modified."""
        upserted = union_by_name([self.updates.filter("changed"), self.inserted])
        return upserted.select(self.before.rows(self.entity).columns)

    def links(self) -> DataFrame:
        """Return the entity's links after the merge."""
        return self.before.links(self.entity).unionByName(self.added_links())

    def added_links(self) -> DataFrame:
        return self.new_links.select(self.before.links(self.entity).columns)

    def counts(self) -> MergeCounts:
        row_counts = count_rows(
            {
                "inserted": self._creating(),
                "changed": self.updates.filter("changed"),
                "links_added": self.decisions.filter("gains_link"),
                "rows_after": union_by_name(
                    [self.before.rows(self.entity), self._creating()]
                ),
            }
        )
        return MergeCounts(self.entity.name, **row_counts)

    def _creating(self) -> DataFrame:
        return self.decisions.filter(col("outcome") == "inserted")


class MergeRerun(NamedTuple):
    """State for rerunning a merge of the same records.

    ``earlier`` is the previous merge, which produced the current catalog. ``added`` contains at
    least the ``identifier`` of each record that could not be included in it.
    """

    earlier: MergeResult
    added: DataFrame


def merge_records(
    entity: EntitySpec,
    records: DataFrame,
    catalog: Catalog,
    options: MergeOptions,
    repeat: MergeRerun | None = None,
) -> MergeResult:
    """Upsert valid records with unique identifiers into an entity's tables."""
    unique_keys = options.unique_keys if entity == FLAVOR else ()

    def match_records() -> tuple[DataFrame, DataFrame, DataFrame | None]:
        table, links = prefilter_catalog(entity, records, catalog, unique_keys)
        supplier_links = filter_supplier_links(links, options.supplier)
        scoped_links = links if options.match_scope == "any" else supplier_links
        if repeat and not entity.allows_aliases:
            updates = rematch_by_identifier(
                entity, records, scoped_links, table, repeat
            )
        else:
            matched = match_by_identifier(entity, records, scoped_links, table)
            updates = materialize(matched, compact=True)
        known = resolve_known_identifiers(entity, updates, supplier_links)
        if not entity.allows_aliases and (
            repeat or _are_mostly_settled(records, updates)
        ):
            decisions = decide_unsettled_records(entity, records, known, table, updates)
        else:
            decide = decide_aliases if entity.allows_aliases else decide_namesakes
            decisions = materialize(
                decide(entity, records, known, table, updates), compact=True
            )
        if not unique_keys:
            return updates, decisions, None
        updated_table = apply_updates(entity, table, updates)
        return updates, *skip_conflicts(decisions, updated_table, unique_keys)

    match_results, first_new_id = run_concurrently(
        records.sparkSession, match_records, lambda: get_next_id(catalog, entity)
    )
    return MergeResult(entity, options, catalog, first_new_id, *match_results)


def prefilter_catalog(
    entity: EntitySpec,
    records: DataFrame,
    catalog: Catalog,
    unique_keys: Sequence[UniqueKey] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the catalog rows and links relevant to the records.

    This includes the links with a record's identifier, the rows those links reference, and the
    rows that share a key with a record.
    """
    table = catalog.rows(entity)
    links = catalog.links(entity)
    if not (should_prefilter(table, records) or should_prefilter(links, records)):
        return table, links
    identifier_key = [["identifier"]]
    keys = [entity.natural_key, *([k.value()] for k in unique_keys)]
    links = materialize(
        prefilter_by_keys(links, identifier_key, hash_keys(records, identifier_key))
    )
    key_hashes = hash_keys(records, keys).union(
        hash_keys(links, [[entity.link_column]])
    )
    return materialize(prefilter_by_keys(table, [*keys, ["id"]], key_hashes)), links


def skip_conflicts(
    decisions: DataFrame, updated_table: DataFrame, unique_keys: Sequence[UniqueKey]
) -> tuple[DataFrame, DataFrame]:
    """Mark inserts that violate a unique key as conflicts, so they get no row or link.

    Returns the revised decisions and the conflicting records.
    """
    inserts = decisions.filter(col("outcome") == "inserted")
    records = inserts.drop("outcome", "gains_link", "existing_id")
    conflicts = materialize(
        find_conflicts(records, updated_table, unique_keys, FEED_ORDER)
    )
    flagged = decisions.join(
        conflicts.select("identifier", "broken_keys"), "identifier", "left"
    )
    has_no_conflict = col("broken_keys").isNull()
    overrides = {
        "outcome": when(has_no_conflict, col("outcome")).otherwise("conflict"),
        "gains_link": has_no_conflict & col("gains_link"),
    }
    return materialize(flagged.withColumns(overrides).drop("broken_keys")), conflicts


def get_next_id(catalog: Catalog, entity: EntitySpec) -> int:
    """Return the first id to assign to new rows.

    It exceeds every used or retired id, so a dangling reference never resolves to a new row.
    """
    max_retired_id = lit(max(catalog.retired_ids.get(entity.name, 0), 0))
    return (
        get_used_ids(catalog, entity)
        .agg(greatest(F.max("id"), max_retired_id) + 1)
        .first()[0]
    )


def get_used_ids(catalog: Catalog, entity: EntitySpec) -> DataFrame:
    """Return every entity ``id`` used as a primary or foreign key, including duplicates."""
    referenced_ids = [
        table.select(col(entity.link_column).alias("id"))
        for table in catalog.tables().values()
        if entity.link_column in table.columns
    ]
    return union_by_name([catalog.rows(entity).select("id"), *referenced_ids])


def match_by_identifier(
    entity: EntitySpec, records: DataFrame, links: DataFrame, table: DataFrame
) -> DataFrame:
    """Return the new state of each matched row, taken from the first record linked to it.

    ``identifier`` identifies that record. ``changed`` is true if any value differs from the
    existing row, in which case ``replaced`` holds the previous values.
    """
    attributes = struct(*entity.attributes)
    incoming = records.select("identifier", *FEED_ORDER, *entity.attributes)
    current = table.select("id", *entity.fixed_columns, attributes.alias("_current"))
    return (
        get_first_linked_record(incoming, links, entity.link_column)
        .join(current, "id")
        .withColumn("replaced", when(attributes != col("_current"), col("_current")))
        .select(
            *table.columns,
            "identifier",
            "replaced",
            isnotnull("replaced").alias("changed"),
        )
    )


def rematch_by_identifier(
    entity: EntitySpec,
    records: DataFrame,
    links: DataFrame,
    table: DataFrame,
    repeat: MergeRerun,
) -> DataFrame:
    """Compute ``match_by_identifier`` incrementally for a rerun on an entity without aliases.

    A row already holds the values of the record that updated or inserted it. That record is still
    its first match unless the row was adopted or an added record is linked to it, so only those
    rows are compared again.
    """
    (previous, added), link_column = repeat, entity.link_column
    adopted = drop_nulls(previous.decisions.filter("gains_link"), ["existing_id"])
    candidate_links = prefilter_by_keys(
        links, _IDENTIFIER, hash_keys(added, _IDENTIFIER)
    )
    stale_ids = materialize(
        candidate_links.select(link_column)
        .union(adopted.select("existing_id"))
        .distinct()
    )
    id_hashes = hash_keys(stale_ids, [[link_column]])
    links = materialize(
        skew_safe_join(
            prefilter_by_keys(links, [[link_column]], id_hashes),
            stale_ids,
            [link_column],
            "inner",
        )
    )
    incoming = prefilter_by_keys(records, _IDENTIFIER, hash_keys(links, _IDENTIFIER))
    rematched = match_by_identifier(
        entity, incoming, links, prefilter_by_keys(table, [["id"]], id_hashes)
    )

    applied = union_by_name([previous.updates, previous.inserted.filter("gains_link")])
    unchanged = applied.select(
        *table.columns, "identifier", lit(False).alias("changed")
    )
    return union_by_name(
        [materialize(rematched), without(unchanged, "id", stale_ids.toDF("id"))]
    )


def apply_updates(
    entity: EntitySpec, table: DataFrame, updates: DataFrame
) -> DataFrame:
    """Overwrite the attributes of updated rows, even with nulls, and add an ``action`` column."""
    attributes = struct(*entity.attributes)
    joined = table.join(updates.select("id", attributes.alias("_new")), "id", "left")
    latest_values = coalesce("_new", attributes)
    action = when(col("_new").isNull(), "kept").otherwise("updated")
    updated_columns = {column: latest_values[column] for column in entity.attributes}
    return joined.withColumns({**updated_columns, "action": action}).drop("_new")


def resolve_known_identifiers(
    entity: EntitySpec, updates: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the lowest updated id and the lowest already linked id for each ``identifier``."""
    id_mappings = union_by_name(
        [
            updates.select("identifier", col("id").alias("updated_id")),
            links.select("identifier", col(entity.link_column).alias("linked_id")),
        ]
    )
    return id_mappings.groupBy("identifier").agg(
        F.min("updated_id").alias("updated_id"), F.min("linked_id").alias("linked_id")
    )


def match_by_natural_key(
    entity: EntitySpec, candidates: DataFrame, table: DataFrame, updates: DataFrame
) -> DataFrame:
    """Summarise the existing rows, updates and candidate records for each natural key.

    ``existing_id`` is the lowest id with the key before the updates, ``given_by_update`` is true
    if a changed row now has the key, and ``claimant`` is the identifier of the first record in
    ``candidates`` with the key. A single aggregation replaces two joins and a ranking window.
    """
    key = entity.natural_key
    key_occurrences = union_by_name(
        [
            candidates.select(*key, struct(*FEED_ORDER, "identifier").alias("claim")),
            table.select(*key, "id"),
            updates.filter("changed").select(*key, lit(True).alias("updated")),
        ]
    )
    return key_occurrences.groupBy(*key).agg(
        F.min("claim")["identifier"].alias("claimant"),
        F.min("id").alias("existing_id"),
        bool_or("updated").alias("given_by_update"),
    )


def decide_aliases(
    entity: EntitySpec,
    records: DataFrame,
    known: DataFrame,
    table: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Assign outcomes, linking all records that share a natural key to the same row.

    If that row does not exist, the first record that updated nothing inserts it.
    """
    with_known_ids = records.join(known, "identifier", "left")
    candidates = with_known_ids.filter(col("updated_id").isNull())
    key_matches = match_by_natural_key(entity, candidates, table, updates)
    return _with_outcome(
        skew_safe_join(with_known_ids, key_matches, entity.natural_key),
        refusals={},
        gets_new_row=col("existing_id").isNull() & col("claimant").isNotNull(),
    )


def decide_namesakes(
    entity: EntitySpec,
    records: DataFrame,
    known: DataFrame,
    table: DataFrame,
    updates: DataFrame,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Assign outcomes, allowing only the first record per natural key to link or insert a row.

    The others are duplicates. Key matches are joined to that first record by identifier to avoid
    skew from hot keys. To process a subset of a load, pass as ``rivals`` that subset plus all
    records that share a key with it.
    """
    candidates = records if rivals is None else rivals
    key_matches = match_by_natural_key(entity, candidates, table, updates).drop(
        *entity.natural_key
    )
    matched = records.join(known, "identifier", "left").join(
        drop_nulls(key_matches, ["claimant"]),
        col("identifier") == col("claimant"),
        "left",
    )
    is_duplicate = col("claimant").isNull()
    is_new_key = ~is_duplicate & col("existing_id").isNull()
    is_conflict = is_new_key & col("given_by_update").isNotNull()
    return _with_outcome(
        matched,
        refusals={"duplicate": is_duplicate, "conflict": is_conflict},
        gets_new_row=is_new_key & ~is_conflict & col("updated_id").isNull(),
    )


def decide_unsettled_records(
    entity: EntitySpec,
    records: DataFrame,
    known: DataFrame,
    table: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Assign outcomes, running ``decide_namesakes`` only on records that links do not resolve.

    Intended for loads where most records are resolved, as those are neither shuffled nor
    materialized. A record that has the supplier's link and updated a row is ``updated`` and gets no
    new link, even if other records share its key. It needs no ``existing_id`` and only matters for
    detecting duplicates among the unresolved records.
    """
    link_states = records.select("identifier").join(known, "identifier", "left")
    unresolved = materialize(
        link_states.filter(isnull("updated_id") | isnull("linked_id"))
    )
    candidates, non_candidates = split_by_key_filter(records, "identifier", unresolved)
    candidates = materialize(candidates)
    pending = candidates.join(unresolved, "identifier", "left_semi")

    key = [entity.natural_key]
    key_hashes = hash_keys(candidates, key)
    same_key_records, table, updates = (
        prefilter_by_keys(df, key, key_hashes) for df in (records, table, updates)
    )
    decisions = materialize(
        decide_namesakes(entity, pending, unresolved, table, updates, same_key_records)
    )
    resolved = union_by_name(
        [non_candidates, candidates.join(unresolved, "identifier", "left_anti")]
    )
    outcome_columns = {"outcome": lit("updated"), "gains_link": lit(False)}
    return union_by_name([decisions, resolved.withColumns(outcome_columns)])


def build_new_links(
    entity: EntitySpec, decisions: DataFrame, inserted: DataFrame, supplier: int
) -> DataFrame:
    """Build links to the existing row with each record's natural key, or else to the new row."""
    to_link = decisions.filter("gains_link")
    existing_row_links = drop_nulls(to_link, ["existing_id"]).withColumnRenamed(
        "existing_id", "id"
    )
    if entity.allows_aliases:
        new_rows = inserted.select("id", *entity.natural_key)
        new_row_links = skew_safe_join(to_link, new_rows, entity.natural_key, "inner")
    else:
        new_row_links = inserted.filter("gains_link")
    links = union_by_name([existing_row_links, new_row_links]).withColumnRenamed(
        "id", entity.link_column
    )
    return links.withColumn("data_supplier_id", lit(supplier))


def _are_mostly_settled(records: DataFrame, updates: DataFrame) -> bool:
    row_counts = count_rows({"records": records, "updates": updates})
    return row_counts["updates"] > MIN_SETTLED_SHARE * row_counts["records"]


def _with_outcome(
    matched: DataFrame, refusals: dict[str, Column], gets_new_row: Column
) -> DataFrame:
    """Add the ``outcome`` and ``gains_link`` columns to the matched records."""
    gains_link = col("linked_id").isNull() & (
        col("existing_id").isNotNull() | gets_new_row
    )
    outcome_conditions = {
        "updated": col("updated_id").isNotNull(),
        **refusals,
        "inserted": gets_new_row & (col("identifier") == col("claimant")),
        "adopted": gains_link,
    }
    return matched.withColumns(
        {
            "outcome": first_matching_label(outcome_conditions, otherwise="unchanged"),
            "gains_link": gains_link,
        }
    ).drop("claimant", "given_by_update", "updated_id", "linked_id")
