"""Find catalog rows that were withdrawn by their source and are not referenced elsewhere."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from stillroom.catalog import ENTITIES, FLAVOR, VENDOR, Catalog, EntitySpec, Feeds
from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.operators.staging import is_active
from stillroom.scratch import materialize

ARCHIVED = "archived"


@dataclass(frozen=True)
class Withdrawal:
    """Each entity's rows with their ``action``, which is the first of these that applies.

    ``not_from_source``: the supplier has no link to the row. ``live``: one of its identifiers is
    still active at the supplier. ``shared``: another supplier links to it. ``in_use``: it is the
    vendor of a retained flavor. ``archived``: it is removed along with all its links.
    """

    before: Catalog
    judged: Mapping[EntitySpec, DataFrame]

    def actions(self) -> DataFrame:
        """Return the action and the number of archived links for each vendor and flavor."""
        return union_by_name(
            rows.select(
                lit(entity.name).alias("entity"),
                col("id").alias("entity_id"),
                "name",
                "action",
                when(_is_archived(), col("links")).otherwise(0).alias("links_moved"),
            )
            for entity, rows in self.judged.items()
        )

    def leaving(self) -> Catalog:
        return self._part(_is_archived(), "left_semi")

    def staying(self) -> Catalog:
        """Return the rows and links that are not archived, including dangling links."""
        return self._part(~_is_archived(), "left_anti")

    def _part(self, condition: Column, join_type: str) -> Catalog:
        tables = {}
        for entity in ENTITIES:
            rows = self.judged[entity]
            links = self.before.links(entity)
            archived_ids = rows.filter(_is_archived()).select(
                col("id").alias(entity.link_column)
            )
            tables[entity.name] = rows.filter(condition).drop("action", "links")
            tables[entity.link_table] = skew_safe_join(
                links, archived_ids, [entity.link_column], join_type
            )
        return Catalog(**tables)


def find_withdrawn(
    catalog: Catalog, snapshots: Sequence[Feeds], supplier: int
) -> Withdrawal:
    """Assign each row an action based on a supplier's feed snapshots, ordered oldest to newest.

    Each identifier takes its status from the latest snapshot that contains it, so a missing page
    does not cause withdrawals.
    """
    live_flavors = get_live_identifiers(
        [feeds.flavors for feeds in snapshots], is_active()
    )
    live_vendors = get_live_identifiers(
        [feeds.vendors for feeds in snapshots], lit(True)
    )
    flavors = _assign_actions(catalog, FLAVOR, live_flavors, supplier)
    vendor_references = flavors.filter(~_is_archived()).select("vendor_id")
    vendors = _assign_actions(
        catalog, VENDOR, live_vendors, supplier, vendor_references
    )
    return Withdrawal(catalog, {VENDOR: vendors, FLAVOR: flavors})


def get_live_identifiers(
    feeds: Sequence[DataFrame], is_live: Column
) -> DataFrame | None:
    """Return the identifiers that have a live record in the latest feed containing them.

    Returns None if all feeds are empty, since no identifier's status can be determined.
    """
    # An identifier's highest rank comes from its latest feed, and is odd if it is live there.
    records = union_by_name(
        feed.select(col("mix_sid"), 2 * index + is_live.cast("int")).toDF(
            "identifier", "rank"
        )
        for index, feed in enumerate(feeds)
    )
    if records.isEmpty():
        return None
    statuses = records.groupBy("identifier").agg(
        (F.max("rank") % 2 == 1).alias("is_live")
    )
    return statuses.filter("is_live")


def _assign_actions(
    catalog: Catalog,
    entity: EntitySpec,
    live_identifiers: DataFrame | None,
    supplier: int,
    dependents: DataFrame | None = None,
) -> DataFrame:
    """Add the withdrawal ``action`` and link count to each of the entity's rows.

    ``dependents`` reference the entity by the same foreign key as links, but have no supplier.
    """
    links = catalog.links(entity)
    is_from_supplier = col("data_supplier_id") == supplier
    if live_identifiers is None:
        references = links.withColumn("is_live", lit(True))
    else:
        references = skew_safe_join(links, live_identifiers, ["identifier"])
    if dependents is not None:
        references = union_by_name([references, dependents])
    reference_stats = references.groupBy(col(entity.link_column).alias("id")).agg(
        count("data_supplier_id").alias("links"),
        bool_or(is_from_supplier).alias("from_source"),
        bool_or(is_from_supplier & col("is_live")).alias("live"),
        bool_or(~is_from_supplier).alias("shared"),
        bool_or(is_from_supplier.isNull()).alias("in_use"),
    )
    retention_rules = {reason: col(reason) for reason in ("live", "shared", "in_use")}
    not_from_source = ~col("from_source").eqNullSafe(True)
    action = first_matching_label(
        {"not_from_source": not_from_source, **retention_rules}, otherwise=ARCHIVED
    )
    rows = catalog.rows(entity)
    classified = rows.join(reference_stats, "id", "left").select(
        *rows.columns, action.alias("action"), "links"
    )
    return materialize(classified)


def _is_archived() -> Column:
    return col("action") == ARCHIVED
