"""Resolve data supplier identifiers to catalog rows through the link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    max_by,
    sort_array,
    struct,
)

from stillroom.catalog import Catalog, EntitySpec
from stillroom.operators.keys import skew_safe_join
from stillroom.schemas import FEED_ORDER
from stillroom.scratch import materialize


def filter_supplier_links(links: DataFrame, supplier_id: int) -> DataFrame:
    return links.filter(col("data_supplier_id") == supplier_id)


def format_link() -> Column:
    """Format a ``link`` for display as ``supplier:identifier``."""
    return concat_ws(":", "data_supplier_id", "identifier").alias("link")


def with_identifiers(catalog: Catalog, entity: EntitySpec) -> DataFrame:
    """Return an entity's rows with a sorted array of their distinct links as ``identifiers``."""
    entity_df = catalog.rows(entity)
    links = catalog.links(entity)
    valid_links = skew_safe_join(
        links.withColumnRenamed(entity.link_column, "id"),
        entity_df,
        ["id"],
        "left_semi",
    )
    links_by_id = valid_links.groupBy("id").agg(
        sort_array(collect_set(format_link())).alias("identifiers")
    )
    identifiers = coalesce("identifiers", array().cast("array<string>"))
    return entity_df.join(links_by_id, "id", "left").withColumn(
        "identifiers", identifiers
    )


def resolve_vendor_ids(
    records: DataFrame, vendor_links: DataFrame, supplier_id: int
) -> DataFrame:
    """Add the lowest ``vendor_id`` linked to each ``vendor_identifier``, or null if unlinked."""
    vendor_ids = (
        filter_supplier_links(vendor_links, supplier_id)
        .groupBy(col("identifier").alias("vendor_identifier"))
        .agg(F.min("vendor_id").alias("vendor_id"))
    )
    return skew_safe_join(records, vendor_ids, ["vendor_identifier"])


def with_vendor_code(flavors: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the ``vendor_code`` of each flavor's vendor, or null if no vendor matches."""
    codes = vendors.select(
        col("id").alias("vendor_id"), col("code").alias("vendor_code")
    )
    return skew_safe_join(flavors, codes, ["vendor_id"])


def get_first_linked_record(
    records: DataFrame, links: DataFrame, link_column: str
) -> DataFrame:
    """Return the first record in feed order for each linked ``id``, across all its identifiers.

    Identifiers must be unique in ``records``. One record can be the first for several ids.
    """
    linked_ids = links.select(col(link_column).alias("id"), "identifier")
    candidates = skew_safe_join(linked_ids, records, ["identifier"], "inner")
    # Put the feed order columns first in the struct to avoid shuffling a separate sort key.
    record = struct(*FEED_ORDER, *candidates.drop("id", *FEED_ORDER).columns)
    first_records = candidates.groupBy("id").agg(F.min(record).alias("_first"))
    return first_records.select("id", "_first.*").select(candidates.columns)


def translate_identifiers(
    catalog: Catalog, entity: EntitySpec, source: int, target: int
) -> DataFrame:
    """Map each ``identifier`` of supplier ``source`` to the identifiers of supplier ``target``.

    ``rows`` counts the existing rows it links to, ``targets`` counts the distinct ``target``
    identifiers of those rows, and ``first_target`` is the smallest of them.

    Joining both suppliers' links would produce a cross product for heavily linked rows. Instead,
    the main row (the one with the most targets) contributes only its count. Only the targets of an
    identifier's other rows are expanded, to count those missing from the main row.
    """
    links = catalog.links(entity).withColumnRenamed(entity.link_column, "id")
    source_links, target_links = (
        filter_supplier_links(links, supplier_id)
        .select("id", col("identifier").alias(name))
        .distinct()
        for supplier_id, name in [(source, "identifier"), (target, "target")]
    )
    target_stats = target_links.groupBy("id").agg(
        count("*").alias("size"), F.min("target").alias("first")
    )
    existing = (
        catalog.rows(entity)
        .select("id")
        .join(target_stats, "id", "left")
        .fillna(0, ["size"])
    )
    linked_rows = materialize(skew_safe_join(source_links, existing, ["id"]))
    summary = linked_rows.groupBy("identifier").agg(
        count("size").alias("rows"),
        F.max("size").alias("main_size"),
        max_by("id", struct("size", "id")).alias("main_id"),
        F.min("first").alias("first_target"),
    )
    main_ids = summary.filter(col("rows") > 1).select("identifier", "main_id")
    multi_row_links = skew_safe_join(
        linked_rows.filter(col("size") > 0), main_ids, ["identifier"], "inner"
    )
    candidates = skew_safe_join(
        target_links,
        multi_row_links.filter(col("id") != col("main_id")),
        ["id"],
        "inner",
    )
    main_targets = target_links.withColumnRenamed("id", "main_id")
    extra_counts = (
        skew_safe_join(candidates, main_targets, ["main_id", "target"], "left_anti")
        .groupBy("identifier")
        .agg(count_distinct("target").alias("further"))
    )
    counts = summary.join(extra_counts, "identifier", "left").fillna(
        0, ["main_size", "further"]
    )
    total = col("main_size") + col("further")
    return counts.select("identifier", "rows", total.alias("targets"), "first_target")
