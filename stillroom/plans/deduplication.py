"""Jobs that detect and merge duplicate catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from stillroom.catalog import FLAVOR, Catalog
from stillroom.folding import (
    INHERITED_COLUMNS,
    deduplicate_flavors,
    deduplicate_vendors,
)
from stillroom.functions.text import fold
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.identity import find_survivors, with_survivor
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.operators.links import with_identifiers
from stillroom.operators.spelling import edit_distance_join
from stillroom.scratch import materialize
from stillroom.sources.catalog_store import read_catalog, open_seeded_store


def flavor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flavors by shared identifiers or equal names, with the lowest id as the survivor.

    Matches are transitive and can span vendors. A cluster with multiple vendors indicates an
    incorrect link or vendor id. The catalog is not modified.
    """
    catalog = read_catalog(spark, data_dir)
    survivors = find_survivors(FLAVOR, catalog.flavor, catalog.flavor_identifier)
    roots = survivors.withColumn("id", col("survivor_id")).distinct()
    members = survivors.unionByName(roots)
    clusters = (
        catalog.flavor.join(members, "id")
        .groupBy("survivor_id")
        .agg(count("*").alias("size"), count_distinct("vendor_id").alias("vendors"))
    )
    return catalog.flavor.join(
        skew_safe_join(members, clusters, ["survivor_id"]), "id", "left"
    ).select(
        col("id").alias("flavor_id"),
        coalesce("survivor_id", "id").alias("survivor_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
        coalesce("vendors", lit(1)).alias("cluster_vendors"),
    )


def merge_duplicate_vendors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each group of duplicate vendors into its lowest id and publish the catalog.

    Vendors are duplicates if they are connected by shared identifiers or by equal names and codes,
    ignoring case and surrounding whitespace. Flavors and links are reassigned to the survivor; no
    flavor is dropped.
    """
    result = deduplicate_vendors(open_seeded_store(spark, data_dir, output))
    return _build_vendor_merge_report(result.before, result.after, result.survivors)


def merge_duplicate_flavors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each ``flavor_identity_clusters`` cluster into its lowest id and publish the catalog.

    The survivor keeps its own values and receives all links. A null slug or density is filled from
    the lowest id that has one. Returns each survivor with the number of rows ``merged`` into it.
    """
    result = deduplicate_flavors(open_seeded_store(spark, data_dir, output))
    merge_counts = result.survivors.groupBy("survivor_id").count().toDF("id", "merged")
    flavors = with_identifiers(result.after, FLAVOR)
    return flavors.join(merge_counts, "id", "left").select(
        col("id").alias("flavor_id"),
        "vendor_id",
        "name",
        *INHERITED_COLUMNS,
        coalesce("merged", lit(0)).alias("merged"),
        "identifiers",
    )


def misspelt_flavor_pairs(
    spark: SparkSession, data_dir: str, max_distance: int = 2, min_length: int = 6
) -> DataFrame:
    """Find all pairs of a vendor's flavor names within an edit distance of ``max_distance``.

    The import matches names exactly, so each misspelling becomes a separate flavor. Names are
    trimmed and lowercased before comparison; short names are excluded to avoid false positives.
    """
    flavors = with_columns_no_pushdown(
        read_catalog(spark, data_dir).flavor, {"text": fold("name")}
    )
    candidates = flavors.filter(length("text") >= min_length)
    names = materialize(
        candidates.groupBy("vendor_id", "text").agg(F.min("id").alias("id"))
    )
    pairs = edit_distance_join(names, None, ["vendor_id"], max_distance)
    pairs = pairs.withColumnsRenamed({"left_text": "name_a", "right_text": "name_b"})
    for side in "ab":
        join_keys = ["vendor_id", f"name_{side}"]
        pairs = skew_safe_join(
            pairs, names.toDF(*join_keys, f"id_{side}"), join_keys, "inner"
        )
    return pairs


def _build_vendor_merge_report(
    before: Catalog, after: Catalog, survivors: DataFrame
) -> DataFrame:
    """Return each original vendor with its survivor, reassigned flavor count and group totals."""
    ids = before.vendor.select(col("id").alias("vendor_id"))
    flavor_counts = before.flavor.groupBy("vendor_id").agg(count("*").alias("flavors"))
    vendors = with_survivor(
        ids.join(flavor_counts, "vendor_id", "left").fillna(0), "vendor_id", survivors
    )
    links = after.vendor_identifier.select(
        col("vendor_id").alias("survivor_id"), "identifier"
    )
    members = union_by_name([vendors, links])
    group_totals = members.groupBy("survivor_id").agg(
        count("vendor_id").alias("group_size"),
        F.sum("flavors").alias("survivor_flavors"),
        count("identifier").alias("survivor_links"),
    )
    moved_count = when(col("vendor_id") == col("survivor_id"), 0).otherwise(
        col("flavors")
    )
    return skew_safe_join(vendors, group_totals, ["survivor_id"]).select(
        "vendor_id",
        "survivor_id",
        "group_size",
        moved_count.alias("flavors_moved"),
        "survivor_flavors",
        "survivor_links",
    )
