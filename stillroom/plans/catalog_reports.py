"""Jobs that audit the catalog and build reports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    upper,
    when,
)

from stillroom.catalog import ENTITIES, FLAVOR, VENDOR, Catalog, EntitySpec
from stillroom.functions.densities import median_density
from stillroom.functions.rules import all_matching_labels, first_matching_label
from stillroom.functions.text import fold, name_key, null_if_empty, trim_padding
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import (
    find_duplicate_keys,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.operators.links import format_link, translate_identifiers
from stillroom.scratch import materialize, save_table
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_table


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and referential integrity violations, which Parquet tables cannot prevent.

    Link findings are ``dangling_link``, ``repeated_link`` and ``shared_identifier``. Row findings
    are ``unlinked``, ``null_key``, ``duplicate_key`` and ``no_vendor``. The report is empty for a
    valid catalog.
    """
    catalog = read_catalog(spark, data_dir)
    vendor_ids = catalog.vendor.select(col("id").alias("vendor_id"))
    orphaned_flavors = skew_safe_join(
        catalog.flavor, vendor_ids, ["vendor_id"], "left_anti"
    ).select(
        lit(FLAVOR.name).alias("entity"),
        col("id").alias("entity_id"),
        lit("no_vendor").alias("finding"),
    )
    return union_by_name(
        [orphaned_flavors, *(_audit_entity(catalog, entity) for entity in ENTITIES)]
    )


def catalog_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per flavor with its vendor and all external identifiers, for applications."""
    catalog = read_catalog(spark, data_dir)
    vendors = catalog.vendor.select(
        col("id").alias("vendor_id"),
        col("name").alias("vendor_name"),
        col("code").alias("vendor_code"),
    ).join(
        _collect_identifier_lists(catalog, VENDOR, "vendor_identifiers"),
        "vendor_id",
        "full",
    )
    flavors = catalog.flavor.withColumnRenamed("id", "flavor_id").join(
        _collect_identifier_lists(catalog, FLAVOR, "identifiers"), "flavor_id", "left"
    )
    listing = skew_safe_join(flavors, vendors, ["vendor_id"]).select(
        "flavor_id",
        "name",
        "slug",
        "density",
        "vendor_id",
        "vendor_name",
        "vendor_code",
        *(coalesce(c, array()).alias(c) for c in ("identifiers", "vendor_identifiers")),
    )
    return save_table("listing", listing, output)


def translate_supplier_identifiers(
    spark: SparkSession, data_dir: str, source: int = 1, target: int = 2
) -> DataFrame:
    """Map one supplier's flavor identifiers to another's, flagging missing and ambiguous matches.

    An identifier is ``translated`` only if there is exactly one ``target`` identifier across all
    its flavors. Otherwise its status is ``dangling``, ``no_target`` or ``ambiguous``.
    """
    catalog = read_catalog(spark, data_dir)
    match_counts = translate_identifiers(catalog, FLAVOR, source, target)
    target_count = col("targets")
    status_rules = {
        "dangling": col("rows") == 0,
        "no_target": target_count == 0,
        "translated": target_count == 1,
    }
    return match_counts.select(
        "identifier",
        col("rows").alias("flavors"),
        "targets",
        first_matching_label(status_rules, otherwise="ambiguous").alias("status"),
        when(target_count == 1, col("first_target")).alias("target_identifier"),
    )


def reconcile_vendor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually maintained vendor directory with the catalog's vendors by code.

    Sheet imports use the directory's names, so a code with status ``differ`` would create a
    duplicate vendor. Case and padding are ignored.
    """
    name = null_if_empty(fold("name"))
    directory = read_table(spark, data_dir, "vendor_directory").select(
        _normalise_code("abbreviation"),
        name.alias("directory_name"),
        null_if_empty(trim_padding("website")).alias("website"),
    )
    vendors = read_catalog(spark, data_dir).vendor.select(
        _normalise_code("code"), name.alias("catalog_name"), "id"
    )
    directory_name_count, catalog_name_count = map(
        count_distinct, ("directory_name", "catalog_name")
    )
    status_rules = {
        "directory_only": count("id") == 0,
        "catalog_only": count("id") == count("*"),
        "ambiguous": greatest(directory_name_count, catalog_name_count) > 1,
        "agree": F.min("directory_name") == F.min("catalog_name"),
    }
    return (
        drop_nulls(union_by_name([directory, vendors]), ["code"])
        .groupBy("code")
        .agg(
            first_matching_label(status_rules, otherwise="differ").alias("status"),
            directory_name_count.alias("directory_names"),
            catalog_name_count.alias("catalog_names"),
            F.min("id").alias("vendor_id"),
            F.min("website").alias("website"),
        )
    )


def flavors_across_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flavors made by multiple vendors, with their most common name and density statistics.

    Flavors are grouped by ``name_key``. ``usual_name`` is the group's most frequent exact name.
    """
    flavors = read_catalog(spark, data_dir).flavor.select(
        "vendor_id", "name", "density"
    )
    with_name_key = with_columns_no_pushdown(flavors, {"name_key": name_key("name")})
    keyed = materialize(with_name_key.filter(col("name_key") != ""))
    name_counts = keyed.groupBy("name_key", "name").count()
    most_common_names = name_counts.groupBy("name_key").agg(
        min_by("name", struct(-col("count"), "name")).alias("usual_name")
    )
    vendor_counts = keyed.groupBy("name_key").agg(
        count_distinct("vendor_id").alias("vendors")
    )
    density_stats = keyed.groupBy("name_key").agg(
        count("*").alias("flavors"),
        F.min("density").alias("min_density"),
        median_density(col("density")).alias("median_density"),
        F.max("density").alias("max_density"),
    )
    return most_common_names.join(
        vendor_counts.filter(col("vendors") > 1), "name_key"
    ).join(density_stats, "name_key")


def _audit_entity(catalog: Catalog, entity: EntitySpec) -> DataFrame:
    """Union the row and link checks, then aggregate once per id to produce the findings."""
    rows = catalog.rows(entity)
    natural_key = entity.natural_key
    link_key = ["data_supplier_id", "identifier"]
    links = (
        catalog.links(entity)
        .groupBy(col(entity.link_column).alias("id"), *link_key)
        .count()
    )
    checks = union_by_name(
        [
            skew_safe_join(
                rows, find_duplicate_keys(rows, natural_key), natural_key
            ).select(
                "id",
                greatest(*(col(column).isNull() for column in natural_key)).alias(
                    "null_key"
                ),
                col("copies").isNotNull().alias("duplicate_key"),
            ),
            skew_safe_join(
                links, find_duplicate_keys(links, link_key), link_key
            ).select(
                "id",
                (col("count") > 1).alias("repeated_link"),
                col("copies").isNotNull().alias("shared_identifier"),
            ),
        ]
    )
    rules = {
        "dangling_link": count("null_key") == 0,
        "unlinked": count("repeated_link") == 0,
        **{check: bool_or(check) for check in checks.drop("id").columns},
    }
    findings = checks.groupBy("id").agg(all_matching_labels(rules).alias("findings"))
    return findings.select(
        lit(entity.name).alias("entity"),
        col("id").alias("entity_id"),
        explode("findings").alias("finding"),
    )


def _collect_identifier_lists(
    catalog: Catalog, entity: EntitySpec, column: str
) -> DataFrame:
    """Collect the external identifiers of each id used by a flavor, skipping dangling ids."""
    join_key = [entity.link_column]
    referenced_ids = (
        catalog.flavor.withColumnRenamed("id", "flavor_id").select(join_key).distinct()
    )
    grouped = skew_safe_join(
        catalog.links(entity), referenced_ids, join_key, "left_semi"
    ).groupBy(join_key)
    return grouped.agg(sort_array(collect_set(format_link())).alias(column))


def _normalise_code(column: str) -> Column:
    return null_if_empty(upper(trim_padding(column))).alias("code")
