"""Jobs that reconcile catalog products with vendor publications and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, lit, when

from stillroom.functions.cells import parse_measurement
from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import name_key
from stillroom.operators.cells import clean_cells
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.ingredients import find_ingredients
from stillroom.operators.keys import (
    get_first_per_key,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.operators.links import with_vendor_code
from stillroom.operators.products import PRODUCT_KEY, product_rows
from stillroom.operators.staging import is_active
from stillroom.schemas import FEED_ORDER
from stillroom.scratch import save_table
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.sheets import NAME_LIST, parse_sheets
from stillroom.sources.tables import read_feeds, read_table

# Compounds that lab sheets report in ppm, and the possible findings in descending priority.
COMPOUNDS = ("diacetyl", "acetyl_propionyl", "acetoin")
LAB_FINDINGS = ("measured", "pending", "not_detected", "unknown")

_SOURCES = (
    "catalog_entries",
    "kept_records",
    "skipped_records",
    "sheet_entries",
    "list_entries",
)


def link_flavor_substances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the substance findings for each catalog flavor from vendor labels and lab sheets.

    Conflicting lab rows are resolved by ``LAB_FINDINGS`` priority, so "not detected" never
    overrides a measurement. ``evidence`` is the number of rows supporting a finding.
    """
    rows_df = product_rows(read_table(spark, data_dir, "sheet_rows"))
    vocabulary_df = read_table(spark, data_dir, "ingredient_terms")
    findings_df = union_by_name(
        [_get_declared_substances(rows_df, vocabulary_df), _get_lab_findings(rows_df)]
    )
    catalog = read_catalog(spark, data_dir)
    flavors_df = _with_name_key(with_vendor_code(catalog.flavor, catalog.vendor))
    linked_df = skew_safe_join(flavors_df, findings_df, PRODUCT_KEY, "inner").select(
        col("id").alias("flavor_id"),
        "source",
        "substance",
        "finding",
        "max_ppm",
        "evidence",
        "first_row_id",
    )
    return save_table("flavor_substances", linked_df, output)


def product_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's catalog, feed, sheet and name list entries, and assign a status.

    A catalog product is ``backed`` if it appears in its vendor's publications, else ``unbacked``.
    Other products are ``in_feed``, ``published`` or ``skipped_only``, in that order of precedence.
    All sources are unioned and counted in a single aggregation.
    """
    catalog = read_catalog(spark, data_dir)
    tables = {
        "catalog_entries": with_vendor_code(catalog.flavor, catalog.vendor),
        "sheet_entries": clean_cells(
            read_table(spark, data_dir, "sheet_rows"), ["name"]
        ),
        "list_entries": parse_sheets(
            read_table(spark, data_dir, "sheet_files"), NAME_LIST
        ),
    }
    source_dfs = [df.withColumn("source", lit(name)) for name, df in tables.items()]
    entries_df = _with_name_key(
        union_by_name([*source_dfs, _feed_entries(spark, data_dir)])
    )
    count_exprs = [count_if(col("source") == name).alias(name) for name in _SOURCES]

    in_catalog = col("catalog_entries") > 0
    is_published = col("sheet_entries") + col("list_entries") > 0
    status_rules = {
        "backed": in_catalog & is_published,
        "unbacked": in_catalog,
        "in_feed": col("kept_records") > 0,
        "published": is_published,
    }
    counts_df = entries_df.groupBy(*PRODUCT_KEY).agg(
        F.min("id").alias("flavor_id"), *count_exprs
    )
    return counts_df.withColumn(
        "status", first_matching_label(status_rules, otherwise="skipped_only")
    )


def _with_name_key(df: DataFrame) -> DataFrame:
    """Add ``name_key``, dropping rows with a null vendor code, a null name or an empty key."""
    keyed_df = with_columns_no_pushdown(
        drop_nulls(df, ["vendor_code", "name"]), {"name_key": name_key("name")}
    )
    return keyed_df.filter(col("name_key") != "")


def _get_declared_substances(rows_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    shop_df = rows_df.filter(col("layout") == "shop")
    ingredients_df = find_ingredients(shop_df, ["row_id", *PRODUCT_KEY], vocabulary_df)
    matched_df = drop_nulls(ingredients_df, ["ingredient"])
    return matched_df.groupBy(*PRODUCT_KEY, col("ingredient").alias("substance")).agg(
        lit("label").alias("source"),
        lit("declared").alias("finding"),
        count("*").alias("evidence"),
        F.min("row_id").alias("first_row_id"),
    )


def _get_lab_findings(rows_df: DataFrame) -> DataFrame:
    ppm_cols = [col(f"{compound}_ppm").alias(compound) for compound in COMPOUNDS]
    lab_df = rows_df.filter(col("layout") == "lab")
    cells_df = lab_df.unpivot(["row_id", *PRODUCT_KEY], ppm_cols, "substance", "cell")
    parsed_df = with_columns_no_pushdown(
        clean_cells(cells_df, ["cell"]), {"read": parse_measurement(col("cell"))}
    )
    value = col("read.value")
    status = col("read.status")
    finding = when(value.isNotNull(), "measured").when(
        status.isin(*LAB_FINDINGS), status
    )
    labelled_df = parsed_df.withColumn("finding", finding.otherwise("unknown"))
    findings_df = labelled_df.groupBy(*PRODUCT_KEY, "substance", "finding").agg(
        lit("lab").alias("source"),
        F.max(value).alias("max_ppm"),
        count("*").alias("evidence"),
        F.min("row_id").alias("first_row_id"),
    )
    ranked_df = findings_df.withColumn(
        "place", array_position(lit([*LAB_FINDINGS]), col("finding"))
    )
    return get_first_per_key(ranked_df, [*PRODUCT_KEY, "substance"], ["place"]).drop(
        "place"
    )


def _feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flavor feed records with the vendor code from each vendor's first feed record."""
    feeds = read_feeds(spark, data_dir)
    vendors_df = feeds.vendors.selectExpr(
        "mix_sid", "abbreviation AS vendor_code", *FEED_ORDER
    )
    source = (
        when(is_active(), "kept_records").otherwise("skipped_records").alias("source")
    )
    flavors_df = feeds.flavors.select("vendor.mix_sid", "name", source)
    return skew_safe_join(
        flavors_df,
        get_first_per_key(vendors_df, ["mix_sid"], FEED_ORDER),
        ["mix_sid"],
        "inner",
    )
