"""Summary reports on vendor sheet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    lower,
    median,
    min_by,
    struct,
    try_divide,
    when,
)

from stillroom.operators.cells import (
    clean_cells,
    parse_usage_rate_column,
    unpivot_measurements,
)
from stillroom.operators.keys import drop_nulls
from stillroom.operators.numbering import compute_exact_medians
from stillroom.operators.products import (
    PRODUCT_KEY,
    consolidate_products,
    aggregate_product_ingredients,
    rank_product_rows,
)
from stillroom.scratch import materialize
from stillroom.sources.tables import read_table

COMPOUNDS = ("diacetyl", "acetyl_propionyl", "acetoin")

# Flash point, in degrees Fahrenheit, below which a liquid is classified as flammable.
LOW_FLASH_POINT = 100


def lab_compound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lab results by vendor and compound. "Not detected" is never treated as zero."""
    lab_df = read_table(spark, data_dir, "sheet_rows").filter(col("layout") == "lab")
    cells_df = lab_df.withColumns(
        {name: coalesce(f"{name}_ppm", lit("")) for name in COMPOUNDS}
    )
    results_df = unpivot_measurements(cells_df, ["row_id", "vendor_code"], COMPOUNDS)
    results_df = materialize(results_df.withColumnRenamed("measure", "compound"))
    group_cols = ["vendor_code", "compound"]
    status = col("status")
    value = col("value")
    highest_first = when(value.isNotNull(), struct(-value, "row_id"))
    count_exprs = {
        "tests": count("*"),
        "measured": count(value),
        "not_detected": count_if(status == "not_detected"),
        "pending": count_if(status == "pending"),
        "unusable": count_if(status.isin("missing", "invalid")),
    }
    summary_df = results_df.groupBy(group_cols).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(value).alias("max_ppm"),
        min_by("row_id", highest_first).alias("max_row_id"),
    )
    return summary_df.join(
        compute_exact_medians(results_df, group_cols, "value"), group_cols, "left"
    ).select(
        *group_cols,
        *count_exprs,
        col("median").alias("median_ppm"),
        "max_ppm",
        "max_row_id",
    )


def carrier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise product specific gravity and flash points by ingredient combination.

    The carrier determines both properties, and therefore how a product may be shipped. A flash
    point reported as a lower bound is never counted as low.
    """
    rows_df = read_table(spark, data_dir, "sheet_rows")
    ingredients_df = aggregate_product_ingredients(
        rows_df, read_table(spark, data_dir, "ingredient_terms")
    )
    measured_df = rows_df.filter(
        col("specific_gravity").isNotNull() | col("flash_point").isNotNull()
    )
    products_df = consolidate_products(rank_product_rows(measured_df))
    total_gravity = F.sum("specific_gravity").cast("double")
    exact_flash_point = when(~col("flash_above"), col("flash_point"))
    return (
        ingredients_df.join(products_df, list(PRODUCT_KEY), "left")
        .groupBy("ingredients")
        .agg(
            count("*").alias("products"),
            count_distinct("vendor_code").alias("vendors"),
            try_divide(total_gravity, count("specific_gravity")).alias("mean_gravity"),
            count("flash_point").alias("with_flash"),
            count_if(exact_flash_point < LOW_FLASH_POINT).alias("low_flash"),
            F.min(exact_flash_point).alias("min_flash"),
        )
    )


def usage_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recommended usage rates by vendor and category, with subtotals and a grand total.

    Midpoints have at most 20,001 distinct values, which bounds the aggregation state even for the
    global median.
    """
    rows_df = read_table(spark, data_dir, "sheet_rows").filter(col("layout") == "rates")
    parsed_df = parse_usage_rate_column(
        clean_cells(rows_df, ["use_rate", "category"]), "use_rate"
    )
    listings_df = drop_nulls(parsed_df, ["use_rate.rate_min_pct"]).select(
        "vendor_code",
        coalesce(lower("category"), lit("none")).alias("category"),
        "use_rate.*",
        (col("use_rate.rate_min_pct") + col("use_rate.rate_max_pct")).alias(
            "bounds_sum"
        ),
    )
    agg_exprs = {
        "listings": count("*"),
        "lowest_pct": F.min("rate_min_pct"),
        "highest_pct": F.max("rate_max_pct"),
        "mean_mid_pct": F.sum("bounds_sum").cast("double") / (2 * count("*")),
        "median_mid_pct": median((col("bounds_sum") * 100).cast("int")) / 200,
    }
    level_names = lit(["vendor_category", "vendor", "category", "all"])
    level = get(level_names, grouping_id().cast("int"))
    cube_df = listings_df.cube("vendor_code", "category").agg(
        level.alias("level"), *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return cube_df.select("level", "vendor_code", "category", *agg_exprs).fillna("*")
