"""Consolidate a vendor's sheets, which differ in layout, into one row per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from stillroom.functions.cells import parse_exact_value, parse_measurement
from stillroom.functions.text import name_key
from stillroom.operators.cells import clean_cells, parse_usage_rate_column
from stillroom.operators.columns import with_columns_no_pushdown, unpivot_non_null
from stillroom.operators.ingredients import find_ingredients
from stillroom.schemas import LAYOUTS

PRODUCT_KEY = ("vendor_code", "name_key")

_TEXT_COLUMNS = ("sku", "category", "description")


def with_name_key(sheet_rows: DataFrame) -> DataFrame:
    """Clean ``name`` and add ``name_key``, which is null or empty if the name is missing."""
    return with_columns_no_pushdown(
        clean_cells(sheet_rows, ["name"]), {"name_key": name_key("name")}
    )


def product_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the rows that have a product name, with their ``name_key``."""
    return with_name_key(sheet_rows).filter(col("name_key") != "")


def rank_product_rows(
    sheet_rows: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Parse each product row's values and add a ``rank``: layout priority, then ``order_by``."""
    numeric_columns = {
        "specific_gravity": parse_exact_value(col("specific_gravity")),
        "flash_point": parse_measurement(col("flash_point")),
    }
    cleaned = clean_cells(
        product_rows(sheet_rows), [*_TEXT_COLUMNS, *numeric_columns, "use_rate"]
    )
    parsed = parse_usage_rate_column(
        with_columns_no_pushdown(cleaned, numeric_columns), "use_rate"
    )
    layout_position = array_position(lit(list(LAYOUTS)), col("layout"))
    layout_priority = when(layout_position > 0, layout_position).otherwise(
        len(LAYOUTS) + 1
    )
    flash_point = col("flash_point")
    return parsed.select(
        *PRODUCT_KEY,
        struct(layout_priority.alias("layout"), *order_by).alias("rank"),
        "name",
        *_TEXT_COLUMNS,
        "specific_gravity",
        flash_point["value"].alias("flash_point"),
        when(flash_point["value"].isNotNull(), flash_point["status"] == "above").alias(
            "flash_above"
        ),
        "use_rate.rate_min_pct",
        "use_rate.rate_max_pct",
    )


def consolidate_products(ranked_rows: DataFrame) -> DataFrame:
    """Return one row per product, taking each column's first non-null value in rank order."""
    value_columns = [
        column for column in ranked_rows.columns if column not in (*PRODUCT_KEY, "rank")
    ]
    return ranked_rows.groupBy(*PRODUCT_KEY).agg(
        *map(_first_non_null_by_rank, value_columns), count("*").alias("source_rows")
    )


def find_conflicts(ranked_rows: DataFrame) -> DataFrame:
    """Find fields where a product's rows differ after rounding to the coarsest sheet's precision.

    ``chosen`` is the value from the best-ranked row, and ``chosen_rank`` is that row's rank.
    """
    rounded_columns = {
        "specific_gravity": F.round("specific_gravity", 2),
        "flash_point": when(~col("flash_above"), F.round("flash_point", 0)),
        "rate_min_pct": col("rate_min_pct"),
        "rate_max_pct": col("rate_max_pct"),
    }
    comparable = ranked_rows.withColumns(
        {name: v.cast("double") for name, v in rounded_columns.items()}
    )
    unpivoted = unpivot_non_null(
        comparable, [*PRODUCT_KEY, "rank"], list(rounded_columns), "field", "value"
    )
    variants = unpivoted.groupBy(*PRODUCT_KEY, "field", "value").agg(
        F.min("rank").alias("rank")
    )
    field_stats = variants.groupBy(*PRODUCT_KEY, "field").agg(
        count("*").alias("variants"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        min_by("value", "rank").alias("chosen"),
        F.min("rank").alias("chosen_rank"),
    )
    return field_stats.filter(col("variants") > 1)


def aggregate_product_ingredients(
    sheet_rows: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the sorted, ``+``-delimited ``ingredients`` of each product with a shop row."""
    shop_rows = product_rows(sheet_rows.filter(col("layout") == "shop"))
    ingredients = find_ingredients(shop_rows, ["row_id", *PRODUCT_KEY], vocabulary)
    ingredient_list = array_join(sort_array(collect_set("ingredient")), "+")
    return ingredients.groupBy(*PRODUCT_KEY).agg(ingredient_list.alias("ingredients"))


def _first_non_null_by_rank(column: str) -> Column:
    return min_by(column, when(col(column).isNotNull(), col("rank"))).alias(column)
