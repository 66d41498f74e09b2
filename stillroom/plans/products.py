"""Jobs that consolidate vendor sheet rows into products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from stillroom.operators.cells import clean_cells
from stillroom.operators.columns import unpivot_non_null
from stillroom.operators.keys import find_duplicate_keys, skew_safe_join
from stillroom.operators.name_matching import match_names
from stillroom.operators.products import (
    consolidate_products,
    find_conflicts,
    rank_product_rows,
)
from stillroom.schemas import SHEET_CELLS
from stillroom.scratch import save_table
from stillroom.sources.tables import read_table

# Columns that should each be unique within a sheet.
KEY_COLUMNS = ("name", "sku", "gallon_sku")


def consolidate_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one typed row per vendor and product, resolving each value by sheet priority.

    Rows with the same ``name_key`` belong to the same product. Sheet priority follows the order of
    ``schemas.LAYOUTS``; within a sheet, earlier rows take precedence.
    """
    ranked_df = rank_product_rows(read_table(spark, data_dir, "sheet_rows"))
    return save_table("products", consolidate_products(ranked_df), output)


def sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with conflicting numeric values across sheets, along with the chosen value.

    Sheets differ in precision, so flash points are compared in whole degrees and other values
    to two decimal places.
    """
    conflicts_df = find_conflicts(
        rank_product_rows(read_table(spark, data_dir, "sheet_rows"))
    )
    return conflicts_df.withColumn("chosen_row_id", col("chosen_rank.row_id")).drop(
        "chosen_rank"
    )


def match_sheet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match product names between each vendor's sales sheets and measurement sheets.

    A vendor may spell the same product differently across sheets. ``tier`` records how a match was
    found, or why a name is unmatched.
    """
    cleaned_df = clean_cells(read_table(spark, data_dir, "sheet_rows"), ["name"])
    layout = col("layout")
    return match_names(
        cleaned_df.filter(layout.isin("rates", "shop")),
        cleaned_df.filter(layout.isin("lab", "physical")),
        ["vendor_code"],
    )


def sheet_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate names and SKUs within each sheet, and flag whether their rows are identical.

    Duplicate keys are found first to limit the full-row comparison to that small subset.
    """
    rows_df = read_table(spark, data_dir, "sheet_rows")
    sheet_cols = ["vendor_code", "layout"]
    key_cols = ["key_column", "key_value"]
    duplicate_keys_df = find_duplicate_keys(
        unpivot_non_null(
            clean_cells(rows_df, KEY_COLUMNS), sheet_cols, KEY_COLUMNS, *key_cols
        ),
        [*sheet_cols, *key_cols],
    )
    full_rows_df = clean_cells(rows_df, SHEET_CELLS).withColumn(
        "cells", array(*SHEET_CELLS)
    )
    keyed_df = unpivot_non_null(
        full_rows_df, [*sheet_cols, "row_id", "cells"], KEY_COLUMNS, *key_cols
    )
    return (
        skew_safe_join(
            keyed_df, duplicate_keys_df, [*sheet_cols, *key_cols], "left_semi"
        )
        .groupBy(*sheet_cols, *key_cols)
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min("cells") == F.max("cells")).alias("identical"),
        )
    )
