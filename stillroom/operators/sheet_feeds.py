"""Convert sheets to the feed schema so that the standard import can load them.

These feeds are not paginated. Each record uses its identifier as ``src_file``, so feed order is
identifier order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from stillroom.functions.text import null_if_empty, trim_padding
from stillroom.operators.keys import drop_nulls
from stillroom.operators.products import PRODUCT_KEY


def products_as_feed(products: DataFrame) -> DataFrame:
    """Convert each product to a confirmed flavor record, using specific gravity as the density."""
    return products.select(
        *PRODUCT_KEY,
        *_build_record_columns(concat_ws(":", *PRODUCT_KEY)),
        col("specific_gravity").cast("string").alias("density"),
        lit(True).alias("confirmed"),
        lit(False).alias("rejected"),
        struct(col("vendor_code").alias("mix_sid")).alias("vendor"),
    )


def directory_as_feed(vendor_directory: DataFrame) -> DataFrame:
    """Build one vendor record per directory abbreviation, using the name that sorts first."""
    entries = vendor_directory.select(
        [
            null_if_empty(trim_padding(column)).alias(column)
            for column in ("abbreviation", "name")
        ]
    )
    vendors = drop_nulls(entries, ["abbreviation"]).groupBy("abbreviation")
    return vendors.agg(F.min("name").alias("name")).select(
        *_build_record_columns(col("abbreviation")), "abbreviation"
    )


def _build_record_columns(identifier: Column) -> list[Column]:
    return [
        identifier.alias("src_file"),
        lit(0).alias("src_pos"),
        identifier.alias("mix_sid"),
        col("name"),
        lit(None).cast("string").alias("slug"),
    ]
