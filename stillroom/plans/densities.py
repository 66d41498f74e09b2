"""Jobs that validate and backfill the catalog's densities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile,
    percentile_approx,
)

from stillroom.functions.densities import (
    DENSITY_SCALE_FACTOR,
    from_fixed_point,
    to_fixed_point,
)
from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import name_key
from stillroom.operators.keys import skew_safe_join, drop_nulls
from stillroom.operators.links import with_vendor_code
from stillroom.operators.products import (
    PRODUCT_KEY,
    consolidate_products,
    rank_product_rows,
)
from stillroom.schemas import DENSITY_TYPE
from stillroom.scratch import materialize, save_table
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_table

# Maximum difference in g/ml at which sheet and catalog densities are considered to agree.
AGREEMENT_TOLERANCE = Decimal("0.01")

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def density_outliers(
    spark: SparkSession, data_dir: str, min_densities: int = 10, max_spreads: int = 5
) -> DataFrame:
    """Flag density outliers per vendor using the median absolute deviation (MAD).

    An outlier is more than ``max_spreads`` MADs from its vendor's median. All arithmetic uses whole
    and half fixed-point units of 0.0001, which doubles represent exactly. The limited number of
    distinct values also bounds each median's aggregation state, regardless of vendor size.
    """
    flavors = _read_known_densities(spark, data_dir)
    histogram = flavors.groupBy("vendor_id", "steps").count()
    medians = histogram.groupBy("vendor_id").agg(
        percentile("steps", 0.5, col("count")).alias("centre"),
        F.sum("count").alias("size"),
    )
    deviation = F.abs(col("steps") - col("centre"))
    vendor_stats = (
        skew_safe_join(
            histogram,
            medians.filter(col("size") >= min_densities),
            ["vendor_id"],
            "inner",
        )
        .groupBy("vendor_id", "centre")
        .agg(percentile(deviation, 0.5, col("count")).alias("spread"))
    )
    flavors_with_stats = skew_safe_join(flavors, vendor_stats, ["vendor_id"], "inner")
    return flavors_with_stats.filter(deviation > col("spread") * max_spreads).select(
        col("id").alias("flavor_id"),
        "vendor_id",
        "density",
        (col("centre") / DENSITY_SCALE_FACTOR).alias("vendor_median"),
        (col("spread") / DENSITY_SCALE_FACTOR).alias("vendor_spread"),
    )


def approx_density_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate each vendor's density quantiles with a relative rank error of 1 / ``accuracy``.

    The quantiles serve as plausibility bounds. Each estimate is a density observed for that vendor.
    """
    estimates = percentile_approx("steps", list(QUANTILES.values()), accuracy)
    return (
        _read_known_densities(spark, data_dir)
        .groupBy("vendor_id")
        .agg(
            count("*").alias("densities"),
            F.min("density").alias("min_density"),
            F.max("density").alias("max_density"),
            *(
                from_fixed_point(estimates[i]).alias(name)
                for i, name in enumerate(QUANTILES)
            ),
        )
    )


def backfill_density(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill null densities from the vendors' specific gravities and write the flavor table.

    Existing densities are compared with the sheet values but never overwritten.
    """
    sheet_rows = drop_nulls(
        read_table(spark, data_dir, "sheet_rows"), ["specific_gravity"]
    )
    sheet_densities = consolidate_products(rank_product_rows(sheet_rows)).select(
        *PRODUCT_KEY,
        col("specific_gravity").try_cast(DENSITY_TYPE).alias("sheet_density"),
    )
    catalog = read_catalog(spark, data_dir)
    flavors = with_vendor_code(catalog.flavor, catalog.vendor)
    keyed_flavors = flavors.withColumn("name_key", name_key("name"))
    old_density = col("old_density")
    sheet_density = col("sheet_density")
    backfilled = materialize(
        skew_safe_join(keyed_flavors, sheet_densities, PRODUCT_KEY)
        .withColumns(
            {
                "old_density": col("density"),
                "density": coalesce("density", sheet_density),
            }
        )
        .drop(*PRODUCT_KEY)
    )
    save_table("flavor", backfilled.select(catalog.flavor.columns), output)
    action_rules = {
        "no_sheet": sheet_density.isNull(),
        "filled": old_density.isNull(),
        "agrees": F.abs(old_density - sheet_density) <= lit(AGREEMENT_TOLERANCE),
    }
    action = first_matching_label(action_rules, otherwise="differs").alias("action")
    return backfilled.select(
        col("id").alias("flavor_id"), old_density, sheet_density, "density", action
    )


def _read_known_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    flavors = drop_nulls(read_catalog(spark, data_dir).flavor, ["density"])
    return flavors.withColumn("steps", to_fixed_point(col("density")))
