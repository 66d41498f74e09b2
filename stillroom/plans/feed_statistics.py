"""Jobs that compute statistics over the whole flavor feed, regardless of record status flags."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
    to_date,
)

from stillroom.functions.text import fold
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import drop_nulls
from stillroom.operators.set_overlap import find_overlapping_sets
from stillroom.operators.staging import project_flavors
from stillroom.scratch import save_table
from stillroom.sources.tables import read_table

# An HLL sketch with 2^14 registers has a standard error below 1% and uses at most 16 KiB.
_SKETCH_BITS = 14


def approx_vendor_distincts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily HLL summaries per vendor and estimate distinct counts from the summaries alone.

    Comparing the distinct identifier and name counts with the exact record count shows how much of
    a vendor's feed is duplicated.
    """
    summaries = build_daily_summaries(read_table(spark, data_dir, "flavor_feed"))
    return estimate_distinct_counts(save_table("daily_summaries", summaries, output))


def build_daily_summaries(flavor_feed: DataFrame) -> DataFrame:
    """Count records and build HLL sketches of identifiers and names per vendor and landing date."""
    records = drop_nulls(project_flavors(flavor_feed), ["vendor_identifier"])
    return records.groupBy("vendor_identifier", to_date("landed_at").alias("day")).agg(
        count("*").alias("records"),
        _build_sketch("identifier").alias("identifiers"),
        _build_sketch("name").alias("names"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into per-vendor estimates. A value seen on several days counts once."""
    return summaries.groupBy("vendor_identifier").agg(
        F.sum("records").alias("records"),
        size(collect_set("day")).cast("bigint").alias("days"),
        *(
            hll_sketch_estimate(hll_union_agg(c)).alias(c)
            for c in ("identifiers", "names")
        ),
    )


def frequent_flavor_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the names that make up at least ``min_share`` of the feed, with estimated counts.

    Each task builds a frequent-items sketch, so the long tail of rare names is never shuffled.
    Tracking 16 / ``min_share`` names keeps the error below a quarter of ``min_share``.
    Sketches are merged in two stages so that no single task has to merge all of them.
    """
    max_items_tracked = math.ceil(16 / min_share)
    num_groups = math.isqrt(spark.sparkContext.defaultParallelism)
    names = _read_normalised_names(spark, data_dir).withColumn(
        "group", spark_partition_id() % num_groups
    )
    sketches = names.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(name, {max_items_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select(inline(top_k).alias("name", "records"), "total")
    return estimates.filter(col("records") >= col("total") * min_share * 0.75)


def vendor_range_overlap(
    spark: SparkSession,
    data_dir: str,
    min_overlap: Fraction = Fraction(1, 2),
    min_shared: int = 5,
) -> DataFrame:
    """Find vendor pairs with similar product ranges, indicating resellers or duplicate vendors.

    A range is the set of a vendor's trimmed, lowercased flavor names. ``overlap`` is the Jaccard
    similarity of the two ranges. Every qualifying pair is returned.
    """
    names = drop_nulls(_read_normalised_names(spark, data_dir), ["vendor_identifier"])
    pairs = find_overlapping_sets(
        names.toDF("set_id", "member"), min_overlap, min_shared
    )
    union_size = col("names_a") + col("names_b") - col("shared")
    return pairs.toDF(
        "vendor_a", "vendor_b", "names_a", "names_b", "shared"
    ).withColumn("overlap", col("shared") / union_size)


def _read_normalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    flavors = project_flavors(read_table(spark, data_dir, "flavor_feed"))
    names = with_columns_no_pushdown(
        flavors.select("vendor_identifier", "name"), {"name": fold("name")}
    )
    return names.filter(col("name") != "")


def _build_sketch(column: str) -> Column:
    """Build an HLL sketch, prefixing values because it would otherwise ignore empty strings."""
    return hll_sketch_agg(concat(lit(":"), column), _SKETCH_BITS)
