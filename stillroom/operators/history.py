"""Build a numbered version history from the ordered records of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from stillroom.operators.keys import skew_safe_join, drop_nulls
from stillroom.scratch import materialize

# Keys with more records than this are range-partitioned into slices across multiple tasks.
MAX_RECORDS_PER_TASK = 100_000


def collapse_versions(
    records: DataFrame, key: str, order_by: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Deduplicate each key's consecutive records by ``content``, keeping the first of each run.

    Adds the run's 1-based ``version``, its number of ``records``, and ``is_current`` for the key's
    latest run. Comparison is null-safe, and reverting to earlier content starts a new version.
    Records with a null key are dropped. The input is read twice, so it should be materialized.
    """
    keyed = drop_nulls(records, [key])
    key_counts = keyed.groupBy(key).count()
    hot_keys = materialize(
        key_counts.filter(col("count") > MAX_RECORDS_PER_TASK).select(key)
    )
    if hot_keys.isEmpty():
        return _find_runs(keyed, [key], order_by, content)
    hot_records = skew_safe_join(
        keyed, hot_keys, [key], "left_semi"
    ).repartitionByRange(key, *order_by)
    sliced = materialize(hot_records.withColumn("_slice", spark_partition_id()))
    partial_runs = materialize(_find_runs(sliced, [key, "_slice"], order_by, content))
    unskewed_runs = _find_runs(
        skew_safe_join(keyed, hot_keys, [key], "left_anti"), [key], order_by, content
    )
    return unskewed_runs.unionByName(
        _merge_runs_across_slices(partial_runs, key, records.columns, content)
    )


def _find_runs(
    records: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    content: Sequence[str],
) -> DataFrame:
    """Find consecutive runs of equal ``content``. All windows share one shuffle and one sort."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    values = struct(*content)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = records.select(
        "*",
        (~values.eqNullSafe(lag(values).over(window))).alias("_opens"),
        row_number().over(window).alias("_row"),
        count("*").over(full_window).alias("_rows"),
    )
    next_start = lead("_row").over(window)
    return numbered.filter("_opens").select(
        *records.columns,
        row_number().over(window).cast("bigint").alias("version"),
        (coalesce(next_start, col("_rows") + 1) - col("_row")).alias("records"),
        next_start.isNull().alias("is_current"),
    )


def _merge_runs_across_slices(
    pieces: DataFrame, key: str, columns: Sequence[str], content: Sequence[str]
) -> DataFrame:
    """Renumber each key's runs across slices, merging runs that span a slice boundary."""
    values = struct(*content)
    window = Window.partitionBy(key).orderBy("_slice")
    slices = pieces.groupBy(key, "_slice").agg(
        count("*").alias("runs"),
        min_by(values, "version").alias("opening"),
        max_by(values, "version").alias("closing"),
    )
    continues_run = col("opening").eqNullSafe(lag("closing").over(window))
    offsets = slices.withColumn(
        "new_runs", col("runs") - continues_run.cast("int")
    ).select(
        key,
        "_slice",
        (F.sum("new_runs").over(window) - col("runs")).alias("_shift"),
        lead("_slice").over(window).isNull().alias("_is_last"),
    )
    with_offsets = pieces.join(offsets, [key, "_slice"])
    versions = with_offsets.groupBy(
        key, (col("version") + col("_shift")).alias("version")
    ).agg(
        min_by(struct(*columns), "_slice").alias("_first"),
        F.sum("records").alias("records"),
        bool_or(col("is_current") & col("_is_last")).alias("is_current"),
    )
    return versions.select("_first.*", "version", "records", "is_current")
