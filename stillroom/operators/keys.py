"""Join and deduplication operators that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, min_by, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. The filter pushes down to the Parquet scan."""
    return reduce(lambda acc, column: acc.filter(col(column).isNotNull()), columns, df)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, to a ``lookup`` table that has none.

    Equivalent to ``df.join(lookup, keys, how)``. Spark broadcasts the lookup if its measured size
    is small, and otherwise splits a hot key across tasks, but only when both sides come directly
    from a shuffle. A lookup just aggregated by ``keys`` does not, which would leave the hot key in
    one task. Null-safe equality partitions by a different expression, forcing that shuffle on both
    sides; dropping the lookup's null keys restores standard equality semantics.

    Consecutive joins on the same keys would share one shuffle, so combine their lookups first.
    """
    prefix = "_lookup_"
    while any(
        column.lower().startswith(prefix) for column in df.columns + lookup.columns
    ):
        prefix += "_"
    aliases = {key: prefix + key for key in keys}
    aliased_lookup = drop_nulls(lookup, keys).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation shuffles only one row per key and task."""
    value_columns = [column for column in df.columns if column not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys that contain no nulls, with their row counts in ``copies``."""
    key_counts = drop_nulls(df, keys).groupBy(*keys).agg(count("*").alias("copies"))
    return key_counts.filter(col("copies") > 1)


def mark_conflicts(
    df: DataFrame, target: DataFrame, unique_key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag rows that would violate the ``unique_key`` constraint if inserted into ``target``.

    Adds ``conflict``: ``exists`` if the target has the key, ``repeat`` if an earlier row has it,
    otherwise null. Keys containing a null never conflict. ``order_by`` must be unique per row.
    """
    sort_key = struct(*order_by)
    all_keys = union_by_name(
        [
            df.select(*unique_key, sort_key.alias("_first")),
            target.select(*unique_key, lit(True).alias("_taken")),
        ]
    )
    key_status = all_keys.groupBy(*unique_key).agg(
        F.min("_first").alias("_first"), bool_or("_taken").alias("_taken")
    )
    conflict = when(col("_taken"), "exists").when(sort_key != col("_first"), "repeat")
    joined = skew_safe_join(df, drop_nulls(key_status, ["_first"]), unique_key)
    return joined.select(*df.columns, conflict.alias("conflict"))
