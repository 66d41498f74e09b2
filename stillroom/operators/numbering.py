"""Row numbers and running totals for tables and groups that are too large for one task.

A window function processes each group in a single task. These operators use range partitioning
instead, which splits even one huge group into evenly sized partitions, and then offset each
partition by the total of the preceding ones. Range boundaries are sampled, so the partitioned rows
are materialized before they are counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def assign_ids(
    df: DataFrame, order_by: Sequence[str], start: int = 1, column: str = "id"
) -> DataFrame:
    """Assign consecutive ids to the rows, beginning at ``start``.

    If ``order_by`` uniquely identifies a row, the ids do not depend on the input order or
    partitioning. Only one count per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
        )
    )
    row_number = col("_row") + _compute_slice_offsets(partitioned) + start
    return partitioned.select(*df.columns, row_number.alias(column))


def rank_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    of_winner: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows that share ``keys``; a row with a null key forms its own group.

    Adds a 1-based ``ordinal``, ``group_size`` and, for each column in ``of_winner``, a
    ``winner_<column>`` with the value from the group's first row.
    """
    numbered = assign_ids(df, [*keys, *order_by], column="_number")
    current_row = struct("_number", *of_winner)
    groups = numbered.groupBy(*keys).agg(
        F.min(current_row).alias("_first"), count("*").alias("_size")
    )
    first_row = coalesce("_first", current_row)
    return skew_safe_join(numbered, groups.filter(col("_size") > 1), keys).select(
        *df.columns,
        (col("_number") - first_row["_number"] + 1).alias("ordinal"),
        coalesce("_size", lit(1)).alias("group_size"),
        *(first_row[column].alias(f"winner_{column}") for column in of_winner),
    )


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total for each entry in ``amounts``, excluding the current row."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_group", struct(*keys))

    def sum_preceding(
        amount: Column, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_window), lit(0))

    subtotal_keys = ["_group", "_slice"]
    subtotals = partitioned.groupBy(subtotal_keys).agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    offsets = struct(
        [sum_preceding(col(n), ["_group"], ["_slice"]).alias(n) for n in amounts]
    )
    return partitioned.join(
        subtotals.select(*subtotal_keys, offsets.alias("_carried")), subtotal_keys
    ).select(
        *df.columns,
        *(
            (
                col("_carried")[name] + sum_preceding(amount, subtotal_keys, order_by)
            ).alias(name)
            for name, amount in amounts.items()
        ),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, at any cardinality.

    Spark's built-in median holds all of a group's distinct values in one task, which is safe only
    when the data type bounds the cardinality. This version ranks a histogram across tasks.
    """
    histogram = (
        df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    ranked = with_preceding_totals(
        histogram, keys, [value_column], {"_below": col("count")}
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("count").alias("_size"))
    count_below = col("_below")
    group_size = col("_size")
    spans_midpoint = (count_below * 2 <= group_size) & (
        (count_below + col("count")) * 2 >= group_size
    )
    middle_values = skew_safe_join(ranked, group_sizes, keys, "inner").filter(
        spans_midpoint
    )
    return middle_values.groupBy(*keys).agg(
        avg(value_column).cast("double").alias("median")
    )


def _compute_slice_offsets(partitioned: DataFrame) -> Column:
    if len(partitioned.inputFiles()) <= 1:
        return lit(0)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
