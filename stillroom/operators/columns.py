"""Helpers for deriving and reshaping columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions used in downstream filters or joins.

    Predicate pushdown inlines a projected expression into the filter once per reference, which
    multiplies the cost of chained parsing steps. Emitting the values from a generator blocks this,
    so they are evaluated once, within the same generated code.
    """
    renames = {f"_derived_{name}": name for name in columns}
    values = struct(
        [columns[name].alias(temp_name) for temp_name, name in renames.items()]
    )
    generated = df.select("*", inline(array(values)))
    column_order = dict.fromkeys([*df.columns, *columns])
    return generated.drop(*columns).withColumnsRenamed(renames).select(*column_order)


def unpivot_non_null(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot ``columns`` into ``name_column`` and ``value_column``, dropping null values."""
    return df.unpivot(
        list(id_columns), list(columns), name_column, value_column
    ).filter(col(value_column).isNotNull())
