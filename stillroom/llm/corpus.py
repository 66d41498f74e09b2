"""Corpus table schemas and the conventions shared by all corpus operators.

Null text is treated as empty. Operators that add columns replace any column with the same name and
preserve all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    to_json,
    transform,
)

from stillroom.operators.keys import find_duplicate_keys, skew_safe_join, drop_nulls
from stillroom.scratch import materialize
from stillroom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(column, lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a binary value bound to a lambda variable, to avoid repeated copies.

    Spark copies a binary column on every reference, which is quadratic if the number of references
    grows with its length. Lambda variables are not copied.
    """
    return transform(array(value), func)[0]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of an expensive ``struct`` expression as columns.

    The struct is produced by a generator, so it is evaluated once however often it is referenced.
    """
    temp_col = temp_column_name()
    computed_df = df.select("*", explode(array(struct)).alias(temp_col))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the smallest ``content_col`` for each ``key``, dropping null keys.

    Ties are broken by the remaining columns, so the result does not depend on row order. In the
    common case of no duplicate keys, only the keys are shuffled to check for them.
    """
    non_null_df = drop_nulls(df, [key])
    duplicate_keys_df = materialize(find_duplicate_keys(non_null_df, [key]).select(key))
    if duplicate_keys_df.isEmpty():
        return non_null_df
    row = F.struct("*")
    min_row = min_by(row, F.struct(sanitize_text(content_col), to_json(row))).alias(
        "row"
    )
    deduplicated_df = (
        skew_safe_join(non_null_df, duplicate_keys_df, [key], "left_semi")
        .groupBy(key)
        .agg(min_row)
    )
    return skew_safe_join(
        non_null_df, duplicate_keys_df, [key], "left_anti"
    ).unionByName(deduplicated_df.select("row.*"))
