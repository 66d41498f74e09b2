"""Clean sheet cells and parse them into typed values. None of these operators shuffles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from stillroom.functions.cells import (
    parse_exact_value,
    parse_measurement,
    extract_rate_numbers,
    unquote,
    parse_usage_rate,
)
from stillroom.functions.text import PADDING_CHARS, null_if_empty, trim_padding
from stillroom.operators.columns import with_columns_no_pushdown, unpivot_non_null

# Placeholders that vendors use for missing values.
NULL_TOKENS = ("", "NA")

# Above this many columns, the generated code is too large for the JVM to compile.
_MAX_SEPARATE_COLUMNS = 8

_BRACKETS_PATTERN = r"\(([^()]*)\)"
_VERSION_PATTERN = r"\A(?:II|[vV][0-9]{1,3})\z"


def clean_cells(
    df: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Trim cells, strip one layer of leftover CSV quoting, and replace null tokens with null."""
    steps = [trim_padding, unquote, lambda cell: when(~cell.isin(*null_tokens), cell)]
    if len(columns) > _MAX_SEPARATE_COLUMNS:
        cleaned = df.withColumn("_cells", reduce(transform, steps, array(*columns)))
        unpacked = {name: get("_cells", index) for index, name in enumerate(columns)}
        return cleaned.withColumns(unpacked).drop("_cells")
    for step in steps:
        df = df.withColumns({name: step(col(name)) for name in columns})
    return df


def parse_usage_rate_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a cleaned column with the result of ``parse_usage_rate``."""
    with_numbers = with_columns_no_pushdown(
        df, {"_numbers": extract_rate_numbers(col(column))}
    )
    return with_columns_no_pushdown(
        with_numbers, {column: parse_usage_rate(col(column), col("_numbers"))}
    ).drop("_numbers")


def parse_exact_measurements(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each raw cell with its value if it is an ``exact`` measurement, otherwise null."""
    return with_columns_no_pushdown(
        clean_cells(df, columns),
        {name: parse_exact_value(col(name)) for name in columns},
    )


def unpivot_usage_rates(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot raw ``columns`` to a row per cell with ``field``, ``status`` and percent bounds."""
    cells = clean_cells(
        unpivot_non_null(df, id_columns, columns, "field", "cell"), ["cell"]
    )
    return parse_usage_rate_column(cells, "cell").select(*id_columns, "field", "cell.*")


def unpivot_measurements(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot raw ``columns`` to a row per cell with ``measure``, ``value`` and ``status``."""
    cells = clean_cells(
        unpivot_non_null(df, id_columns, columns, "measure", "cell"), ["cell"]
    )
    return with_columns_no_pushdown(
        cells, {"read": parse_measurement(col("cell"))}
    ).select(*id_columns, "measure", "read.*")


def parse_product_labels(df: DataFrame, column: str) -> DataFrame:
    """Parse a product label such as ``DX Birch Sap II Flavor (PG) **`` into columns.

    Adds ``base_name``, the bracketed ``qualifier``, ``version``, and the flags ``dx`` and
    ``starred``. Other punctuation stays in the name.
    """
    label, tokens = col(column), col("_words")
    unstarred = replace(label, lit("**"), lit(" "))
    outside_brackets = regexp_replace(unstarred, _BRACKETS_PATTERN, " ")
    tokenized = df.withColumn(
        "_words", array_remove(split(outside_brackets, f"[{PADDING_CHARS}]"), "")
    )

    is_dx = get(tokens, 0).eqNullSafe("DX")
    version = get(F.filter(tokens, lambda token: token.rlike(_VERSION_PATTERN)), 0)
    version_number = when(version == "II", 2).otherwise(
        substr(version, lit(2)).cast("int")
    )
    name_tokens = F.filter(
        F.slice(tokens, is_dx.cast("int") + 1, size(tokens)),
        lambda token: (token != "Flavor") & ~token.rlike(_VERSION_PATTERN),
    )
    return tokenized.select(
        *df.columns,
        null_if_empty(array_join(name_tokens, " ")).alias("base_name"),
        null_if_empty(
            trim_padding(regexp_extract(unstarred, _BRACKETS_PATTERN, 1))
        ).alias("qualifier"),
        version_number.alias("version"),
        is_dx.alias("dx"),
        label.contains("**").alias("starred"),
    )
