"""Write sheets as Markdown tables, one ``<layout>-<vendor code>.md`` file per sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)

from stillroom.operators.keys import union_by_name
from stillroom.schemas import LAYOUTS
from stillroom.sources.files import write_lines
from stillroom.sources.lines import number_lines, scan_lines
from stillroom.sources.sheets import by_layout

_SEPARATOR = " | "
_FILE_NAME = r"\A([a-z]+)-(.*)\.md\z"


def write_pipe_tables(
    sheet_rows_df: DataFrame, layouts: Sequence[str], path: str
) -> None:
    """Write the rows of the given layouts in ``row_id`` order, below header and delimiter rows."""
    rows_df = sheet_rows_df.filter(col("layout").isin(*layouts)).withColumn(
        "file_name", format_string("%s-%s.md", "layout", url_encode("vendor_code"))
    )
    header = by_layout(
        {layout: lit(_format_header(LAYOUTS[layout])) for layout in layouts}
    )
    line = by_layout({layout: _format_row(LAYOUTS[layout]) for layout in layouts})
    # Headers have a null row_id, so they sort first.
    line_dfs = [
        rows_df.select("file_name", header.alias("line")).distinct(),
        rows_df.select("file_name", line.alias("line"), "row_id"),
    ]
    write_lines(union_by_name(line_dfs), ["row_id"], path)


def read_published_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by ``write_pipe_tables``, with their vendor code and layout."""
    layout, code = (regexp_extract("file_name", _FILE_NAME, group) for group in (1, 2))
    return number_lines(scan_lines(spark, path, "*.md")).select(
        url_decode(code).alias("vendor_code"), layout.alias("layout"), "line_no", "line"
    )


def _format_header(columns: Sequence[str]) -> str:
    return _SEPARATOR.join(columns) + "\n" + _SEPARATOR.join("---" for _ in columns)


def _format_row(columns: Sequence[str]) -> Column:
    cells = (coalesce(column, lit("")) for column in columns)
    escaped_cells = (replace(cell, lit("|"), lit("\\|")) for cell in cells)
    return regexp_replace(concat_ws(_SEPARATOR, *escaped_cells), r"[\r\n]", " ")
