"""Read vendor product sheets: delimited files, Markdown tables and name lists.

Cells are read as strings and mapped by position in the file's layout. Headers are ignored because
they vary by vendor, and types are not inferred because stock codes look like numbers. Spark's CSV
reader is not used because it requires one delimiter for all files and provides no row numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    split,
    transform,
    trim,
    when,
)

from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import null_if_empty, trim_padding
from stillroom.operators.keys import skew_safe_join
from stillroom.schemas import DELIMITED_LAYOUTS, LAYOUTS, SHEET_CELLS
from stillroom.sources.lines import (
    LineFormat,
    extract_data_lines,
    extract_data_lines_from_blocks,
)
from stillroom.sources.listing import Listing, list_files

# Maximum file size read by one task. Larger files are read in blocks of this size, with equal results.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

# Distinct columns of the delimited layouts, in order of first occurrence.
DELIMITED_CELLS = tuple(
    dict.fromkeys(c for name in DELIMITED_LAYOUTS for c in LAYOUTS[name])
)

# The scraper's placeholder for a name it could not parse, and the carrier tags it appends.
SCRAPER_FAILURE = "Failed to parse:"
CARRIER_TAGS = ("PG", "NF")

_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'
_TABLE_RULE = r"\A(?=[|: ]*-)(?=[-: ]*\|)[-|: ]++\z"


@dataclass(frozen=True)
class SheetFormat:
    """A format's rules for matching files, selecting data lines and parsing them into rows."""

    suffix: str
    layouts: tuple[str, ...]
    lines: LineFormat
    to_rows: Callable[[DataFrame], DataFrame]

    def applies(self) -> Column:
        return col("file_name").endswith(self.suffix) & col("layout").isin(
            *self.layouts
        )


@dataclass(frozen=True)
class SheetFolder:
    """A folder of sheet files.

    ``index`` maps each ``file_name`` to its ``vendor_code`` and ``layout``. ``sheet_intake`` infers
    these for folders without an index.
    """

    spark: SparkSession
    folder: str
    index: DataFrame | None = None
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES

    @cached_property
    def listing(self) -> Listing:
        return list_files(self.spark, self.folder)

    def lines(
        self, line_format: LineFormat, prefix: str = "", suffix: str = ""
    ) -> DataFrame:
        """Apply ``extract_data_lines`` to files whose names match ``prefix`` and ``suffix``."""
        max_bytes = self.max_whole_bytes
        matching_files = self.listing.where(col("file_name").like(f"{prefix}%{suffix}"))
        lines = extract_data_lines(
            matching_files.bodies(max_bytes).select("file_name", "body"), line_format
        )
        if matching_files.largest_bytes <= max_bytes:
            return lines
        return lines.unionByName(
            extract_data_lines_from_blocks(
                matching_files.line_blocks(max_bytes), line_format
            )
        )

    def read(self, sheet_format: SheetFormat) -> DataFrame:
        """Read rows from the indexed files that match ``sheet_format``."""
        lines = self.lines(sheet_format.lines, suffix=sheet_format.suffix)
        indexed_lines = skew_safe_join(
            lines, self.index.filter(sheet_format.applies()), ["file_name"], "inner"
        )
        return sheet_format.to_rows(indexed_lines.filter(col("row_no") > 0))


def parse_sheets(sheet_files: DataFrame, sheet_format: SheetFormat) -> DataFrame:
    """Parse sheets like ``SheetFolder.read``, from a DataFrame with one row per file."""
    lines = extract_data_lines(
        sheet_files.filter(sheet_format.applies()), sheet_format.lines
    )
    return sheet_format.to_rows(lines.filter(col("row_no") > 0))


def split_delimited_line() -> Column:
    """Split ``line`` on tabs if the file's header contains a tab, otherwise on commas."""
    is_tab_delimited = col("opening").contains("\t")
    return transform(
        when(is_tab_delimited, _split_line("\t")).otherwise(_split_line(",")), _unquote
    )


def ends_with_carrier_tag(line: Column) -> Column:
    return right(line, lit(3)).isin([f" {tag}" for tag in CARRIER_TAGS])


def read_delimited(
    lines: DataFrame, columns: Sequence[str] = DELIMITED_CELLS
) -> DataFrame:
    return _map_cells_to_columns(lines, split_delimited_line(), columns)


def read_pipe_table(lines: DataFrame) -> DataFrame:
    """Parse Markdown table rows that have no leading or trailing pipes."""
    cells = transform(
        split("line", r"(?<!\\)\|"),
        lambda cell: trim(replace(cell, lit("\\|"), lit("|"))),
    )
    return _map_cells_to_columns(lines, cells, SHEET_CELLS)


def read_name_list(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line of a name list into a ``name``, carrier ``tag`` and ``status``."""
    line = col("line")
    is_failure = line.startswith(SCRAPER_FAILURE)
    expects_tag = ~is_failure & (col("layout") == "tagged_list")
    has_tag = expects_tag & ends_with_carrier_tag(line)
    name = when(has_tag, trim_padding(left(line, length(line) - 2))).when(
        ~is_failure, line
    )
    status = first_matching_label(
        {"rejected": is_failure, "untagged": expects_tag & ~has_tag}, "ok"
    )
    return lines.withColumn("line", trim_padding(line)).select(
        "file_name",
        "row_no",
        "vendor_code",
        *keep,
        "line",
        name.alias("name"),
        when(has_tag, right(line, lit(2))).alias("tag"),
        status.alias("status"),
    )


DELIMITED = SheetFormat(
    ".csv",
    DELIMITED_LAYOUTS,
    LineFormat(is_data=lambda line: line != "", is_opening=lambda line: line != ""),
    read_delimited,
)
MARKDOWN = SheetFormat(
    ".md",
    tuple(LAYOUTS),
    LineFormat(
        is_data=lambda line: line.contains("|"),
        is_opening=lambda line: line.rlike(_TABLE_RULE),
    ),
    read_pipe_table,
)
NAME_LIST = SheetFormat(
    "",
    ("list", "tagged_list"),
    LineFormat(is_data=lambda line: trim_padding(line) != ""),
    read_name_list,
)


def by_layout(values: Mapping[str, Column]) -> Column:
    """Look up the row's ``layout`` in ``values``, returning null if it has no entry."""
    return coalesce(
        *(when(col("layout") == name, value) for name, value in values.items())
    )


def _split_line(delimiter: str) -> Column:
    cell_pattern = f"{delimiter}((?:{_QUOTED_PART})?[^{delimiter}]*+)"
    return regexp_extract_all(concat(lit(delimiter), "line"), lit(cell_pattern), 1)


def _unquote(cell: Column) -> Column:
    unescaped_text = replace(regexp_extract(cell, _QUOTED_PART, 1), lit('""'), lit('"'))
    trailing_text = regexp_replace(cell, rf"\A{_QUOTED_PART}", "")
    return when(cell.startswith('"'), concat(unescaped_text, trailing_text)).otherwise(
        cell
    )


def _map_cells_to_columns(
    lines: DataFrame, cells: Column, columns: Sequence[str]
) -> DataFrame:
    """Map an array of cells to the columns of each line's layout; empty cells become null."""

    def extract_column(column: str) -> Column:
        positions = {
            layout: lit(layout_cols.index(column))
            for layout, layout_cols in LAYOUTS.items()
            if column in layout_cols
        }
        return null_if_empty(get("cells", by_layout(positions))).alias(column)

    return lines.withColumn("cells", cells).select(
        "file_name", "row_no", "vendor_code", "layout", *map(extract_column, columns)
    )
