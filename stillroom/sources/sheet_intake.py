"""Ingest a folder of sheets that has no index.

The format is inferred from the file name, and the vendor by looking that name up in the vendor
directory: ``ald.csv``, ``alder_lab.md`` and ``scrape.ald`` may all resolve to Alder. The layout is
inferred from the column count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    lower,
    replace,
    size,
    split,
    substring_index,
    when,
)

from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import fold, null_if_empty, trim_padding
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.schemas import DELIMITED_LAYOUTS, LAYOUTS, SHEET_CELLS
from stillroom.scratch import materialize
from stillroom.sources.sheets import (
    DELIMITED,
    MARKDOWN,
    NAME_LIST,
    SheetFolder,
    split_delimited_line,
    ends_with_carrier_tag,
    read_delimited,
    read_name_list,
    read_pipe_table,
)

LIST_PREFIX = "scrape"


@dataclass(frozen=True)
class IngestionResult:
    """Inferred metadata and status for a folder's ``files``, and the ``lines`` read from them."""

    files: DataFrame
    lines: DataFrame

    def unrecognised(self) -> DataFrame:
        return self.files.filter(col("status") != "ok").withColumnRenamed(
            "status", "reason"
        )

    def table_rows(self) -> DataFrame:
        delimited_rows = read_delimited(self._recognised("delimited"), SHEET_CELLS)
        return delimited_rows.unionByName(read_pipe_table(self._recognised("markdown")))

    def list_rows(self) -> DataFrame:
        return read_name_list(self._recognised("list"), keep=["layout"])

    def _recognised(self, sheet_format: str) -> DataFrame:
        index = self.files.filter("status = 'ok'").select(
            "file_name", "vendor_code", "layout"
        )
        rows = self.lines.filter((col("format") == sheet_format) & (col("row_no") > 0))
        return skew_safe_join(rows, index, ["file_name"], "inner")


def take_in(sheets: SheetFolder, vendor_directory: DataFrame) -> IngestionResult:
    """Read each file once and set its ``status`` to ``ok``, ``no_layout`` or ``no_vendor``."""
    lines_by_format = {
        "markdown": sheets.lines(MARKDOWN.lines, suffix=MARKDOWN.suffix),
        "delimited": sheets.lines(DELIMITED.lines, suffix=DELIMITED.suffix),
        "list": sheets.lines(NAME_LIST.lines, prefix=LIST_PREFIX),
    }
    matching_lines = union_by_name(
        df.filter(_detect_format() == fmt) for fmt, df in lines_by_format.items()
    )
    lines = materialize(matching_lines.withColumn("format", _detect_format()))

    file_name = col("file_name")
    is_list = _detect_format() == "list"
    vendor_token = when(is_list, substring_index(file_name, ".", -1)).otherwise(
        split(file_name, "[_.]")[0]
    )
    files_with_tokens = sheets.listing.files.withColumns(
        {"format": _detect_format(), "token": lower(vendor_token)}
    )
    files_with_stats = files_with_tokens.join(
        _compute_file_stats(lines), "file_name", "left"
    ).fillna(0, ["data_rows", "tagged"])
    files = skew_safe_join(
        files_with_stats, _codes_by_token(vendor_directory), ["token"]
    )
    status_rules = {
        "no_layout": col("layout").isNull(),
        "no_vendor": col("vendor_code").isNull(),
    }
    file_metadata = files.select(
        file_name,
        "format",
        _detect_layout().alias("layout"),
        "vendor_code",
        "data_rows",
    )
    return IngestionResult(
        materialize(
            file_metadata.withColumn("status", first_matching_label(status_rules, "ok"))
        ),
        lines,
    )


def _detect_format() -> Column:
    file_name = col("file_name")
    format_rules = {
        "markdown": file_name.endswith(MARKDOWN.suffix),
        "delimited": file_name.endswith(DELIMITED.suffix),
        "list": file_name.startswith(LIST_PREFIX),
    }
    return first_matching_label(format_rules, otherwise=None)


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Count each file's ``data_rows``, carrier-tagged lines (``tagged``) and columns (``width``)."""
    is_markdown = col("format") == "markdown"
    is_header = col("row_no") == 0
    cells = when(is_markdown, split("line", r"\|")).otherwise(split_delimited_line())
    return lines.groupBy("file_name").agg(
        count_if(~is_header).alias("data_rows"),
        count_if(ends_with_carrier_tag(trim_padding("line"))).alias("tagged"),
        F.max(when(is_header, size(cells))).alias("width"),
    )


def _detect_layout() -> Column:
    """Infer the layout. On a column count tie, file names containing .csv get the delimited one."""
    is_list = col("format") == "list"
    from_csv = col("file_name").contains(DELIMITED.suffix)
    widths = [len(columns) for columns in LAYOUTS.values()]
    layout_rules = {
        "tagged_list": is_list & (col("tagged") * 2 > col("data_rows")),
        "list": is_list,
    }
    for layout, width in zip(LAYOUTS, widths):
        layout_rules[layout] = col("width") == width
        if widths.count(width) > 1:
            layout_rules[layout] &= from_csv == (layout in DELIMITED_LAYOUTS)
    return first_matching_label(layout_rules, otherwise=None)


def _codes_by_token(vendor_directory: DataFrame) -> DataFrame:
    """Map each normalized vendor name or abbreviation to the smallest matching vendor code."""
    tokens = array(fold("abbreviation"), replace(fold("name"), lit(" "), lit("")))
    code = null_if_empty(trim_padding("abbreviation")).alias("code")
    entries = vendor_directory.select(code, explode(tokens).alias("token"))
    return entries.groupBy("token").agg(F.min("code").alias("vendor_code"))
