"""Extract and number the data lines of text files.

A normal-sized file is read as a single row, so its lines can be numbered without a shuffle.
A file too large for one task is read in blocks, and its lines are numbered across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    col,
    count,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    replace,
    size,
    split,
    transform,
    url_decode,
)

from stillroom.operators.keys import skew_safe_join
from stillroom.operators.numbering import rank_duplicates
from stillroom.scratch import materialize

LinePredicate = Callable[[Column], Column]

_LINE_END = r"\r?\n"


@dataclass(frozen=True)
class LineFormat:
    """Predicates that identify a file's header and data lines.

    Data lines match ``is_data``. If ``is_opening`` is set, its first match is the header and only
    subsequent lines count as data.
    """

    is_data: LinePredicate
    is_opening: LinePredicate | None = None


def extract_data_lines(files_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Explode each ``body`` into rows with ``row_no``, ``line`` and the header as ``opening``.

    The header is also emitted as row 0, so it is preserved for files with no data lines.
    """
    other_cols = files_df.drop("body").columns
    split_df = files_df.withColumn("lines", split("body", _LINE_END))
    header = lit(None).cast("string")
    candidate_lines = col("lines")
    if line_format.is_opening:
        header_pos = array_position(transform("lines", line_format.is_opening), True)
        split_df = split_df.withColumn("start", nullifzero(header_pos.cast("int")))
        header = element_at("lines", col("start"))
        candidate_lines = F.slice("lines", col("start") + 1, size("lines"))
    output_lines = array_prepend(
        F.filter(candidate_lines, line_format.is_data), col("opening")
    )
    exploded_lines = posexplode(output_lines).alias("row_no", "line")
    numbered_df = split_df.withColumn("opening", header).select(
        *other_cols, "opening", exploded_lines
    )
    return numbered_df.filter(col("line").isNotNull())


def scan_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``block`` offset and ``serial``.

    ``serial`` values are consecutive within a block.
    """
    text_df = spark.read.options(pathGlobFilter=pattern, lineSep="\n").text(path)
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``line_no`` within each file using cumulative line counts per block."""
    lines_df = materialize(scanned_df)
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offset = last_line_no - col("last_serial")
    offsets_df = blocks_df.select("file_name", "block", offset.alias("shift"))
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def extract_data_lines_from_blocks(
    blocks_df: DataFrame, line_format: LineFormat
) -> DataFrame:
    """Extract data lines from ``Listing.line_blocks`` output, as in ``extract_data_lines``."""
    exploded_lines = posexplode(split("body", _LINE_END)).alias("serial", "line")
    line = col("line")
    lines_df = number_lines(blocks_df.select("file_name", "block", exploded_lines))
    is_row = line_format.is_data(line)
    row_no = col("ordinal").cast("int")
    if line_format.is_opening:
        headers_df = (
            lines_df.filter(line_format.is_opening(line))
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("start"),
                min_by(line, "line_no").alias("opening"),
            )
        )
        lines_df = skew_safe_join(lines_df, headers_df, ["file_name"])
        offset = col("line_no") - col("start")
        is_row = (offset == 0) | (offset > 0) & is_row
        row_no = row_no - 1
    else:
        lines_df = lines_df.withColumn("opening", lit(None).cast("string"))
    ranked_df = rank_duplicates(lines_df.filter(is_row), ["file_name"], ["line_no"])
    return ranked_df.select("file_name", "opening", row_no.alias("row_no"), line)
