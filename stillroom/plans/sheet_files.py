"""Jobs that read vendor sheet files and validate them against each other and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    regexp_replace,
    split,
    struct,
    when,
)

from stillroom.functions.rules import first_matching_label
from stillroom.functions.text import fold, trim_padding
from stillroom.operators.cells import clean_cells
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.links import with_vendor_code
from stillroom.schemas import SHEET_CELLS
from stillroom.scratch import save_partitioned_table, save_tables
from stillroom.sources.archives import restore_sheets
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.sheet_intake import take_in
from stillroom.sources.sheets import (
    DELIMITED,
    MARKDOWN,
    NAME_LIST,
    SheetFolder,
    parse_sheets,
)
from stillroom.sources.tables import read_table

# The scraper truncates a name at the first occurrence of any of these characters.
SCRAPER_STOP_CHARS = "(&,'-"


def read_delimited_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma- and tab-separated sheet files into string columns."""
    return restore_sheets(spark, data_dir, DELIMITED).read(DELIMITED)


def read_markdown_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables in the Markdown sheet files into string columns."""
    return restore_sheets(spark, data_dir, MARKDOWN).read(MARKDOWN)


def read_name_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the scraped name lists and write them, with scraper errors in a separate partition."""
    lines_df = restore_sheets(spark, data_dir, NAME_LIST).read(NAME_LIST)
    partition_expr = when(col("status") == "rejected", "rejected").otherwise("names")
    return save_partitioned_table("list_lines", lines_df, partition_expr, output)


def ingest_sheet_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each sheet file, inferring its vendor and layout from only its name and content."""
    unindexed_folder = SheetFolder(spark, restore_sheets(spark, data_dir).folder)
    return ingest_sheets(
        unindexed_folder, read_table(spark, data_dir, "vendor_directory"), output
    )


def ingest_sheets(
    sheet_folder: SheetFolder, vendor_directory_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Write ``table_rows``, ``list_rows`` and ``unrecognised_files``; return each file's status."""
    intake = take_in(sheet_folder, vendor_directory_df)
    tables = {"table_rows": intake.table_rows(), "list_rows": intake.list_rows()}
    save_tables({**tables, "unrecognised_files": intake.unrecognised()}, output)
    return intake.files


def verify_markdown_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delimited sheet and its Markdown copy contain the same rows.

    Cells are compared after cleaning. Row order is ignored, but duplicate counts must match. The
    status is ``in_sync``, ``outdated`` or ``no_twin``.
    """
    file_name = col("file_name")
    files_df = read_table(spark, data_dir, "sheet_files").filter(
        file_name.rlike(r"\.csv(\.md)?\z")
    )
    is_markdown = file_name.endswith(".md")
    csv_name = regexp_replace(file_name, r"\.md\z", "").alias("file_name")
    sheets_df = files_df.groupBy(csv_name).agg(
        bool_or(~is_markdown).alias("has_csv"), bool_or(is_markdown).alias("has_twin")
    )

    raw_df = union_by_name(
        [parse_sheets(files_df, DELIMITED), parse_sheets(files_df, MARKDOWN)]
    )
    cleaned_df = clean_cells(raw_df, SHEET_CELLS)
    row_counts_df = cleaned_df.groupBy(csv_name, *SHEET_CELLS).agg(
        count_if(~is_markdown).alias("in_csv"), count_if(is_markdown).alias("in_twin")
    )
    count_diff = col("in_csv") - col("in_twin")
    count_exprs = {
        "csv_rows": col("in_csv"),
        "twin_rows": col("in_twin"),
        "only_in_csv": greatest(count_diff, lit(0)),
        "only_in_twin": greatest(-count_diff, lit(0)),
    }
    totals_df = row_counts_df.groupBy("file_name").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )

    is_outdated = col("only_in_csv") + col("only_in_twin") > 0
    status = first_matching_label(
        {"no_twin": ~col("has_twin"), "outdated": is_outdated}, "in_sync"
    )
    summary_df = (
        sheets_df.filter("has_csv").join(totals_df, "file_name", "left").fillna(0)
    )
    return summary_df.select("file_name", status.alias("status"), *count_exprs)


def resolve_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scraped name to its vendor's flavors by full or scraper-truncated name.

    A full match (``whole``) takes precedence over a truncated one (``cut``). ``flavor_id`` and
    ``catalog_name`` are set only when there is exactly one candidate.
    """
    lines_df = parse_sheets(read_table(spark, data_dir, "sheet_files"), NAME_LIST)
    scraped_df = drop_nulls(lines_df, ["name"]).select("vendor_code", "name").distinct()
    catalog = read_catalog(spark, data_dir)
    flavors_df = with_vendor_code(drop_nulls(catalog.flavor, ["name"]), catalog.vendor)
    candidates_df = flavors_df.withColumn("whole", fold("name"))
    truncated_name = trim_padding(split("whole", f"[{SCRAPER_STOP_CHARS}]", 2)[0])
    variants_df = candidates_df.select(
        "*", explode(array_distinct(array("whole", truncated_name))).alias("form")
    )
    is_full_name = col("form") == col("whole")
    matches_df = variants_df.groupBy("vendor_code", "form").agg(
        coalesce(
            _aggregate_matches("whole", is_full_name),
            _aggregate_matches("cut", ~is_full_name),
        ).alias("match")
    )
    unique_match = when(col("match.candidates") == 1, col("match.flavor"))
    return skew_safe_join(
        scraped_df.withColumn("form", fold("name")), matches_df, ["vendor_code", "form"]
    ).select(
        "vendor_code",
        "name",
        coalesce("match.status", lit("unknown")).alias("status"),
        coalesce("match.candidates", lit(0)).alias("candidates"),
        unique_match["id"].alias("flavor_id"),
        unique_match["name"].alias("catalog_name"),
    )


def _aggregate_matches(status: str, condition: Column) -> Column:
    """Aggregate the flavors that satisfy ``condition`` into a match struct, or null if none do."""
    candidate_count = count_if(condition)
    first_flavor = F.min(when(condition, struct("id", "name")))
    fields = [
        lit(status).alias("status"),
        candidate_count.alias("candidates"),
        first_flavor.alias("flavor"),
    ]
    return when(candidate_count > 0, struct(fields))
