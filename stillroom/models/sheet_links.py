"""Propose links from sheet rows to catalog flavors using a matcher trained on existing data.

Training pairs come from links, which pair a feed record's name with a catalog flavor's, and from
stock codes, which pair names across a vendor's sheets. Both run as labelled matching tasks
alongside the unlabelled sheet row task, so training candidates resemble those being scored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, lit, min_by, struct

from stillroom.functions.text import tokenize_name, null_if_empty
from stillroom.models.holdout import report_evaluation
from stillroom.models.name_matcher import QUERY_KEY, evaluate_matches, match_queries
from stillroom.operators.cells import clean_cells
from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import (
    get_first_per_key,
    skew_safe_join,
    union_by_name,
    drop_nulls,
)
from stillroom.operators.links import filter_supplier_links, with_vendor_code
from stillroom.schemas import FEED_SUPPLIER
from stillroom.scratch import materialize, save_table, save_tables
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_table


class MatchingTask(NamedTuple):
    queries: DataFrame
    targets: DataFrame


def learn_name_matcher(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Propose a catalog flavor for each sheet row whose best match scores at least ``min_score``.

    Reports holdout precision and recall for the model and a name key equality baseline.
    """
    catalog = read_catalog(spark, data_dir)
    sheet_rows = clean_cells(read_table(spark, data_dir, "sheet_rows"), ["name", "sku"])
    sources = {
        "flavors": with_vendor_code(
            catalog.flavor.drop("slug", "density"), catalog.vendor
        ),
        "rows": sheet_rows.select("row_id", "vendor_code", "name", "sku"),
        "records": read_table(spark, data_dir, "flavor_feed").select("mix_sid", "name"),
    }
    normalised = {name: _with_normalised_name(table) for name, table in sources.items()}
    flavors, sheets, feed_records = save_tables(normalised).values()

    unlabelled = sheets.withColumn("truth", lit(None).cast("string"))
    tasks = [
        _build_link_task(feed_records, flavors, catalog.flavor_identifier),
        _build_stock_code_task(sheets),
        _build_task("sheet", "vendor_code", unlabelled, flavors),
    ]
    queries = union_by_name(task.queries for task in tasks)
    targets = union_by_name(task.targets for task in tasks)
    matches = materialize(match_queries(queries, targets))
    report_evaluation(evaluate_matches(matches, min_score), output)
    accepted = matches.filter(col("score") >= min_score)
    return save_table(
        "proposed_links", _build_proposals(sheets, flavors, accepted), output
    )


def _build_link_task(
    feed_records: DataFrame, flavors: DataFrame, links: DataFrame
) -> MatchingTask:
    """Build a labelled task that matches feed records to their linked flavors, scoped by vendor."""
    grouped_links = filter_supplier_links(links, FEED_SUPPLIER).groupBy(
        col("identifier").alias("mix_sid")
    )
    ground_truth = flavors.select("id", "vendor_id", col("plain").alias("truth"))
    linked_flavors = skew_safe_join(
        grouped_links.agg(F.min("flavor_id").alias("id")), ground_truth, ["id"], "inner"
    )
    return _build_task(
        "link",
        "vendor_id",
        skew_safe_join(feed_records, linked_flavors, ["mix_sid"], "inner"),
        flavors,
    )


def _build_stock_code_task(sheets: DataFrame) -> MatchingTask:
    """Build a labelled task that matches each SKU's later rows to its first, scoped by vendor."""
    sku_key = ["vendor_code", "sku"]
    first_rows = get_first_per_key(drop_nulls(sheets, sku_key), sku_key, ["row_id"])
    ground_truth = first_rows.select(
        *sku_key, col("row_id").alias("first_id"), col("plain").alias("truth")
    )
    later_rows = skew_safe_join(sheets, ground_truth, sku_key, "inner").filter(
        col("row_id") != col("first_id")
    )
    return _build_task("sku", "vendor_code", later_rows, first_rows)


def _build_task(
    task_name: str, scope_column: str, query_rows: DataFrame, target_rows: DataFrame
) -> MatchingTask:
    """Build a task with one query per scope and normalised name.

    If a query has several ground truth values, prefer an exact match, then the first alphabetically.
    """
    scope = _build_scope_key(task_name, scope_column)
    normalised_name = col("plain")
    truth = min_by("truth", struct(col("truth") != normalised_name, "truth")).alias(
        "truth"
    )
    queries = query_rows.groupBy(scope, normalised_name.alias("query")).agg(truth)
    return MatchingTask(
        queries, target_rows.select(scope, normalised_name.alias("target"))
    )


def _build_proposals(
    sheets: DataFrame, flavors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join each matched sheet row to its vendor's lowest-ID flavor with the target name."""
    target_flavors = get_first_per_key(
        flavors, ["vendor_code", "plain"], ["id"]
    ).select(
        "vendor_code",
        col("plain").alias("target"),
        col("id").alias("flavor_id"),
        col("name").alias("catalog_name"),
    )
    queries = sheets.select(
        "*", _build_scope_key("sheet", "vendor_code"), col("plain").alias("query")
    )
    return skew_safe_join(
        skew_safe_join(queries, matches, QUERY_KEY, "inner"),
        target_flavors,
        ["vendor_code", "target"],
    ).select("row_id", "vendor_code", "name", "flavor_id", "catalog_name", "score")


def _with_normalised_name(df: DataFrame) -> DataFrame:
    normalised_name = null_if_empty(array_join(tokenize_name("name"), " "))
    return drop_nulls(
        with_columns_no_pushdown(df, {"plain": normalised_name}), ["plain"]
    )


def _build_scope_key(task_name: str, scope_column: str) -> Column:
    return concat(lit(f"{task_name}:"), col(scope_column).cast("string")).alias("scope")
