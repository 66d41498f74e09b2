"""Jobs that extract and rank the product pairings recommended in vendors' tasting notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillroom.operators.centrality import page_rank
from stillroom.operators.mentions import find_mentions, extract_tasting_notes
from stillroom.sources.tables import read_table


def description_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of the same vendor's other products in each product's tasting notes.

    A mention indicates a recommended pairing. Only whole words match, ignoring case and the
    punctuation between them.
    """
    return find_mentions(
        extract_tasting_notes(read_table(spark, data_dir, "sheet_rows"))
    )


def pairing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's products by PageRank over the mentions in its tasting notes.

    A high score means the product is a recommended pairing for much of the vendor's range. Each
    vendor's scores sum to 1.
    """
    notes = extract_tasting_notes(read_table(spark, data_dir, "sheet_rows"))
    products = notes.select("vendor_code", "product").distinct().toDF("graph", "node")
    mentions = find_mentions(notes).drop("descriptions").toDF("graph", "node", "target")
    return page_rank(products, mentions).toDF(
        "vendor_code", "product", "score", "mentioned_by"
    )
