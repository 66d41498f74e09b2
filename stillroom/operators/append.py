"""Append vendors with source-assigned ids, without matching or linking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import mark_conflicts
from stillroom.schemas import FEED_ORDER, MAX_CODE_LENGTH, MAX_TEXT_LENGTH


def classify_vendor_appends(records: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add each record's ``outcome``: no_id, invalid, exists, repeat or inserted.

    An invalid record does not reserve its id, so a later valid record with that id is inserted.
    """
    is_valid = (length("name") <= MAX_TEXT_LENGTH) & (length("code") <= MAX_CODE_LENGTH)
    candidates = records.withColumn("claimed_id", when(is_valid, col("id")))
    existing_ids = vendors.select(col("id").alias("claimed_id"))
    reject_reason = first_matching_label(
        {"no_id": col("id").isNull(), "invalid": col("claimed_id").isNull()},
        otherwise=None,
    )
    return mark_conflicts(candidates, existing_ids, ["claimed_id"], FEED_ORDER).select(
        *records.columns,
        coalesce(reject_reason, "conflict", lit("inserted")).alias("outcome"),
    )
