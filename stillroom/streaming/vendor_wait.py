"""Buffer confirmed flavors until their vendor record has landed.

A stream-stream join would put all pending flavors of a large vendor in one state partition, and its
watermark would drop out-of-order records. This job instead stores state in tables and uses batch
joins. A flavor is re-evaluated whenever an earlier record for its vendor is read, so the result
depends only on landing times and not on processing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.operators.staging import filter_confirmed, project_flavors
from stillroom.schemas import FEED_ORDER
from stillroom.scratch import materialize, scratch_folder
from stillroom.sources.tables import stream_table
from stillroom.streaming.sinks import Changes, StreamStore, StreamTable

MAX_WAIT = "24 hours"

VENDORS = StreamTable(
    "vendors",
    "vendor_identifier string, "
    "vendor struct<landed_at: timestamp_ntz, src_file: string, src_pos: int, name: string>",
    key=("vendor_identifier",),
)
_DECISION_SCHEMA = (
    "src_file string, src_pos int, identifier string, vendor_identifier string, "
    "landed_at timestamp_ntz, status string, released_at timestamp_ntz, vendor_name string"
)
RELEASED = StreamTable("released", _DECISION_SCHEMA, key=FEED_ORDER)
TIMED_OUT = StreamTable(
    "timed_out", _DECISION_SCHEMA, key=FEED_ORDER, holds="status = 'timed_out'"
)

_FLAVOR_COLUMNS = (*FEED_ORDER, "identifier", "vendor_identifier", "landed_at")


def stream_vendor_wait(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Release flavors whose vendor landed at most a day after them, and time out the rest.

    Each batch upserts into the ``released`` and ``timed_out`` tables. Pending flavors are reported
    as timed out and move to ``released`` if a later batch releases them.
    """
    store = StreamStore(spark, output or scratch_folder(spark, "vendor-wait"))
    flavor_feed = stream_table(spark, data_dir, "flavor_feed", files_per_batch)
    vendor_feed = stream_table(spark, data_dir, "vendor_feed", files_per_batch)
    flavors = filter_confirmed(project_flavors(flavor_feed)).select(*_FLAVOR_COLUMNS)
    vendors = drop_nulls(vendor_feed, ["mix_sid"]).select(
        col("mix_sid").alias("vendor_identifier"),
        struct("landed_at", *FEED_ORDER, "name").alias("vendor"),
    )
    store.consume(
        union_by_name([flavors, vendors]),
        lambda batch: _process_batch(store, materialize(batch)),
    )
    return store.read(RELEASED).unionByName(store.read(TIMED_OUT)).drop("landed_at")


def assign_flavor_status(flavors: DataFrame, vendors: DataFrame) -> DataFrame:
    """Assign each flavor a ``status`` based on its vendor's earliest known record."""
    landed_at = col("landed_at")
    vendor = col("vendor")
    within_timeout = vendor["landed_at"] <= landed_at + expr(f"interval {MAX_WAIT}")
    status_rules = {"ready": vendor["landed_at"] <= landed_at, "waited": within_timeout}
    return skew_safe_join(flavors, vendors, ["vendor_identifier"]).select(
        *flavors.columns,
        first_matching_label(status_rules, otherwise="timed_out").alias("status"),
        when(within_timeout, greatest(landed_at, vendor["landed_at"])).alias(
            "released_at"
        ),
        when(within_timeout, vendor["name"]).alias("vendor_name"),
    )


def _process_batch(store: StreamStore, batch: DataFrame) -> Changes:
    """Evaluate new flavors and re-evaluate those whose vendor has a new earliest record.

    A vendor's first record can only release flavors, so already released flavors are read only
    when an earlier record arrives for a known vendor.
    """
    join_key = ["vendor_identifier"]
    batch_keys = materialize(batch.select(join_key).distinct())
    known_vendors = skew_safe_join(
        store.history(VENDORS), batch_keys, join_key, "left_semi"
    )
    vendor_records = union_by_name(
        [
            known_vendors.withColumn("known", col("vendor")),
            drop_nulls(batch, ["vendor"]),
        ]
    )
    min_exprs = [F.min(column).alias(column) for column in ("vendor", "known")]
    earliest = materialize(vendor_records.groupBy(join_key).agg(*min_exprs))
    is_new = col("known").isNull()
    is_earlier = col("vendor") < col("known")
    changed_vendors = earliest.filter(is_new | is_earlier).drop("known")
    n_new, n_earlier = earliest.agg(count_if(is_new), count_if(is_earlier)).first()

    flavor_dfs = [
        batch.filter(col("vendor").isNull()).withColumn("was_held", lit(False))
    ]
    for table, is_affected in [(TIMED_OUT, n_new or n_earlier), (RELEASED, n_earlier)]:
        if is_affected:
            stored = skew_safe_join(
                store.history(table), changed_vendors, join_key, "left_semi"
            )
            flavor_dfs.append(stored.withColumn("was_held", lit(table is TIMED_OUT)))
    deduplicated = (
        union_by_name(flavor_dfs)
        .groupBy(*_FLAVOR_COLUMNS)
        .agg(bool_or("was_held").alias("was_held"))
    )
    evaluated = materialize(assign_flavor_status(deduplicated, earliest))
    is_timed_out = expr(TIMED_OUT.holds)
    return {
        VENDORS: changed_vendors,
        RELEASED: evaluated.filter(~is_timed_out).drop("was_held"),
        TIMED_OUT: evaluated.filter(is_timed_out | col("was_held")).drop("was_held"),
    }
