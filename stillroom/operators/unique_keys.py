"""Find the rows that would violate any of several unique keys if inserted sequentially.

A row is skipped if an existing row or an earlier *inserted* row shares one of its keys. A skipped
row blocks nothing, so with two keys each decision can depend on the previous one, in chains of any
length. Keeping the first row per key works for a single key, but would skip too many rows here.

Only rows with a conflicting key are processed. They are range-partitioned in insert order, and a
task scans each partition. It resolves every row whose conflicts lie within that partition and
leaves the rest pending for the next pass. Conflicting rows match on the parts common to all keys,
such as the vendor, so rows are partitioned by those first and one pass is usually enough. Once a
hot key is taken, its remaining conflicts are resolved with a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.scratch import materialize
from stillroom.shipping import ship_package

# Approximate number of claims (one per row and key) that a task scans and tracks in memory.
CLAIMS_PER_SLICE = 200_000

_PART = re.compile(r"lower\((\w+)\)|(\w+)")
_FREE, _OPEN, _TAKEN = range(3)


@dataclass(frozen=True)
class UniqueKey:
    """A named unique key. Each of ``parts`` is a column, or ``lower(column)`` to ignore case."""

    name: str
    parts: tuple[str, ...]

    def __post_init__(self) -> None:
        if not (self.name and self.parts and all(map(_PART.fullmatch, self.parts))):
            raise ValueError(
                f"A unique key needs a name, and columns or lower(column): {self}"
            )

    @classmethod
    def parse(cls, text: str) -> UniqueKey:
        """Read a key written like ``name=vendor_id,lower(name)``."""
        name, _, parts = text.partition("=")
        return cls(name.strip(), tuple(part.strip() for part in parts.split(",")))

    @property
    def columns(self) -> set[str]:
        return {"".join(_PART.fullmatch(part).groups("")) for part in self.parts}

    def value(self) -> Column:
        """Encode the key's name and values as JSON; null if any value is, so it never conflicts."""
        values = array(
            lit(self.name), *(expr(part).cast("string") for part in self.parts)
        )
        return when(forall(values, isnotnull), to_json(values))


def find_conflicts(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[UniqueKey],
    order_by: Sequence[str],
    label: str = "identifier",
) -> DataFrame:
    """Return the rows that an insert into ``target`` must skip. ``label`` must be unique per row.

    Adds ``broken_keys`` (comma-separated names of all violated keys), ``blocker_id`` (the lowest
    conflicting ``id`` in the target) and ``blocker_<label>`` (the first conflicting row inserted
    earlier). Duplicate keys already in the target are left unchanged.
    """
    common_parts = [
        expr(part) for part in keys[0].parts if all(part in key.parts for key in keys)
    ]
    scope = [part.alias(f"scope_{index}") for index, part in enumerate(common_parts)]
    position = struct(*scope, *order_by, col(label).alias("label")).alias("position")
    claims = _build_key_claims(rows, keys, position)
    existing = _build_key_claims(target, keys, col("id"))

    by_key = union_by_name([claims, existing]).groupBy("key")
    key_stats = by_key.agg(
        F.min("id").alias("blocker_id"), count("position").alias("claims")
    )
    has_conflict = col("claims") > when(col("blocker_id").isNull(), 1).otherwise(0)
    conflicting = materialize(
        skew_safe_join(claims, key_stats.filter(has_conflict), ["key"], "inner")
    )
    granted = _resolve_claims_in_order(
        _exclude_rejected_rows(conflicting, drop_nulls(conflicting, ["blocker_id"]))
    )

    earlier_winner = when(col("winner") < col("position"), col("winner"))
    resolved = skew_safe_join(
        conflicting, granted.toDF("winner", "key"), ["key"]
    ).withColumn("winner", earlier_winner)
    key_names = lit([key.name for key in keys])
    violated_keys = transform(
        sort_array(collect_list("key_no")), lambda n: get(key_names, n)
    )
    reasons = (
        resolved.dropna(how="all", subset=["blocker_id", "winner"])
        .groupBy(col("position.label").alias(label))
        .agg(
            array_join(violated_keys, ",").alias("broken_keys"),
            F.min("blocker_id").alias("blocker_id"),
            F.min("winner")["label"].alias(f"blocker_{label}"),
        )
    )
    return rows.join(reasons, label)


def _build_key_claims(
    rows: DataFrame, keys: Sequence[UniqueKey], row_id: Column
) -> DataFrame:
    values = posexplode(array([key.value() for key in keys])).alias("key_no", "key")
    return drop_nulls(rows.select(row_id, values), ["key"])


def _exclude_rejected_rows(claims: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the claims of rows that have no rejected claim."""
    return claims.select("position", "key").join(
        rejected.select("position"), "position", "left_anti"
    )


def _resolve_claims_in_order(claims: DataFrame) -> DataFrame:
    """Return the claims of the inserted rows. Each pass resolves at least its first partition."""
    schema = StructType([*claims.schema, *StructType.fromDDL("is_granted boolean")])
    arrow_schema = to_arrow_schema(schema)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = _resolve_slice_claims(
            claim for batch in batches for claim in batch.to_pylist()
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    ship_package(claims.sparkSession)
    granted = [claims.limit(0)]
    claims = materialize(claims)
    while claim_count := claims.count():
        first_positions = claims.groupBy("key").agg(F.min("position").alias("first"))
        is_first = (col("position") == col("first")).alias("is_first")
        flagged = skew_safe_join(claims, first_positions, ["key"]).select(
            "position", "key", is_first
        )
        partitioned = flagged.repartitionByRange(
            claim_count // CLAIMS_PER_SLICE + 1, "position"
        )
        decisions = materialize(
            partitioned.sortWithinPartitions("position").mapInArrow(
                resolve_partition, schema
            )
        )
        granted.append(decisions.filter("is_granted").select("position", "key"))
        pending = decisions.filter("NOT is_granted")
        claims = materialize(
            _exclude_rejected_rows(
                pending, skew_safe_join(pending, granted[-1], ["key"], "semi")
            )
        )
    return union_by_name(granted)


def _resolve_slice_claims(claims: Iterator[dict]) -> Iterator[dict]:
    """Yield one partition's granted and pending claims, dropping the rejected ones.

    A key first claimed in an earlier partition may or may not be taken, so it starts as ``_OPEN``.
    """
    key_states: dict[str, int] = {}
    for _, grouped in groupby(claims, itemgetter("position")):
        row_claims = list(grouped)
        row_state = max(
            key_states.setdefault(c["key"], _FREE if c["is_first"] else _OPEN)
            for c in row_claims
        )
        if row_state != _TAKEN:
            for claim in row_claims:
                key_states[claim["key"]] = _TAKEN if row_state == _FREE else _OPEN
                yield {**claim, "is_granted": row_state == _FREE}
