"""Suffix sorting by prefix doubling, up to a threshold length.

Suffixes are first ranked by a short prefix. The rank of a prefix twice as long is derived from a
pair of ranks: those of its left and right halves. Each pass sorts these pairs in Spark and re-ranks
them. A suffix with a unique rank is discarded, since no longer string containing its prefix can
repeat (the discarding technique from Dementiev et al., "Better External Memory Suffix Array
Construction"). Iteration stops at the threshold, or when all suffixes are unique.

Rows are sorted by key and then position, so even a heavily skewed key is spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from stillroom.llm.arrays import run_start_mask
from stillroom.llm.tasks import Batches, Columns, map_partitions, eager_shuffle_cleanup
from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import LoopCheckpointer


def find_repeated_suffixes(
    excerpts: DataFrame, threshold: int, seed_bytes: int = 32
) -> DataFrame:
    """Return ``doc_id`` and ``position`` of suffixes whose first ``threshold`` bytes occur earlier.

    Each row of ``excerpts`` specifies the suffixes to sort: ``windows`` consecutive positions from
    ``start`` in ``doc_id``. Its ``content`` spans from ``start`` to ``threshold`` bytes past the
    last of those positions. The initial sort compares at most ``seed_bytes`` bytes.
    """
    lengths = prefix_lengths(threshold, seed_bytes)
    checkpointer = LoopCheckpointer()
    ranked = _rank_suffixes(
        _build_seed_prefixes(excerpts, lengths), ["prefix"], checkpointer
    )
    for prev_length, length in pairwise(lengths):
        if ranked.isEmpty():
            break
        ranked = _rank_suffixes(
            _pair_ranks(ranked, length - prev_length, length),
            ["left", "right"],
            checkpointer,
        )
    return ranked.filter(~col("is_first")).select("doc_id", "position")


def prefix_lengths(threshold: int, seed_bytes: int) -> list[int]:
    """Return the prefix length for each pass, at most doubling each time, e.g. 25, 50, 100."""
    lengths = [threshold]
    while lengths[0] > seed_bytes:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return lengths


def _build_seed_prefixes(excerpts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Extract the initial ``prefix`` at each position whose rank is needed by any pass.

    ``reach`` is the maximum prefix length for which the position is needed.
    """
    offset = col("offset")
    windows = col("windows")
    shifts, reach_exprs = {0}, []
    for length, shorter_length in pairwise([*reversed(lengths), 0]):
        is_needed = reduce(
            or_, (offset.between(n, windows + n - 1) for n in sorted(shifts))
        )
        reach_exprs.append(when(is_needed, length))
        shifts |= {shift + length - shorter_length for shift in shifts}
    offsets = sequence(lit(0), octet_length("content") - lengths[0])
    seeds = excerpts.select("*", explode(offsets).alias("offset")).select(
        substring("content", offset + 1, lengths[0]).alias("prefix"),
        "doc_id",
        (col("start") + offset).alias("position"),
        coalesce(*reach_exprs).alias("reach"),
    )
    return seeds.filter(col("reach").isNotNull())


def _pair_ranks(ranked: DataFrame, shift: int, length: int) -> DataFrame:
    """Pair the rank at each position needed for ``length`` with the rank ``shift`` bytes ahead."""
    left_ranks = ranked.filter(col("reach") >= length).select(
        "doc_id", "position", "reach", col("rank").alias("left")
    )
    right_ranks = ranked.select(
        "doc_id",
        (col("position") - shift).alias("position"),
        col("rank").alias("right"),
    )
    # Overlapping excerpts can duplicate a position. Grouping deduplicates it; a join would not.
    grouped = left_ranks.unionByName(right_ranks, allowMissingColumns=True).groupBy(
        "doc_id", "position"
    )
    pairs = grouped.agg(
        *(F.max(name).alias(name) for name in ("reach", "left", "right"))
    )
    return pairs.dropna()


def _rank_suffixes(
    suffixes: DataFrame, key_cols: Sequence[str], checkpointer: LoopCheckpointer
) -> DataFrame:
    """Sort by ``key_cols``, give equal keys the ``rank`` of their first row, and drop unique keys.

    Each sorted batch is ranked independently. Its first and last keys may span batch boundaries, so
    those rows retain their key in ``open_key`` and are then assigned that key's minimum rank.
    """
    key_type = pa.struct(
        {name: to_arrow_type(suffixes.schema[name].dataType) for name in key_cols}
    )
    passthrough_fields = {
        "doc_id": pa.int64(),
        "position": pa.int32(),
        "reach": pa.int32(),
    }
    schema = pa.schema(
        passthrough_fields
        | {"rank": pa.int64(), "is_first": pa.bool_(), "open_key": key_type}
    )

    def rank_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_first = run_start_mask(*batch.select(key_cols).columns)
            group_idx = np.cumsum(is_first) - 1
            is_boundary = (group_idx == 0) | (group_idx == group_idx[-1])
            keep_mask = is_boundary | (np.bincount(group_idx) > 1)[group_idx]
            rows = batch.filter(keep_mask)
            yield {
                **{name: rows[name] for name in passthrough_fields},
                "rank": batch["row"].to_numpy()[is_first][group_idx[keep_mask]],
                "is_first": is_first[keep_mask],
                "open_key": _null_unless(
                    is_boundary[keep_mask], rows.select(key_cols).to_struct_array()
                ),
            }

    ordered = suffixes.orderBy(*key_cols, "doc_id", "position")
    with_row_ids = ordered.withColumn("row", monotonically_increasing_id())
    with eager_shuffle_cleanup(suffixes.sparkSession):
        ranked = checkpointer.advance(
            map_partitions(with_row_ids, rank_batches, schema)
        )
    is_boundary = col("open_key").isNotNull()
    return (
        ranked.filter(~is_boundary)
        .unionByName(_resolve_boundary_ranks(ranked.filter(is_boundary)))
        .drop("open_key")
    )


def _resolve_boundary_ranks(boundary_rows: DataFrame) -> DataFrame:
    min_ranks = boundary_rows.groupBy("open_key").agg(F.min("rank").alias("lowest"))
    corrected_cols: dict[str, Column] = {
        "is_first": col("is_first") & (col("rank") == col("lowest")),
        "rank": col("lowest"),
    }
    return (
        skew_safe_join(boundary_rows, min_ranks, ["open_key"], "inner")
        .withColumns(corrected_cols)
        .drop("lowest")
    )


def _null_unless(keep_mask: np.ndarray, values: pa.Array) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=~keep_mask))
