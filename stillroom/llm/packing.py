"""Pack examples into training sequences under multiple capacity constraints.

Each sequence has limits on its tokens, segments and loss tokens. Each chunk of an example is a
demand vector over these three dimensions and is assigned with the dot-product heuristic from
Panigrahy et al., "Heuristics for Vector Bin Packing": among the chunks that still fit, choose the
one whose demand has the largest dot product with the remaining capacity.

The steps are ``split_examples``, ``assign_sequences`` and ``build_sequences``.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stillroom.llm.corpus import bind_once, temp_column_name
from stillroom.llm.tokenization import ID_TYPE
from stillroom.scratch import materialize
from stillroom.shipping import ship_package

_ID_BYTES = ID_TYPE.itemsize
# The low bits of a sequence ID hold the sequence's index within its pool.
_SEQUENCE_BITS = 24


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def split_examples(
    examples_df: DataFrame, limits: SequenceLimits, prompt_tokens_col: str | None = None
) -> DataFrame:
    """Split each example's ``ids`` into chunks that each fit in an empty sequence.

    ``prompt_tokens_col`` names the column with the number of leading tokens masked from the loss.
    If it is omitted or the value is null, no tokens are masked. Examples that fit are not split,
    and those with null or empty ``ids`` produce no chunks.
    Returns ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens`` and ``loss_tokens``.
    """
    prompt_tokens = (
        greatest(col(prompt_tokens_col), lit(0)) if prompt_tokens_col else lit(0)
    )
    doc_tokens = (octet_length("ids") / _ID_BYTES).cast("long")
    chunk_size = when(
        doc_tokens - prompt_tokens <= limits.loss_tokens, limits.tokens
    ).otherwise(min(limits.tokens, limits.loss_tokens))
    starts = when(
        doc_tokens > 0, sequence(lit(0), doc_tokens - 1, chunk_size.cast("long"))
    )
    sized_df = examples_df.select(
        "doc_id",
        "ids",
        doc_tokens.alias("doc_tokens"),
        prompt_tokens.alias("prompt"),
        chunk_size.alias("step"),
        starts.alias("starts"),
    )

    def split_ids(ids: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_ids = substring(ids, start * _ID_BYTES + 1, col("step") * _ID_BYTES)
            return struct(start.alias("start"), chunk_ids.alias("ids"))

        return transform("starts", build_chunk)

    exploded_chunks = inline(bind_once(col("ids"), split_ids))
    chunks_df = sized_df.select(
        "doc_id", "doc_tokens", "prompt", "step", exploded_chunks
    )
    start = col("start")
    end = least(start + col("step"), "doc_tokens")
    return chunks_df.select(
        "doc_id",
        "start",
        (end - start).alias("length"),
        "ids",
        "doc_tokens",
        (end - least(end, greatest("start", "prompt"))).alias("loss_tokens"),
    )


def assign_sequences(
    chunks_df: DataFrame, limits: SequenceLimits, pool_size: int = 2048
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Chunks are hash-partitioned by ``doc_id`` and ``start`` into pools of about ``pool_size`` rows,
    which are packed independently. Ties are broken by those two columns, so the result does not
    depend on input partitioning. Every row is assigned exactly once, including duplicates. Other
    columns are passed through; drop ``ids`` first to plan the packing without shuffling tokens.
    """
    pool_col = temp_column_name()
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset"))
    n_pools = max(math.ceil(materialized_df.count() / pool_size), 1)

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequence_ids, offsets = fill_sequences(
            table["length"].to_numpy(), table["loss_tokens"].to_numpy(), limits
        )
        sequence_ids += table[pool_col][0].as_py() << _SEQUENCE_BITS
        assigned_table = table.drop_columns(pool_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return assigned_table.append_column("offset", [offsets])

    ship_package(chunks_df.sparkSession)
    schema = StructType(
        [*materialized_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    pooled_df = materialized_df.withColumn(
        pool_col, pmod(xxhash64("doc_id", "start"), lit(n_pools))
    )
    return pooled_df.groupBy(pool_col).applyInArrow(pack_pool, schema)


def fill_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack a single pool and return each chunk's sequence index and offset."""
    capacity = np.array(astuple(limits), float)
    demands = np.stack([lengths, np.ones(len(lengths)), loss_tokens])
    if not (demands <= capacity[:, None]).all():
        raise ValueError(
            "A piece does not fit an empty sequence; cut it under the same limits."
        )
    # Dividing by the squared limits normalizes both the demand and the remaining capacity.
    weighted_demands = demands / capacity[:, None] ** 2
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    unassigned = np.ones(len(lengths), bool)
    sequence_id = 0
    remaining = capacity
    for _ in lengths:
        fits = unassigned & (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            fits = unassigned
            sequence_id = sequence_id + 1
            remaining = capacity
        best = (remaining @ weighted_demands * fits).argmax()
        sequence_ids[best], offsets[best], unassigned[best] = (
            sequence_id,
            limits.tokens - remaining[0],
            False,
        )
        remaining = remaining - demands[:, best]
    return sequence_ids, offsets


def build_sequences(
    assigned_df: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and ``segments``.

    Sequences are padded to the token limit unless their length is a power of two. Each segment has
    a ``doc_id``, ``offset`` and ``length``; its last ``loss_tokens`` tokens contribute to the loss.
    """
    chunk = struct("offset", "doc_id", "length", "loss_tokens", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_bytes = lit(np.full(limits.tokens, pad_id, ID_TYPE).tobytes())
    padding = substring(
        pad_bytes, 1, _padding_length(col("n_tokens"), limits) * _ID_BYTES
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences_df.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "segments"
        ),
    )


def _padding_length(n_tokens: Column, limits: SequenceLimits) -> Column:
    return when(bit_count(n_tokens) == 1, 0).otherwise(limits.tokens - n_tokens)
