"""Prefilter a large table during its scan to the rows that may match a small set of keys.

The keys are hashed into a blocked Bloom filter: a table of 64-bit words, in which each key sets
three bits of one word. There are at most ``2 ** SLOT_BITS`` words regardless of the key count, so
the filter can always be broadcast. It has no false negatives, and downstream exact joins ignore
the false positives. With ten million keys, the false positive rate is about 5%.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from stillroom.functions.bits import single_bit_mask

Key = Sequence[Column | str]

SLOT_BITS = 20
# Building the filter takes an extra pass, which only pays off above this table size ratio.
MIN_SIZE_RATIO = 4


def hash_keys(df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Return one ``hash`` per input row and key."""
    return df.select(explode(array([xxhash64(*key) for key in keys])).alias("hash"))


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[Key], key_hashes: DataFrame
) -> DataFrame:
    """Keep rows with any key in ``key_hashes`` (from ``hash_keys``), plus any false positives.

    ``df`` is not shuffled. Its keys must have the same types as the hashed keys.
    """
    probed, is_hit = _probe_bloom_filter(df, keys, key_hashes)
    return probed.filter(is_hit).select(df.columns)


def split_by_key_filter(
    df: DataFrame, column: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches with ``keys_df`` on ``column`` and definite non-matches.

    A join that only affects possible matches can then avoid shuffling the remaining rows.
    """
    typed_key = col(column).cast(df.schema[column].dataType)
    probed, is_hit = _probe_bloom_filter(
        df, [[column]], hash_keys(keys_df, [[typed_key]])
    )
    hits = probed.filter(is_hit)
    misses = probed.filter(~is_hit.eqNullSafe(True))
    return hits.select(df.columns), misses.select(df.columns)


def without(df: DataFrame, column: str, excluded: DataFrame) -> DataFrame:
    """Anti join prefiltered rows on ``column``. Spark would push a native one below the filter."""
    flags = excluded.select(column, lit(True).alias("_is_unwanted"))
    return (
        df.join(flags, column, "left").filter(isnull("_is_unwanted")).select(df.columns)
    )


def should_prefilter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` relative to ``keys_df`` justifies a filter."""
    return _estimate_size_bytes(df) > MIN_SIZE_RATIO * _estimate_size_bytes(keys_df)


def _probe_bloom_filter(
    df: DataFrame, keys: Sequence[Key], key_hashes: DataFrame
) -> tuple[DataFrame, Column]:
    slot, mask = _get_slot_and_mask(col("hash"))
    bloom_filter = key_hashes.groupBy(slot.alias("slot")).agg(bit_or(mask))
    probed, hit_conditions = df, []
    for index, key in enumerate(keys):
        slot, mask = _get_slot_and_mask(xxhash64(*key))
        aliases = f"_filter_slot_{index}", f"_filter_bits_{index}"
        probed = probed.join(
            broadcast(bloom_filter.toDF(*aliases)), slot == col(aliases[0]), "left"
        )
        hit_conditions.append(col(aliases[1]).bitwiseAND(mask) == mask)
    return probed, reduce(or_, hit_conditions)


def _get_slot_and_mask(key_hash: Column) -> tuple[Column, Column]:
    first, second, third = (
        single_bit_mask(shiftright(key_hash, n)) for n in (0, 6, 12)
    )
    return shiftrightunsigned(key_hash, 64 - SLOT_BITS), first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
