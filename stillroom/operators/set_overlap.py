"""Exact set similarity join that uses prefix filtering to limit candidate pairs.

Each set's members are sorted by ascending frequency. If two sets share n members, their first
shared member is followed by at least n - 1 others in both (Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Candidates are therefore generated from rare
members only. The most frequent members, which would pair nearly all sets, are used only to verify
candidates.

Sets that contain only frequent members would still form oversized blocks on their rarest member.
The same reasoning applies to the second shared member and every later one, so oversized blocks are
split further on those.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from stillroom.functions.bits import single_bit_mask
from stillroom.operators.keys import find_duplicate_keys, skew_safe_join, union_by_name
from stillroom.operators.numbering import assign_ids
from stillroom.scratch import materialize

# The 64-bit words of each set's bitmap signature, used to prune candidates before the shuffle.
_SUMMARY = ("word1", "word2", "word3", "word4")

# A block is oversized if it has more than this many pairs per row that splitting it would produce.
_CROWDED = 16

_PAIR = ["set_id_a", "set_id_b", "size_a", "size_b"]


def find_overlapping_sets(
    members: DataFrame, min_overlap: Fraction, min_shared: int = 1
) -> DataFrame:
    """Find set pairs with at least ``min_shared`` shared members and ``min_overlap`` similarity.

    Similarity is the Jaccard index. ``members`` has a non-null ``set_id`` and ``member`` per row;
    duplicates are ignored. Returns ``set_a`` (the smaller id), ``set_b``, ``size_a``, ``size_b``
    and ``shared``.
    """

    def get_required_overlap(size_a: Column, size_b: Column) -> Column:
        """Return the minimum intersection size for sets of these sizes."""
        jaccard_bound = _ceil_fraction(size_a + size_b, min_overlap / (1 + min_overlap))
        return greatest(lit(min_shared), jaccard_bound)

    ranked = _rank_members(materialize(members.select("set_id", "member").distinct()))
    size, max_shared = col("size"), col("reach")
    # Size filter: the smaller set's match is at least as large as it, and the larger set's match
    # is at least min_overlap times its size.
    slack = max_shared - get_required_overlap(size, _ceil_fraction(size, min_overlap))
    may_be_smaller = max_shared >= get_required_overlap(size, size)
    as_larger = _assign_blocks(ranked, slack, may_be_smaller, min_shared)
    as_smaller = as_larger.filter(may_be_smaller)
    required_overlap = get_required_overlap(col("size_a"), col("size_b"))
    overlap_counts = _count_shared_members(
        _candidates(as_smaller, as_larger, required_overlap), ranked
    )

    set_structs = [
        expr(f"struct(set_id_{side} AS id, size_{side} AS size)") for side in "ab"
    ]
    first = least(*set_structs)
    second = greatest(*set_structs)
    return overlap_counts.filter(col("shared") >= required_overlap).select(
        first["id"].alias("set_a"),
        second["id"].alias("set_b"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
        "shared",
    )


def _assign_blocks(
    ranked: DataFrame, slack: Column, may_be_smaller: Column, max_depth: int
) -> DataFrame:
    """Assign each set a ``block`` key for every possible sequence of first shared members.

    ``reach`` is the upper bound on the intersection size for that sequence, and ``slack`` is its
    margin over the required overlap. A block split is kept only if it reduces the number of
    candidate pairs, which it does not when the sets really are similar.
    """

    def get_prefix_members(depth: int) -> DataFrame:
        return ranked.withColumn("reach", col("remaining") + depth).filter(slack >= 0)

    pair_count = F.count("*").cast("double") * count_if(may_be_smaller)
    entries = (
        get_prefix_members(0).withColumn("block", xxhash64("member")).drop("member")
    )
    final_entries = []
    for depth in range(1, max_depth):
        block_costs = entries.groupBy("block").agg(
            pair_count.alias("pairs"), F.sum(slack + 1).alias("rows")
        )
        oversized_blocks = materialize(
            block_costs.filter(col("pairs") > _CROWDED * col("rows"))
        )
        if oversized_blocks.isEmpty():
            break
        parent_entries = skew_safe_join(
            entries, oversized_blocks, ["block"], "inner"
        ).select(
            "set_id",
            "pairs",
            col("block").alias("parent"),
            col("remaining").alias("behind"),
        )
        extended = skew_safe_join(
            get_prefix_members(depth), parent_entries, ["set_id"], "inner"
        ).filter("remaining < behind")
        child_entries = materialize(
            extended.withColumn("block", xxhash64("parent", "member"))
        )
        child_costs = child_entries.groupBy("parent", "pairs", "block").agg(
            pair_count.alias("left")
        )
        split_costs = child_costs.groupBy("parent", "pairs").agg(
            F.sum("left").alias("left")
        )
        blocks_to_split = materialize(
            split_costs.filter(col("left") < col("pairs")).select("parent")
        )
        final_entries.append(
            skew_safe_join(
                entries, blocks_to_split.toDF("block"), ["block"], "left_anti"
            )
        )
        entries = skew_safe_join(
            child_entries, blocks_to_split, ["parent"], "left_semi"
        ).select(entries.columns)
    return union_by_name([*final_entries, entries])


def _candidates(
    as_smaller: DataFrame, as_larger: DataFrame, enough: Column
) -> DataFrame:
    """Return pairs in the same block that pass the positional and bitmap signature filters.

    ``enough`` is the required intersection size.
    """
    # Force a shuffle, or the few tasks that scan these narrow rows would run all the comparisons.
    indexed = _add_column_suffix(as_smaller, "a").hint("merge")
    block_pairs = skew_safe_join(
        _add_column_suffix(as_larger, "b"), indexed, ["block"], "inner"
    )
    size_a, size_b = col("size_a"), col("size_b")
    hamming_distance = sum(expr(f"bit_count({word}_a ^ {word}_b)") for word in _SUMMARY)
    return (
        block_pairs.filter(size_a <= size_b)
        .filter(hamming_distance <= size_a + size_b - 2 * enough)
        .filter(least("reach_a", "reach_b") >= enough)
        .filter((size_a < size_b) | (col("set_id_a") < col("set_id_b")))
        .select(_PAIR)
        .distinct()
    )


def _count_shared_members(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each candidate pair's shared members by joining the smaller set to the larger."""
    members_a, members_b = (
        _add_column_suffix(members.select("set_id", "member"), side) for side in "ab"
    )
    candidate_members = skew_safe_join(members_a, candidates, ["set_id_a"], "inner")
    shared_members = candidate_members.join(members_b, ["set_id_b", "member"])
    return shared_members.groupBy(_PAIR).agg(F.count("*").alias("shared"))


def _rank_members(members: DataFrame) -> DataFrame:
    """Return the members that occur in multiple sets, each with its set's ``size`` and signature.

    ``remaining`` counts the member itself and the more frequent members of its set. Each member
    flips one signature bit, so the Hamming distance between two signatures is a lower bound on the
    size of the sets' symmetric difference.
    """
    shared_members = skew_safe_join(
        members, find_duplicate_keys(members, ["member"]), ["member"], "inner"
    )
    numbered = assign_ids(
        shared_members, ["set_id", "copies", "member"], column="number"
    )
    word_index = pmod(F.hash("member"), lit(len(_SUMMARY)))
    mask = single_bit_mask(xxhash64("member"))
    word_masks = [
        when(word_index == n, mask).otherwise(0) for n in range(len(_SUMMARY))
    ]
    signature = [
        bit_xor(word_mask).alias(name) for word_mask, name in zip(word_masks, _SUMMARY)
    ]
    set_stats = members.groupBy("set_id").agg(F.count("*").alias("size"), *signature)
    last_positions = numbered.groupBy("set_id").agg(F.max("number").alias("last"))
    remaining = col("last") - col("number") + 1
    return materialize(
        skew_safe_join(
            numbered, set_stats.join(last_positions, "set_id"), ["set_id"], "inner"
        ).select("member", "set_id", "size", *_SUMMARY, remaining.alias("remaining"))
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return ceil(count * fraction.numerator / fraction.denominator)


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    non_key_columns = [
        column for column in rows.columns if column not in ("member", "block")
    ]
    return rows.withColumnsRenamed(
        {column: f"{column}_{suffix}" for column in non_key_columns}
    )
