"""An exact edit-distance join that uses blocking to avoid comparing all pairs.

If a text is split into k + 1 segments, k edits must leave one segment intact and near its original
position (Li, Deng, Wang and Feng, "Pass-Join", 2011). One side is therefore indexed by segment, the
other side probes that index, and only texts in the same block are compared.

Product names share whole words, so in a large product range many names share a segment. The
resulting oversized blocks are not compared directly. Their texts are within k edits only if they
remain so without the common segment, so the remainders are split recursively until every block is
small.

A join key group with few texts already forms a small block. Its texts are compared directly, which
avoids shuffling one copy per segment and position.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    size,
    when,
    xxhash64,
)

from stillroom.operators.columns import with_columns_no_pushdown
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.scratch import materialize

# A block with more indexed texts than this is split further.
MAX_BLOCK_SIZE = 128

# The length, common prefix length and common suffix length of a block's indexed ``rest`` values.
_SHAPE = ("width", "head", "tail")


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    max_distance: int = 2,
    max_block_size: int = MAX_BLOCK_SIZE,
    max_group_size: int | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` on equal keys and ``text`` within ``max_distance`` edits.

    Returns the keys, ``left_text``, ``right_text`` and ``distance``. If ``right`` is None, this is
    a self-join that returns each pair once, with the text that sorts first on the left. Keys with
    at most ``max_group_size`` texts in ``left`` (default: ``max_block_size``) skip indexing.
    """
    is_self_join = right is None
    sides = _with_group_sizes([left] if is_self_join else [left, right], keys)
    index_side, probe_side = sides[0], sides[-1]
    length_diffs = range(0 if is_self_join else -max_distance, max_distance + 1)
    is_small = col("group_size") <= (
        max_block_size if max_group_size is None else max_group_size
    )
    small_groups, large_groups = (
        [
            _assign_initial_block(texts.filter(condition), keys)
            for texts in (index_side, probe_side)
        ]
        for condition in (is_small, ~is_small)
    )
    block_pairs = _candidates(
        *large_groups, keys, length_diffs, max_distance, max_block_size
    )
    candidates = union_by_name(
        [_pair_within_groups(*small_groups, keys, length_diffs), block_pairs]
    )

    texts = [col("indexed_text"), col("text")]
    if is_self_join:
        candidates = candidates.filter(texts[0] != texts[1])
        texts = [least(*texts), greatest(*texts)]
    distance = levenshtein("indexed_text", "text", max_distance)
    flipped_bits = bit_count(col("parities").bitwiseXOR(col("indexed_parities")))
    pairs = candidates.filter(
        (flipped_bits <= 2 * max_distance) & (distance >= 0)
    ).select(
        *keys,
        texts[0].alias("left_text"),
        texts[1].alias("right_text"),
        distance.alias("distance"),
    )
    return pairs.distinct()


def _with_group_sizes(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Materialize each side's texts with ``group_size``, the key's row count on the first side.

    Keys missing from either side are dropped. Groups are identified by a hash; a collision only
    overestimates their size.
    """
    tagged = (
        side.select(*keys, "text", lit(n).alias("side")) for n, side in enumerate(sides)
    )
    texts = materialize(union_by_name(tagged)).withColumn(
        "group", xxhash64(lit(0), *keys)
    )
    is_index_side = col("side") == 0
    is_probe_side = col("side") == len(sides) - 1
    sizes = texts.groupBy("group").agg(
        count_if(is_index_side).alias("group_size"),
        bool_or(is_probe_side).alias("is_probed"),
    )
    sizes = materialize(sizes.filter((col("group_size") > 0) & col("is_probed")))
    with_sizes = materialize(
        skew_safe_join(texts, sizes, ["group"], "inner").drop("group", "is_probed")
    )
    return [with_sizes.filter(col("side") == n) for n in range(len(sides))]


def _pair_within_groups(
    index_side: DataFrame,
    probe_side: DataFrame,
    keys: Sequence[str],
    length_diffs: range,
) -> DataFrame:
    """Pair ``indexed_text`` with ``text`` on equal keys and an allowed length difference."""
    entries = index_side.select(
        "block",
        *keys,
        col("text").alias("indexed_text"),
        col("parities").alias("indexed_parities"),
        length("text").alias("indexed_length"),
    )
    probes = probe_side.select(
        "block", *keys, "text", "parities", length("text").alias("length")
    )
    pairs = skew_safe_join(probes, entries.hint("merge"), ["block", *keys], "inner")
    length_diff = col("length") - col("indexed_length")
    return pairs.filter(length_diff.between(length_diffs[0], length_diffs[-1]))


def _assign_initial_block(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each text to a block by its join keys and add the ``parities`` bitmask.

    A bit is set for each letter or digit with an odd count. One edit flips at most two bits.
    """
    parity_sql = "(octet_length(text) ^ octet_length(replace(text, '{}'))) & 1L"
    bits = (
        f"shiftleft({parity_sql.format(c)}, {n})"
        for n, c in enumerate(ascii_lowercase + digits)
    )
    with_parities = with_columns_no_pushdown(
        texts.select(*keys, "text"), {"parities": expr(" | ".join(bits))}
    )
    return with_parities.withColumns(
        {
            "block": xxhash64(lit(0), *keys),
            "rest": col("text"),
            "width": lit(None).cast("int"),
            "head": lit(0),
            "tail": lit(0),
        }
    )


def _candidates(
    index_side: DataFrame,
    probe_side: DataFrame,
    keys: Sequence[str],
    length_diffs: range,
    max_distance: int,
    max_block_size: int,
) -> DataFrame:
    """Pair ``indexed_text`` with ``text`` within each block, splitting oversized blocks first."""
    segments = max_distance + 1
    index_alignments = [(0, segment, 0) for segment in range(segments)]
    # At least one intact segment has no more edits on either side than it has segments there.
    probe_alignments = [
        (length_diff, segment, shift)
        for length_diff in length_diffs
        for segment in range(segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    candidate_dfs = []
    while True:
        index_side = _split_blocks(index_side, index_alignments, segments)
        probe_side = _split_blocks(probe_side, probe_alignments, segments)
        sizes = index_side.filter(length("rest") >= segments).groupBy("block").count()
        oversized = materialize(
            sizes.filter(col("count") > max_block_size).select("block")
        )
        is_done = oversized.isEmpty()
        small_blocks = (
            index_side
            if is_done
            else skew_safe_join(index_side, oversized, ["block"], "left_anti")
        )
        entries = small_blocks.drop("rest").withColumnsRenamed(
            {"text": "indexed_text", "parities": "indexed_parities"}
        )
        # Force a sort-merge join: the planner underestimates exploded rows and may broadcast them.
        candidate_dfs.append(
            skew_safe_join(probe_side, entries.hint("merge"), ["block", *keys], "inner")
        )
        if is_done:
            return union_by_name(candidate_dfs)
        members = materialize(
            skew_safe_join(index_side, oversized, ["block"], "left_semi")
        )
        shapes = materialize(_shapes(members, segments))
        index_side = skew_safe_join(members, shapes, ["block"])
        probe_side = materialize(
            skew_safe_join(probe_side, shapes, ["block"], "inner").distinct()
        )


def _shapes(members: DataFrame, segments: int) -> DataFrame:
    """Compute each block's ``_SHAPE``, leaving at least one character per segment in the middle."""
    width = col("width")

    def common_prefix_length(first: str, last: str) -> Column:
        lengths = sequence(lit(1), width)
        return size(F.filter(lengths, lambda n: F.left(first, n) == F.left(last, n)))

    bounds = members.groupBy("block").agg(
        F.max(length("rest")).alias("width"),
        F.min("rest").alias("first"),
        F.max("rest").alias("last"),
        F.min(reverse("rest")).alias("first_reversed"),
        F.max(reverse("rest")).alias("last_reversed"),
    )
    prefix_len = least(common_prefix_length("first", "last"), width - segments)
    suffix_len = least(
        common_prefix_length("first_reversed", "last_reversed"),
        width - segments - col("head"),
    )
    return (
        bounds.withColumn("head", prefix_len)
        .withColumn("tail", suffix_len)
        .select("block", *_SHAPE)
    )


def _split_blocks(
    texts: DataFrame, alignments: Sequence[tuple[int, int, int]], segments: int
) -> DataFrame:
    """Explode each text into one sub-block per alignment and remove that segment from ``rest``.

    An alignment holds the text's length minus that of the indexed text it could match, the index of
    a segment in that text, and the segment's shift. Split points fall between the block's common
    prefix and suffix, because a segment shared by all its texts would not split the block.
    """
    structs_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    exploded = texts.withColumn("length", length("rest")).select(
        "*", inline(expr(f"array({structs_sql})")).alias("growth", "segment", "shift")
    )
    width = col("length") - col("growth")
    prefix_len = col("head")
    segment = col("segment")

    def segment_boundary(index: Column) -> Column:
        offset = prefix_len + (
            (width - prefix_len - col("tail")) * index / segments
        ).cast("int")
        return when(index == 0, 0).when(index == segments, width).otherwise(offset)

    begin = segment_boundary(segment) + col("shift")
    end = segment_boundary(segment + 1) + col("shift")
    has_valid_width = coalesce(width == col("width"), width >= 0)
    in_bounds = exploded.filter(has_valid_width & (begin >= 0) & (end <= col("length")))
    segment_text = expr("substr(rest, begin + 1, end - begin)")
    sub_blocks = in_bounds.withColumns({"begin": begin, "end": end}).withColumns(
        {
            "block": xxhash64("block", width, segment, segment_text),
            "rest": expr("left(rest, begin) || substr(rest, end + 1)"),
        }
    )
    return sub_blocks.select(texts.drop(*_SHAPE).columns)
