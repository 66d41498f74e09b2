"""Group the spelling variants in a corpus under their canonical forms.

Two words are *neighbours* (near words) if their edit distance is exactly one: one inserted, deleted
or substituted code point. A rare word is treated as a variant of a much more frequent neighbour.

The search uses blocking. For any substring containing the edit (the *core*), neighbours share the
surrounding prefix and suffix (the *frame*). The vocabulary is therefore blocked by frame, initially
with each half of a word as its core. Oversized blocks have their cores halved again until every
block is small, however many words share a prefix or suffix. Tasks then compare the cores within
each block using ``position_index``. A pair is counted only in the block whose core contains its
first difference, so per-block counts can be summed without ever materializing the pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    zeroifnull,
)

from stillroom.llm.arrays import bounded_slices, run_start_mask
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.position_index import (
    LANE_BITS,
    PositionIndex,
    first_word_index,
    split_into_lanes,
)
from stillroom.llm.tasks import Batches, Columns, map_partitions
from stillroom.operators.graphs import resolve_chains
from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.scratch import materialize

# Latin-1 letters, as the body of a regex character class.
LETTERS = "A-Za-zÀ-ÿ"
# A block is split when the total length of its cores exceeds this threshold.
BLOCK_LETTERS = 1 << 14

_LANES_PER_BATCH = 1 << 16
# A block holds words of length ``size`` or ``size + 1`` whose core begins at ``start`` and has at
# least ``width`` letters.
_BLOCK_KEY = ["width", "size", "start", "frame"]
_NEAR_WORDS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def extract_words(
    documents: DataFrame, min_length: int = 7, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null and empty texts produce no rows, and duplicate rows are not
    deduplicated. Runtime is linear in the length of the text.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words = documents.select("doc_id", explode(matches).alias("word"))
    word = col("word")
    # translate() is slow, and most words contain no uppercase letters.
    lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Map each ``word`` that meets ``min_length`` and ``min_count`` to its canonical form.

    The input has one row per occurrence and the output one row per word. ``n`` is the word's count
    and ``n_near`` its number of neighbours. ``form`` is the most frequent neighbour, with ties
    broken by code point order, provided that its count ``form_n`` is at least ``min_ratio`` times
    ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if
    it has no form.

    Null words are dropped, duplicate rows are counted, other columns are ignored, and empty input
    produces an empty result. Words are compared in full regardless of length.
    """
    if min_length < 1 or min_ratio < 2:
        raise ValueError(
            "Words need a letter, and a form must be at least twice as common."
        )
    counts = occurrences.filter(length("word") >= min_length).groupBy("word").count()
    vocabulary = materialize(counts.toDF("word", "n").filter(col("n") >= min_count))
    with_forms = materialize(
        _add_canonical_forms(
            vocabulary, find_near_words(vocabulary, block_letters), min_ratio
        )
    )

    # Only words frequent enough to be a canonical form can be intermediate nodes in a chain.
    intermediates = drop_nulls(with_forms, ["form"]).filter(
        col("n") >= min_ratio * min_count
    )
    chains = resolve_chains(
        intermediates.select(col("word").alias("id"), col("form").alias("next"))
    )
    with_roots = skew_safe_join(
        with_forms, chains.select(col("id").alias("form"), "end"), ["form"]
    )
    root = coalesce("end", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_words(
    vocabulary: DataFrame, block_letters: int = BLOCK_LETTERS
) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour, per block with a match."""
    members = _assign_blocks(vocabulary, block_letters).repartition(*_BLOCK_KEY)
    ordered = members.sortWithinPartitions(*_BLOCK_KEY, desc("n"), "word")
    core = col("word").substr(col("start") + 1, length("word") - length("frame"))
    return map_partitions(
        ordered.withColumn("core", core), _search_blocks, _NEAR_WORDS_SCHEMA
    )


def _add_canonical_forms(
    vocabulary: DataFrame, neighbours: DataFrame, min_ratio: int
) -> DataFrame:
    top_candidate = struct(-col("best_n"), "best", "best_n").alias("top")
    words = (
        union_by_name([vocabulary, neighbours.select("word", "n_near", top_candidate)])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            F.min("top").alias("top"),
        )
    )
    form = when(col("top.best_n") >= min_ratio * col("n"), col("top"))
    return words.select(
        "word",
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["best"].alias("form"),
        form["best_n"].alias("form_n"),
    )


def _assign_blocks(vocabulary: DataFrame, block_letters: int) -> DataFrame:
    """Return one row per word and block.

    Blocks with single-letter cores are never split, since the alphabet bounds their size.
    """
    sizes = explode(array_remove(array(length("word"), length("word") - 1), 0))
    unsplit = vocabulary.select("word", "n", sizes.alias("size"), lit(0).alias("start"))
    members = _split_blocks(unsplit.withColumn("width", col("size")))
    finalized = []
    while True:
        block_counts = members.filter(col("width") > 1).groupBy(_BLOCK_KEY).count()
        is_oversized = (col("count") > 1) & (
            col("count") * col("width") > block_letters
        )
        oversized = materialize(block_counts.filter(is_oversized).select(_BLOCK_KEY))
        if oversized.isEmpty():
            return union_by_name([*finalized, members])
        finalized.append(skew_safe_join(members, oversized, _BLOCK_KEY, "left_anti"))
        members = _split_blocks(
            materialize(skew_safe_join(members, oversized, _BLOCK_KEY, "left_semi"))
        )


def _split_blocks(members: DataFrame) -> DataFrame:
    word = col("word")
    start = col("start")
    width = col("width")
    half = shiftright(width, 1)
    cores = [(start, half), (start + half, width - half)]
    halves = array(
        [struct(offset.alias("start"), size.alias("width")) for offset, size in cores]
    )
    frame = concat(left(word, start), right(word, col("size") - start - width))
    exploded = members.select("word", "n", "size", inline(halves))
    return exploded.filter(width > 0).withColumn("frame", frame)


def _search_blocks(batches: Batches) -> Iterator[Columns]:
    """Search each block for neighbours.

    Most blocks have only a few words, so all blocks of the same width in a batch share an index.
    """
    for batch in _align_batches_to_blocks(batches):
        block_ids = np.cumsum(run_start_mask(*batch.select(_BLOCK_KEY).columns))
        candidates = batch.filter(np.bincount(block_ids)[block_ids] > 1)
        boundaries = np.flatnonzero(run_start_mask(candidates["width"])).tolist()
        for start, end in pairwise([*boundaries, len(candidates)]):
            yield from _search_batch(candidates[start:end])


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch the rows so that no block spans multiple batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_block_start = np.flatnonzero(
            run_start_mask(*rows.select(_BLOCK_KEY).columns)
        )[-1]
        yield rows[:last_block_start]
        pending = [rows[last_block_start:]]
    yield from pending


def _search_batch(members: pa.RecordBatch) -> Iterator[Columns]:
    """Search a batch of equal-width blocks for neighbours.

    Each block is sorted by descending count, so the lowest set bit is the most frequent neighbour.
    """
    width = members["width"][0].as_py()
    index = PositionIndex(members["core"], width)
    boundaries = np.append(
        np.flatnonzero(run_start_mask(*members.select(_BLOCK_KEY).columns)),
        len(members),
    )
    starts, ends = (
        bounds.repeat(np.diff(boundaries))
        for bounds in (boundaries[:-1], boundaries[1:])
    )
    # Unless the core is a suffix of the word, a difference after it belongs to another block.
    is_suffix = members["start"].to_numpy() + width == members["size"].to_numpy()

    for chunk in bounded_slices((ends - starts) // LANE_BITS + 2, _LANES_PER_BATCH):
        query, lane, candidate_mask = split_into_lanes(starts[chunk], ends[chunk])
        query += chunk.start
        matches = index.neighbours(query, lane, candidate_mask)
        match_mask = matches.inside | matches.at_end * is_suffix[query]
        query, lane, match_mask = (
            values[match_mask != 0] for values in (query, lane, match_mask)
        )
        query_starts = np.flatnonzero(run_start_mask(query))
        best_indices = first_word_index(lane[query_starts], match_mask[query_starts])
        yield {
            "word": members["word"].take(query[query_starts]),
            "n_near": np.add.reduceat(
                np.bitwise_count(match_mask), query_starts, dtype=np.int64
            ),
            "best": members["word"].take(best_indices),
            "best_n": members["n"].take(best_indices),
        }
