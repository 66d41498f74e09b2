"""Detect documents contaminated with benchmark text, including partial and fuzzy matches.

Matching ignores case, punctuation and whitespace; ``qgram_search.MatchTolerance`` sets the required
match length and how many further differences are allowed. The benchmark is broadcast in blocks of
bounded size and searched within the tasks that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from stillroom.llm.arrays import to_list_array
from stillroom.llm.corpus import temp_column_name, sanitize_text
from stillroom.llm.qgram_search import PassageIndex, MatchTolerance, is_telling
from stillroom.llm.tasks import Columns, add_columns
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.scratch import materialize

# Size limits for a benchmark block. Building its index takes about 64 times its size in memory.
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20

_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int64(), "is_telling": pa.bool_()}
)


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int | None = None,
    column: str = "leaks",
) -> DataFrame:
    """Add or replace ``column`` with the benchmark items that have a passage anywhere in ``text``.

    Entries are sorted ascending and hold the ``item_id``, the minimum ``edits`` over all passages,
    and whether a match on the item is significant (``is_telling``). On either side, null texts and
    texts with no letter or digit never match. Duplicate items are listed once. Each document row is
    searched independently, in time linear in its length and match count, so duplicate rows and
    nulls in other columns are allowed. An empty benchmark yields no leaks, and an empty
    ``documents_df`` yields no rows.

    A benchmark larger than ``block_bytes`` (by default derived from task memory) gives the same
    result. The documents are then scanned once per block, and only the matches are materialized and
    joined back.
    """
    spark = documents_df.sparkSession
    blocks = list(
        _split_benchmark(benchmark_df, block_bytes or _estimate_block_bytes(spark))
    )

    def search_block(
        df: DataFrame, items: Broadcast[pa.Table], output_col: str
    ) -> DataFrame:
        schema = pa.schema({output_col: pa.list_(_LEAK_TYPE)})
        return add_columns(
            df, _BlockSearcher(items, tolerance, output_col), schema, sanitize_text()
        )

    if len(blocks) == 1:
        annotated_df = search_block(
            documents_df, spark.sparkContext.broadcast(blocks[0].toArrow()), column
        )
        return annotated_df.withColumn(column, sort_array(array_distinct(column)))
    join_key = temp_column_name()
    matches_col = temp_column_name()
    match_dfs = []
    digest = sha2(sanitize_text(), 256).alias(join_key)
    for block_df in blocks:
        items = spark.sparkContext.broadcast(block_df.toArrow())
        matched_df = search_block(
            documents_df.select("text"), items, matches_col
        ).filter(size(matches_col) > 0)
        match_dfs.append(materialize(matched_df.select(digest, matches_col).distinct()))
        items.destroy()
    grouped_matches = (
        union_by_name(match_dfs)
        .select(join_key, explode(matches_col).alias(matches_col))
        .groupBy(join_key)
    )
    leaks_df = materialize(
        grouped_matches.agg(sort_array(collect_set(matches_col)).alias(matches_col))
    )
    joined_df = skew_safe_join(documents_df.select("*", digest), leaks_df, [join_key])
    return joined_df.withColumn(column, coalesce(matches_col, array())).drop(
        join_key, matches_col
    )


def filter_significant_leaks(leaks: Column | str) -> Column:
    """Keep the ``find_leaks`` entries that are unlikely to be chance matches."""
    return F.filter(leaks, lambda leak: leak["is_telling"])


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop rows where ``find_leaks`` reports a significant leak, leaving the columns unchanged."""
    leaks_col = temp_column_name()
    annotated_df = find_leaks(documents_df, benchmark_df, tolerance, column=leaks_col)
    return annotated_df.filter(size(filter_significant_leaks(leaks_col)) == 0).drop(
        leaks_col
    )


class _BlockSearcher:
    """Searches texts for one block of benchmark items, building the index once per task."""

    def __init__(
        self, items: Broadcast[pa.Table], tolerance: MatchTolerance, column: str
    ) -> None:
        self._items = items
        self._tolerance = tolerance
        self._column = column

    @cached_property
    def _index(self) -> tuple[PassageIndex, np.ndarray]:
        item_texts = self._items.value["text"].combine_chunks()
        return PassageIndex(item_texts, self._tolerance), is_telling(
            item_texts, self._tolerance
        )

    def __call__(self, texts: pa.Array) -> Columns:
        index, is_significant = self._index
        text_idx, item_idx, edits = index.search(texts).T
        item_ids = self._items.value["item_id"].take(item_idx).combine_chunks()
        leaks = pa.StructArray.from_arrays(
            [item_ids, edits, is_significant[item_idx]], fields=list(_LEAK_TYPE)
        )
        return {
            self._column: to_list_array(
                leaks, np.bincount(text_idx, minlength=len(texts))
            )
        }


def _estimate_block_bytes(spark: SparkSession) -> int:
    """Estimate the block size whose index uses a quarter of the executor memory per task."""
    sc = spark.sparkContext
    cores = int(sc.getConf().get("spark.executor.cores", str(sc.defaultParallelism)))
    task_bytes = (sc._jsc.sc().executorMemory() << 20) // cores
    return min(max(task_bytes // (4 * 64), MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Recursively bisect items by hash until each block fits in ``block_bytes`` or has one item."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = coalesce(F.sum(octet_length("text") + 8), lit(0))

    def split(remainder: int, modulus: int) -> Iterator[DataFrame]:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(modulus)) == remainder
        )
        n_bytes, n_items = block_df.agg(total_bytes, count("*")).first()
        if n_bytes <= block_bytes or n_items == 1:
            yield block_df
        else:
            yield from split(remainder, 2 * modulus)
            yield from split(remainder + modulus, 2 * modulus)

    return split(0, 1)
