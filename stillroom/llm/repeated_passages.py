"""Exact substring deduplication: remove passages that occur earlier in the corpus.

A *window* is a substring of ``min_bytes`` bytes. A byte is removed if it is in a window that also
occurs earlier, either in a lower ``doc_id`` or in the same text. Duplicate windows are found by
suffix sorting (``prefix_doubling``). Sorting one suffix per byte would shuffle the corpus dozens of
times, so ``anchor_filter`` first prunes suffixes that are unique or are copies of another. The
filter uses short hashes, so each copy is verified against its source, and the pass is retried with
a new hash key on any mismatch.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    inline,
    lag,
    lead,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from stillroom.llm.anchor_filter import MAX_WINDOW_BYTES, find_repeated_runs
from stillroom.llm.corpus import (
    bind_once,
    deduplicate_by_key,
    temp_column_name,
    with_struct_fields,
)
from stillroom.llm.prefix_doubling import find_repeated_suffixes
from stillroom.llm.tasks import eager_shuffle_cleanup
from stillroom.operators.keys import skew_safe_join, union_by_name
from stillroom.scratch import materialize

# Anchor length for each filter pass, as a percentage of the window size. Short anchors are sparse
# enough for the full corpus; long ones leave few suffixes to sort. They do not affect the result.
_ANCHOR_PERCENTS = (50, 95)
# Windows per chunk. Texts are split into overlapping chunks that are distributed independently.
_CHUNK_WINDOWS = 1 << 14


def mark_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Add the duplicate spans and remaining content of each ``text``, treated as UTF-8 bytes.

    ``removed_spans`` holds the maximal removed ranges as zero-based ``start`` and ``end`` offsets,
    and ``kept_bytes`` holds the remainder. Windows may overlap, never cross documents, and are
    matched against the original input. Null text is treated as empty. Rows are deduplicated by
    ``doc_id``, keeping the minimum text; null ids cannot be ordered and are dropped. Empty input
    gives empty output, existing result columns are replaced, and cost is linear in text length.
    """
    with_spans, spans_col = _with_spans(documents, min_bytes, seed_bytes)
    kept_bytes = _apply_to_text_bytes(
        lambda content: _remove_spans(content, col(spans_col))
    ).cast("binary")
    result_struct = struct(
        col(spans_col).alias("removed_spans"), kept_bytes.alias("kept_bytes")
    )
    return with_struct_fields(
        with_spans, result_struct, ["removed_spans", "kept_bytes"]
    ).drop(spans_col)


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Remove the spans found by ``mark_repeated_passages`` from ``text``, preserving other columns.

    Partially covered characters are removed entirely, and documents reduced to whitespace are
    dropped. Texts without duplicate spans, including null and empty ones, are unchanged.
    """
    with_spans, spans_col = _with_spans(documents, min_bytes, seed_bytes)

    def remove_aligned_spans(content: Column) -> Column:
        def align_span(span: Column) -> Column:
            start = _snap_to_char_boundary(content, span["start"], -1).alias("start")
            return struct(
                start, _snap_to_char_boundary(content, span["end"], 1).alias("end")
            )

        return _remove_spans(content, transform(spans_col, align_span))

    is_unchanged = F.size(spans_col) == 0
    remaining_text = _apply_to_text_bytes(remove_aligned_spans)
    text = when(is_unchanged, col("text")).otherwise(remaining_text).alias("text")
    deduplicated = with_struct_fields(with_spans, struct(text), ["text"])
    return deduplicated.filter(is_unchanged | col("text").rlike(r"\S")).drop(spans_col)


def _with_spans(
    documents: DataFrame, min_bytes: int, seed_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary column of duplicate spans, and that column's name."""
    documents = deduplicate_by_key(documents)
    spans_col = temp_column_name()
    spans = _find_spans(documents, min_bytes, seed_bytes).withColumnRenamed(
        "spans", spans_col
    )
    joined = skew_safe_join(documents, spans, ["doc_id"])
    return joined.withColumn(spans_col, coalesce(spans_col, array())), spans_col


def _find_spans(documents: DataFrame, min_bytes: int, seed_bytes: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. ``doc_id`` must be unique."""
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES or seed_bytes < 1:
        raise ValueError(f"Lengths must lie between 1 and {MAX_WINDOW_BYTES} bytes.")
    chunks = _split_into_chunks(documents, min_bytes)
    duplicate_runs = []
    with eager_shuffle_cleanup(documents.sparkSession):
        for percent in _ANCHOR_PERCENTS:
            verified_runs, chunks = _filter(
                chunks, min_bytes, max(min_bytes * percent // 100, 1)
            )
            duplicate_runs.append(verified_runs)
        suffix_matches = find_repeated_suffixes(chunks, min_bytes, seed_bytes).select(
            "doc_id", col("position").alias("start"), lit(1).alias("windows")
        )
        return materialize(
            _merge_windows(union_by_name([suffix_matches, *duplicate_runs]), min_bytes)
        )


def _apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    return bind_once(coalesce("text", lit("")).cast("binary"), func)


def _split_into_chunks(documents: DataFrame, min_bytes: int) -> DataFrame:
    def split_content(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_bytes = substring(
                content, start + 1, lit(_CHUNK_WINDOWS + min_bytes - 1)
            )
            return struct(start.alias("start"), chunk_bytes.alias("content"))

        last_start = greatest(octet_length(content) - min_bytes, lit(0))
        return transform(sequence(lit(0), last_start, lit(_CHUNK_WINDOWS)), build_chunk)

    return documents.select("doc_id", inline(_apply_to_text_bytes(split_content)))


def _filter(
    chunks: DataFrame, min_bytes: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the verified runs of duplicate windows and the chunks that still need sorting."""
    while True:
        runs = materialize(
            find_repeated_runs(chunks, min_bytes, anchor_bytes, _new_key())
        )
        run_contents = materialize(_extract_run_contents(chunks, runs, min_bytes))
        by_source = run_contents.filter("is_copy").groupBy("source", "windows")
        if (
            by_source.agg(count_distinct("content").alias("kinds"))
            .filter("kinds > 1")
            .isEmpty()
        ):
            remaining = run_contents.filter("NOT is_copy").select(
                "doc_id", "start", "windows", "content"
            )
            return (
                runs.filter("is_copy").select("doc_id", "start", "windows"),
                remaining,
            )


def _new_key() -> int:
    return secrets.randbits(64) | 1


def _extract_run_contents(
    chunks: DataFrame, runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract ``content``: raw bytes for runs to sort, SHA-256 for duplicates and their sources."""
    source_start = (col("start") + col("shift")).alias("start")
    keyed_runs = runs.withColumn("source", struct("source_id", source_start))
    source_runs = keyed_runs.filter("is_copy").withColumns(
        {
            "doc_id": col("source_id"),
            "origin": col("source_origin"),
            "start": source_start,
        }
    )
    columns = ["doc_id", "origin", "start", "windows", "is_copy", "source"]
    all_runs = keyed_runs.select(columns).union(source_runs.select(columns).distinct())
    chunk_contents = chunks.select("doc_id", col("start").alias("origin"), "content")
    start = col("start") - col("origin") + 1
    size = col("windows") + min_bytes - 1
    run_bytes = substring("content", start, size)
    content = when(col("is_copy"), unhex(sha2(run_bytes, 256))).otherwise(run_bytes)
    return all_runs.join(chunk_contents, ["doc_id", "origin"]).withColumn(
        "content", content
    )


def _merge_windows(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Merge overlapping or adjacent runs into spans for each document.

    No window appears twice, so sorting runs by start offset also sorts them by end offset.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    start = col("start")
    end = col("start") + col("windows") + min_bytes - 1
    boundaries = runs.select(
        "doc_id",
        when(lag(end).over(window_spec) >= start, None).otherwise(start).alias("start"),
        when(lead(start).over(window_spec) <= end, None).otherwise(end).alias("end"),
    )
    by_document = boundaries.dropna(how="all", subset=["start", "end"]).groupBy(
        "doc_id"
    )
    offsets = by_document.agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return offsets.select("doc_id", arrays_zip("start", "end").alias("spans"))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as a string, which Spark does not validate as UTF-8."""
    gaps = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(octet_length(content))),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _snap_to_char_boundary(content: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in the direction of ``step``."""
    candidates = [position + step * distance for distance in range(4)]
    is_continuation = [
        substring(content, offset + 1, 1).between(b"\x80", b"\xbf")
        for offset in candidates
    ]
    return coalesce(
        *(when(~flag, offset) for offset, flag in zip(candidates, is_continuation))
    )
