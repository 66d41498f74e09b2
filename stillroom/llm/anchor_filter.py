"""Prefilter that reduces the number of suffixes to sort when finding all repeated windows.

A *window* is a fixed-length byte string. Its *anchor* is a long substring selected from the
window's content alone, and consecutive windows that share an anchor form a *segment*. Two
properties resolve most segments without sorting:

- Equal windows have equal anchors, so nothing in a segment repeats unless its anchor does.
- Among identical segments, only the first needs sorting; all windows of the rest are duplicates.

A segment is identified by two 64-bit hashes: one of its anchor and one of its full content. There
is a segment for every few bytes of text, so they are shuffled as packed arrays rather than rows.
Hashes can collide, so each run of duplicates records its source for the caller to verify.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length

from stillroom.llm.arrays import to_binary_array, flatten_bytes, run_start_mask
from stillroom.llm.tasks import Batches, slice_batches
from stillroom.session import shuffle_partitions
from stillroom.shipping import ship_package

# Anchors are selected in chunks of this many windows so that their positions fit in 16 bits.
MAX_WINDOW_BYTES = _WINDOWS_PER_STEP = 1 << 15

# Segments a task compares per batch, and the maximum number it leaves unresolved per anchor.
_SEGMENTS_PER_BATCH = 1 << 19
_VARIANTS_PER_ANCHOR = 256
_BUCKETS_PER_TASK = 4

_OPEN, _TO_SORT, _COPY = range(3)
_SEGMENT_DTYPE = np.dtype(
    {
        "names": ["anchor", "digest", "doc_id", "origin", "start", "windows", "state"],
        "formats": ["u8", "u8", "i8", "i4", "i4", "u2", "u2"],
    }
)
# Once a segment is marked as a duplicate, these fields overwrite its two hashes.
_SOURCE_DTYPE = np.dtype(
    {
        "names": ["source_id", "source_origin", "shift"],
        "formats": ["i8", "i4", "i4"],
        "itemsize": _SEGMENT_DTYPE.itemsize,
    }
)
_PACKED_SCHEMA = "bucket long, segments binary"
_RUNS_SCHEMA = (
    "doc_id long, origin int, start int, windows int, is_copy boolean, "
    "source_id long, source_origin int, shift int"
)

# Odd multipliers with well-mixed bits.
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)
_COMBINE = np.uint64(0xC2B2AE3D27D4EB4F)


def find_repeated_runs(
    excerpts_df: DataFrame, window_bytes: int, anchor_bytes: int, hash_key: int
) -> DataFrame:
    """Return runs of ``windows`` that duplicate earlier ones (``is_copy``) or still need sorting.

    Each row of ``excerpts_df`` holds the ``content`` of ``doc_id`` from offset ``start``. A run's
    ``origin`` is the start offset of its excerpt. A window outside all runs has no earlier
    duplicate, and no later duplicate that still needs sorting. This assumes every duplicate equals
    its source, which starts ``shift`` bytes away in excerpt ``source_origin`` of ``source_id``.
    ``hash_key`` must be odd.
    """
    n_windows = greatest(octet_length("content") - window_bytes + 1, lit(0))
    total_windows = excerpts_df.agg(F.sum(n_windows)).first()[0] or 0
    expected_segments = 2 * total_windows // (window_bytes - anchor_bytes + 2)
    spark = excerpts_df.sparkSession
    n_buckets = (
        expected_segments // _SEGMENTS_PER_BATCH + spark.sparkContext.defaultParallelism
    )

    def segment_and_bucket(batches: Batches) -> Batches:
        segment_arrays = (
            _split_into_segments(batch, window_bytes, anchor_bytes, hash_key)
            for batch in slice_batches(batches, "content")
        )
        for segments in _batch_segments(segment_arrays):
            _mark_duplicate_segments(segments, are_all=False)
            yield _pack_segments(segments, n_buckets)

    def resolve_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, _SEGMENT_DTYPE)
        for segments in _batch_segments(map(_unpack_segments, batches)):
            if len(pending) > 2 * _SEGMENTS_PER_BATCH:
                _mark_duplicate_segments(pending, are_all=False)
                yield _pack_segments(
                    pending.compress(pending["state"] != _OPEN), n_buckets
                )
                pending = pending.compress(pending["state"] == _OPEN)
            yield _pack_segments(
                segments.compress(segments["state"] != _OPEN), n_buckets
            )
            pending = _concat_segments(
                [pending, segments.compress(segments["state"] == _OPEN)]
            )
        _mark_duplicate_segments(pending, are_all=True)
        yield _pack_segments(pending.compress(pending["state"] != _OPEN), n_buckets)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_merge_into_runs, _batch_segments(map(_unpack_segments, batches)))

    def group_by_bucket(packed_df: DataFrame) -> GroupedData:
        n_tasks = n_buckets // _BUCKETS_PER_TASK
        needs_repartition = n_tasks > shuffle_partitions(spark)
        return (
            packed_df.repartition(n_tasks, "bucket") if needs_repartition else packed_df
        ).groupBy("bucket")

    ship_package(spark)
    resolved_df = group_by_bucket(
        excerpts_df.mapInArrow(segment_and_bucket, _PACKED_SCHEMA)
    ).applyInArrow(resolve_segments, _PACKED_SCHEMA)
    return group_by_bucket(resolved_df).applyInArrow(merge_runs, _RUNS_SCHEMA)


def _split_into_segments(
    excerpts: pa.RecordBatch, window_bytes: int, anchor_bytes: int, hash_key: int
) -> np.ndarray:
    data, offsets = flatten_bytes(excerpts["content"])
    # The 64-bit word starting at each byte offset.
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    ).copy()
    anchors = _find_anchor_positions(words, window_bytes, anchor_bytes)
    # Windows starting at or after these offsets would run past the end of their excerpt.
    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, start_limits])
    is_start = run_start_mask(anchors)
    is_start[boundaries[boundaries < len(anchors)]] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(anchors))
    excerpt_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[excerpt_idx]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    excerpt_idx = excerpt_idx[in_bounds]

    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["anchor"] = _hash_byte_spans(
        words, anchors[starts].astype(np.int64), np.array(anchor_bytes), hash_key
    )
    segments["digest"] = _hash_byte_spans(
        words, starts, window_counts + window_bytes - 1, hash_key
    )
    segments["doc_id"] = excerpts["doc_id"].to_numpy()[excerpt_idx]
    segments["origin"] = excerpts["start"].to_numpy()[excerpt_idx]
    segments["start"] = segments["origin"] + starts - offsets[excerpt_idx]
    segments["windows"] = window_counts
    return segments


def _find_anchor_positions(
    words: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return each window's anchor offset: the first position with the minimum prefix hash."""
    n_candidates = window_bytes - anchor_bytes + 1
    multiplier = _SCRAMBLE << np.uint64(8 * max(8 - anchor_bytes, 0))
    anchors = np.empty(max(len(words) - window_bytes + 1, 0), np.uint32)
    for start in range(0, len(anchors), _WINDOWS_PER_STEP):
        chunk = anchors[start : start + _WINDOWS_PER_STEP]
        hashes = words[start : start + len(chunk) + n_candidates - 1] * multiplier
        minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        chunk[:] = (minima & 0xFFFF) + start
    return anchors


def _hash_byte_spans(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hash_key: int
) -> np.ndarray:
    """Hash spans eight bytes at a time. The final word may overlap the previous one."""
    last_offset = np.maximum(sizes - 8, 0)
    surplus_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    hashes = np.full(len(starts), sizes, np.uint64) * _COMBINE
    for offset in range(0, sizes.max(initial=0), 8):
        word = (
            words.take(starts + np.minimum(offset, last_offset)) << surplus_bits
        ) * np.uint64(hash_key)
        hashes = (hashes ^ word ^ word >> 32) * _COMBINE
        hashes ^= hashes >> 29
    return hashes


def _mark_duplicate_segments(segments: np.ndarray, are_all: bool) -> None:
    """Mark duplicates in place, and flag the rest for sorting if their anchor has several variants.

    ``are_all`` means the input contains every segment for its anchors. Otherwise a variant may
    still turn out to be a duplicate, so it stays open. Open variants are capped per anchor so that
    hot anchors do not cause skew.
    """
    order = np.argsort(segments["anchor"])
    group_ids = np.cumsum(run_start_mask(segments["anchor"][order])) - 1
    candidates = order[(np.bincount(group_ids) > 1)[group_ids]]
    sort_columns = ("anchor", "digest", "doc_id", "start")
    keys = pa.record_batch(
        {name: segments[name][candidates] for name in sort_columns}
        | {"row": candidates}
    )
    keys = keys.sort_by([(name, "ascending") for name in sort_columns])
    rows = keys["row"].to_numpy()
    is_variant = run_start_mask(keys["anchor"], keys["digest"])
    duplicates = rows[~is_variant]
    originals = rows[is_variant][np.cumsum(is_variant)[~is_variant] - 1]
    sources = segments.view(_SOURCE_DTYPE)
    segments["state"][duplicates] = _COPY
    sources["source_id"][duplicates] = segments["doc_id"][originals]
    sources["source_origin"][duplicates] = segments["origin"][originals]
    sources["shift"][duplicates] = (
        segments["start"][originals] - segments["start"][duplicates]
    )

    group_ids = np.cumsum(run_start_mask(keys["anchor"]))[is_variant]
    if are_all:
        needs_sort = np.bincount(group_ids)[group_ids] > 1
    else:
        needs_sort = (
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
            >= _VARIANTS_PER_ANCHOR
        )
    segments["state"][rows[is_variant][needs_sort]] = _TO_SORT


def _merge_into_runs(segments: np.ndarray) -> pa.RecordBatch:
    ordered = segments.take(np.lexsort([segments["start"], segments["doc_id"]]))
    is_copy = ordered["state"] == _COPY
    sources = {
        name: ordered.view(_SOURCE_DTYPE)[name] * is_copy
        for name in _SOURCE_DTYPE.names
    }
    is_run_start = run_start_mask(
        ordered["doc_id"], ordered["origin"], is_copy, *sources.values()
    )
    is_run_start[1:] |= (
        ordered["start"][1:] != (ordered["start"] + ordered["windows"])[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return pa.record_batch(
        {
            **{
                name: ordered[name][run_starts]
                for name in ("doc_id", "origin", "start")
            },
            "windows": np.add.reduceat(ordered["windows"], run_starts, dtype=np.int32),
            "is_copy": is_copy[run_starts],
            **{name: values[run_starts] for name, values in sources.items()},
        }
    )


def _pack_segments(segments: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack one row per bucket, bucketing open segments by anchor and resolved ones by document."""
    doc_hashes = segments["doc_id"].astype(np.uint64) * _SCRAMBLE >> 16
    buckets = (
        np.where(segments["state"] == _OPEN, segments["anchor"], doc_hashes) % n_buckets
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = to_binary_array(segments.take(order), np.append(starts, len(order))).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "segments": packed}
    )


def _unpack_segments(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["segments"])[0].view(_SEGMENT_DTYPE)


def _batch_segments(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _SEGMENTS_PER_BATCH:
            yield _concat_segments(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_segments(buffer)


def _concat_segments(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid a field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        _SEGMENT_DTYPE
    )
