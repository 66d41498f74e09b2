"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Documents with the same fingerprint collapse to one point, so a large group of duplicates costs no
more than a single document. The top levels of a vantage-point tree partition the points into
shards, and each shard also receives replicas of the points just across its boundary. Each shard
searches a local tree and emits only the edges needed to preserve connectivity. There is one set of
shards for each half of the fingerprint, and together they make the search exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, xxhash64

from stillroom.llm.arrays import (
    flatten_bytes,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)
from stillroom.llm.corpus import deduplicate_by_key, sanitize_text
from stillroom.llm.tasks import Batches, Columns, add_columns, map_partitions
from stillroom.llm.vantage_tree import (
    SearchSpec,
    build_tree,
    find_close_pairs,
    route_to_leaves,
    plan_searches,
)
from stillroom.operators.graphs import connected_components
from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import materialize

HASH_SEED = 42

_SAMPLE_PER_SHARD = 32
_MIN_SHARD_POINTS = 1 << 14
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "id": pa.int64(),
        "fingerprint": pa.int64(),
        "is_member": pa.bool_(),
    }
)


def add_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bitwise majority of a text's XXH64 shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. A text shorter than
    ``shingle_words`` forms one shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        words, text_indices = split_words(pc.ascii_lower(texts))
        data, offsets = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
        n_words = np.bincount(text_indices, minlength=len(texts))
        shingle_sizes = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
        start_indices = concat_ranges(sizes_to_offsets(n_words)[:-1], n_shingles)
        end_offsets = offsets[start_indices + np.repeat(shingle_sizes, n_shingles)] - 1
        hashes = hash_spans(data, offsets[start_indices], end_offsets, HASH_SEED)
        return {"fingerprint": _majority_bits(hashes, n_shingles).view(np.int64)}

    return add_columns(
        documents,
        compute_fingerprints,
        pa.schema({"fingerprint": pa.int64()}),
        sanitize_text(),
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Texts without words are
    duplicates of each other. Rows are deduplicated by ``doc_id``, keeping the minimum text, and
    null ids are dropped. Other columns are ignored, empty input gives empty output, and cost is
    linear in text length.
    """
    return _cluster_documents(
        deduplicate_by_key(documents), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id document of each ``group_near_duplicates`` cluster, with all columns."""
    documents = deduplicate_by_key(documents)
    clusters = _cluster_documents(documents, shingle_words, max_distance)
    duplicate_ids = materialize(
        clusters.filter(col("component_id") < col("doc_id")).select("doc_id")
    )
    return skew_safe_join(documents, duplicate_ids, ["doc_id"], "left_anti")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_points: int = 1 << 21
) -> DataFrame:
    """Add ``component_id`` to a materialized table with one ``fingerprint`` per unique ``doc_id``.

    Points near shard boundaries are replicated, so the shard count is only as high as needed to use
    the available cores or to stay near ``shard_points`` members per shard. Boundaries are fitted on
    32 sampled points per shard; the sample affects only shard balance.
    """
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    n_points = points.count()
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    searches = plan_searches(max_distance)
    shards_for_parallelism = min(n_cores, n_points // _MIN_SHARD_POINTS) // len(
        searches
    )
    n_shards = max(math.ceil(n_points / shard_points), shards_for_parallelism, 2)
    assignments = _assign_shards(points, searches, n_shards)
    shards = assignments.repartitionById(n_shards * len(searches), "shard")

    def find_shard_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_shard_batches(batches, shard_points):
            search = searches[table["shard"][0].as_py() % len(searches)]
            yield _find_spanning_edges(table.sort_by("id"), search)

    # Sort members first so that a shard can stream any number of replicas in bounded chunks.
    sorted_shards = shards.sortWithinPartitions("shard", desc("is_member"))
    edges = sorted_shards.groupBy("shard").applyInArrow(
        find_shard_edges, "id long, lower long"
    )
    components = skew_safe_join(points, connected_components(edges), ["id"]).select(
        "fingerprint", coalesce("root", "id").alias("component_id")
    )
    return skew_safe_join(fingerprints, components, ["fingerprint"], "inner")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = add_fingerprints(documents, shingle_words).select(
        "doc_id", "fingerprint"
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes in each consecutive group."""
    majority = np.zeros(len(sizes), np.uint64)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        majority[non_empty[2 * votes > sizes[non_empty]]] |= np.uint64(1) << bit
    return majority


def _assign_shards(
    points: DataFrame, searches: Sequence[SearchSpec], n_shards: int
) -> DataFrame:
    """Assign points to about ``n_shards`` shards per search, interleaving the searches' shard ids."""
    sample = points.orderBy(xxhash64("fingerprint")).limit(n_shards * _SAMPLE_PER_SHARD)
    sample_fingerprints = _fingerprints_as_uint64(sample.toArrow())
    trees = [
        build_tree(sample_fingerprints, _SAMPLE_PER_SHARD, search)
        for search in searches
    ]
    broadcast_trees = points.sparkSession.sparkContext.broadcast(trees)

    def route_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            members = np.arange(len(batch))
            for search_index, tree in enumerate(broadcast_trees.value):
                routes = list(
                    route_to_leaves(
                        tree, _fingerprints_as_uint64(batch), members, members[:0]
                    )
                )
                shard_ids = [
                    route.leaf * len(searches) + search_index for route in routes
                ]
                index_groups = [
                    indices
                    for route in routes
                    for indices in (route.members, route.visitors)
                ]
                rows = batch.take(np.concatenate(index_groups))
                sizes = list(map(len, index_groups))
                yield {
                    "shard": np.repeat(shard_ids, 2).repeat(sizes),
                    "id": rows["id"],
                    "fingerprint": rows["fingerprint"],
                    "is_member": np.tile([True, False], len(routes)).repeat(sizes),
                }

    return map_partitions(points, route_batches, _SHARD_SCHEMA)


def _iter_shard_batches(batches: Batches, chunk_size: int) -> Iterator[pa.Table]:
    """Yield all shard members with each chunk of about ``chunk_size`` replicas that follow them."""
    members, replicas = [], []
    for batch in batches:
        if sum(map(len, replicas)) >= chunk_size:
            yield pa.Table.from_batches(members + replicas)
            replicas = []
        (members if batch["is_member"][0].as_py() else replicas).append(batch)
    yield pa.Table.from_batches(members + replicas)


def _find_spanning_edges(points: pa.Table, search: SearchSpec) -> pa.RecordBatch:
    """Run union-find on close pairs and link each non-root point to its component's minimum id.

    ``points`` must be sorted by ``id``.
    """
    all_indices = np.arange(len(points))
    parent = all_indices.copy()

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parent[indices]
        while (parent[roots] != roots).any():
            roots = parent[indices] = parent[roots]
        return roots

    for left, right in find_close_pairs(
        _fingerprints_as_uint64(points), points["is_member"].to_numpy(), search
    ):
        while len(left):
            root_pairs = np.stack([find_roots(left), find_roots(right)])
            left, right = np.sort(root_pairs[:, root_pairs[0] != root_pairs[1]], axis=0)
            np.minimum.at(parent, right, left)
    ids = points["id"].to_numpy()
    roots = find_roots(all_indices)
    return pa.record_batch({"id": ids, "lower": ids[roots]}).filter(
        roots != all_indices
    )


def _fingerprints_as_uint64(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return points["fingerprint"].to_numpy().view(np.uint64)
