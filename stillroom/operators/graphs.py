"""Connected components and chain resolution in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from stillroom.operators.keys import find_duplicate_keys, skew_safe_join
from stillroom.scratch import LoopCheckpointer, materialize


def build_edges_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build ``(id, lower)`` edges that connect all rows with equal, non-null keys.

    Each row links only to its group's minimum id, so n rows give n - 1 edges instead of all pairs.
    """
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("lower"), F.max("id").alias("highest")
    )
    duplicate_groups = groups.filter(col("lower") < col("highest"))
    members = skew_safe_join(df, duplicate_groups, keys, "inner")
    return members.filter(col("lower") < col("id")).select("id", "lower")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the minimum id in its component.

    Every edge points from an ``id`` to a ``lower`` one. Most ids are leaves with no other edge.
    They are excluded from the iterations and then assigned the root of their only neighbour.
    """
    edges = materialize(edges.distinct())
    endpoints = edges.select(explode(array("id", "lower")).alias("id"))
    with_degree = materialize(
        skew_safe_join(edges, find_duplicate_keys(endpoints, ["id"]), ["id"])
    )
    is_leaf = col("copies").isNull()
    roots = _contract_to_stars(_compress_paths_in_batches(with_degree.filter(~is_leaf)))
    leaves = skew_safe_join(
        with_degree.filter(is_leaf), roots.withColumnRenamed("id", "lower"), ["lower"]
    )
    return roots.unionByName(
        leaves.select("id", coalesce("root", "lower").alias("root"))
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``id`` to a terminal id with no outgoing edge.

    Returns that ``end`` and the number of ``hops`` to it; both are null if the chain enters a
    cycle. Pointer jumping doubles the distance covered per iteration. Any unresolved acyclic chain
    has a suffix that the next iteration resolves, so no progress means that only cycles remain.
    """
    initial_state = {"hops": lit(1).cast("bigint"), "ended": lit(False)}
    checkpointer = LoopCheckpointer()
    chains = edges.select("id", "next").withColumns(initial_state)
    num_resolved = 0
    while True:
        successors = chains.select(col("id").alias("next"), struct("*").alias("ahead"))
        chains = checkpointer.advance(
            skew_safe_join(chains, successors, ["next"]).select(
                "id",
                coalesce("ahead.next", "next").alias("next"),
                (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
                coalesce("ahead.ended", lit(True)).alias("ended"),
            )
        )
        prev_num_resolved = num_resolved
        num_resolved, total = chains.agg(count_if("ended"), count("*")).first()
        if num_resolved in (prev_num_resolved, total):
            is_resolved = col("ended")
            return chains.select(
                "id",
                when(is_resolved, col("next")).alias("end"),
                when(is_resolved, col("hops")).alias("hops"),
            )


def _compress_paths_in_batches(edges: DataFrame) -> DataFrame:
    """Compress the paths within each Arrow batch into direct edges to save iterations.

    Related rows were often created together, so edges are range-partitioned by id.
    """

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = np.unique(batch.to_numpy())
            endpoints = np.searchsorted(ids, batch.to_numpy())
            root = np.arange(len(ids))
            while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=1), root[endpoints].min(axis=1)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"id": ids, "lower": ids[root]})[ids != ids[root]]

    sorted_edges = edges.select("id", "lower").orderBy("id", "lower")
    return materialize(sorted_edges.mapInPandas(compress_paths, sorted_edges.schema))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until convergence.

    See Kiveris et al., "Connected Components in MapReduce and Beyond". Both steps need only each
    node's minimum neighbour, so a high-degree node does not overload a single task.
    """
    checkpointer = LoopCheckpointer()
    while True:
        edges = checkpointer.advance(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select("id", col("lower").alias("root"))


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("id").alias(node_column)).agg(
        F.min("lower").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's minimum neighbour."""
    return skew_safe_join(
        edges, _find_min_neighbours(edges, "lower"), ["lower"]
    ).select(
        "id",
        coalesce("lowest", "lower").alias("lower"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    needs_rewire = col("lower") != col("lowest")
    rewired = skew_safe_join(edges, _find_min_neighbours(edges, "id"), ["id"]).select(
        when(needs_rewire, col("lower")).otherwise(col("id")).alias("id"),
        col("lowest").alias("lower"),
        (col("moved") | needs_rewire).alias("moved"),
    )
    return rewired.groupBy("id", "lower").agg(bool_or("moved").alias("moved"))
