"""PageRank for many independent graphs of very different sizes.

Most graphs are small. They are hashed into buckets of bounded size and ranked within a task, which
takes one shuffle for all iterations. Graphs too large for a task are ranked with joins instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from stillroom.operators.keys import skew_safe_join, union_by_name, drop_nulls
from stillroom.scratch import LoopCheckpointer, materialize

# Maximum size (nodes plus edges) of a graph ranked within a single task.
MAX_TASK_GRAPH_SIZE = 500_000

_NODE_KEY = ["graph", "node"]


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_task_graph: int = MAX_TASK_GRAPH_SIZE,
) -> DataFrame:
    """Compute each node's PageRank ``score`` and ``in_degree``. Scores sum to 1 per graph.

    ``nodes`` has distinct ``graph`` and ``node`` string pairs, and ``edges`` adds a ``target`` that
    is one of those nodes. A dangling node distributes its score across all nodes of its graph.
    """
    graph_df = materialize(
        union_by_name([nodes.select(_NODE_KEY), edges.select(*_NODE_KEY, "target")])
    )
    sizes = graph_df.groupBy("graph").count()
    total_size, max_size = sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    num_buckets = (
        total_size // max_task_graph
        + graph_df.sparkSession.sparkContext.defaultParallelism
    )
    if max_size <= max_task_graph:
        return _rank_in_tasks(graph_df, num_buckets, iterations, damping)
    oversized = sizes.filter(col("count") > max_task_graph)
    small_graphs = skew_safe_join(graph_df, oversized, ["graph"], "left_anti")
    large_graphs = skew_safe_join(graph_df, oversized, ["graph"], "left_semi")
    return _rank_in_tasks(small_graphs, num_buckets, iterations, damping).unionByName(
        _rank_with_joins(large_graphs, iterations, damping)
    )


def _rank_in_tasks(
    graph_df: DataFrame, num_buckets: int, iterations: int, damping: float
) -> DataFrame:
    def rank_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        is_node = bucket["target"].isna()
        nodes = bucket.loc[is_node, ["graph", "node"]]
        edges = bucket[~is_node]
        node_index = nodes.assign(number=np.arange(len(nodes))).rename(
            columns={"node": "end"}
        )
        source, target = (
            edges.assign(end=edges[endpoint])
            .merge(node_index, how="left")["number"]
            .to_numpy(int)
            for endpoint in ("node", "target")
        )
        graph_ids = pd.factorize(nodes["graph"])[0]
        num_nodes = np.bincount(graph_ids)[graph_ids]
        out_degree = np.bincount(source, minlength=len(nodes))
        score = 1 / num_nodes
        for _ in range(iterations):
            contributions = np.bincount(
                target, score[source] / out_degree[source], len(nodes)
            )
            dangling_mass = (
                np.bincount(graph_ids, score * (out_degree == 0))[graph_ids] / num_nodes
            )
            score = (1 - damping) / num_nodes + damping * (
                contributions + dangling_mass
            )
        return nodes.assign(
            score=score, in_degree=np.bincount(target, minlength=len(nodes))
        )

    bucketed = graph_df.withColumn("bucket", pmod(xxhash64("graph"), lit(num_buckets)))
    return bucketed.groupBy("bucket").applyInPandas(
        rank_bucket, "graph string, node string, score double, in_degree long"
    )


def _rank_with_joins(graph_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    edges = materialize(drop_nulls(graph_df, ["target"]))
    degrees = graph_df.groupBy(_NODE_KEY).agg(count("target").alias("out_degree"))
    sizes = degrees.groupBy("graph").agg(count("*").alias("size"))
    num_nodes = col("size")
    score = col("score")
    out_degree = col("out_degree")
    checkpointer = LoopCheckpointer()
    scores = checkpointer.advance(
        skew_safe_join(degrees, sizes, ["graph"]).withColumn("score", 1 / num_nodes)
    )
    for _ in range(iterations):
        contributions = (
            skew_safe_join(edges, scores, _NODE_KEY, "inner")
            .groupBy("graph", col("target").alias("node"))
            .agg(F.sum(score / out_degree).alias("passed"))
        )
        dangling_mass = (
            scores.filter(out_degree == 0)
            .groupBy("graph")
            .agg(F.sum(score).alias("spread"))
        )
        incoming = (
            coalesce("passed", lit(0.0)) + coalesce("spread", lit(0.0)) / num_nodes
        )
        scores = checkpointer.advance(
            skew_safe_join(
                scores.join(contributions, _NODE_KEY, "left"), dangling_mass, ["graph"]
            )
            .withColumn("score", (1 - damping) / num_nodes + damping * incoming)
            .drop("passed", "spread")
        )
    in_degrees = edges.groupBy("graph", col("target").alias("node")).count()
    return scores.join(in_degrees, _NODE_KEY, "left").select(
        *_NODE_KEY, "score", coalesce("count", lit(0)).alias("in_degree")
    )
