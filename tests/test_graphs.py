"""Tests for connected components, chain resolution and PageRank against reference results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from stillroom.operators.centrality import page_rank
from stillroom.operators.graphs import (
    connected_components,
    resolve_chains,
    build_edges_by_key,
)
from stillroom.session import settings
from tests.builders import row_multiset, table


def test_build_edges_by_key_links_rows_to_lowest_id_in_group(spark):
    rows = [(n, "same") for n in range(50)] + [(50, None), (51, None), (52, "alone")]
    edges_df = build_edges_by_key(table(spark, rows, "id long, key string"), ["key"])
    assert sorted(edges_df.collect()) == [(n, 0) for n in range(1, 50)]


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, partitioned, batch_size
):
    rng = Random(1)
    ids = rng.sample(range(-500, 500), 400)
    edges = [*pairwise(ids[:150]), *((ids[150], neighbor) for neighbor in ids[151:250])]
    edges += [rng.sample(ids[250:], 2) for _ in range(110)]
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "id long, lower long"
    )
    expected = {
        (node, min(nodes)): 1
        for node, nodes in components.items()
        if node != min(nodes)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        assert row_multiset(connected_components(edges_df)) == expected


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark, partitioned):
    chain = [(n, n - 1) for n in range(1, 41)]
    cycle_with_tail = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 102),
        (104, 103),
        (105, 105),
    ]
    resolved_df = resolve_chains(
        table(spark, [*chain, *cycle_with_tail, (200, 20)], "id long, next long")
    )
    assert sorted(resolved_df.collect()) == [
        *((n, 0, n) for n in range(1, 41)),
        *((n, None, None) for n in range(100, 106)),
        (200, 0, 21),
    ]


def reference_page_rank(nodes, edges, iterations: int) -> dict:
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            targets = [dst for src, dst in edges if src == node] or nodes
            for target in targets:
                scores[target] += 0.85 * previous_scores[node] / len(targets)
    return scores


def test_single_task_and_distributed_page_rank_match_reference(spark):
    rng = Random(2)
    graphs = {}
    for name, num_nodes, num_edges in [
        ("large", 30, 45),
        ("small", 5, 6),
        ("tiny", 4, 3),
        ("bare", 2, 0),
    ]:
        nodes = [f"node {n}" for n in range(num_nodes)]
        graphs[name] = nodes, {tuple(rng.sample(nodes, 2)) for _ in range(num_edges)}

    ranked_rows = page_rank(
        table(
            spark,
            [(g, n) for g in graphs for n in graphs[g][0]],
            "graph string, node string",
        ),
        table(
            spark,
            [(g, *edge) for g in graphs for edge in graphs[g][1]],
            "graph string, node string, target string",
        ),
        iterations=4,
        max_task_graph=20,
    ).collect()

    assert len(ranked_rows) == 41
    for graph, node, score, in_degree in ranked_rows:
        nodes, edges = graphs[graph]
        assert score == pytest.approx(
            reference_page_rank(nodes, edges, 4)[node], rel=1e-12
        )
        assert in_degree == sum(target == node for _, target in edges)
