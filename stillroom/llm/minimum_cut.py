"""Optimal binary labelling of graph nodes using max-flow/min-cut.

Each node has a unary cost for taking its non-preferred label, and each edge has a pairwise cost if
its endpoints are labelled differently. With unary costs as capacities from a source or to a sink,
every labelling corresponds to a cut of the same cost
(Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images").
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Edge = tuple[int, int, int]


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[Edge]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive entry in ``terminal_capacities`` is the capacity from the source to that node; a
    negative entry is the capacity from the node to the sink. Edges ``(node, node, capacity)`` are
    undirected. Ties resolve to the cut with the smallest source side.

    Each node in turn pushes its excess flow along shortest augmenting paths. Once no path remains,
    all nodes it can reach are permanently disconnected from the sink and are not searched again.
    """
    excess = list(terminal_capacities)
    is_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, residual, excess, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the first node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
