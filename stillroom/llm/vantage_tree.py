"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node partitions its points by their distance from one of them, the vantage point: those within its
radius are *inner*, the others *outer*. By the triangle inequality, the neighbours of a point at
distance d lie between d - k and d + k from the vantage point, so a search for neighbours within k
prunes any subtree that this range does not overlap.

Distances between unrelated fingerprints cluster around 32, so for k = 3 that range overlaps both
subtrees half the time. However, neighbours differ by at most k // 2 bits in one of their two
halves. Two trees, each indexing one half, therefore find all neighbours and need to search both
subtrees only half as often.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 128
_COMPARISONS_PER_BATCH = 1 << 16
_LOW_HALF = np.uint64(2**32 - 1)
_ALL_BITS = np.uint64(2**64 - 1)


class HammingBound(NamedTuple):
    """A distance threshold: matching pairs differ in at most ``within`` of the bits in ``mask``."""

    mask: np.uint64
    within: int

    def distances(
        self, points: np.ndarray, other: np.ndarray | np.uint64
    ) -> np.ndarray:
        return np.bitwise_count((points & self.mask) ^ (other & self.mask))


class SearchSpec(NamedTuple):
    """The half-fingerprint and full-fingerprint bounds that a pair must both satisfy."""

    half: HammingBound
    whole: HammingBound


@dataclass(frozen=True)
class Node:
    """An internal node that splits by distance under ``bound``. Children are nodes or leaf ids."""

    bound: HammingBound
    vantage: np.uint64
    radius: int
    inner: Node | int
    outer: Node | int


class LeafAssignment(NamedTuple):
    """Indices of the points stored in a leaf (``members``) and others querying it (``visitors``)."""

    leaf: int
    members: np.ndarray
    visitors: np.ndarray


def plan_searches(max_distance: int) -> Sequence[SearchSpec]:
    """Return the searches that together find every pair at most ``max_distance`` bits apart."""
    full_bound = HammingBound(_ALL_BITS, max_distance)
    return [
        SearchSpec(HammingBound(mask, max_distance // 2), full_bound)
        for mask in (_LOW_HALF, ~_LOW_HALF)
    ]


def build_tree(points: np.ndarray, leaf_size: int, search: SearchSpec) -> Node | int:
    """Build a tree over distinct ``points`` with at most ``leaf_size`` points per leaf.

    Splits are as balanced as the distances allow. Near-duplicates may be identical in the half
    being searched, in which case the split falls back to the full-fingerprint distance.
    """
    leaf_ids, rng = count(), np.random.default_rng(0)

    def build_subtree(subset: np.ndarray) -> Node | int:
        if len(subset) <= leaf_size:
            return next(leaf_ids)
        vantage = subset[rng.integers(len(subset))]
        for bound in search:
            distances = bound.distances(subset, vantage)
            imbalance = np.abs(np.cumsum(np.bincount(distances)) - len(subset) / 2)
            if imbalance.min() <= len(subset) / 4:
                break
        radius = int(imbalance.argmin())
        is_inner = distances <= radius
        return Node(
            bound,
            vantage,
            radius,
            build_subtree(subset[is_inner]),
            build_subtree(subset[~is_inner]),
        )

    return build_subtree(points)


def route_to_leaves(
    tree: Node | int, points: np.ndarray, members: np.ndarray, queries: np.ndarray
) -> Iterator[LeafAssignment]:
    """Route each member to its leaf and each query to every leaf that may contain a neighbour.

    Two close members on opposite sides of a split only need to be compared once, so only the outer
    one is also routed to the other subtree, as a query.
    """
    if len(members) + len(queries) == 0:
        return
    if not isinstance(tree, Node):
        yield LeafAssignment(tree, members, queries)
        return
    member_dist, query_dist = (
        tree.bound.distances(points[indices], tree.vantage)
        for indices in (members, queries)
    )
    lower = tree.radius - tree.bound.within
    upper = tree.radius + tree.bound.within
    is_inner = member_dist <= tree.radius
    inner_queries = np.concatenate(
        [members[~is_inner & (member_dist <= upper)], queries[query_dist <= upper]]
    )
    yield from route_to_leaves(tree.inner, points, members[is_inner], inner_queries)
    yield from route_to_leaves(
        tree.outer, points, members[~is_inner], queries[query_dist > lower]
    )


def find_close_pairs(
    points: np.ndarray, is_member: np.ndarray, search: SearchSpec
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs, each matching a member with a nearby point.

    The result includes every pair that satisfies both bounds of ``search``, and some that satisfy
    only the full-fingerprint bound.
    """
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    tree = build_tree(points[members], _LEAF_SIZE, search)
    full_bound = search.whole
    batch_size = _COMPARISONS_PER_BATCH // _LEAF_SIZE
    for leaf in route_to_leaves(tree, points, members, queries):
        leaf_points = points[leaf.members]
        leaf_queries = np.concatenate([leaf.members, leaf.visitors])
        for start in range(0, len(leaf_queries), batch_size):
            batch = leaf_queries[start : start + batch_size]
            matches = np.flatnonzero(
                full_bound.distances(points[batch, None], leaf_points)
                <= full_bound.within
            )
            if len(matches):
                yield leaf.members[matches % len(leaf_points)], batch[
                    matches // len(leaf_points)
                ]
