"""Test SimHash fingerprints and vantage-point tree search against brute-force references."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.queries import near_duplicate_components
from stillroom.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    cluster_fingerprints,
)
from stillroom.llm.vantage_tree import (
    build_tree,
    find_close_pairs,
    route_to_leaves,
    plan_searches,
)
from tests.builders import read_rows, row_multiset, table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_extra_columns


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        for doc_id in queue:
            for other_id, value in fingerprints.items():
                if (
                    other_id not in component_ids
                    and (fingerprints[doc_id] ^ value).bit_count() <= 3
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return component_ids


def random_walks(seed: int, size: int) -> np.ndarray:
    """Generate chains and clusters of fingerprints by flipping up to five bits per step."""
    rng, points = Random(seed), [0]
    while len(points) < size:
        step = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        points.append(rng.choice([rng.getrandbits(64), step, *[points[-1] ^ step] * 6]))
    return np.array(points, np.uint64)


def leaves_of(points: np.ndarray) -> list:
    indices = np.arange(len(points))
    trees = [build_tree(points, 64, search) for search in plan_searches(3)]
    return [
        leaf
        for tree in trees
        for leaf in route_to_leaves(tree, points, indices, indices[:0])
    ]


@pytest.mark.parametrize("within", [0, 1, 2, 3, 6])
@pytest.mark.parametrize("varying_bits", [2**64 - 1, 2**34 - 1, 2**64 - 2**32])
def test_tree_search_finds_all_close_pairs(within, varying_bits):
    points = np.unique(random_walks(1, 3000) & np.uint64(varying_bits))
    is_member = np.arange(len(points)) % 3 > 0
    actual_pairs = {
        frozenset(pair)
        for search in plan_searches(within)
        for batch in find_close_pairs(points, is_member, search)
        for pair in zip(*batch)
    }
    is_close = (np.bitwise_count(points[:, None] ^ points) <= within) & is_member
    assert actual_pairs == set(map(frozenset, np.argwhere(is_close)))


def test_tree_search_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(1 << 64, size=20_000, dtype=np.uint64)
    comparisons = sum(
        len(leaf.members) * len(leaf.visitors) for leaf in leaves_of(points)
    )
    assert comparisons < len(points) ** 2 / 40


def test_leaf_size_is_bounded_when_points_share_high_bits():
    points = np.arange(5000, dtype=np.uint64)
    assert max(len(leaf.members) for leaf in leaves_of(points)) <= 64


def test_clusters_across_shards_with_many_duplicates(spark, small_batches):
    points = np.concatenate([random_walks(2, 900), np.full(400, 7, np.uint64)])
    ids = Random(3).sample(range(-5000, 5000), len(points))
    input_df = table(
        spark, [*zip(ids, points.view(np.int64))], "doc_id long, fingerprint long"
    )
    clusters_df = cluster_fingerprints(input_df, shard_points=50).select(
        "doc_id", "component_id"
    )
    assert dict(clusters_df.collect()) == connected_components(
        dict(zip(ids, points.tolist()))
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1, 45_000)]
    result_df = add_fingerprints(
        with_extra_columns(documents(spark, texts), "fingerprint")
    )
    assert [row.fingerprint % 2**64 for row in result_df.collect()] == list(
        map(fingerprint, texts)
    )
    assert add_fingerprints(documents(spark, [None])).first().fingerprint == 0


def test_deduplication_keeps_first_row_per_cluster_unchanged(spark):
    text, other = prose(1, 3000), prose(2, 100)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, other),
        (None, other),
        (8, None),
        (9, " "),
    ]
    input_df = with_extra_columns(
        table(spark, rows, SCHEMAS["documents"]), "fingerprint", "id"
    )
    actual = row_multiset(
        drop_near_duplicates(input_df), "doc_id", "text", "fingerprint"
    )
    assert actual == {(5, text, "own"): 1, (7, other, "own"): 1, (8, None, "own"): 1}


def test_sample_components_match_reference(spark, sample):
    values = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(sample, "documents")
    }
    assert row_multiset(near_duplicate_components(spark, sample)) == {
        (n, f"{values[n]:016x}", root_id): 1
        for n, root_id in connected_components(values).items()
    }
