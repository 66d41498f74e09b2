"""Test that similarity joins return exactly the same pairs as a brute-force comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random
from unittest.mock import Mock

import pytest

from stillroom.operators import set_overlap, spelling
from stillroom.operators.set_overlap import find_overlapping_sets
from stillroom.operators.spelling import edit_distance_join
from tests.builders import row_multiset, table
from tests.test_small_loads import shuffle_write_bytes

TEXTS_SCHEMA = "key int, text string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def texts(seed: int) -> list[tuple[int, str]]:
    """Generate keyed strings, some empty; a small alphabet and shared prefix force large blocks."""
    rng = Random(seed)
    prefixes = ["", "", "abab🍓"]
    strings = [
        rng.choice(prefixes) + "".join(rng.choices("ab🍓", k=rng.randrange(8)))
        for _ in range(200)
    ]
    return sorted({(rng.randrange(2), text) for text in strings})


def close_pairs(pairs, max_distance: int) -> Counter:
    return Counter(
        (key, a, b, distance)
        for (key, a), (other_key, b) in pairs
        if key == other_key and (distance := edits(a, b)) <= max_distance
    )


@pytest.mark.parametrize(
    "max_distance, max_block_size", [(2, 128), (2, 1), (1, 2), (3, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, max_block_size):
    left, right = texts(1), texts(2)
    pairs_df = edit_distance_join(
        table(spark, left, TEXTS_SCHEMA),
        table(spark, right, TEXTS_SCHEMA),
        ["key"],
        max_distance,
        max_block_size,
    )
    assert row_multiset(pairs_df) == close_pairs(product(left, right), max_distance)


@pytest.mark.parametrize("max_block_size", [128, 1])
def test_edit_distance_self_join_matches_brute_force(
    spark, partitioned, max_block_size
):
    pairs_df = edit_distance_join(
        table(spark, texts(3), TEXTS_SCHEMA), None, ["key"], 2, max_block_size
    )
    assert row_multiset(pairs_df) == close_pairs(combinations(texts(3), 2), 2)


def test_block_with_long_common_prefix_is_split_only_once(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_shapes", shapes_spy := Mock(wraps=spelling._shapes))
    rng = Random(5)
    lot_numbers = sorted({"".join(rng.choices("0123456789", k=6)) for _ in range(200)})
    format_name = ("slow baked orchard fig " * 8 + "lot {} of the reserve").format
    pairs_df = edit_distance_join(
        table(spark, [(1, format_name(lot)) for lot in lot_numbers], TEXTS_SCHEMA),
        None,
        ["key"],
    )

    expected = close_pairs(combinations([(1, lot) for lot in lot_numbers], 2), 2)
    assert row_multiset(pairs_df) == {
        (1, format_name(a), format_name(b), n): 1 for _, a, b, n in expected
    }
    assert expected and shapes_spy.call_count == 1


def test_strings_in_small_groups_are_not_replicated_per_segment(spark, partitioned):
    rng = Random(7)
    left = [
        (n // 20, "".join(rng.choices("abcdefghijklmnop", k=40))) for n in range(2000)
    ]
    right = [
        (key, text[::-1] if n % 10 else text[1:]) for n, (key, text) in enumerate(left)
    ]
    bytes_before = shuffle_write_bytes(spark)
    pairs_df = edit_distance_join(
        table(spark, left, TEXTS_SCHEMA), table(spark, right, TEXTS_SCHEMA), ["key"]
    )
    assert row_multiset(pairs_df) == {
        (key, text, text[1:], 1): 1 for key, text in left[::10]
    }
    assert shuffle_write_bytes(spark) - bytes_before < 250 * (len(left) + len(right))


def test_edit_distance_join_does_not_truncate_long_strings(spark):
    common_text = "strawberry " * 500
    rows = [
        (1, f"a{common_text}a"),
        (1, f"b{common_text}b"),
        (1, f"a{common_text}xyz!"),
    ]
    assert row_multiset(
        edit_distance_join(table(spark, rows, TEXTS_SCHEMA), None, ["key"]), "distance"
    ) == {(2,): 1}


@pytest.mark.parametrize(
    "min_overlap, min_shared", [(Fraction(1, 2), 5), (Fraction(1, 3), 1)]
)
def test_overlapping_sets_match_brute_force(
    spark, partitioned, min_overlap, min_shared
):
    rng = Random(4)
    sets = {}
    for i in range(240):
        pool = range(rng.choice([3, 8, 16, 40, 120, 400]))
        sets[f"set {i:03}"] = {
            "everywhere",
            *(str(n) for n in pool if rng.random() < 0.62),
        }
    expected = Counter(
        (a, b, len(sets[a]), len(sets[b]), n_shared)
        for a, b in combinations(sets, 2)
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
        if n_shared >= min_overlap * len(sets[a] | sets[b])
    )
    members = [(name, member) for name in sets for member in sets[name]]
    with_duplicates_df = table(
        spark, members + members[:99], "set_id string, member string"
    )
    assert len(expected) > 500
    assert (
        row_multiset(find_overlapping_sets(with_duplicates_df, min_overlap, min_shared))
        == expected
    )


def test_blocking_limits_candidate_pairs_for_sets_of_frequent_members(
    spark, monkeypatch
):
    monkeypatch.setattr(set_overlap, "_CROWDED", 1)
    monkeypatch.setattr(
        set_overlap,
        "_candidates",
        candidates_spy := Mock(wraps=set_overlap._candidates),
    )
    rng = Random(6)
    sets = [set(rng.sample(range(30), 7)) for _ in range(1500)]
    members = [
        (set_id, member)
        for set_id, member_set in enumerate(sets)
        for member in member_set
    ]
    pairs_df = find_overlapping_sets(
        table(spark, members, "set_id int, member int"), Fraction(1, 2), 5
    )
    expected = {
        (a, b): 1
        for a, b in combinations(range(1500), 2)
        if len(sets[a] & sets[b]) >= 5
    }
    assert row_multiset(pairs_df, "set_a", "set_b") == expected

    left_sizes, right_sizes = (
        row_multiset(df, "block") for df in candidates_spy.call_args.args[:2]
    )
    assert (
        sum(size * right_sizes[block] for block, size in left_sizes.items())
        < len(sets) ** 2 / 25
    )
