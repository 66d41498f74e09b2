"""Test blocking and bitset lookup of spelling variants against brute-force edit enumeration."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stillroom.llm import spelling_variants
from stillroom.llm.position_index import PositionIndex, split_into_lanes
from stillroom.llm.spelling_variants import group_spelling_variants, extract_words
from tests.builders import row_multiset, table
from tests.llm.corpora import documents, with_extra_columns


def neighbors_by_brute_force(words: set[str]) -> dict[str, set[str]]:
    neighbors = defaultdict(set)
    alphabet = set("".join(words))
    for word in words:
        splits = [(word[:n], word[n + 1 :]) for n in range(len(word))]
        candidates = {
            head + letter + tail for head, tail in splits for letter in [*alphabet, ""]
        }
        for other in (candidates & words) - {word}:
            neighbors[word].add(other)
            neighbors[other].add(word)
    return neighbors


def variants_by_brute_force(counts: Mapping[str, int], min_length: int = 7) -> Counter:
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    neighbors = neighbors_by_brute_force(set(counts))
    parents = {}
    rows = Counter()
    for word, n in counts.items():
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        parents[word] = best if counts[best] >= 10 * n else None
    for word, n in counts.items():
        root = word
        while parents[root]:
            root = parents[root]
        rows[
            word,
            parents[word],
            root,
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        ] += 1
    return rows


def build_word_occurrences(spark, counts: Mapping[str | None, int]):
    counts_df = table(spark, list(counts.items()), "word string, times int")
    return counts_df.selectExpr("explode(array_repeat(word, times)) AS word")


@pytest.mark.parametrize("width", [1, 2, 4])
def test_index_finds_all_words_at_edit_distance_one(width):
    words = [
        "".join(letters)
        for n in (width + 1, width)
        for letters in product("aé🍓", repeat=n)
    ]
    queries, lanes, masks = split_into_lanes(
        np.zeros(len(words), int), np.full(len(words), len(words))
    )
    inner_matches, end_matches = PositionIndex(pa.array(words), width).neighbours(
        queries, lanes, masks
    )
    actual = {
        (words[query], words[64 * lane + bit])
        for query, lane, bits in zip(
            queries, lanes, (inner_matches | end_matches).tolist()
        )
        for bit in range(64)
        if bits >> bit & 1
    }
    neighbors = neighbors_by_brute_force(set(words))
    assert actual == {
        (a, b) for a in words for b in neighbors[a] if min(len(a), len(b)) == width
    }
    assert not (inner_matches & end_matches).any()


def test_grouping_breaks_ties_and_resolves_variant_chains(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperaet": 2,
        "seperatt": 21,
    }
    counts |= {
        "colourz": 3,
        "coloura": 30,
        "colourÀ": 30,
        "alone it": 5,
        "seldomly": 1,
        "short": 9,
    }
    df = with_extra_columns(
        build_word_occurrences(spark, counts | {None: 4}), "n", "form", "count"
    )
    assert set(map(tuple, group_spelling_variants(df).collect())) == {
        ("separate", None, "separate", 2000, 1, None),
        ("seperate", "separate", "separate", 200, 3, 2000),
        ("seperat", "seperate", "separate", 20, 3, 200),
        ("seperaet", "seperatt", "seperatt", 2, 2, 21),
        ("seperatt", None, "seperatt", 21, 3, None),
        ("colourz", "coloura", "coloura", 3, 2, 30),
        ("coloura", None, "coloura", 30, 2, None),
        ("colourÀ", None, "colourÀ", 30, 2, None),
        ("alone it", None, "alone it", 5, 0, None),
    }


@pytest.mark.parametrize("block_letters", [3, 1 << 14])
def test_dense_vocabulary_matches_brute_force(spark, small_batches, block_letters):
    rng = Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(2500)]
    words += [f"a common stem {word}" for word in words[:900]]
    counts = {word: rng.choice([1, 2, 2, 3, 20, 30, 300]) for word in words}
    grouped_df = group_spelling_variants(
        build_word_occurrences(spark, counts), 1, block_letters=block_letters
    )
    assert row_multiset(grouped_df) == variants_by_brute_force(counts, min_length=1)


def test_blocks_stay_within_size_limit(spark):
    words = [
        ("a common stem " + "".join(suffix), 2) for suffix in product("abcd", repeat=5)
    ]
    members_df = spelling_variants._assign_blocks(
        table(spark, words, "word string, n long"), 200
    )
    sizes = members_df.groupBy("width", "size", "start", "frame").count().collect()
    assert max(row.width * row["count"] for row in sizes) <= 200


def test_long_words_are_compared_without_truncation(spark):
    long_word = "".join(Random(1).choices("abcdefg", k=60_000))
    counts = {
        long_word: 20,
        long_word[:40_000] + long_word[40_001:]: 2,
        long_word[:-1] + "z": 2,
        "zz" + long_word[2:]: 2,
    }
    rows = group_spelling_variants(build_word_occurrences(spark, counts)).collect()
    assert {row.word: (row.n_near, row.root == long_word) for row in rows} == dict(
        zip(counts, [(2, True), (1, True), (1, True), (0, False)])
    )


def test_extracts_letter_sequences_and_handles_empty_input(spark):
    texts = [None, "", "ÉLÉPHANTS, don't-overthink 1234567 Straßenbahn×漢字漢字漢字漢"]
    words_df = extract_words(with_extra_columns(documents(spark, texts), "word"))
    assert words_df.collect() == [
        (2, "ÉlÉphants"),
        (2, "overthink"),
        (2, "straßenbahn×"),
    ]
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []
