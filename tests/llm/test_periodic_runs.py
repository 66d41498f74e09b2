"""Tests that grammar-based periodic run detection matches a brute-force search."""

from __future__ import annotations

import re
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stillroom.llm import periodic_runs
from stillroom.llm.periodic_runs import (
    RunLimits,
    find_periodic_runs,
    compute_run_digests,
)
from stillroom.llm.recompression import Grammar
from tests.builders import get_executed_plan, row_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_extra_columns


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def runs_by_brute_force(
    words: list[str], limits: RunLimits = RunLimits()
) -> list[tuple]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // limits.min_repeats + 1):
        min_matches = max(limits.min_words, limits.min_repeats * period) - period
        for match in re.finditer(
            b"\1+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            span = words[match.start() : match.end() + period]
            if len(match[0]) >= min_matches and all(
                span[q:] != span[:-q] for q in range(1, period)
            ):
                runs.append((match.start(), len(span), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def digests_by_brute_force(words: list[str]) -> tuple:
    runs = runs_by_brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = ["".join("%d,%d,%d\n" % run for run in runs), collapsed(words, runs)]
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def nested_repeats(rng: Random, depth: int) -> str:
    if depth == 0:
        return rng.choice("abc")
    parts = (nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 2)))
    return "".join(
        part * rng.randint(1, 4) + part[: rng.randrange(3)] for part in parts
    )


def fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@pytest.mark.parametrize("seed", range(6))
def test_longest_common_extensions_are_exact_for_all_position_pairs(seed):
    rng = Random(seed)
    text = f"<{nested_repeats(rng, 3)[:90]}{fibonacci_word(50)}{'a' * 9}>"
    grammar = Grammar(np.frombuffer(text.encode(), np.uint8), seed)
    pairs = list(permutations(range(len(text)), 2))
    for step in (1, -1):
        expected = [len(commonprefix([text[a::step], text[b::step]])) for a, b in pairs]
        assert grammar.extensions(*np.array(pairs).T, step).tolist() == expected


def test_repetitive_text_compresses_to_small_shallow_grammar():
    grammar = Grammar(np.frombuffer(f"<{fibonacci_word(200_000)}>".encode(), np.uint8))
    assert grammar.n_symbols < 400 and len(grammar.levels) < 150


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(1, 2), RunLimits(7, 4)])
def test_nested_and_overlapping_runs(monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "_PROBES_PER_STEP", 5000)
    rng = Random(limits.min_words)
    texts = [list(nested_repeats(rng, 4)[:400]) for _ in range(80)] + [
        list(fibonacci_word(700))
    ]
    result = periodic_runs._search_texts(pa.array(map(" ".join, texts)), limits)
    expected = [runs_by_brute_force(words, limits) for words in texts]
    assert sum(map(len, expected)) > 80
    assert [
        [tuple(r.values()) for r in runs] for runs in result["runs"].to_pylist()
    ] == expected
    assert result["collapsed_text"].to_pylist() == list(map(collapsed, texts, expected))


def test_collapses_run_to_its_first_period(spark):
    docs_df = documents(spark, ["Note:\n" + "buy it  now " * 9 + "buy more"])
    (row,) = find_periodic_runs(
        with_extra_columns(docs_df, "runs", "strongest")
    ).collect()
    assert (row.runs, row.collapsed_text) == ([(1, 28, 3)], "Note: buy it now more")
    assert row.strongest == "own"


def test_digests_match_brute_force_for_edge_cases_and_ties(spark, small_batches):
    tie = "a b " * 12 + "c d " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 23,
        "x " * 24,
        "x " * 24,
        "é 🍓 z " * 8,
        tie,
        f"{tie} e " * 3,
    ]
    texts += [prose(1, 3000) + f" {prose(2, 700)}" * 3]
    texts += [f"{prose(3, 9)} " * 3, f"{prose(3, 13)} " * 2]
    runs_df = find_periodic_runs(documents(spark, texts, lang=None))
    assert "Exchange" not in get_executed_plan(compute_run_digests(runs_df))
    assert row_multiset(compute_run_digests(runs_df.union(runs_df))) == {
        (doc_id, *digests_by_brute_force(split_words(text))): 2
        for doc_id, text in enumerate(texts)
    }


def test_handles_very_long_texts_and_empty_tables(spark):
    runs_df = find_periodic_runs(
        documents(spark, ["la " * 300_000, f"{prose(1, 50_000)} " * 3])
    )
    assert [row.runs for row in runs_df.collect()] == [
        [(0, 300_000, 1)],
        [(0, 150_000, 50_000)],
    ]
    assert compute_run_digests(find_periodic_runs(documents(spark, []))).collect() == []
