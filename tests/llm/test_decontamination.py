"""Tests that the q-gram filter finds the same matches as brute-force alignment."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stillroom.llm import qgram_search
from stillroom.llm.corpus import SCHEMAS, read_corpus_table
from stillroom.llm.decontamination import drop_contaminated, find_leaks
from stillroom.llm.qgram_search import PassageIndex, MatchTolerance
from stillroom.llm.queries import benchmark_leaks
from tests.builders import get_executed_plan, read_rows, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_extra_columns,
    write_corpus,
)


def plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring, using full DP."""
    characters = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        row_costs = np.append(
            row, np.minimum(costs[:-1] + (characters != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(row_costs - columns) + columns
    return costs.min()


def search_by_brute_force(
    items: list[str], texts: list[str], tolerance: MatchTolerance
) -> list[list]:
    matches = []
    for text_idx, text in enumerate(map(plain, texts)):
        for item_idx, item in enumerate(map(plain, items)):
            if len(item) < tolerance.exact_below:
                matches += [[text_idx, item_idx, 0]] * bool(
                    item and f" {item} " in f" {text} "
                )
                continue
            size = min(len(item), tolerance.passage_chars)
            starts = [
                *range(0, len(item) - size, tolerance.stride_chars),
                len(item) - size,
            ]
            edits = min(
                min_substring_edit_distance(item[start : start + size], text)
                for start in starts
            )
            if edits <= tolerance.edits(size):
                matches.append([text_idx, item_idx, edits])
    return matches


@pytest.mark.parametrize("hits_per_step", [40, 1 << 18])
@pytest.mark.parametrize("alphabet", ["ab", "ab ", "abcdÉf ,"])
def test_search_matches_brute_force(monkeypatch, alphabet, hits_per_step):
    monkeypatch.setattr(qgram_search, "_HITS_PER_STEP", hits_per_step)
    rng = Random(hits_per_step)
    tolerance = MatchTolerance(30, 7, 12, 15, 4)

    def noise(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(max_length)))

    items = [noise(50) + alphabet * 4 for _ in range(6)] + ["", ",", "a", "ab"]
    items += [noise(12) for _ in range(20)]
    quotes = [
        apply_random_edits(rng.choice(items[:6]), rng.randrange(9), rng, alphabet)
        for _ in range(60)
    ]
    texts = [
        "",
        *(noise(12) + quote[rng.randrange(9) :] + noise(12) for quote in quotes),
        *quotes,
    ]
    texts += [*items[6:], *(noise(3) + item + noise(3) for item in items[6:])]
    expected = search_by_brute_force(items, texts, tolerance)
    assert {edits for *_, edits in expected} >= {0, 1, 2, 3, 4}
    assert (
        PassageIndex(pa.array(items), tolerance).search(pa.array(texts)).tolist()
        == expected
    )


def test_rejects_edit_budget_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="gram_chars"):
        MatchTolerance(edit_percent=20)


@pytest.mark.parametrize("block_bytes", [600, 1 << 20])
def test_finds_exact_and_fuzzy_leaks_without_false_positives(spark, block_bytes):
    first, second = prose(1, 50), prose(2, 50)
    items = [(1, first), (1, first), (2, second), (None, prose(3, 12)), (4, None)]
    items += [(5, "Who wrote the novel Moby-Dick?"), (6, "中国的首都是哪里？")]
    expected = {
        f"{prose(4, 50_000)} {first}": [1],
        f"{second.upper().replace(' ', ' ,\n')} and {first}": [1, 2],
        f"{prose(5, 30)} {apply_random_edits(first, 18, Random(1))}": [1],
        f"{prose(6, 30)} {second[90:215]} {prose(7, 30)}": [2],
        prose(3, 12): [None],
        f"{prose(9, 30)} who wrote the novel 'Moby Dick' and why": [5],
        "第一题中国的首都是哪里答案是北京": [6],
        **dict.fromkeys(
            ["Who wrote the novel Moby Dickens", "Who wrote the novel Moby-Duck?"], []
        ),
        **dict.fromkeys(
            [first[:60], first[60:120], prose(8, 500), "the " * 900, *EDGE_CASE_TEXTS],
            [],
        ),
    }
    docs_df = with_extra_columns(documents(spark, list(expected)), "leaks", "item_id")
    leaks_df = find_leaks(
        docs_df, table(spark, items, SCHEMAS["benchmark"]), block_bytes=block_bytes
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(leaks_df)
    schemas = [
        pq.read_schema(path.removeprefix("file://")) for path in leaks_df.inputFiles()
    ]
    assert bool(schemas) == (block_bytes == 600) and not any(
        "text" in s.names for s in schemas
    )
    assert {
        row.text: [leak.item_id for leak in row.leaks] for row in leaks_df.collect()
    } == expected


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    benchmark_df = table(spark, [(1, prose(1, 30))], SCHEMAS["benchmark"])
    docs_df = with_extra_columns(
        documents(spark, [prose(1, 40), prose(2, 40)]), "leaks"
    )
    assert row_multiset(
        drop_contaminated(docs_df.union(docs_df), benchmark_df), "doc_id", "leaks"
    ) == {(1, "own"): 2}
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 2
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_short_items_are_reported_as_incidental_without_dropping_documents(
    spark, tmp_path
):
    items = [(1, "The"), (2, "Who wrote Hamlet?"), (3, "是的")]
    texts = [(1, "To the end"), (2, "Who wrote Hamlet, the play"), (3, "then 他是的吗")]
    data_dir = write_corpus(tmp_path, documents=texts, benchmark=items)
    leaks_df = benchmark_leaks(spark, data_dir).select(
        "item_ids", "incidental_item_ids"
    )
    assert leaks_df.collect() == [([], [1]), ([2], [1]), ([], [3])]
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    assert [row.doc_id for row in drop_contaminated(*tables).collect()] == [1, 3]


def test_finds_leaks_in_sample_corpus(spark, sample):
    texts = {
        row["doc_id"]: plain(row["text"]) for row in read_rows(sample, "documents")
    }
    items = {
        row["item_id"]: plain(row["text"]) for row in read_rows(sample, "benchmark")
    }
    rows = benchmark_leaks(spark, sample).collect()
    matches = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    verbatim = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    assert verbatim and verbatim <= matches and len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.contaminated} == {
        doc_id for doc_id, _ in matches
    }
    assert all(
        search_by_brute_force([items[i]], [texts[d]], MatchTolerance())
        for d, i in matches - verbatim
    )
