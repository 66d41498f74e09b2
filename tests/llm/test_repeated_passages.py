"""Tests that suffix-sort passage deduplication matches a brute-force sliding window."""

from __future__ import annotations

import hashlib
import re
import time
from itertools import compress
from random import Random

import pytest

from stillroom.llm import repeated_passages
from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.prefix_doubling import prefix_lengths, find_repeated_suffixes
from stillroom.llm.queries import repeated_passage_report
from stillroom.llm.repeated_passages import (
    remove_repeated_passages,
    mark_repeated_passages,
)
from tests.builders import read_rows, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_extra_columns,
)


def remove_by_brute_force(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        keep_mask = bytearray(b"\1" * len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
            seen.add(content[start : start + window_size])
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        results[doc_id] = (spans, bytes(compress(content, keep_mask)))
    return results


def found(marked_df) -> dict[int, tuple[list, bytes]]:
    return {
        row.doc_id: (row.removed_spans, row.kept_bytes) for row in marked_df.collect()
    }


def test_prefix_length_at_most_doubles_per_round():
    assert prefix_lengths(100, 32) == [25, 50, 100]
    assert prefix_lengths(13, 1) == [1, 2, 4, 7, 13]
    assert prefix_lengths(5, 32) == [5]


def test_finds_repeated_suffixes_with_single_byte_seed(spark):
    schema = "doc_id long, start int, windows int, content binary"
    excerpts_df = table(spark, [(2, 10, 3, b"nanab"), (1, 0, 4, b"banana")], schema)
    assert sorted(find_repeated_suffixes(excerpts_df, 3, seed_bytes=1).collect()) == [
        (1, 3),
        (2, 10),
        (2, 11),
    ]


def test_handles_duplicates_boundaries_and_edge_case_rows(spark, small_batches):
    rng = Random(1)
    passage = prose(1, 60)
    window = "".join(Random(2).choices("bcdfg", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(10 + n, 20)} {passage} {prose(100 + n, 20)}" for n in range(50)),
        *(apply_random_edits(prose(2, 150), 4, rng, "xéè") for _ in range(10)),
        *[prose(3, 40)] * 60,
        *(
            window,
            window[:99],
            window[:50],
            window[50:],
            f"é{window}è",
            f"©{window}é",
            window * 3,
        ),
        *("a" * 100, "a" * 101, "ab" * 400, "word " * 300, prose(4, 9) * 5),
        prose(5, 50_000) + prose(5, 300) + passage,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    last_row = next(reversed(texts_by_id.items()))
    rows = [
        *texts_by_id.items(),
        last_row,
        (last_row[0], "🍓 loses the tie"),
        (None, passage),
    ]
    docs_df = table(spark, rows, SCHEMAS["documents"])
    marked_df = mark_repeated_passages(
        with_extra_columns(docs_df, "spans", "content", "kept_bytes")
    )
    assert found(marked_df) == remove_by_brute_force(texts_by_id, 100)


@pytest.mark.parametrize("min_bytes, seed_bytes", [(13, 4), (3, 32)])
def test_dense_short_repeats(spark, small_batches, min_bytes, seed_bytes):
    rng = Random(min_bytes)
    texts = ["".join(rng.choices("aé", k=rng.randrange(40))) for _ in range(40)]
    marked_df = mark_repeated_passages(documents(spark, texts), min_bytes, seed_bytes)
    assert found(marked_df) == remove_by_brute_force(dict(enumerate(texts)), min_bytes)


def test_hash_collisions_do_not_cause_data_loss(spark, monkeypatch):
    # Key 0 forces hash collisions between all substrings of the same length.
    keys = [12345, 54321, 0]
    monkeypatch.setattr(repeated_passages, "_new_key", keys.pop)
    texts = ["".join(Random(n).choices("bcdfg", k=100)) for n in (1, 2, 2)]
    marked_df = mark_repeated_passages(documents(spark, texts))
    assert found(marked_df) == remove_by_brute_force(dict(enumerate(texts)), 100)
    assert keys == []


def test_runtime_is_linear_in_document_length(spark):
    def time_deduplication(n_lines: int) -> float:
        rng, passage = Random(1), prose(1, 20)[:100]
        text = "".join(
            f"{rng.randbytes(1000).hex()}<{passage}>" for _ in range(n_lines)
        )
        start_time = time.monotonic()
        marked_df = mark_repeated_passages(documents(spark, [text]))
        assert (
            marked_df.selectExpr("size(removed_spans)", "md5(kept_bytes)").first()[0]
            == n_lines - 1
        )
        return time.monotonic() - start_time

    assert time_deduplication(8000) < 8 * time_deduplication(1000)


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    texts = ["é0123456789è", "<©0123456789é>", " 0123456789 ", None, "", "untouched"]
    deduped_df = remove_repeated_passages(
        with_extra_columns(documents(spark, texts), "spans"), min_bytes=10
    )
    assert deduped_df.columns == [*documents(spark, []).columns, "spans"]
    expected = {0: texts[0], 1: "<>", 3: None, 4: "", 5: "untouched"}
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_sample_report_matches_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert row_multiset(repeated_passage_report(spark, sample)) == {
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ): 1
        for n, (spans, kept_bytes) in remove_by_brute_force(texts, 100).items()
    }
