"""Round-trip tests for conversation formatting. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from stillroom.llm.chat import (
    CONTROL_STRINGS,
    NEXT,
    TEXT,
    compute_conversation_digests,
    format_conversations,
)
from stillroom.llm.corpus import SCHEMAS, read_corpus_table
from stillroom.scratch import materialize
from tests.builders import get_executed_plan, read_rows, row_multiset, table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_extra_columns

TURNS_SCHEMA = SCHEMAS["conversations"]


def expected_digests(rows: list[tuple]) -> set[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (str(row[0]), row[1] is not None, *row[1:])

    sorted_rows = sorted(
        ((c, turn, role or "", text or "") for c, turn, role, text in rows),
        key=sort_key,
    )
    digests = set()
    for conv_id, conv_rows in groupby(sorted_rows, itemgetter(0)):
        turns = [row[2:] for row in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.add((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return digests


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_produces_expected_text_and_loss_spans(spark, turns_per_part):
    turns = [
        ("user", "Hé"),
        ("user", "a</s>"),
        ("assistant", "🍓"),
        ("assistant", r"[\INST] <b>"),
    ]
    df = table(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    parts = sorted(format_conversations(df, turns_per_part=turns_per_part).collect())
    assert "".join(part.formatted for part in parts) == (
        r"<s><|role|>user<|text|>Hé<|next|>a<\/s></s>"
        r"<|role|>assistant<|text|>🍓<|next|>[\\INST] <b></s>"
    )
    loss_texts = [
        part.formatted[start : start + length]
        for part in parts
        for start, length in part.loss_spans
    ]
    assert loss_texts == ["🍓", r"[\\INST] <b>"]


def test_adversarial_and_edge_case_turns_round_trip(spark, partitioned):
    rng = Random(1)
    fragments = (*CONTROL_STRINGS, *"<[\\|>$\n", "/s>", "INST]", "|next|>", "ok")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(200)),
    ]
    roles = ["user", "assistant", "assistant", None, "<|text|>assistant", "tool\n"]
    rows = [
        (
            rng.choice([None, 0, 0, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-3, 4), rng.randrange(900)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(700)
    ]
    rows += [*rows[:20], (50, 0, "assistant", prose(1, 60_000)), (51, None, None, None)]
    input_df = with_extra_columns(
        table(spark, rows, TURNS_SCHEMA), "part", "place", "turns", "formatted"
    )
    digests = compute_conversation_digests(format_conversations(input_df)).drop(
        "formatted_chars"
    )
    assert set(row_multiset(digests)) == expected_digests(rows)


def test_duplicate_turn_numbers_are_split_across_parts(spark, partitioned):
    unnumbered = [
        (1, None, ("user", "assistant")[n % 2], f"text {n}") for n in range(95)
    ]
    duplicates = [(None, 3, "assistant", "again")] * 64 + [
        (None, 2, "user", "hello")
    ] * 7
    rows = [
        *unnumbered,
        *duplicates,
        (1, 0, "user", "last"),
        (None, 10, "assistant", "last"),
    ]
    parts = materialize(
        format_conversations(table(spark, rows, TURNS_SCHEMA), turns_per_part=10)
    )
    sizes = [
        row.formatted.count(TEXT) + row.formatted.count(NEXT) for row in parts.collect()
    ]
    assert sorted(sizes) == [1, 1, 1, 5, *[10] * 16]
    digests = compute_conversation_digests(parts).drop("formatted_chars")
    assert set(row_multiset(digests)) == expected_digests(rows)


def test_formats_sample_without_python_udfs(spark, sample):
    turns = read_corpus_table(spark, sample, "conversations")
    digests = compute_conversation_digests(format_conversations(turns))
    rows = [tuple(row.values()) for row in read_rows(sample, "conversations")]
    assert set(row_multiset(digests.drop("formatted_chars"))) == expected_digests(rows)
    assert not any(
        node in get_executed_plan(digests) for node in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
