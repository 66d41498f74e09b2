"""Tests that every token is packed exactly once and no sequence exceeds its limits."""

from __future__ import annotations

import zlib
from dataclasses import asdict, replace
from itertools import accumulate, groupby
from operator import attrgetter, le, sub
from random import Random

import numpy as np
import pytest

from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.packing import (
    SequenceLimits,
    build_sequences,
    split_examples,
    fill_sequences,
    assign_sequences,
)
from stillroom.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    instruction_packing_plan,
    packing_plan,
    plan_document_packing,
)
from tests.builders import read_rows, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    with_extra_columns,
    write_corpus,
)

EXAMPLES_SCHEMA = "doc_id long, ids binary, prompt int"


def group_pieces(pieces: list, group_key: str, sort_key: str) -> dict[int, list]:
    sorted_pieces = sorted(pieces, key=attrgetter(group_key, sort_key))
    return {
        value: list(group)
        for value, group in groupby(sorted_pieces, attrgetter(group_key))
    }


def assert_valid_packing(pieces: list, texts: dict[int, str | None]) -> float:
    """Validate a packing plan against the reference tokenizer and return the padding ratio."""
    by_document = group_pieces(pieces, "doc_id", "start")
    assert by_document.keys() == texts.keys()
    for doc_id, items in zip(
        texts, reference_token_ids(WORD_TOKENIZER, list(texts.values()))
    ):
        ids, position = np.array([*items, 1], "<u4"), 0
        for piece in by_document[doc_id]:
            checksum = zlib.crc32(ids[position : position + piece.length])
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                position,
                checksum,
                len(ids),
            )
            position += piece.length
        assert position == len(ids)
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for items in sequences.values():
        *offsets, total = accumulate((piece.length for piece in items), initial=0)
        assert [piece.offset for piece in items] == offsets and total <= 2048
    return 1 - sum(piece.length for piece in pieces) / (2048 * len(sequences))


def test_packs_sample_with_low_padding_ratio(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    assert assert_valid_packing(packing_plan(spark, sample).collect(), texts) < 0.015


def test_packs_edge_case_rows(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "a " * 2047, "a " * 2048])
    )
    rows = [*texts.items(), (4, texts[4]), (4, "zzz loses the tie"), (None, "no id")]
    docs_df = with_extra_columns(
        table(spark, rows, SCHEMAS["documents"]), "ids", "start", "offset"
    )
    assert_valid_packing(plan_document_packing(docs_df).collect(), texts)


def test_selects_piece_that_best_fits_remaining_capacity():
    tokens = np.array([50, 50, 50, 50])
    loss_tokens = np.array([45, 45, 5, 5])
    sequences, offsets = fill_sequences(tokens, loss_tokens, SequenceLimits(100, 8, 50))
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [0, 0, 50, 50])

    sequences, _ = fill_sequences(
        np.array([60, 40, 38]), np.array([30, 0, 20]), SequenceLimits(100, 2, 50)
    )
    assert sequences.tolist() == [0, 1, 0]


def test_placement_matches_reference_dot_product_heuristic():
    rng, limits = Random(1), (64, 4, 32)
    demands = [
        (n, 1, rng.randint(0, min(n, 32))) for n in rng.choices(range(1, 65), k=300)
    ]
    pending, expected, sequence, remaining = dict(enumerate(demands)), {}, 0, limits

    def alignment_score(idx: int) -> float:
        return sum(
            d * r / limit**2 for d, r, limit in zip(demands[idx], remaining, limits)
        )

    while pending:
        if candidates := [
            n for n, demand in pending.items() if all(map(le, demand, remaining))
        ]:
            best = max(candidates, key=alignment_score)
            expected[best] = (sequence, limits[0] - remaining[0])
            remaining = tuple(map(sub, remaining, pending.pop(best)))
        else:
            sequence, remaining = sequence + 1, limits
    tokens, _, loss_tokens = np.array(demands).T
    assert (
        dict(
            enumerate(
                zip(*fill_sequences(tokens, loss_tokens, SequenceLimits(*limits)))
            )
        )
        == expected
    )


def test_rejects_piece_that_exceeds_limits():
    with pytest.raises(ValueError, match="does not fit"):
        fill_sequences(np.array([9]), np.array([9]), SequenceLimits(10, 1, 5))


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, partitioned):
    rng = Random(1)
    limits = SequenceLimits(tokens=48, segments=4, loss_tokens=20)
    examples = {
        n: [n * 1000 + i + 1 for i in range(rng.randrange(120))] for n in range(200)
    }
    prompt_lengths = {
        n: rng.choice([None, 0, rng.randrange(130), len(examples[n]) - 3])
        for n in examples
    }
    rows = [
        (n, np.array(ids, "<u4").tobytes(), prompt_lengths[n])
        for n, ids in examples.items()
    ]
    pieces_df = split_examples(
        table(spark, [*rows, (-1, None, 1)], EXAMPLES_SCHEMA), limits, "prompt"
    )
    assigned_df = assign_sequences(pieces_df, limits, pool_size=150)
    assert row_multiset(
        assign_sequences(pieces_df.repartition(3), limits, pool_size=150)
    ) == row_multiset(assigned_df)

    tokens, loss_tokens = [], []
    for sequence in build_sequences(assigned_df, limits).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert (
            ids[n_tokens:] == [0] * (0 if n_tokens.bit_count() == 1 else 48 - n_tokens)
            and n_tokens <= 48
        )
        assert len(sequence.segments) <= 4
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 20
        tokens += ids[:n_tokens]
        for segment in sequence.segments:
            end = segment.offset + segment.length
            loss_tokens += ids[end - segment.loss_tokens : end]
    assert sorted(tokens) == [token for ids in examples.values() for token in ids]
    answers = (ids[max(prompt_lengths[n] or 0, 0) :] for n, ids in examples.items())
    assert sorted(loss_tokens) == [token for ids in answers for token in ids]


def test_packs_each_answer_after_its_prompt(spark, tmp_path):
    # Synthetic chat turns.
    messages = [
        ("user", "Hi 🍓"),
        ("assistant", "Hello"),
        ("user", None),
        ("assistant", prose(1, 900)),
    ]
    turns = [
        (7, n, *turn) for n, turn in enumerate([*messages, ("user", "Never answered")])
    ]
    data_dir = write_corpus(
        tmp_path, conversations=[*turns, (None, None, "assistant", None)]
    )
    generation_prompt = "</s><|role|>assistant<|text|>"
    expected = {
        "[7,0,0,0]": [f"<s><|role|>user<|text|>Hi 🍓{generation_prompt}", "Hello"],
        "[7,0,0,1]": [f"</s><|role|>user<|text|>{generation_prompt}", prose(1, 900)],
        "[null,null,0,0]": ["<s><|role|>assistant<|text|>", ""],
    }
    examples = group_pieces(
        instruction_packing_plan(spark, data_dir).collect(), "example_id", "start"
    )
    assert examples.keys() == expected.keys()
    for example_id, pieces in examples.items():
        prompt, answer = reference_token_ids(BYTE_TOKENIZER, expected[example_id])
        ids = np.array([*prompt, *answer, 50256], "<u4")
        chunks = np.split(ids, [piece.start for piece in pieces[1:]])
        assert [piece.ids_crc32 for piece in pieces] == list(map(zlib.crc32, chunks))
        assert sum(piece.loss_tokens for piece in pieces) == len(answer) + 1


def test_each_limit_constrains_packing_of_sample_conversations(spark, sample):
    limits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)
    pieces = instruction_packing_plan(spark, sample).collect()
    demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pieces]).T

    def get_max_usage(sequence_ids: np.ndarray) -> list[float]:
        indices = np.unique(sequence_ids, return_inverse=True)[1]
        return [np.bincount(indices, demand).max() for demand in demands]

    assert all(
        map(
            le,
            get_max_usage([piece.sequence_id for piece in pieces]),
            asdict(limits).values(),
        )
    )
    for idx, (name, limit) in enumerate(asdict(limits).items()):
        relaxed = replace(limits, **{name: 2 * limit})
        assert (
            get_max_usage(fill_sequences(demands[0], demands[2], relaxed)[0])[idx]
            > limit
        )
