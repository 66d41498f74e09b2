"""Test token IDs, counts and files against the tokenizer library's full-text encoding."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.pre_tokens import split_pre_tokens
from stillroom.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    export_token_ids,
    token_counts,
)
from stillroom.llm.token_counts import (
    TokenLengthTable,
    count_tokens,
    build_length_table,
)
from stillroom.llm.token_files import read_token_files, write_token_files
from stillroom.llm.tokenization import CachedTokenizer, resolve_tokenizer_path
from tests.builders import get_executed_plan, read_rows, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    with_extra_columns,
)

FRAGMENTS = (*" \n\t.,'sTé1!\xa0 ́", "  ", "'ll", "word", "<|endoftext|>", "漢")
RANDOM_TEXTS = ["".join(Random(n).choices(FRAGMENTS, k=n % 25)) for n in range(1500)]
TEXTS = [*EDGE_CASE_TEXTS, "a \x01 b", prose(1, 60_000), "z" * 20_000, *RANDOM_TEXTS]


def read_tokenizer_definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text()


def encode_to_lists(
    encoder: CachedTokenizer, texts: list[str | None]
) -> list[list[int]]:
    ids, offsets = encoder.encode_texts(
        pa.array([text or "" for text in texts]), end_id=7
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 30])
def test_per_word_encoding_matches_reference(name, cache_bytes):
    encoder = CachedTokenizer(read_tokenizer_definition(name), cache_bytes)
    actual = [
        ids
        for n in range(0, len(TEXTS), 10)
        for ids in encode_to_lists(encoder, TEXTS[n : n + 10])
    ]
    assert encoder.split_pattern
    assert actual == [[*ids, 7] for ids in reference_token_ids(name, TEXTS)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [[*tokenizer.encode(text).ids, 7] for text in RANDOM_TEXTS]
    assert (
        encode_to_lists(CachedTokenizer(json.dumps(config)), RANDOM_TEXTS) == expected
    )


def test_pre_tokens_match_reference():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(BYTE_TOKENIZER))
    texts = [t or "" for t in TEXTS]
    for batch in (texts, [""], ["a"]):
        batch_pre_tokens, offsets = split_pre_tokens(pa.array(batch), ["<|endoftext|>"])
        for text, (start, end) in zip(batch, pairwise(offsets), strict=True):
            pre_tokens = batch_pre_tokens[start:end].to_pylist()
            assert (
                tokenizer.encode(pre_tokens, is_pretokenized=True).ids
                == tokenizer.encode(text).ids
            )
            if "'" not in text and "<|" not in text:
                spans = [
                    span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text)
                ]
                assert pre_tokens == [
                    text[span_start:span_end] for span_start, span_end in spans
                ]


def test_counts_tokens_in_edge_case_and_duplicate_rows_without_shuffle(spark):
    input_df = with_extra_columns(
        documents(spark, TEXTS, lang=None), "n_tokens", "pre_tokens"
    )
    counts_df = count_tokens(input_df.union(input_df), BYTE_TOKENIZER)
    lengths = map(len, reference_token_ids(BYTE_TOKENIZER, TEXTS))
    assert "Exchange" not in get_executed_plan(counts_df)
    assert row_multiset(counts_df, "doc_id", "n_tokens", "pre_tokens") == {
        (n, length, "own"): 2 for n, length in enumerate(lengths)
    }


def test_length_table_caches_frequent_pre_tokens_without_changing_counts(spark):
    texts = [prose(2, 2000), " zyxwv" * 500]
    length_table = build_length_table(
        documents(spark, texts), BYTE_TOKENIZER, entries=20
    )
    (expected,) = map(len, reference_token_ids(BYTE_TOKENIZER, [" zyxwv"]))
    assert length_table.look_up(pa.array([" zyxwv", " absent"])).tolist() == [
        expected,
        0,
    ]
    assert np.count_nonzero(length_table.lengths) <= 20

    empty_table = TokenLengthTable.of(
        pa.array([], pa.string()),
        CachedTokenizer(read_tokenizer_definition(BYTE_TOKENIZER)),
    )
    counts_df = count_tokens(documents(spark, texts), BYTE_TOKENIZER, empty_table)
    assert [r.n_tokens for r in counts_df.collect()] == [
        *map(len, reference_token_ids(BYTE_TOKENIZER, texts))
    ]


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), WORD_TOKENIZER)


def test_sample_token_counts_match_reference(spark, sample):
    rows = read_rows(sample, "documents")
    ids = reference_token_ids(BYTE_TOKENIZER, [row["text"] for row in rows])
    assert set(row_multiset(token_counts(spark, sample))) == {
        (row["doc_id"], len(row["text"].encode()), len(tokens), len(tokens) > 1024)
        for row, tokens in zip(rows, ids)
    }


def test_token_files_store_sample_in_doc_id_order(
    spark, small_batches, sample, tmp_path
):
    rows = sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])
    ids = [
        [*tokens, 2]
        for tokens in reference_token_ids(WORD_TOKENIZER, [row["text"] for row in rows])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    output_dir = tmp_path / "a folder"
    assert sorted(export_token_ids(spark, sample, str(output_dir)).collect()) == [
        (row["doc_id"], offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for row, offset, tokens in zip(rows, offsets, ids)
    ]

    shards = json.loads((output_dir / "manifest.json").read_text())["shards"]
    shard_arrays = [
        np.memmap(output_dir / f"{shard['name']}.ids", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(shard_arrays).tolist() == [
        token for tokens in ids for token in tokens
    ]


def test_token_files_handle_edge_case_rows_and_32_bit_ids(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(3, 400_000)]
    path = str(tmp_path / "tokens")
    rows = [(n - 3, text) for n, text in enumerate(texts)]
    extra = [rows[4], (rows[4][0], "zzz loses the tie"), (None, "no id")]
    input_df = with_extra_columns(
        table(spark, extra + rows, SCHEMAS["documents"]), "ids", "row"
    )
    write_token_files(input_df, path, WORD_TOKENIZER, end_id=70_000)

    actual = sorted(read_token_files(spark, path).collect())
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == [
        [*tokens, 70_000] for tokens in reference_token_ids(WORD_TOKENIZER, texts)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(input_df, path, WORD_TOKENIZER, end_id=2)

    # Deliberately truncate a shard so that it no longer matches the manifest.
    next(Path(path).glob("*.ids")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="manifest states"):
        read_token_files(spark, path).collect()


def test_empty_input_produces_no_counts_or_shards(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), WORD_TOKENIZER, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    assert count_tokens(documents(spark, []), BYTE_TOKENIZER).collect() == []
