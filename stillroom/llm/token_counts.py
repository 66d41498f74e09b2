"""Exact token counts computed map-side with a two-tier lookup.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently, so a text's
token count is the sum of their encoded lengths. The first tier is a small broadcast hash table with
the lengths of frequent pre-tokens. The second is a per-worker cache populated by the tokenizer
itself. Documents and their pre-tokens are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stillroom.llm.arrays import flatten_bytes, hash_spans, sizes_to_offsets
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.pre_tokens import split_pre_tokens
from stillroom.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    slice_batches,
    tree_reduce_partitions,
)
from stillroom.llm.tokenization import (
    BYTE_LEVEL_SPLIT,
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    CachedTokenizer,
    SharedTokenizer,
)

_FREQUENCIES_SCHEMA = pa.schema({"pre_token": pa.string(), "count": pa.int64()})
_COUNTS_SCHEMA = pa.schema({"n_tokens": pa.int64()})
_SLOTS_PER_ENTRY = 4
_MAX_ENTRY_LENGTH = 40


@dataclass(frozen=True)
class TokenLengthTable:
    """A direct-mapped hash table from pre-tokens to their lengths in tokens.

    Keys are compared in full, so a lookup can miss but never returns a wrong length.
    """

    keys: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, encoder: CachedTokenizer) -> TokenLengthTable:
        """Build a table from ``pre_tokens``, keeping the first entry on a hash collision."""
        size = _SLOTS_PER_ENTRY * len(pre_tokens) + 1
        slots, first_indices = np.unique(_slots(pre_tokens, size), return_index=True)
        entries = np.zeros(size, np.int64)
        lengths = np.zeros(size, np.uint8)
        entries[slots], lengths[slots] = first_indices, _encoded_lengths(
            pre_tokens.take(first_indices), encoder
        )
        return cls(
            pre_tokens.take(pa.array(entries, mask=lengths == 0)).fill_null(""), lengths
        )

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the encoded length of each pre-token, or 0 on a miss."""
        slots = _slots(pre_tokens, len(self.keys))
        is_hit = pc.equal(self.keys.take(slots), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, self.lengths[slots], 0).astype(np.int64)


def build_length_table(
    documents: DataFrame, tokenizer: str, entries: int = 1 << 15
) -> TokenLengthTable:
    """Build the first-tier table from up to ``entries`` short, frequent pre-tokens in ``documents``.

    Each task scans all its texts but emits only a summary of at most ``entries`` rows. The table
    can be reused for any corpus with the same tokenizer, since its contents affect only performance.
    """
    encoder = _load_byte_level_tokenizer(documents.sparkSession, tokenizer).encoder()
    special_strings = encoder.special_strings

    def merge(*summaries: pa.Table) -> pa.Table:
        rows = pa.concat_tables(summaries)
        encoded = rows["pre_token"].combine_chunks().dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), rows["count"].to_numpy())
        return take_most_frequent(
            pa.table([encoded.dictionary, totals], schema=_FREQUENCIES_SCHEMA)
        )

    def take_most_frequent(counts: pa.Table) -> pa.Table:
        return counts.take(pc.sort_indices(counts, [("count", "descending")])[:entries])

    def summarize_partition(batches: Batches) -> pa.Table:
        summary = _FREQUENCIES_SCHEMA.empty_table()
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            pre_tokens, _ = split_pre_tokens(batch["text"], special_strings)
            counts = pa.table(
                pre_tokens.value_counts().flatten(), schema=_FREQUENCIES_SCHEMA
            )
            is_short = pc.less_equal(
                pc.binary_length(counts["pre_token"]), _MAX_ENTRY_LENGTH
            )
            summary = merge(summary, take_most_frequent(counts.filter(is_short)))
        return summary

    top_counts = tree_reduce_partitions(
        documents.select(sanitize_text().alias("text")), summarize_partition, merge
    )
    return TokenLengthTable.of(top_counts["pre_token"].combine_chunks(), encoder)


def count_tokens(
    documents: DataFrame, tokenizer: str, length_table: TokenLengthTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` under a byte-level BPE tokenizer.

    ``length_table`` is the first-tier lookup, built from ``documents`` by default. Null and empty
    texts have 0 tokens. Rows are counted independently, so duplicate rows and nulls in other
    columns are allowed. Empty input produces an empty result, and an existing ``n_tokens`` column
    is replaced. A task's memory usage is linear in its longest text.
    """
    spark = documents.sparkSession
    shared_tokenizer = _load_byte_level_tokenizer(spark, tokenizer)
    broadcast_table = spark.sparkContext.broadcast(
        length_table or build_length_table(documents, tokenizer)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        pieces, offsets = split_pre_tokens(
            texts, shared_tokenizer.encoder().special_strings
        )
        pre_tokens = pieces.dictionary_encode()
        lengths = broadcast_table.value.look_up(pre_tokens.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _encoded_lengths(
            pre_tokens.dictionary.take(misses), shared_tokenizer.encoder()
        )
        token_offsets = sizes_to_offsets(lengths[pre_tokens.indices.to_numpy()])
        return {"n_tokens": np.diff(token_offsets[offsets])}

    return add_columns(
        documents,
        count_batch_tokens,
        _COUNTS_SCHEMA,
        sanitize_text(),
        slice_bytes=ENCODING_SLICE_BYTES,
    )


def _load_byte_level_tokenizer(spark: SparkSession, tokenizer: str) -> SharedTokenizer:
    shared_tokenizer = SharedTokenizer(spark, tokenizer)
    if (
        shared_tokenizer.encoder().split_pattern != BYTE_LEVEL_SPLIT
        or shared_tokenizer.encoder().normalizes
    ):
        raise ValueError("Counting by pre-tokens needs a byte-level BPE tokenizer.")
    return shared_tokenizer


def _slots(pre_tokens: pa.Array, size: int) -> np.ndarray:
    data, offsets = flatten_bytes(pre_tokens)
    return hash_spans(data, offsets[:-1], offsets[1:]) % size


def _encoded_lengths(pieces: pa.Array, encoder: CachedTokenizer) -> np.ndarray:
    return (
        pc.binary_length(encoder.encode_pieces(pieces)).to_numpy() // ID_TYPE.itemsize
    )
