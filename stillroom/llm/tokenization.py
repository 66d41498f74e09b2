"""Cached tokenization that matches ``tokenizers`` exactly and encodes each distinct word once.

No special tokens are added and nothing is truncated or padded. A special token's string inside a
text is encoded as that token, matching the library's default.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from stillroom.llm.arrays import (
    all_characters,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
)
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.tasks import Batches, Columns, map_partitions, slice_batches

# DataFrames store a text's token ids as a single binary value of little-endian uint32s.
ID_TYPE = np.dtype("<u4")

# Split patterns for byte-level BPE and for BPE with end-of-word markers, which drops whitespace.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_BREAK_CHARS = " \n,."
_SEPARATOR = " \x01 "

# Normalizers whose effect on a word does not depend on the words around it.
_WORDWISE_NORMALIZERS = (
    None,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

MAX_DEFINITION_BYTES = 256 << 20
# Larger slices contain more duplicate words, so they need fewer lookups overall.
ENCODING_SLICE_BYTES = 3 << 20
CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 256
_MAX_CACHE_CHUNKS = 128
_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.binary()})


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def encode_documents(
    documents: DataFrame, tokenizer: str, end_id: int, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each full ``text`` plus ``end_id``."""
    shared_tokenizer = SharedTokenizer(documents.sparkSession, tokenizer)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids", ENCODING_SLICE_BYTES):
            ids = to_binary_array(
                *shared_tokenizer.encoder().encode_texts(batch["ids"], end_id)
            )
            yield {"ids": ids, **{name: batch[name] for name in keep}}

    schema = to_arrow_schema(documents.select(*keep).schema).append(
        pa.field("ids", pa.binary())
    )
    return map_partitions(
        documents.select(*keep, sanitize_text().alias("ids")), encode_partition, schema
    )


class SharedTokenizer:
    """A tokenizer definition that is read on the driver and broadcast to the workers."""

    _loaded: dict[str, CachedTokenizer] = {}

    def __init__(self, spark: SparkSession, name: str) -> None:
        path = Path(resolve_tokenizer_path(name))
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer.")
        definition = path.read_bytes()
        self._key = hashlib.sha256(definition).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition.decode())

    def encoder(self) -> CachedTokenizer:
        """Return the per-process encoder, whose cache persists across tasks."""
        if self._key not in self._loaded:
            self._loaded.clear()
            self._loaded[self._key] = CachedTokenizer(self._definition.value)
        return self._loaded[self._key]


class CachedTokenizer:
    """A tokenizer with a bounded cache of previously encoded pieces of text."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _CACHE_SCHEMA.empty_table()
        self._cache_bytes = cache_bytes
        config = json.loads(definition)
        self.split_pattern = _get_split_pattern(config)
        self.normalizes = config["normalizer"] is not None
        self.special_strings = [token["content"] for token in config["added_tokens"]]

    @property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct ``pieces`` independently and return their ids as ``ID_TYPE`` bytes."""
        positions = pc.index_in(self._cache["piece"], pieces)
        is_hit = positions.is_valid()
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_entries = self._encode(pieces.take(misses))
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(is_hit).chunks, new_entries["ids"]]
        )
        self._remember(new_entries, is_hit)
        return ids.take(
            pc.inverse_permutation(pa.array(np.concatenate([hits, misses])))
        )

    def encode_texts(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets) if self.split_pattern else offsets
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self.encode_pieces(words.dictionary.cast(pa.string()))
        ids, word_offsets = flatten_bytes(ids_by_word.take(words.indices))
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            ids.view(ID_TYPE), text_offsets[1:], end_id
        ), text_offsets + np.arange(len(text_offsets))

    def _encode(self, pieces: pa.Array) -> pa.RecordBatch:
        ids = [np.empty(0, ID_TYPE)]
        sizes = np.zeros(len(pieces), np.int64)
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = (
                pieces.slice(start, _PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_ids, sizes[start : start + len(batch)] = self._as_one_text(
                batch
            ) or self._apart(batch)
            ids.append(batch_ids)
        packed = to_binary_array(np.concatenate(ids), sizes_to_offsets(sizes))
        return pa.record_batch([pieces, packed], schema=_CACHE_SCHEMA)

    def _apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces separately and return the concatenated ids and per-piece token counts."""
        encoded = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces))
        return np.array(encoded.ids, ID_TYPE), sizes

    def _as_one_text(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode pieces as one delimited string, matching ``_apart`` at half the cost.

        Return ``None`` unless the tokenizer drops whitespace and no piece contains the separator.
        """
        if self.split_pattern != WORD_END_SPLIT:
            return None
        # Encode one text per call, since the library would parallelize a batch across all of the
        # machine's cores.
        joined, separator = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in (_SEPARATOR.join([*pieces, ""]), _SEPARATOR)
        )
        ids = np.array(joined.ids, ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, separator.ids))
        if len(ends) != len(pieces):
            return None
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _remember(self, new_entries: pa.RecordBatch, is_hit: pa.ChunkedArray) -> None:
        """Add ``new_entries`` to the cache, evicting entries first if it is full.

        Eviction retains the latest hits and the older half, since frequent pieces appear early.
        """
        retained = self._cache
        if retained.nbytes > self._cache_bytes:
            retained = retained.filter(
                is_hit.to_numpy() | (np.arange(len(retained)) < len(retained) // 2)
            )
        if retained["piece"].num_chunks > _MAX_CACHE_CHUNKS:
            retained = retained.combine_chunks()
        self._cache = pa.Table.from_batches([*retained.to_batches(), new_entries])


def _get_split_pattern(config: dict) -> str | None:
    """Return the split pattern if words are guaranteed to encode independently, else ``None``."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = (normalizer or {}).get("normalizers", [normalizer])
    first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _has_word_boundary(token["content"])
        for token in config["added_tokens"]
    )
    if spans_words or any(step not in _WORDWISE_NORMALIZERS for step in normalizers):
        return None
    if first_step.get("type") == "ByteLevel" and first_step.get("use_regex", True):
        return None if first_step["add_prefix_space"] else BYTE_LEVEL_SPLIT
    keeps_matches = first_step.get("invert") and first_step.get("behavior") == "Removed"
    if keeps_matches and first_step["pattern"] == {"Regex": WORD_END_SPLIT}:
        return WORD_END_SPLIT
    return None


def _has_word_boundary(text: str) -> bool:
    return any(character in _BREAK_CHARS or character.isspace() for character in text)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of word boundaries common to both split patterns.

    Both patterns always split before a space or line feed that does not follow whitespace, and
    before a comma or period that follows a letter from a to z.
    """
    candidates = (
        np.flatnonzero(reduce(or_, (data[2:] == ord(char) for char in _BREAK_CHARS)))
        + 2
    )
    prev_bytes = data[candidates - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= ord(" "),
        ~_build_whitespace_suffix_table()[data[candidates - 2], prev_bytes],
        (prev_bytes >= ord("a")) & (prev_bytes <= ord("z")),
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the two-byte suffixes that may indicate trailing whitespace."""
    table = np.zeros((256, 256), bool)
    characters = all_characters()
    for space in characters[np.strings.isspace(characters)]:
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
