"""Approximate passage search using q-gram counts in diagonal bands and banded alignment.

One edit affects at most q of a passage's q-grams. If a passage of m characters occurs with at most
k edits, the text therefore contains at least m + 1 - (k + 1) q of them (the q-gram lemma), on k + 1
adjacent diagonals. Bands of twice that width, overlapping by half, cover every such set of
diagonals, so counting hits per band produces no false negatives. See Rasmussen, Stoye and Myers,
"Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillroom.llm.arrays import (
    all_characters,
    bounded_slices,
    flatten_code_points,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

_HITS_PER_STEP = 1 << 18
_ALIGNMENTS_PER_STEP = 1 << 12
_HASH_FACTOR = np.uint32(0x9E3779B1)
_MAX_SLOT_BITS = 24
_NO_CHARACTER = np.uint32(0xFFFFFFFF)
# Code point ranges of scripts without spaces between words: Thai and Lao, Myanmar, Khmer, and CJK.
_UNSPACED = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x2E80, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)


@dataclass(frozen=True)
class MatchTolerance:
    """Settings for splitting items into passages and matching those passages.

    An item is split into passages of ``passage_chars``, one every ``stride_chars`` plus one aligned
    to its end. A shorter item is a single passage. A match allows insertions, deletions and
    substitutions up to ``edit_percent`` of the passage length. Items under ``exact_below``
    characters must match exactly and on word boundaries, since any edit may change their meaning.

    Such short items with fewer than ``min_words`` words are still searched, but fail ``is_telling``
    because clean texts contain them by chance. Two characters of an unspaced script count as a word.
    """

    passage_chars: int = 100
    stride_chars: int = 10
    exact_below: int = 32
    edit_percent: int = 10
    gram_chars: int = 8
    min_words: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.stride_chars, self.gram_chars) < 1
            or self.passage_chars < self.exact_below
        ):
            raise ValueError(
                "Lengths must be positive, and passages at least exact_below long."
            )
        if self.shared_grams(np.arange(1, self.passage_chars + 1)).min() < 1:
            raise ValueError(
                "So many edits may spoil every q-gram; choose a lower gram_chars."
            )

    def edits(self, length: int | np.ndarray) -> int | np.ndarray:
        return (length >= self.exact_below) * (length * self.edit_percent // 100)

    def gram_size(self, length: np.ndarray) -> np.ndarray:
        return np.minimum(length, self.gram_chars)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - (self.edits(length) + 1) * self.gram_size(length)


class NormalizedTexts(NamedTuple):
    """Concatenated code points of normalised texts, with the offset of each text."""

    characters: np.ndarray
    offsets: np.ndarray


class CandidateRegions(NamedTuple):
    """Alignment candidates: passage offsets into the items and band offsets into the texts."""

    text: np.ndarray
    item: np.ndarray
    passage_start: np.ndarray
    band_start: np.ndarray


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase the texts and keep only alphanumeric runs, joined by single spaces."""
    code_points, offsets = flatten_code_points(pc.utf8_lower(texts))
    characters = _build_alphanumeric_table().take(code_points)
    is_alnum = characters != ord(" ")
    follows_alnum = np.concatenate([[False], is_alnum])
    follows_alnum[offsets] = False
    collapsed = _delete_positions(
        NormalizedTexts(characters, offsets),
        np.flatnonzero(~is_alnum & ~follows_alnum[:-1]),
    )
    last_positions = np.unique(collapsed.offsets)[1:] - 1
    return _delete_positions(
        collapsed, last_positions[collapsed.characters[last_positions] == ord(" ")]
    )


def is_telling(items: pa.Array, tolerance: MatchTolerance) -> np.ndarray:
    characters, offsets = normalize_texts(items)
    is_word_char = _build_word_char_table()[characters]
    is_item_start = np.zeros(len(characters) + 1, bool)
    is_item_start[offsets] = True
    is_word_start = is_word_char & (is_item_start[:-1] | ~np.roll(is_word_char, 1))
    cumulative_half_words = sizes_to_offsets(
        2 * is_word_start + (~is_word_char & (characters != ord(" ")))
    )
    has_min_words = np.diff(cumulative_half_words[offsets]) >= 2 * tolerance.min_words
    return has_min_words | (np.diff(offsets) >= tolerance.exact_below)


class PassageIndex:
    """Q-gram index over items of any length. An item shorter than q is indexed as a single gram."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance) -> None:
        normalized = normalize_texts(items)
        gram_sizes = np.unique(tolerance.gram_size(np.diff(normalized.offsets)))
        self._parts = [
            _QGramIndex(normalized, tolerance, q) for q in gram_sizes.tolist() if q
        ]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return sorted (text index, item index, minimum passage edit distance) match rows."""
        normalized = normalize_texts(texts)
        best_matches = np.empty((0, 3), np.int64)
        for matches in (
            matches
            for subindex in self._parts
            for matches in subindex.matches(normalized)
        ):
            best_matches = _distinct_rows(np.concatenate([best_matches, matches]))
            best_matches = best_matches[
                run_start_mask(best_matches[:, 0], best_matches[:, 1])
            ]
        return best_matches


class _QGramIndex:
    """Hash index of item q-gram positions for a single q. Collisions only add candidate hits."""

    def __init__(
        self, items: NormalizedTexts, tolerance: MatchTolerance, q: int
    ) -> None:
        self._tolerance = tolerance
        self._items = items
        self._q = q
        sizes = np.diff(self._items.offsets)
        self._passage_chars = np.minimum(sizes, tolerance.passage_chars)
        self._needed = tolerance.shared_grams(self._passage_chars)
        self._half_band = tolerance.edits(tolerance.passage_chars) + 1

        n_grams = np.where(tolerance.gram_size(sizes) == q, sizes - q + 1, 0)
        positions = concat_ranges(self._items.offsets[:-1], n_grams)
        self._slot_bits = min(len(positions).bit_length() + 4, _MAX_SLOT_BITS)
        slots = self._slots(self._items.characters)[positions]
        order = np.argsort(slots, kind="stable")
        self._gram_position = positions[order].astype(np.int32)
        self._gram_item = parent_indices(n_grams)[order].astype(np.int32)
        used_slots, first_indices, counts = np.unique(
            slots[order], return_index=True, return_counts=True
        )
        # Entry 0 is a sentinel for q-grams that appear in no item.
        self._entry_of_slot = np.zeros(1 << self._slot_bits, np.int32)
        self._entry_of_slot[used_slots] = np.arange(1, len(used_slots) + 1)
        self._first_gram = np.append(0, first_indices)
        self._n_grams = np.append(0, counts)

    def matches(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield bounded batches of (text index, item index, edit distance) passage matches."""
        for regions in self._filter(texts):
            edits = self._align(texts, regions)
            is_match = edits <= self._tolerance.edits(self._passage_chars[regions.item])
            yield np.column_stack([regions.text, regions.item, edits])[is_match]

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(characters) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += characters[offset : offset + len(hashes)]
            hashes *= _HASH_FACTOR
        return hashes >> (32 - self._slot_bits)

    def _filter(self, texts: NormalizedTexts) -> Iterator[CandidateRegions]:
        """Yield candidate regions from bounded batches of hits that overlap by one match length."""
        entries = self._entry_of_slot.take(self._slots(texts.characters))
        text_positions = np.flatnonzero(entries)
        entries = entries[text_positions]
        n_hits = self._n_grams[entries]
        overlap = self._tolerance.passage_chars + self._half_band
        for batch in bounded_slices(n_hits, _HITS_PER_STEP):
            window = slice(
                batch.start,
                np.searchsorted(
                    text_positions, text_positions[batch.stop - 1] + overlap
                ),
            )
            gram_idx = concat_ranges(self._first_gram[entries[window]], n_hits[window])
            regions = self._dense_regions(
                texts, text_positions[window].repeat(n_hits[window]), gram_idx
            )
            for start in range(0, len(regions), _ALIGNMENTS_PER_STEP):
                yield CandidateRegions(*regions[start : start + _ALIGNMENTS_PER_STEP].T)

    def _dense_regions(
        self, texts: NormalizedTexts, text_positions: np.ndarray, gram_idx: np.ndarray
    ) -> np.ndarray:
        """Apply the q-gram lemma threshold per item as a cheap prefilter, then per passage."""
        item_idx, position = (
            self._gram_item[gram_idx].astype(np.int64),
            self._gram_position[gram_idx],
        )
        half_band_idx = (text_positions - position) // self._half_band
        is_dense = (
            _count_band_hits((item_idx << 32) + half_band_idx) >= self._needed[item_idx]
        )
        item_idx, position, half_band_idx = (
            item_idx[is_dense],
            position[is_dense],
            half_band_idx[is_dense],
        )
        text_idx = np.searchsorted(texts.offsets, text_positions[is_dense], "right") - 1

        # Each half-band belongs to two bands. Deduplicate hits so a q-gram counts once per band.
        hits = np.concatenate(
            [
                np.column_stack([text_idx, item_idx, half_band_idx - n, position])
                for n in (0, 1)
            ]
        )
        text_idx, item_idx, band_idx, position = _distinct_rows(hits).T
        region_idx = np.cumsum(run_start_mask(text_idx, item_idx, band_idx)) - 1
        dense_hits = np.flatnonzero(
            np.bincount(region_idx)[region_idx] >= self._needed[item_idx]
        )

        hit_idx, passage_start = self._passages_around(
            item_idx[dense_hits], position[dense_hits]
        )
        band_start = passage_start + band_idx[dense_hits[hit_idx]] * self._half_band
        columns = [
            text_idx[dense_hits[hit_idx]],
            item_idx[dense_hits[hit_idx]],
            passage_start,
            band_start,
        ]
        regions, counts = _unique_rows_with_counts(np.column_stack(columns))
        return regions[counts >= self._needed[regions[:, 1]]]

    def _passages_around(
        self, item_idx: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the q-gram index and passage start for every passage containing each q-gram."""
        stride = self._tolerance.stride_chars
        item_start = self._items.offsets[item_idx]
        last_start = (
            self._items.offsets[item_idx + 1]
            - item_start
            - self._passage_chars[item_idx]
        )
        max_start = position - item_start
        min_start = np.maximum(max_start + self._q - self._passage_chars[item_idx], 0)
        first_passage = -(-min_start // stride)
        last_passage = np.where(
            max_start >= last_start, -(-last_start // stride), max_start // stride
        )
        n_passages = np.maximum(last_passage - first_passage + 1, 0)
        gram_idx = parent_indices(n_passages)
        starts = np.minimum(
            concat_ranges(first_passage, n_passages) * stride, last_start[gram_idx]
        )
        return gram_idx, item_start[gram_idx] + starts

    def _align(self, texts: NormalizedTexts, regions: CandidateRegions) -> np.ndarray:
        """Return the minimum banded edit distance from each passage to a substring of its text."""
        lengths = self._passage_chars[regions.item]
        width = 2 * self._half_band
        rows = np.arange(lengths.max() + width)[:, None]
        pattern_chars = self._items.characters.take(
            regions.passage_start + rows, mode="clip"
        )
        text_positions = regions.band_start + rows
        start = texts.offsets[regions.text]
        end = texts.offsets[regions.text + 1]
        text_chars = texts.characters.take(text_positions, mode="clip")
        prev_chars = texts.characters.take(text_positions - 1, mode="clip")
        is_word_char = _build_word_char_table()
        # For items that require an exact match, starting or ending mid-word counts as an edit.
        is_mid_word = (
            (text_positions > start)
            & (text_positions < end)
            & is_word_char[prev_chars]
            & is_word_char[text_chars]
        )
        boundary_costs = (is_mid_word & (lengths < self._tolerance.exact_below)).astype(
            np.int32
        )
        text_chars[(text_positions < start) | (text_positions >= end)] = _NO_CHARACTER

        diagonal = np.arange(width, dtype=np.int32)[:, None]
        costs = boundary_costs[:width]
        min_edits = np.zeros(len(lengths), np.int64)
        for row in range(lengths.max()):
            next_costs = costs + (text_chars[row : row + width] != pattern_chars[row])
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - diagonal) + diagonal
            is_last_row = lengths == row + 1
            end_costs = boundary_costs[row + 1 : row + 1 + width, is_last_row]
            min_edits[is_last_row] = (costs[:, is_last_row] + end_costs).min(axis=0)
        return min_edits


def _delete_positions(texts: NormalizedTexts, positions: np.ndarray) -> NormalizedTexts:
    offsets = texts.offsets - np.searchsorted(positions, texts.offsets)
    return NormalizedTexts(np.delete(texts.characters, positions), offsets)


def _count_band_hits(half_band_keys: np.ndarray) -> np.ndarray:
    """For each hit, return its half-band's hit count plus the larger adjacent half-band count."""
    unique_keys, inverse, counts = np.unique(
        half_band_keys, return_inverse=True, return_counts=True
    )
    is_adjacent = np.diff(unique_keys) == 1
    adjacent_counts = np.maximum(
        np.append(0, counts[:-1] * is_adjacent), np.append(counts[1:] * is_adjacent, 0)
    )
    return (counts + adjacent_counts)[inverse]


def _unique_rows_with_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and their counts."""
    sorted_rows = rows[np.lexsort(rows.T[::-1])]
    group_starts = np.flatnonzero(run_start_mask(*sorted_rows.T))
    return sorted_rows[group_starts], np.diff(group_starts, append=len(rows))


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    return _unique_rows_with_counts(rows)[0]


@cache
def _build_alphanumeric_table() -> np.ndarray:
    characters = all_characters()
    return np.where(np.strings.isalnum(characters), characters, " ").view(np.uint32)


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a code point mask of word characters: alphanumerics outside the unspaced scripts."""
    is_word_char = _build_alphanumeric_table() != ord(" ")
    for start, end in _UNSPACED:
        is_word_char[start:end] = False
    return is_word_char
