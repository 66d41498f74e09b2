"""Bit-sliced index for finding words at edit distance 1 from a query, 64 words at a time.

For each position and letter, a bitset records which words have that letter at that position. The
query is scanned from left to right. One bitset tracks the words that match exactly so far, and
three track those that match with one edit. On its first mismatch, a word moves from the exact set
to the other three. Matching resumes at the same position after a substitution, one position ahead
after an insertion, and one position back after a deletion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stillroom.llm.arrays import flatten_code_points, parent_indices, concat_ranges

# Bitsets are split into lanes of one machine word each.
LANE_BITS = 64

_ONE = np.uint64(1)
_LOW_BITS = np.array([(1 << n) - 1 for n in range(LANE_BITS + 1)], np.uint64)


class Neighbours(NamedTuple):
    """Bitsets of the words in a lane at edit distance 1 from a query.

    ``at_end`` holds words that only add or drop a trailing letter; ``inside`` holds all others.
    """

    inside: np.ndarray
    at_end: np.ndarray


class PositionIndex:
    """Index of *short* words (``width`` letters) and *long* words (``width + 1`` letters).

    Only finds pairs in which at least one word is short. Word n maps to bit ``n % 64`` of lane
    ``n // 64``.
    """

    def __init__(self, words: pa.Array, width: int) -> None:
        code_points, offsets = flatten_code_points(words)
        alphabet, letter_idx = np.unique(code_points, return_inverse=True)
        sizes = np.diff(offsets)
        n_lanes = -(-len(words) // LANE_BITS)
        word_idx = parent_indices(sizes)
        position = concat_ranges(np.zeros_like(sizes), sizes)

        self._width, self._is_long = width, sizes > width
        # Pad short words with a sentinel letter that no word contains.
        self._letters = np.full((width + 1, len(words)), len(alphabet))
        self._letters[position, word_idx] = letter_idx
        self._bitsets = np.zeros((width + 1, len(alphabet) + 1, n_lanes), np.uint64)
        bit = _ONE << (word_idx % LANE_BITS).astype(np.uint64)
        np.bitwise_or.at(
            self._bitsets, (position, letter_idx, word_idx // LANE_BITS), bit
        )
        self._long_words = np.bitwise_or.reduce(self._bitsets[width], axis=0)

    def neighbours(
        self, query: np.ndarray, lane: np.ndarray, candidates: np.ndarray
    ) -> Neighbours:
        """Match each ``query`` (a word index) against the ``candidates`` bitset of its ``lane``."""
        bitsets = self._bitsets.reshape(self._width + 1, -1)
        flat_indices = (
            letters[query] * len(self._long_words) + lane for letters in self._letters
        )
        exact = candidates
        substituted = inserted = deleted = np.zeros_like(candidates)
        for position, flat_idx in zip(range(self._width), flat_indices):
            matches = bitsets[position].take(flat_idx)
            first_mismatch = exact & ~matches
            substituted = substituted & matches | first_mismatch
            inserted = (inserted | first_mismatch) & bitsets[position + 1].take(
                flat_idx
            )
            deleted = deleted & bitsets[position - 1].take(flat_idx) | first_mismatch
            exact = exact & matches

        is_long = self._is_long[query]
        long_words = self._long_words[lane]
        long_query_hits = (
            deleted & bitsets[self._width - 1].take(next(flat_indices)) & ~long_words
        )
        short_query_hits = substituted & ~long_words | inserted & long_words
        other_length = np.where(is_long, ~long_words, long_words)
        return Neighbours(
            np.where(is_long, long_query_hits, short_query_hits), exact & other_length
        )


def split_into_lanes(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split word index ranges at lane boundaries, returning range indices, lanes and bitmasks."""
    n_lanes = (end - 1) // LANE_BITS - start // LANE_BITS + 1
    range_idx = parent_indices(n_lanes)
    lane = concat_ranges(start // LANE_BITS, n_lanes)
    low, high = (
        (bound[range_idx] - lane * LANE_BITS).clip(0, LANE_BITS)
        for bound in (start, end)
    )
    return range_idx, lane, _LOW_BITS[high] & ~_LOW_BITS[low]


def first_word_index(lane: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the lowest word index in each bitset. All bitsets must be non-empty."""
    return lane * LANE_BITS + np.bitwise_count(~bits & bits - _ONE)
