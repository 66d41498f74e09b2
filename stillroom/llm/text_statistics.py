"""Character, word and repetition counts for a batch of texts.

Words are split on ASCII whitespace, lines are split on line feeds, and lengths are measured in
code points.
"""

from __future__ import annotations

import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillroom.llm.arrays import (
    all_characters,
    flatten_code_points,
    parent_indices,
    split_words,
)

# Classes defined by explicit character lists. Letters and digits use Unicode properties.
_LISTED_CLASSES = {
    "space": " \t\v\f\r",
    "line_feed": "\n",
    "punctuation": ".,;:'\"-()",
    "exclamation": "!?",
    "symbol": "#*$%&|<>",
}
CHARACTER_CLASSES = ("other", "caseless", "lower", "upper", "digit", *_LISTED_CLASSES)
REPEAT_WINDOW = 3


class TextStatistics:
    """Lazily computed text statistics. Each count is an array with one entry per text."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        words, self.text_of_word = split_words(texts)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word_codes = encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Character counts, with one row per text and one column per ``CHARACTER_CLASSES`` entry."""
        code_points, offsets = flatten_code_points(self._texts)
        classes_by_text = np.split(_build_class_table()[code_points], offsets[1:-1])
        return np.array(
            [
                np.bincount(classes, minlength=len(CHARACTER_CLASSES))
                for classes in classes_by_text
            ]
        )

    @cached_property
    def n_chars(self) -> np.ndarray:
        return self.class_counts.sum(axis=1)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._per_text(self.text_of_word)

    @property
    def word_chars(self) -> np.ndarray:
        return self.n_chars - self.of_class("space") - self.of_class("line_feed")

    @property
    def n_distinct_words(self) -> np.ndarray:
        pairs = pc.unique(
            self.word_codes * len(self._texts) + self.text_of_word
        ).to_numpy()
        return self._per_text(pairs % len(self._texts))

    @property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line in the same text."""
        lines_by_text = pc.split_pattern(self._texts, "\n")
        lines = lines_by_text.flatten()
        has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
        text_indices = parent_indices(lines_by_text.value_lengths().to_numpy())[
            has_word
        ]
        distinct = np.unique(
            _dictionary_encode(lines)[has_word] * len(self._texts) + text_indices
        )
        return self._per_text(text_indices) - self._per_text(
            distinct % len(self._texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by n-grams (n = ``REPEAT_WINDOW``) repeated within a text."""
        text_indices = self.text_of_word
        words = self.word_codes
        n_windows = max(len(words) - REPEAT_WINDOW + 1, 0)
        starts = np.flatnonzero(
            text_indices[:n_windows] == text_indices[REPEAT_WINDOW - 1 :]
        )
        ngram_ids = text_indices[starts]
        # An n-gram can only repeat if its prefix does, so each step prunes the candidates.
        for step in range(REPEAT_WINDOW):
            ngram_ids = _dictionary_encode(
                pa.array(ngram_ids * len(self.vocabulary) + words[starts + step])
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(words), bool)
        is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return self._per_text(text_indices[is_covered])

    def of_class(self, name: str) -> np.ndarray:
        return self.class_counts[:, CHARACTER_CLASSES.index(name)]

    def n_words_among(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text whose ``vocabulary`` entry is selected by the mask."""
        return self._per_text(self.text_of_word[vocabulary_mask[self.word_codes]])

    def _per_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self._texts))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


@cache
def _build_class_table() -> np.ndarray:
    characters = all_characters()
    # Count combining marks as letters, since many scripts use them for vowels.
    marks = [
        n for n in range(0x300, 0x2000) if unicodedata.category(chr(n)).startswith("M")
    ]
    class_members = {
        "caseless": np.append(np.flatnonzero(np.strings.isalpha(characters)), marks),
        "lower": np.strings.islower(characters),
        "upper": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        **{name: list(map(ord, chars)) for name, chars in _LISTED_CLASSES.items()},
    }
    table = np.zeros(len(characters), np.uint8)
    for name, members in class_members.items():
        table[members] = CHARACTER_CLASSES.index(name)
    return table
