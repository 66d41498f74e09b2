"""Batch pre-tokenization for a byte-level BPE tokenizer.

A pre-token is either a run of letters, digits or other symbols with at most one leading space, or a
run of whitespace. A whitespace run never includes the last whitespace character before a word.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from stillroom.llm.arrays import to_binary_array, flatten_bytes

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_CLASS_SAMPLE_CHARS = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}

# Per-process cache of character classes, indexed by code point and filled lazily.
_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


def split_pre_tokens(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and the offset of each text within it.

    Two cases are left for the tokenizer to split further: an apostrophe stays attached to the
    letters after it, and a text containing any of ``special_tokens`` is not split.
    """
    data, offsets = flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_space_before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_contraction = (data[:-1] == ord("'")) & (classes[1:] == _LETTER)
    is_attached = is_space_before_word & (data[:-1] == ord(" ")) | is_contraction
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~is_attached
    last_spaces = np.flatnonzero(is_space_before_word)
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True
    for token in special_tokens:
        for text_idx in pc.indices_nonzero(
            pc.match_substring(texts, token)
        ).to_pylist():
            is_boundary[offsets[text_idx] + 1 : offsets[text_idx + 1]] = False
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(
        pa.string(), safe=False
    ), np.searchsorted(boundaries, offsets)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    classes = _classify_code_points(np.arange(256))[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = _classify_code_points(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Cache misses are classified by the tokenizer library, so results match its Unicode version.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[_class_cache[code_points] == _UNKNOWN]):
        matching_classes = (
            char_class
            for char_class, sample in _CLASS_SAMPLE_CHARS.items()
            if len(pre_tokenize(sample + chr(code_point))) == 1
        )
        _class_cache[code_point] = next(matching_classes, _SPACE)
    return _class_cache[code_points]
