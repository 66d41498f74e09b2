"""Filter out texts that are too short, too repetitive, or unlike any language in the corpus.

Prose in a given language has a stable distribution of character classes and common words, unlike
keyword lists, all-caps text, markup and noise. A text is kept if both of its histograms are close
to any one language reference by Jensen-Shannon distance, so mislabelled texts are not penalized.

References are fitted only on texts that resemble generic prose by the same two distances. This
keeps junk out of the references regardless of its label or volume, while a single page is enough
to fit a reference for a rare language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.llm.corpus import temp_column_name, sanitize_text
from stillroom.llm.language_references import (
    LanguageReference,
    normalize_words,
    fit_references,
    normalized_language,
    prose_character_distance,
    prose_word_distance,
)
from stillroom.llm.tasks import Columns, add_columns
from stillroom.llm.text_statistics import TextStatistics

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "character_distance": pa.float64(),
        "word_distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Sampling noise adds a divergence (squared distance) that decreases with the number of
    observations. ``noise`` sets the tolerance for it. The check is skipped for histograms with
    fewer than ``min_length`` observations.
    """

    distance: float
    noise: float
    min_length: int

    def at(self, lengths: np.ndarray) -> np.ndarray:
        thresholds = np.sqrt(self.distance**2 + self.noise / np.maximum(lengths, 1))
        return np.where(lengths >= self.min_length, thresholds, np.inf)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on length, repetition and distance from a language reference or generic prose."""

    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DistanceThreshold = DistanceThreshold(0.17, noise=14, min_length=200)
    words: DistanceThreshold = DistanceThreshold(0.3, noise=4, min_length=60)
    prose_characters: DistanceThreshold = DistanceThreshold(
        0.2, noise=14, min_length=200
    )
    prose_words: DistanceThreshold = DistanceThreshold(0.2, noise=2, min_length=60)

    def passes_base(self, stats: TextStatistics) -> np.ndarray:
        passes_repetition = (
            100 * stats.n_repeat_words <= self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words >= self.min_words) & passes_repetition

    def from_prose(self, stats: TextStatistics) -> tuple[np.ndarray, np.ndarray]:
        """Return the character and word distances from generic prose, and their thresholds."""
        thresholds = [
            self.prose_characters.at(stats.n_chars),
            self.prose_words.at(stats.n_words),
        ]
        distances = [prose_character_distance(stats), prose_word_distance(stats)]
        return np.stack(distances), np.stack(thresholds)

    def is_exemplary(self, stats: TextStatistics) -> np.ndarray:
        """Return a mask of the texts that are eligible for fitting a reference."""
        return self.passes_base(stats) & np.less_equal(*self.from_prose(stats)).all(
            axis=0
        )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Evaluate each document's ``text`` and add or replace the ``QUALITY_SCHEMA`` columns.

    ``base_failed`` flags texts with too few words or too much repetition, including null and empty
    ones. Distances are measured to the closest of ``references``, which are fitted on the input by
    default. A distance is null and ignored for texts below its ``min_length``. For texts with a
    different label, a reference's thresholds are scaled by its ``trust``, so a reference fitted on
    a few texts cannot let other texts pass. A text whose ``lang`` is null, missing or has no
    reference is also compared with generic prose.

    Duplicate rows get the same result, and empty input gives empty output. A text of n words takes
    O(n log n) time in a single task.
    """
    return _add_quality_columns(
        documents, rules, references, {name: name for name in QUALITY_SCHEMA.names}
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns unchanged."""
    kept_col = temp_column_name()
    return (
        _add_quality_columns(documents, rules, references, {"kept": kept_col})
        .filter(kept_col)
        .drop(kept_col)
    )


def _add_quality_columns(
    documents: DataFrame,
    rules: QualityRules,
    references: Sequence[LanguageReference] | None,
    output_names: Mapping[str, str],
) -> DataFrame:
    if references is None:
        references = fit_references(documents, rules.is_exemplary)
    broadcast_references = documents.sparkSession.sparkContext.broadcast(references)

    def evaluate(texts: pa.Array, langs: pa.Array) -> Columns:
        labels = np.array(langs.to_pylist(), object)
        results = _evaluate_batch(
            TextStatistics(texts), labels, broadcast_references.value, rules
        )
        return {name: results[field] for field, name in output_names.items()}

    schema = pa.schema(
        {name: QUALITY_SCHEMA.field(field).type for field, name in output_names.items()}
    )
    return add_columns(
        documents, evaluate, schema, sanitize_text(), normalized_language(documents)
    )


def _evaluate_batch(
    stats: TextStatistics,
    langs: np.ndarray,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Columns:
    # Score each text by the larger of its two distance-to-threshold ratios.
    best_distances = np.full((2, len(langs)), np.nan)
    min_ratio = np.full(len(langs), np.inf)
    for distances, thresholds, weight in _compare_to_references(
        stats, langs, references, rules
    ):
        ratio = (distances / thresholds).max(axis=0) / weight
        best_distances = np.where(
            (ratio < min_ratio) & np.isfinite(thresholds), distances, best_distances
        )
        min_ratio = np.fmin(ratio, min_ratio)
    passes_base = rules.passes_base(stats)
    return {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars,
        "n_symbols": stats.of_class("symbol"),
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": ~passes_base,
        "kept": passes_base & (min_ratio <= 1),
        "character_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
    }


def _compare_to_references(
    stats: TextStatistics,
    langs: np.ndarray,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield distances, thresholds and weights per reference. A NaN weight means not applicable."""
    thresholds = np.stack(
        [rules.characters.at(stats.n_chars), rules.words.at(stats.n_words)]
    )
    terms = normalize_words(stats.vocabulary)
    has_reference = np.zeros(len(langs), bool)
    for reference in references:
        is_same_lang = langs == reference.lang
        has_reference |= is_same_lang
        distances = [
            reference.character_distance(stats),
            reference.word_distance(stats, terms),
        ]
        yield np.stack(distances), thresholds, np.where(
            is_same_lang, 1, reference.trust
        )
    if not has_reference.all():
        yield *rules.from_prose(stats), np.where(has_reference, np.nan, 1)
