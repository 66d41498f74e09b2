"""Reference distributions for generic prose and each corpus language, with distance metrics."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    nullif,
    percentile,
    row_number,
    sort_array,
    struct,
    trim,
)

from stillroom.llm.arrays import concat_ranges
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.tasks import Batches, Columns, map_partitions, slice_batches
from stillroom.llm.text_statistics import CHARACTER_CLASSES, TextStatistics
from stillroom.operators.keys import union_by_name
from stillroom.scratch import materialize

# Exceeds the number of real language codes while capping the references at a few megabytes.
MAX_LANGUAGES = 10_000
# Frequencies are quantized into this many bins to bound the state needed for an exact median.
_SHARE_BINS = 2000
_SLICE_BYTES = 1 << 20

# Typical character class frequencies in prose, with caseless letters counted as lowercase.
_PROSE_CLASS_SHARES = {
    "lower": 0.78,
    "space": 0.155,
    "punctuation": 0.027,
    "upper": 0.025,
    "digit": 0.005,
    "line_feed": 0.004,
    "other": 0.003,
    "exclamation": 0.001,
}
# Expected frequencies of a language's eight most common words under Zipf's law.
_PROSE_WORD_SHARES = 0.1 / (np.arange(1, 9) + 0.7)
# A reference fitted on this many texts gets weight 0.5 for texts with a different language label.
_HALF_WEIGHT_TEXTS = 4

_OBSERVATIONS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "word": pa.string(),
        "character_class": pa.int32(),
        "share": pa.int32(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class LanguageReference:
    """Character class and word distributions for a language, fitted on ``n_texts`` texts.

    The last entry of ``word_shares`` covers all words outside ``common_words``. The second-to-last
    entry covers punctuation-only words and is always 0.
    """

    lang: str
    n_texts: int
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray

    @property
    def trust(self) -> float:
        return self.n_texts / (self.n_texts + _HALF_WEIGHT_TEXTS)

    def character_distance(self, texts: TextStatistics) -> np.ndarray:
        return jensen_shannon_distance(texts.class_counts, self.class_shares)

    def word_distance(self, texts: TextStatistics, terms: pa.Array) -> np.ndarray:
        """Return each text's distance from the reference word distribution.

        ``terms`` must be ``normalize_words(texts.vocabulary)``.
        """
        n_bins = len(self.word_shares)
        common_words = pa.array(self.common_words, terms.type)
        bins = pc.index_in(terms, common_words).fill_null(n_bins - 1).to_numpy()
        flat_indices = texts.text_of_word * n_bins + bins[texts.word_codes]
        counts = np.bincount(
            flat_indices, minlength=len(texts.n_words) * n_bins
        ).reshape(-1, n_bins)
        return jensen_shannon_distance(counts, self.word_shares)


def prose_character_distance(texts: TextStatistics) -> np.ndarray:
    """Return each text's distance from the character class distribution of generic prose."""
    counts = texts.class_counts.copy()
    lower, caseless = map(CHARACTER_CLASSES.index, ("lower", "caseless"))
    counts[:, lower], counts[:, caseless] = counts[:, lower] + counts[:, caseless], 0
    freqs = np.array([_PROSE_CLASS_SHARES.get(name, 0) for name in CHARACTER_CLASSES])
    return jensen_shannon_distance(counts, freqs)


def prose_word_distance(texts: TextStatistics) -> np.ndarray:
    """Return each text's distance from generic prose, comparing its most repeated words by rank."""
    n_texts = len(texts.n_words)
    n_ranks = len(_PROSE_WORD_SHARES)
    pair_keys, counts = np.unique(
        texts.text_of_word << 32 | texts.word_codes, return_counts=True
    )
    text_indices = pair_keys[counts > 1] >> 32
    counts = counts[counts > 1]
    counts = counts[np.lexsort([-counts, text_indices])]
    rank = concat_ranges(
        np.zeros(n_texts, np.int64), np.bincount(text_indices, minlength=n_texts)
    )
    histograms = np.zeros((n_texts, n_ranks + 1), np.int64)
    is_common = rank < n_ranks
    histograms[text_indices[is_common], rank[is_common]] = counts[is_common]
    histograms[:, -1] = texts.n_words - histograms.sum(axis=1)
    return jensen_shannon_distance(
        histograms, np.append(_PROSE_WORD_SHARES, 1 - _PROSE_WORD_SHARES.sum())
    )


def normalized_language(documents_df: DataFrame) -> Column:
    """Return ``lang`` trimmed and lowercased, or null if it is blank or missing."""
    raw_lang = col("lang") if "lang" in documents_df.columns else lit(None)
    return nullif(F.lower(trim(raw_lang.cast("string"))), lit("")).alias("lang")


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance of each normalized row from ``reference``: 0 if equal, 1 if disjoint."""
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((freqs + reference) / 2) - (_entropy(freqs) + _entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def fit_references(
    documents_df: DataFrame,
    is_usable: Callable[[TextStatistics], np.ndarray],
    n_common_words: int = 32,
) -> list[LanguageReference]:
    """Fit a reference for each language with at least one usable text.

    Each character class frequency is the median over those texts, which is robust to outliers.
    Word frequencies come from exact counts, pre-aggregated in each task before the shuffle.
    """

    def compute_observations(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            texts = TextStatistics(batch["text"])
            usable = is_usable(texts) & batch["lang"].is_valid().to_numpy(
                zero_copy_only=False
            )
            for compute_stats in (_compute_class_shares, _count_words):
                observations = compute_stats(texts, batch["lang"], usable)
                nulls = pa.nulls(len(observations["count"]))
                yield {
                    name: observations.get(name, nulls)
                    for name in _OBSERVATIONS_SCHEMA.names
                }

    texts_df = documents_df.select(
        normalized_language(documents_df), sanitize_text().alias("text")
    )
    grouped = map_partitions(
        texts_df, compute_observations, _OBSERVATIONS_SCHEMA
    ).groupBy(_OBSERVATIONS_SCHEMA.names[:-1])
    totals_df = materialize(grouped.agg(F.sum("count").alias("count")))
    profiles_df = _aggregate_profiles(totals_df, n_common_words).filter(
        col("n_words") > 0
    )
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so they cannot be languages."
        )
    return [_build_reference(**profile.asDict()) for profile in profiles]


def _compute_class_shares(
    texts: TextStatistics, langs: pa.Array, usable: np.ndarray
) -> Columns:
    row_indices = np.flatnonzero(usable)
    n_classes = len(CHARACTER_CLASSES)
    freqs = texts.class_counts[row_indices] / np.maximum(
        texts.n_chars[row_indices, None], 1
    )
    return {
        "lang": langs.take(row_indices.repeat(n_classes)),
        "character_class": np.tile(np.arange(n_classes), len(row_indices)),
        "share": np.rint(freqs * _SHARE_BINS).astype(np.int32).ravel(),
        "count": np.ones(freqs.size, np.int64),
    }


def _count_words(texts: TextStatistics, langs: pa.Array, usable: np.ndarray) -> Columns:
    terms = normalize_words(texts.vocabulary).dictionary_encode()
    languages = langs.dictionary_encode(null_encoding="encode")
    n_texts = len(langs)
    term_ids = terms.indices.to_numpy().astype(np.int64)[texts.word_codes]
    pair_keys = term_ids * n_texts + languages.indices.to_numpy()[texts.text_of_word]
    unique_keys, counts = np.unique(
        pair_keys[usable[texts.text_of_word]], return_counts=True
    )
    return {
        "lang": languages.dictionary.take(unique_keys % n_texts),
        "word": terms.dictionary.take(unique_keys // n_texts),
        "count": counts,
    }


def _aggregate_profiles(totals_df: DataFrame, n_common_words: int) -> DataFrame:
    words_df = totals_df.filter(col("word") != "")
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    # Spark applies the rank limit before the shuffle, so no task gets a language's full vocabulary.
    ranked_df = words_df.withColumn("rank", row_number().over(frequency_window))
    top_words_df = ranked_df.filter(col("rank") <= n_common_words)
    medians_df = (
        totals_df.filter(col("word").isNull())
        .groupBy("lang", "character_class")
        .agg(
            percentile("share", 0.5, col("count")).alias("share"),
            F.sum("count").alias("n"),
        )
    )
    partial_dfs = [
        words_df.select("lang", col("count").alias("n_words")),
        top_words_df.select("lang", struct("word", "count").alias("words")),
        medians_df.select(
            "lang", "n", struct("character_class", "share").alias("classes")
        ),
    ]
    list_aggs = [
        sort_array(collect_list(name)).alias(name) for name in ("words", "classes")
    ]
    count_aggs = F.max("n").alias("n_texts"), F.sum("n_words").alias("n_words")
    return union_by_name(partial_dfs).groupBy("lang").agg(*count_aggs, *list_aggs)


def _build_reference(
    lang: str, n_texts: int, n_words: int, words: list, classes: list
) -> LanguageReference:
    medians = np.array([freq for _, freq in classes])
    counts = [count for _, count in words]
    return LanguageReference(
        lang,
        n_texts,
        medians / max(medians.sum(), 1),
        [*(word for word, _ in words), ""],
        np.array([*counts, 0, n_words - sum(counts)]) / n_words,
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)
