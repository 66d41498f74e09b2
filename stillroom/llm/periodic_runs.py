"""Detect and collapse periodic runs (tandem repeats) in text.

Generated spam, broken templates and degenerate model output repeat a phrase or a whole passage many
times in a row. A *run* is a maximal span of words with a minimal *period* q: words q positions
apart are equal, and the span cannot be extended in either direction.

In a run of length L, L - q consecutive positions match the word q positions ahead. For each period
it is therefore enough to probe a grid with that spacing, about n log n probes for n words. Each
probe is extended in both directions with a longest common extension query on the text's grammar
(``recompression``). All work happens in the tasks that read the texts, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from stillroom.llm.arrays import (
    to_list_array,
    bounded_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
)
from stillroom.llm.corpus import sanitize_text
from stillroom.llm.recompression import Grammar
from stillroom.llm.tasks import Columns, add_columns

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
FINDINGS = pa.schema({"runs": pa.list_(_RUN), "collapsed_text": pa.string()})

_SLICE_BYTES = 1 << 20
_PROBES_PER_STEP = 1 << 19


@dataclass(frozen=True)
class RunLimits:
    """Minimum size of a reported run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice.")

    def shortest(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def find_periodic_runs(
    documents: DataFrame, limits: RunLimits = RunLimits()
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` columns computed from ``text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Runs have a ``start``,
    ``length`` and ``period``, are sorted by start and then period, and may overlap. The collapsed
    text drops every word that falls in any run after that run's first period, and joins the
    remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. Rows are processed
    independently, so duplicate rows and nulls in other columns are allowed, and empty input gives
    empty output. Existing columns with the output names are overwritten. A text of n words takes
    O(n log n) time and about 150 bytes of task memory per word, regardless of its periodicity.
    """
    search = partial(_search_texts, limits=limits)
    return add_columns(
        documents, search, FINDINGS, sanitize_text(), slice_bytes=_SLICE_BYTES
    )


def compute_run_digests(runs_df: DataFrame) -> DataFrame:
    """Summarise ``find_periodic_runs`` output per ``doc_id``, replacing results with checksums.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run with the highest
    exponent (length / period). Ties go to the first run listed. They are null if there are no runs.
    """
    lines = transform("runs", lambda run: format_string("%d,%d,%d\n", *_fields(run)))
    max_exponent_run = aggregate("runs", get("runs", 0), _max_by_exponent)
    return runs_df.withColumn("strongest", max_exponent_run).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _fields(run: Column) -> list[Column]:
    return [run[field.name] for field in _RUN]


def _max_by_exponent(best: Column, run: Column) -> Column:
    """Return the run with the higher exponent, cross-multiplying to avoid floating-point ties."""
    has_higher_exponent = (
        run["length"] * best["period"] > best["length"] * run["period"]
    )
    return when(has_higher_exponent, run).otherwise(best)


def _search_texts(texts: pa.Array, limits: RunLimits) -> Columns:
    """Find and collapse the runs in a batch of texts, using one shared grammar.

    Unique separator symbols around each text prevent runs from crossing text boundaries.
    """
    words, word_text_idx = split_words(texts)
    encoded = words.dictionary_encode()
    n_words = np.bincount(word_text_idx, minlength=len(texts))
    separators = sizes_to_offsets(n_words + 1)
    word_positions = np.arange(len(words)) + word_text_idx + 1
    terminals = np.empty(separators[-1] + 1, np.int32)
    terminals[word_positions] = encoded.indices.to_numpy()
    terminals[separators] = len(encoded.dictionary) + np.arange(len(separators))

    start, end, period = _find_runs(
        Grammar(terminals), separators[:-1] + 1, n_words, limits
    )
    text_idx = np.searchsorted(separators, start) - 1
    first_word = start - separators[text_idx] - 1
    runs = pa.StructArray.from_arrays([first_word, end - start, period], _RUN.names)

    start_counts, end_counts = (
        np.bincount(pos, minlength=len(terminals)) for pos in (start + period, end)
    )
    keep_mask = (np.cumsum(start_counts - end_counts) == 0)[word_positions]
    collapsed_words = to_list_array(
        words.filter(keep_mask),
        np.bincount(word_text_idx[keep_mask], minlength=len(texts)),
    )
    return {
        "runs": to_list_array(runs, np.bincount(text_idx, minlength=len(texts))),
        "collapsed_text": pc.binary_join(collapsed_words, pa.scalar(" ", words.type)),
    }


def _find_runs(
    grammar: Grammar, text_starts: np.ndarray, n_words: np.ndarray, limits: RunLimits
) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and then period."""
    runs = np.empty((3, 0), np.int64)
    for probe, period in _generate_probes(text_starts, n_words, limits):
        forward_lengths = grammar.extensions(probe, probe + period)
        hits = np.flatnonzero(forward_lengths)
        probe, period = probe[hits], period[hits]
        start = probe - grammar.extensions(probe - 1, probe + period - 1, step=-1)
        end = probe + period + forward_lengths[hits]
        batch_runs = np.stack([start, end, period])[
            :, end - start >= limits.shortest(period)
        ]
        # Deduplicate on (start, end), since a run also matches at each multiple of its period.
        runs = np.concatenate([runs, batch_runs], axis=1)
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, run_start_mask(runs[0], runs[1])]
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _generate_probes(
    text_starts: np.ndarray, n_words: np.ndarray, limits: RunLimits
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe positions and periods of the harmonic grid in bounded batches."""
    n_periods = np.where(n_words >= limits.min_words, n_words // limits.min_repeats, 0)
    text_idx = parent_indices(n_periods)
    period = concat_ranges(np.ones_like(n_periods), n_periods)
    spacing = limits.shortest(period) - period
    n_probes = (n_words[text_idx] - period) // spacing
    origin = text_starts[text_idx] - 1
    for batch in bounded_slices(n_probes, _PROBES_PER_STEP):
        counts = n_probes[batch]
        offset = concat_ranges(np.ones_like(counts), counts) * spacing[batch].repeat(
            counts
        )
        yield origin[batch].repeat(counts) + offset, period[batch].repeat(counts)
