"""Train a quality classifier by kernel ridge regression on the statistics of labelled documents.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines") turn a
Gaussian kernel into a fixed-size linear model. Each partition computes partial sums of the normal
equations, so all labelled rows are used and only one small system is solved on the driver. Isotonic
regression then calibrates ridge scores to probabilities. It is fitted to leave-one-out scores,
which ridge regression gives in closed form, so no holdout set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, stddev_pop, struct

from stillroom.llm.arrays import to_list_array
from stillroom.llm.corpus import sanitize_text, with_struct_fields
from stillroom.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    map_partitions,
    tree_reduce_partitions,
)
from stillroom.llm.text_statistics import CHARACTER_CLASSES, TextStatistics
from stillroom.scratch import materialize
from stillroom.shipping import ship_package

N_STATISTICS = len(CHARACTER_CLASSES) + 6
_SHORT_WORD_LENGTH = 3
# Ridge scores are clipped to this range and rounded to bound the size of the calibration input.
_SCORE_RANGE = (-0.5, 1.5)
_SCORE_DECIMALS = 3
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose dot products approximate a Gaussian kernel over standardised statistics."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a random feature map.

        ``length_scales`` are the kernel's standard deviations along each statistic.
        """
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(center), n_features // 2)
        )
        return cls(center, normal_samples / length_scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: the feature map, ridge ``weights`` and calibration curve points."""

    features: FourierFeatureMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        raw_scores = 0.5 + self.features(statistics) @ self.weights
        return np.interp(raw_scores, self.ridge_scores, self.probabilities)


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature vector computed over the full ``text``; null text gives zeros.

    Rows are processed independently, in time and memory linear in text length. Duplicate rows are
    allowed, and empty input gives empty output. An existing ``statistics`` column is overwritten.
    """

    def extract_statistics(texts: pa.Array) -> Columns:
        values = _compute_statistics(TextStatistics(texts))
        return {
            "statistics": to_list_array(
                values.ravel(), np.full(len(texts), N_STATISTICS)
            )
        }

    schema = pa.schema({"statistics": pa.list_(pa.float64())})
    return add_columns(documents, extract_statistics, schema, sanitize_text())


def fit_quality_model(
    labelled_df: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``statistics`` of all rows whose ``label_col`` is 0 or 1.

    Duplicate rows each count. ``bandwidth`` is the kernel width in standard deviations. With only
    one class present the model always predicts that class; with no labels it predicts 0.5.
    """
    target = col(label_col).cast("double")
    train_df = materialize(
        labelled_df.filter(target.isin(0, 1)).select("statistics", target.alias("y"))
    )
    center, scale = _fit_scaler(train_df)
    feature_map = FourierFeatureMap.draw(center, bandwidth * scale, n_features, seed)
    feature_dim = 2 * feature_map.frequencies.shape[1]

    def sum_normal_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros((feature_dim, feature_dim + 1))
        for statistics, y in _iter_training_batches(batches):
            features = feature_map(statistics)
            sums += features.T @ np.column_stack([features, y - 0.5])
        return sums

    sums = tree_reduce_partitions(train_df, sum_normal_equations, add)
    inverse = np.linalg.inv(sums[:, :-1] + l2_penalty * np.eye(feature_dim))
    weights = inverse @ sums[:, -1]

    def score_leave_one_out(batches: Batches) -> Iterator[Columns]:
        for statistics, y in _iter_training_batches(batches):
            features = feature_map(statistics)
            leverage = (features @ inverse * features).sum(axis=1)
            scores = y - (y - 0.5 - features @ weights) / (1 - leverage)
            yield {"score": scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS), "y": y}

    loo_scores_df = map_partitions(
        train_df, score_leave_one_out, pa.schema({"score": "double", "y": "double"})
    )
    score_bins = loo_scores_df.groupBy("score").agg(F.sum("y"), count("*")).collect()
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve(sorted(score_bins) or [(0.5, 0.5, 1)])
    )


def add_scores(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to the output of ``add_statistics``."""

    def predict(statistics: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(statistics), len(statistics) // _ROWS_PER_BATCH + 1
        )
        return pa.array(np.concatenate([model.probability(batch) for batch in batches]))

    ship_package(statistics_df.sparkSession)
    scores = arrow_udf(predict, "double")("statistics").alias("score")
    return with_struct_fields(statistics_df, struct(scores), ["score"])


def fit_isotonic_curve(
    score_bins: Sequence[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    ``score_bins`` holds (score, positive count, row count) tuples in ascending score order.
    Returns the minimum and maximum score of each pool, and the pool's positive rate for both.
    """
    pools: list[tuple[float, float, float, int]] = []
    for max_score, n_positives, n_rows in score_bins:
        min_score = max_score
        while pools and pools[-1][2] * n_rows >= n_positives * pools[-1][3]:
            min_score, _, prev_positives, prev_rows = pools.pop()
            n_positives = n_positives + prev_positives
            n_rows = n_rows + prev_rows
        pools.append((min_score, max_score, n_positives, n_rows))
    pool_array = np.array(pools)
    return pool_array[:, :2].ravel(), (pool_array[:, 2] / pool_array[:, 3]).repeat(2)


def _compute_statistics(text_stats: TextStatistics) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    Square-root and log transforms stabilise the variance of rare and unbounded counts.
    """
    n_words = np.maximum(text_stats.n_words, 1)
    is_short = pc.utf8_length(text_stats.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    return np.column_stack(
        [
            np.sqrt(
                text_stats.class_counts / np.maximum(text_stats.n_chars, 1)[:, None]
            ),
            np.log1p(text_stats.n_words),
            np.log1p(text_stats.word_chars / n_words),
            text_stats.n_words_among(is_short) / n_words,
            text_stats.n_distinct_words / n_words,
            text_stats.n_repeat_words / n_words,
            text_stats.n_dup_lines / (text_stats.of_class("line_feed") + 1),
        ]
    )


def _fit_scaler(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each statistic.

    The standard deviation has a floor so that near-constant statistics cannot dominate the others.
    """
    columns = [col("statistics")[n] for n in range(N_STATISTICS)]
    moments = train_df.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    center, scale = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    return center, np.maximum(scale, 0.05)


def _iter_training_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            yield _to_matrix(rows["statistics"]), rows["y"].to_numpy()


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)
