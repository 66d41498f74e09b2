"""Tests that the quality rules and classifier separate prose from synthetic low-quality text."""

from __future__ import annotations

import math
import re
import statistics
import string
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from stillroom.llm import quality_classifier
from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.language_references import jensen_shannon_distance
from stillroom.llm.quality_classifier import (
    N_STATISTICS,
    FourierFeatureMap,
    add_scores,
    add_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from stillroom.llm.quality_rules import (
    QUALITY_SCHEMA,
    drop_low_quality,
    evaluate_quality,
)
from stillroom.llm.queries import quality_scores, quality_verdicts
from tests.builders import read_rows, row_multiset, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
    write_corpus,
)

OTHER_COMMON_WORDS = ("der", "die", "und", "zu", "mit", "von")
RARE_WORDS = ("ja", "on", "ei", "se", "oli", "kun", "niin")


def base_counts(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [s for s in text.split("\n") if re.search(word_pattern, s)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + step
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for step in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[5, 0], [0, 3], [1, 1]])
    assert jensen_shannon_distance(counts, np.array([1.0, 0])) == pytest.approx(
        [0, 1, 0.557923]
    )


def test_base_counts_for_edge_case_texts(spark):
    random_texts = ["".join(Random(n).choices("ab# \n\r", k=n)) for n in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 49),
        prose(1, 50),
        prose(2, 50_000) + prose(2, 900),
    ]
    quality_df = evaluate_quality(
        with_extra_columns(documents(spark, texts), "kept"), references=[]
    )
    results = quality_df.select(QUALITY_SCHEMA.names).collect()
    assert [row[:6] for row in results] == list(map(base_counts, texts))
    assert not any(row.kept and row.base_failed for row in results)
    assert [row.kept for row in results[-3:]] == [False, True, True]
    assert all((row.word_distance is None) == (row.n_words < 60) for row in results)


def test_drops_texts_that_match_no_language_reference(spark):
    rng = Random(1)
    good_rows = [("en", prose(n, 60 + 20 * n)) for n in range(30)]
    good_rows += [("de", prose(n, 300, OTHER_COMMON_WORDS)) for n in range(10)]
    good_rows += [
        ("de", prose(40, 300)),
        (None, prose(41, 300)),
        ("rare", prose(42, 90, RARE_WORDS)),
    ]
    too_short_for_word_check = ("en", prose(43, 55, common=["bo", "ne", "li"]))
    bad_rows = [
        ("en", prose(50, 20_000).upper()),
        ("rare", prose(42, 60).upper()),
        (None, prose(51, 300).replace(" ", "### ")),
        ("en", " ".join(str(rng.random()) for _ in range(300))),
        ("en", prose(52, 300, common=[f"{a}{b}" for a in "bcdfghjklm" for b in "aeu"])),
        ("en", prose(53, 20)),
        ("en", None),
    ]
    expected = [*good_rows, too_short_for_word_check, good_rows[0]]
    docs_df = table(
        spark,
        [{"lang": lang, "text": t} for lang, t in expected + bad_rows],
        SCHEMAS["documents"],
    )
    result_df = drop_low_quality(with_extra_columns(docs_df, "kept", "n_words"))
    assert row_multiset(result_df, "lang", "text", "kept") == Counter(
        (*row, "own") for row in expected
    )


def random_numeric_text(seed: int, count: int) -> str:
    rng = Random(seed)
    return " ".join(str(rng.random()) for _ in range(count))


def test_rejects_low_quality_text_under_any_language_without_affecting_other_rows(
    spark,
):
    def evaluate(rows: list[tuple]) -> list:
        quality_df = evaluate_quality(
            table(spark, rows, "lang string, text string").coalesce(2)
        )
        return quality_df.select(
            "kept", "character_distance", "word_distance"
        ).collect()

    langs = ["en", "EN", "xx", "", None]
    good_rows = [("en", prose(n, 300)) for n in range(8)] + [
        ("fi", prose(9, 90, RARE_WORDS))
    ]
    bad_rows = [
        (lang, text)
        for lang in langs
        for text in (random_numeric_text(1, 300), prose(9, 300).upper())
    ]
    baseline = evaluate(good_rows + bad_rows)
    assert [row.kept for row in baseline] == [True] * len(good_rows) + [False] * len(
        bad_rows
    )
    extra_bad_rows = [
        (lang, random_numeric_text(n, 2500))
        for lang in (None, "fi", "zz")
        for n in range(9)
    ]
    assert evaluate(good_rows + bad_rows + extra_bad_rows)[: len(baseline)] == baseline


def test_distances_and_filter_decisions_match_python_reference(spark):
    def js_distance(left: dict, right: dict) -> float:
        p, q = (
            {k: v / sum(hist.values()) for k, v in hist.items() if v}
            for hist in (left, right)
        )
        mixture = {key: (p.get(key, 0) + q.get(key, 0)) / 2 for key in p | q}
        return math.sqrt(
            sum(v * math.log2(v / mixture[k]) for k, v in [*p.items(), *q.items()]) / 2
        )

    def get_char_class_ratios(text: str) -> dict:
        class_counts = Counter(
            "a" if c.islower() else "A" if c.isupper() else c for c in text
        )
        return {
            char_class: class_counts[char_class] / len(text) for char_class in "aA .\n"
        }

    def count_words(text: str, common: list | None = None) -> Counter:
        normalized = (word.strip(string.punctuation).lower() for word in text.split())
        return Counter(
            word if common is None or word in common else None for word in normalized
        )

    corpus = {
        "en": [prose(n, 150 + 40 * n) for n in range(12)]
        + [prose(20, 100, RARE_WORDS)],
        "de": [prose(n, 400, OTHER_COMMON_WORDS) for n in range(4)] + [prose(21, 100)],
    }
    references = {}
    for lang, texts in corpus.items():
        counts, ratios = count_words(" ".join(texts)), list(
            map(get_char_class_ratios, texts)
        )
        common = sorted(counts, key=lambda word: (-counts[word], word))[:32]
        medians = {
            k: statistics.median(round(2000 * doc[k]) for doc in ratios)
            for k in ratios[0]
        }
        references[lang] = medians, common, count_words(" ".join(texts), common)

    rows = [(lang, text) for lang, texts in corpus.items() for text in texts]
    results = evaluate_quality(table(spark, rows, "lang string, text string")).collect()
    for row in results:
        limits = math.sqrt(0.17**2 + 14 / len(row.text)), math.sqrt(
            0.3**2 + 4 / row.n_words
        )
        candidates = []
        for lang, (medians, common, counts) in references.items():
            distances = js_distance(
                get_char_class_ratios(row.text), medians
            ), js_distance(count_words(row.text, common), counts)
            weight = (
                1 if lang == row.lang else len(corpus[lang]) / (len(corpus[lang]) + 4)
            )
            candidates.append(
                (
                    max(d / limit for d, limit in zip(distances, limits)) / weight,
                    distances,
                )
            )
        distance_ratio, best_distances = min(candidates)
        assert (row.character_distance, row.word_distance) == pytest.approx(
            best_distances
        )
        assert row.kept == (distance_ratio <= 1)
    assert [row.text for row in results if not row.kept] == [corpus["en"][-1]]


def test_language_column_is_optional(spark):
    docs_df = table(
        spark, [(prose(1, 300),), (random_numeric_text(1, 300),)], "text string"
    )
    assert drop_low_quality(docs_df).collect() == [(prose(1, 300),)]


def test_rules_agree_with_sample_labels(spark, sample):
    results = {row.doc_id: row for row in quality_verdicts(spark, sample).collect()}
    expected = {
        row["doc_id"]: base_counts(row["text"])
        for row in read_rows(sample, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in results.items()} == expected
    labeled = [
        (results[row["doc_id"]], row["quality"]) for row in read_rows(sample, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for row, label in labeled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2, 4])
    features = FourierFeatureMap.draw(np.ones(3), bandwidths, 20_000, seed=0)(points)
    exact_kernel = np.exp(
        -(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2
    )
    assert features @ features.T == pytest.approx(exact_kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.1, 0, 2), (0.2, 3, 4), (0.3, 1, 1), (0.4, 0, 3), (0.9, 5, 5)]
    )
    assert scores.tolist() == [0.1, 0.1, 0.2, 0.4, 0.9, 0.9]
    assert probabilities.tolist() == [0, 0, 0.5, 0.5, 1, 1]


def test_distributed_ridge_matches_closed_form_and_fits_nonlinear_boundary(
    spark, small_batches
):
    points = np.zeros((900, N_STATISTICS))
    points[:, :2] = np.random.default_rng(1).normal(size=(900, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = [*zip(points[:600].tolist(), labels), (points[0].tolist(), None)]
    model = fit_quality_model(
        table(spark, rows, "statistics array<double>, quality int"), bandwidth=1
    )

    features = model.features(points[:600])
    normal_matrix = features.T @ features + 0.1 * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(normal_matrix, features.T @ (labels[:600] - 0.5))
    )
    assert np.mean((model.probability(points[600:]) >= 0.5) == labels[600:]) > 0.95


def test_calibration_matches_leave_one_out_refitting(spark):
    rng = np.random.default_rng(2)
    points = np.zeros((60, N_STATISTICS))
    points[:, :2] = rng.normal(size=(60, 2))
    labels = (points[:, 0] + rng.normal(size=60) > 0).astype(int)
    train_df = table(
        spark, [*zip(points.tolist(), labels)], "statistics array<double>, quality int"
    )
    model = fit_quality_model(train_df, n_features=16)

    features, scores = model.features(points), []
    for row in range(60):
        x_train = np.delete(features, row, axis=0)
        y_train = np.delete(labels, row) - 0.5
        normal_matrix = x_train.T @ x_train + 0.1 * np.eye(features.shape[1])
        scores.append(
            0.5 + features[row] @ np.linalg.solve(normal_matrix, x_train.T @ y_train)
        )
    scores = np.round(scores, quality_classifier._SCORE_DECIMALS)
    levels = np.unique(scores)

    def positive_rate(min_score: float, max_score: float) -> float:
        return labels[(scores >= min_score) & (scores <= max_score)].mean()

    # Compute the isotonic fit directly with the max-min formula over all score intervals.
    expected = [
        max(
            min(positive_rate(low, high) for high in levels[n:])
            for low in levels[: n + 1]
        )
        for n in range(len(levels))
    ]
    assert np.interp(levels, model.ridge_scores, model.probabilities) == pytest.approx(
        expected
    )
    assert len(set(expected)) > 3


@pytest.mark.parametrize("label, score", [("null", 0.5), ("1", 1.0)])
def test_scores_edge_case_rows_with_null_or_single_class_labels(spark, label, score):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "x", prose(1, 50_000)], lang=None)
    stats_df = add_statistics(with_extra_columns(docs_df, "statistics", "score", "y"))
    model = fit_quality_model(stats_df.selectExpr("*", f"int({label}) AS quality"))
    assert row_multiset(add_scores(stats_df, model), "score", "y") == {
        (score, "own"): len(EDGE_CASE_TEXTS) + 2
    }
    assert add_scores(add_statistics(docs_df.limit(0)), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scored = {row.doc_id: row for row in quality_scores(spark, sample).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in scored.items()
    )
    labels = read_rows(sample, "labels")
    held_out = [row for row in labels if scored[row["doc_id"]].held_out]
    assert (
        statistics.mean(scored[r["doc_id"]].predicted == r["quality"] for r in held_out)
        > 0.96
    )
    assert (
        statistics.mean(
            (scored[r["doc_id"]].score - r["quality"]) ** 2 for r in held_out
        )
        < 0.03
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    id_text_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
    ]
    rescored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=id_text_rows, labels=labels)
    )
    expected = {doc_id: row.score for doc_id, row in scored.items()}
    assert dict(rescored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-6
    )
