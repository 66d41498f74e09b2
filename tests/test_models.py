"""Test that the models beat their baselines on held-out rows excluded from training."""

from __future__ import annotations

import math
import statistics
import zlib
from collections import Counter
from decimal import Decimal
from random import Random
from unittest.mock import Mock

import pytest

from stillroom.models import category
from stillroom.models.category import predict_category
from stillroom.models.density import predict_density
from stillroom.models.flash_point import predict_flash_point
from stillroom.models.name_matcher import learn_stop_words
from stillroom.models.sheet_links import learn_name_matcher
from stillroom.models.substitutes import rank_similar_products, extract_product_features
from stillroom.schemas import TABLES
from tests.builders import broadcast_plans, read_rows, row_multiset, table, write_tables
from tests.odd_rows import TERMS


def filter_by_role(rows, role: str) -> list:
    return [row for row in rows if row.role == role]


def test_category_model_beats_majority_class_baseline(spark, sample, tmp_path):
    rows = predict_category(spark, sample, str(tmp_path)).collect()
    train_counts = Counter(row.category for row in filter_by_role(rows, "train"))
    test_rows = filter_by_role(rows, "test")
    accuracy = statistics.mean(row.predicted == row.category for row in test_rows)
    baseline = statistics.mean(
        row.category == train_counts.most_common(1)[0][0] for row in test_rows
    )

    assert accuracy > 0.8 > baseline + 0.4
    assert {row.predicted for row in rows} <= train_counts.keys()
    (metrics,) = read_rows(tmp_path, "evaluation")
    assert (metrics["model"], metrics["baseline"]) == pytest.approx(
        (accuracy, baseline)
    )


@pytest.mark.parametrize(
    "job, target, average, max_ratio",
    [
        (predict_density, "density", statistics.median, 0.7),
        (predict_flash_point, "flash_point", statistics.mean, 0.4),
    ],
)
def test_regressors_beat_median_baseline(
    spark, sample, tmp_path, job, target, average, max_ratio
):
    rows = job(spark, sample, str(tmp_path)).collect()
    median = statistics.median(
        float(row[target]) for row in filter_by_role(rows, "train")
    )
    test_rows = filter_by_role(rows, "test")
    error = average(abs(row.predicted - float(row[target])) for row in test_rows)
    baseline = average(abs(median - float(row[target])) for row in test_rows)

    assert error < max_ratio * baseline
    assert all(math.isfinite(row.predicted) for row in rows)
    (metrics,) = read_rows(tmp_path, "evaluation")
    assert (metrics["model"], metrics["baseline"]) == pytest.approx(
        (error, baseline), rel=0.02
    )


@pytest.mark.parametrize(
    "job, name, key, target, other",
    [
        (predict_category, "sheet_rows", "row_id", "category", "Spoiled"),
        (predict_flash_point, "sheet_rows", "row_id", "flash_point", "12345"),
        (predict_density, "flavor", "id", "density", Decimal("5.5")),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, odd_data, tmp_path, job, name, key, target, other
):
    first_run = job(spark, odd_data).collect()
    test_ids = {row[0] for row in filter_by_role(first_run, "test")}
    relabeled = [
        {**r, target: other} if r[key] in test_ids else r
        for r in read_rows(odd_data, name)
    ]
    second_run = job(spark, write_tables(tmp_path, **{name: relabeled})).collect()

    assert test_ids and all(row.predicted is not None for row in first_run)
    assert {row[0]: row.predicted for row in second_run} == {
        row[0]: row.predicted for row in first_run
    }


def test_single_training_label_gives_constant_predictions(spark, tmp_path):
    common_fields = {"vendor_code": "ALD", "name": "**"}
    rows = [
        {"row_id": 1, "layout": "rates", "category": "Fruit", **common_fields},
        {"row_id": 2, "layout": "rates", **common_fields},
        {"row_id": 3, "layout": "lab", "flash_point": "74", **common_fields},
        {"row_id": 4, "layout": "lab", "flash_point": ">199", **common_fields},
    ]
    flavors = [(1, 1, None, None, Decimal("1.25")), (2, 2, "Fig", None, None)]
    data_dir = write_tables(tmp_path, sheet_rows=rows, flavor=flavors)
    assert row_multiset(predict_category(spark, data_dir), "predicted") == {
        ("fruit",): 2
    }
    assert row_multiset(predict_flash_point(spark, data_dir), "predicted") == {(74,): 2}
    assert row_multiset(predict_density(spark, data_dir), "predicted") == {(1.25,): 2}


@pytest.mark.parametrize("decided_by, categories", [("name", 1500), ("vendor_code", 4)])
def test_learns_categories_from_name_or_vendor_at_any_cardinality(
    spark, tmp_path, decided_by, categories
):
    rng = Random(1)
    rows = [
        {"row_id": n, "layout": "rates", "category": f"c{n // 7 % categories}"}
        | {"name": rng.choice(["Fig", "Haw", "Sloe"]), "vendor_code": rng.choice("AB")}
        | {decided_by: f"sign{n // 7 % categories}"}
        for n in range(10_500)
    ]
    test_rows = filter_by_role(
        predict_category(spark, write_tables(tmp_path, sheet_rows=rows)).collect(),
        "test",
    )
    assert statistics.mean(row.predicted == row.category for row in test_rows) > 0.99


def test_exploded_product_terms_are_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(category, "publish_predictions", publish_mock := Mock())
    common_fields = {"layout": "rates", "vendor_code": "ALD", "category": "Fruit"}
    rows = [{"row_id": n, "name": f"Ripe Fig {n}", **common_fields} for n in range(50)]
    predict_category(spark, write_tables(tmp_path, sheet_rows=rows))
    broadcasts = broadcast_plans(publish_mock.call_args.args[0])
    assert broadcasts and not any("explode(terms" in plan for plan in broadcasts)


def test_flash_point_model_uses_rare_term_in_second_description(spark, tmp_path):
    common_text = " ".join(f"common{n}" for n in range(100))
    rows = []
    for n in range(600):
        is_volatile = n % 11 == 0
        product = {"vendor_code": "ALD", "name": f"Blend {n}"}
        rows += [
            {"row_id": n, "layout": "lab", **product}
            | {"flash_point": "60" if is_volatile else "200"},
            {
                "row_id": 1000 + n,
                "layout": "shop",
                "description": common_text,
                **product,
            },
            {"row_id": 2000 + n, "layout": "shop", **product}
            | {"description": "methanol" if is_volatile else "phenylethanol"},
        ]
    predictions = predict_flash_point(
        spark, write_tables(tmp_path, sheet_rows=rows)
    ).collect()
    assert all(
        abs(r.predicted - float(r.flash_point)) < 25
        for r in filter_by_role(predictions, "test")
    )


def test_density_model_fits_distant_cluster_but_ignores_outliers(spark, tmp_path):
    typical_densities = {"Fig": "1.01", "Haw": "1.02", "Sloe": "1.03", "Sorb": "1.04"}
    rows = (
        [*typical_densities.items()] * 99
        + [("Syrup", "1.4")] * 30
        + [("Fig", "9.9")] * 2
    )
    flavors = [
        (n, n, "Blend", slug, Decimal(density))
        for n, (slug, density) in enumerate(rows)
    ]
    predictions = sorted(
        predict_density(spark, write_tables(tmp_path, flavor=flavors)).collect()
    )
    assert all(abs(r.predicted - float(r.density)) < 0.02 for r in predictions[:-2])


def test_matcher_recall_beats_name_key_baseline(spark, sample, tmp_path):
    proposals = learn_name_matcher(spark, sample, str(tmp_path)).collect()
    metrics = {row["metric"]: row for row in read_rows(tmp_path, "evaluation")}
    assert metrics["precision"]["model"] > 0.9
    assert metrics["recall"]["model"] > metrics["recall"]["baseline"] + 0.05

    code_by_vendor_id = {row["id"]: row["code"] for row in read_rows(sample, "vendor")}
    code_by_flavor_id = {
        row["id"]: code_by_vendor_id.get(row["vendor_id"])
        for row in read_rows(sample, "flavor")
    }
    assert len({row.row_id for row in proposals}) == len(proposals) > 1000
    assert all(code_by_flavor_id[row.flavor_id] == row.vendor_code for row in proposals)


def test_learns_stop_words_often_missing_from_one_side_of_a_pair(spark):
    pairs = [
        (f"ripe {name} type", f"ripe {name}") for name in ("fig", "haw", "sloe", "plum")
    ]
    pairs += [(f"ripe {name}", name) for name in ("pear", "lime", "yuzu")]
    pairs += [("sorb", "quince")] * 5
    assert learn_stop_words(table(spark, pairs, "query string, truth string")) == [
        "type"
    ]


def test_matcher_requires_equal_name_keys_without_training_pairs(spark, tmp_path):
    rows = [(1, "ALD", "shop", "Pear (Twin)"), (2, "ALD", "shop", "Twin Per")]
    flavors = [(7, 1, "Twin Pear", None, None)]
    vendors = [(1, "Alder", None, "ALD")]
    data_dir = write_tables(tmp_path, sheet_rows=rows, vendor=vendors, flavor=flavors)
    assert row_multiset(learn_name_matcher(spark, data_dir), "row_id", "flavor_id") == {
        (1, 7): 1
    }


def test_extracts_product_features_across_all_sheets(spark):
    entries = [
        (
            "ALD",
            "notes",
            "Ripe Fig",
            {"description": "A jammy, jammy note. Pairs with haw."},
        ),
        ("ALD", "shop", "Fig (Ripe)", {"description": "In alcohol andTriacetin."}),
        ("ALD", "rates", "Ripe Fig", {"use_rate": "2-3%", "category": "Fruit"}),
        ("BIR", "notes", "Fig", {"description": "A jammy note."}),
        ("BIR", "notes", "Ripe Haw", {"description": "A tart note. Pairs with haw."}),
    ]
    rows = [
        {
            "row_id": n,
            "vendor_code": code,
            "layout": layout,
            "name": name,
            **extra_fields,
        }
        for n, (code, layout, name, extra_fields) in enumerate(entries)
    ]
    features_df = extract_product_features(
        table(spark, rows, TABLES["sheet_rows"]),
        table(spark, TERMS, TABLES["ingredient_terms"]),
    )
    assert features_df.filter("vendor_code = 'ALD'").first().asDict() == {
        "vendor_code": "ALD",
        "name_key": "fig ripe",
        "name": "Ripe Fig",
        "full_name": "fig ripe",
        "main_word": "fig",
        "keynote": "jammy",
        "category": "fruit",
        "ingredients": "ethanol+triacetin",
        "usage_band": "1",
    }


def test_substitute_ranking_matches_brute_force(spark, partitioned):
    rng = Random(1)
    weights = {"a": 50, "b": 30, "c": 15, "d": 5}
    products = [
        {"vendor_code": rng.choice("AAAABCDEFG"), "name_key": f"{n:03}", "name": "any"}
        | {
            feature: rng.choice([None, "x", "x", "y", "z", str(n)])
            for feature in weights
        }
        for n in range(150)
    ]
    expected = Counter()
    for product in products:
        best_by_vendor = {}
        for candidate in products:
            score = sum(
                w
                for f, w in weights.items()
                if product[f] is not None and product[f] == candidate[f]
            )
            null_count = sum(candidate[f] is None for f in weights)
            code = candidate["vendor_code"]
            if code != product["vendor_code"] and score >= 20:
                tiebreaker = zlib.crc32(f"{code}:{candidate['name_key']}".encode())
                sort_key = (-score, null_count, tiebreaker, code, candidate["name_key"])
                best_by_vendor[code] = min(best_by_vendor.get(code, sort_key), sort_key)
        for rank, (score, *_, key) in enumerate(
            sorted(best_by_vendor.values())[:3], start=1
        ):
            expected[product["name_key"], rank, key, -score / 100] += 1

    schema = ", ".join(f"{column} string" for column in products[0])
    ranked_df = rank_similar_products(
        table(spark, products, schema), weights, top=3, min_similarity=20
    )
    assert (
        row_multiset(ranked_df, "name_key", "rank", "substitute_name_key", "similarity")
        == expected
    )
