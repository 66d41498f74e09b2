"""Predict missing product categories in the rate sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    struct,
)

from stillroom.models.features import extract_name_terms
from stillroom.models.holdout import publish_predictions, assign_split_roles
from stillroom.operators.cells import clean_cells, parse_usage_rate_column
from stillroom.operators.keys import skew_safe_join, drop_nulls
from stillroom.scratch import materialize
from stillroom.sources.tables import read_table

# Pseudo-count for smoothing each term's category counts, distributed by the class priors.
_PRIOR_ROWS = 4


def predict_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the category of each rate sheet row and report the holdout accuracy.

    Rows with a blank category have the ``role`` "fill". The rest are used to train or test the
    model.
    """
    sheets = read_table(spark, data_dir, "sheet_rows").filter(col("layout") == "rates")
    cleaned = drop_nulls(
        clean_cells(sheets, ["name", "use_rate", "category"]), ["name"]
    )
    parsed = parse_usage_rate_column(cleaned, "use_rate").withColumn(
        "category", lower("category")
    )
    predictions = classify_products(assign_split_roles(parsed, "row_id", "category"))
    return publish_predictions(
        predictions.select("row_id", "role", "category", "predicted", "baseline"),
        "accuracy",
        lambda prediction: avg((prediction == col("category")).cast("int")),
        output,
    )


def classify_products(rows: DataFrame) -> DataFrame:
    """Add each row's ``predicted`` label, with the most frequent label as the ``baseline``.

    The naive Bayes model is stored as a (term, label) table so it scales to any number of terms and
    labels. A row's candidates are the most frequent label of each of its terms. Only those labels
    are scored, using all of the row's terms.
    """
    rows = materialize(
        rows.select(
            "row_id", "role", "category", "label", _extract_terms().alias("terms")
        )
    )
    train_rows = drop_nulls(rows, ["label"])
    label_counts = materialize(
        train_rows.groupBy("label").agg(count("*").alias("size"))
    )
    train_count, majority_label = label_counts.agg(
        F.sum("size"), _argmax_label("size")
    ).first()
    prior = col("size") / (train_count or 1)

    term_counts = (
        train_rows.select(explode("terms").alias("term"), "label")
        .groupBy("term", "label")
        .count()
    )
    term_weight = log1p(col("count") / (_PRIOR_ROWS * prior)).alias("evidence")
    model = materialize(
        skew_safe_join(term_counts, label_counts, ["label"]).select("*", term_weight)
    )
    top_label_per_term = model.groupBy("term").agg(
        _argmax_label("count").alias("label")
    )

    # The planner's size estimate ignores rows added by explode, so it would broadcast every term of
    # every row. To prevent that, keep the terms on the outer side of a join or explode after it.
    term = explode("terms").alias("term")
    term_labels = skew_safe_join(
        rows.select("row_id", term), top_label_per_term, ["term"]
    )
    candidates = term_labels.groupBy("row_id").agg(collect_set("label").alias("labels"))
    with_candidates = rows.join(candidates.hint("merge"), "row_id")
    candidate_pairs = with_candidates.select(
        "row_id", "terms", explode("labels").alias("label")
    )
    scores = (
        skew_safe_join(
            candidate_pairs.select("row_id", "label", term),
            model,
            ["term", "label"],
            "inner",
        )
        .groupBy("row_id", "label", "size")
        .agg(F.round(log(prior) + F.sum("evidence"), 9).alias("score"))
    )
    predictions = scores.groupBy("row_id").agg(
        _argmax_label("score").alias("predicted")
    )
    baseline = lit(majority_label).cast("string")
    return rows.join(predictions, "row_id", "left").withColumns(
        {"predicted": coalesce("predicted", baseline), "baseline": baseline}
    )


def _extract_terms() -> Column:
    rate = col("use_rate")
    attributes = {"vendor": col("vendor_code")}
    attributes |= {
        bound: ceil(rate[bound]) for bound in ("rate_min_pct", "rate_max_pct")
    }
    attribute_terms = array(
        [concat_ws("=", lit(name), value) for name, value in attributes.items()]
    )
    return array_union(extract_name_terms("name"), attribute_terms)


def _argmax_label(score_column: str) -> Column:
    """Return the label with the highest ``score_column``, breaking ties alphabetically."""
    return F.min(struct(-col(score_column), "label"))["label"]
