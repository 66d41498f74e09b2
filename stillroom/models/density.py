"""Estimate missing flavor densities."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    percentile,
    percentile_approx,
)

from stillroom.functions.densities import DENSITY_SCALE_FACTOR, to_fixed_point
from stillroom.models.features import extract_name_terms, with_hashed_features
from stillroom.models.holdout import publish_predictions, assign_split_roles
from stillroom.operators.keys import skew_safe_join, drop_nulls
from stillroom.scratch import materialize
from stillroom.sources.catalog_store import read_catalog

# A sample's weight is halved when its residual equals this many interquartile ranges.
_SCALE_MULTIPLIER = 2.5
_MIN_SPREAD = 0.01
_REWEIGHT_ITERATIONS = 2

# Shrinkage prior: a vendor offset estimated from this many densities is halved.
_OFFSET_PRIOR = 1


def predict_density(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the density of every flavor and report the holdout error.

    Rows with a missing density have the ``role`` "fill". The catalog is not modified.
    """
    flavors = assign_split_roles(read_catalog(spark, data_dir).flavor, "id", "density")
    predictions = estimate_densities(flavors).select(
        col("id").alias("flavor_id"), "role", "density", "predicted", "baseline"
    )
    return publish_predictions(
        predictions,
        "median absolute error",
        lambda prediction: percentile_approx(F.abs(prediction - col("density")), 0.5),
        output,
    )


def estimate_densities(flavors: DataFrame) -> DataFrame:
    """Add each flavor's ``predicted`` density, with the median label as the ``baseline``.

    A regression on name and slug terms estimates a vendor-independent density. Its Cauchy loss
    downweights outliers without discarding any labels. A per-vendor offset based on the vendor's
    median residual then accounts for its usual carrier. Offsets are stored in a table rather than
    as model coefficients because the number of vendors grows with the data.
    """
    quartiles = flavors.agg(
        percentile(to_fixed_point(col("label")), [0.25, 0.5, 0.75])
    ).first()[0]
    if quartiles is None:
        null_density = lit(None).cast("double")
        return flavors.withColumns(
            {"predicted": null_density, "baseline": null_density}
        )
    q1, median, q3 = (quartile / DENSITY_SCALE_FACTOR for quartile in quartiles)
    label = col("label").cast("double")
    iqr = max(q3 - q1, _MIN_SPREAD)

    terms = concat(extract_name_terms("name"), extract_name_terms("slug"))
    examples = materialize(with_hashed_features(flavors, terms).drop("name", "slug"))
    base_predictions = materialize(
        _fit_robust_regression(examples, median, _SCALE_MULTIPLIER * iqr)
    )

    residual = label - col("prediction")
    shrinkage_factor = count(residual) / (count(residual) + _OFFSET_PRIOR)
    offset = (
        F.median(to_fixed_point(residual)) / DENSITY_SCALE_FACTOR * shrinkage_factor
    )
    vendor_offsets = base_predictions.groupBy("vendor_id").agg(offset.alias("offset"))
    predicted = col("prediction") + coalesce("offset", lit(0.0))
    return skew_safe_join(base_predictions, vendor_offsets, ["vendor_id"]).withColumns(
        {"predicted": predicted, "baseline": lit(median)}
    )


def _fit_robust_regression(
    examples: DataFrame, median: float, scale: float
) -> DataFrame:
    """Fit an iteratively reweighted ridge regression and add its ``prediction`` column."""
    ridge = LinearRegression(
        weightCol="weight",
        regParam=2e-5,
        standardization=False,
        maxIter=12,
        solver="l-bfgs",
    )
    weight = 1 / (1 + ((col("label") - col("prediction")) / scale) ** 2)
    predictions = examples.withColumn("prediction", lit(median))
    for _ in range(_REWEIGHT_ITERATIONS):
        weighted = (
            drop_nulls(predictions, ["label"])
            .withColumn("weight", weight)
            .drop("prediction")
        )
        predictions = ridge.fit(weighted).transform(examples)
    return predictions.drop("features")
