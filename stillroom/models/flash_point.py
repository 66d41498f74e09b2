"""Estimate flash points that are missing from the sheets or given only as a lower bound."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from stillroom.functions.text import words
from stillroom.models.holdout import publish_predictions, assign_split_roles
from stillroom.operators.cells import parse_exact_measurements
from stillroom.operators.keys import skew_safe_join, drop_nulls
from stillroom.operators.products import PRODUCT_KEY, with_name_key
from stillroom.scratch import materialize
from stillroom.sources.tables import read_table

_MEASUREMENT_COLUMNS = ("specific_gravity", "weight_per_gallon", "flash_point")
_NUMERIC_FEATURES = ("specific_gravity", "weight_per_gallon", "product_gravity")
_WORD_EFFECT_AGGREGATES = {
    "lowest_effect": F.min,
    "highest_effect": F.max,
    "total_effect": F.sum,
}

# Tree models need a numeric sentinel for nulls; real gravities and weights are never negative.
_MISSING_VALUE = -1.0

# Shrinkage prior: a word effect estimated from this many products is halved.
_EFFECT_PRIOR = 3
_NUM_FOLDS = 8

_ROWS_PER_TASK = 1_000_000


def predict_flash_point(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the flash point of each measurement sheet row and report the holdout error.

    Rows without an exact flash point have the ``role`` "fill". The rest train or test the model.
    """
    sheets = parse_exact_measurements(
        with_name_key(read_table(spark, data_dir, "sheet_rows")), _MEASUREMENT_COLUMNS
    )
    measurements = materialize(
        assign_split_roles(get_measurement_rows(sheets), "row_id", "flash_point")
    )
    predictions = estimate_flash_points(
        with_word_effects(measurements, extract_product_words(sheets))
    ).select("row_id", "role", "flash_point", "predicted", "baseline")
    return publish_predictions(
        predictions,
        "mean absolute error",
        lambda prediction: avg(F.abs(prediction - col("flash_point"))),
        output,
    )


def get_measurement_rows(sheets: DataFrame) -> DataFrame:
    """Return lab and physical rows with each product's mean specific gravity across all sheets."""
    by_product = sheets.filter(col("name_key") != "").groupBy(*PRODUCT_KEY)
    mean_gravities = by_product.agg(avg("specific_gravity").alias("product_gravity"))
    measurements = sheets.filter(col("layout").isin("lab", "physical"))
    return skew_safe_join(measurements, mean_gravities, PRODUCT_KEY).select(
        "row_id",
        *PRODUCT_KEY,
        "flash_point",
        (col("layout") == "lab").cast("double").alias("is_lab"),
        *(
            coalesce(col(name).cast("double"), lit(_MISSING_VALUE)).alias(name)
            for name in _NUMERIC_FEATURES
        ),
    )


def extract_product_words(sheets: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each product's name and shop descriptions.

    Descriptions are the strongest predictor after specific gravity because they name the carrier;
    ethanol, for example, has a low flash point.
    """
    text = concat_ws(" ", "name_key", when(col("layout") == "shop", col("description")))
    case_split_text = regexp_replace(text, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    relevant_rows = sheets.filter(col("layout").isin("shop", "lab", "physical"))
    named_rows = relevant_rows.filter(col("name_key") != "")
    return named_rows.select(
        *PRODUCT_KEY, explode(words(case_split_text)).alias("word")
    ).distinct()


def with_word_effects(df: DataFrame, product_words: DataFrame) -> DataFrame:
    """Target-encode each product's words and add the min, max and sum of their effects.

    A word's effect is the smoothed deviation from the mean flash point among products with that
    word. Effects are stored in a table, so they scale to any vocabulary size. They are computed
    out of fold to keep a product's own label from leaking into its features.
    """
    global_mean = df.agg(avg("label")).first()[0] or 0
    product_deviations = df.groupBy(*PRODUCT_KEY).agg(
        F.round(avg("label") - global_mean).alias("excess")
    )
    fold = pmod(xxhash64(*PRODUCT_KEY), lit(_NUM_FOLDS))
    word_deviations = materialize(
        skew_safe_join(product_words, product_deviations, PRODUCT_KEY, "inner")
    )
    out_of_fold = [
        when(fold != i, col("excess").cast("long")) for i in range(_NUM_FOLDS)
    ]
    fold_effects = [
        F.round(F.sum(deviation) / (count(deviation) + _EFFECT_PRIOR))
        for deviation in out_of_fold
    ]
    word_effects = word_deviations.groupBy("word").agg(
        array(fold_effects).alias("effects")
    )
    effect = col("effects")[fold]
    agg_exprs = [
        agg_fn(effect).alias(name) for name, agg_fn in _WORD_EFFECT_AGGREGATES.items()
    ]
    product_effects = (
        skew_safe_join(word_deviations, word_effects, ["word"])
        .groupBy(*PRODUCT_KEY)
        .agg(*agg_exprs)
    )
    return skew_safe_join(df, product_effects, PRODUCT_KEY).fillna(
        0, list(_WORD_EFFECT_AGGREGATES)
    )


def estimate_flash_points(df: DataFrame) -> DataFrame:
    """Add a random forest's ``predicted`` flash point, and the median label as the ``baseline``."""
    df = materialize(df.withColumn("label", col("label").cast("double")))
    train_rows = drop_nulls(df, ["label"])
    median, train_count = train_rows.agg(
        percentile_approx("label", 0.5), count("*")
    ).first()
    baseline = lit(median).cast("double")
    if median is None:
        return df.withColumns({"predicted": baseline, "baseline": baseline})

    features = array_to_vector(
        array("is_lab", *_NUMERIC_FEATURES, *_WORD_EFFECT_AGGREGATES)
    )
    examples = df.withColumn("features", features)
    forest = RandomForestRegressor(
        predictionCol="predicted",
        numTrees=12,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        bootstrap=False,
        seed=1,
    )
    # The forest samples rows by position, so fix the partitioning and order for reproducibility.
    num_partitions = (
        train_count // _ROWS_PER_TASK + df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = drop_nulls(examples, ["label"]).repartition(
        num_partitions, "row_id"
    )
    model = forest.fit(repartitioned.sortWithinPartitions("row_id"))
    return model.transform(examples).withColumn("baseline", baseline)
