"""Hold out 20% of the labelled rows as a test set and evaluate models on it."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from stillroom.functions.rules import first_matching_label
from stillroom.scratch import save_table

log = logging.getLogger(__name__)

TEST_EVERY = 5


def assign_split_roles(df: DataFrame, id_column: str, target_column: str) -> DataFrame:
    """Add each row's ``role`` (fill, test or train) and its training ``label``.

    Only train rows get a label, so test values cannot leak into a model that reads ``label``
    instead of the target column.
    """
    role_conditions = {
        "fill": col(target_column).isNull(),
        "test": col(id_column) % TEST_EVERY == 0,
    }
    with_roles = df.withColumn(
        "role", first_matching_label(role_conditions, otherwise="train")
    )
    return with_roles.withColumn(
        "label", when(col("role") == "train", col(target_column))
    )


def publish_predictions(
    predictions: DataFrame,
    metric_name: str,
    metric_fn: Callable[[Column], Column],
    output: str | None,
) -> DataFrame:
    """Write the ``predictions`` and ``evaluation`` tables and return the predictions.

    ``predictions`` must have ``predicted`` and ``baseline`` columns. ``metric_fn`` aggregates each
    of them over the test rows to compute the metric.
    """
    saved_predictions = save_table("predictions", predictions, output)
    evaluation = saved_predictions.filter(col("role") == "test").agg(
        lit(metric_name).alias("metric"),
        count("*").alias("test_rows"),
        metric_fn(col("predicted")).alias("model"),
        metric_fn(col("baseline")).alias("baseline"),
    )
    report_evaluation(evaluation, output)
    return saved_predictions.drop("baseline")


def report_evaluation(evaluation: DataFrame, output: str | None) -> None:
    """Write and log a table with one row per ``metric``."""
    for row in save_table("evaluation", evaluation, output).collect():
        log.info("%s on %d test rows: %s (baseline %s)", *row)
