"""Run CLI commands in the test Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stillroom.cli import parse_arguments, run_command


def command(spark: SparkSession, *arguments: object) -> int:
    return run_command(spark, parse_arguments(list(map(str, arguments))))
