"""Read input tables, each a ``<name>.parquet`` file or folder, with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stillroom.catalog import Feeds
from stillroom.schemas import TABLES

# By default, a file stream ignores files more than a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(
        *(read_table(spark, data_dir, name) for name in ("vendor_feed", "flavor_feed"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(TABLES[name]).options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams treat a plain path as a directory; a glob also matches a single-file table.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names), schema
    )
