"""Helpers for running vectorized code inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from stillroom.llm.arrays import bounded_slices
from stillroom.llm.corpus import with_struct_fields
from stillroom.session import settings
from stillroom.shipping import ship_package

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
Summary = TypeVar("Summary")

# Intermediate arrays are many times larger than the input, so texts are processed in slices.
SLICE_BYTES = 1 << 18


def add_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: pa.Schema,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``inputs``, without a shuffle.

    The first input must be the text column. Only the inputs and results are transferred between
    the JVM and Python.
    """

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        slices = text_slices(arrays[0], slice_bytes)
        results = (func(*(array[chunk] for array in arrays)) for chunk in slices)
        return pa.concat_batches(
            [_to_record_batch(columns, schema) for columns in results]
        ).to_struct_array()

    ship_package(df.sparkSession)
    return with_struct_fields(
        df, arrow_udf(apply_to_slices, from_arrow_schema(schema))(*inputs), schema.names
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the rows it yields."""

    def apply_to_partition(batches: Batches) -> Batches:
        return (_to_record_batch(columns, schema) for columns in func(batches))

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_to_partition, from_arrow_schema(schema))


def tree_reduce_partitions(
    df: DataFrame,
    summarize_partition: Callable[[Batches], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Reduce each partition to a bounded-size summary, then merge them by tree aggregation."""
    serialized = map_partitions(
        df,
        lambda batches: [{"summary": [pickle.dumps(summarize_partition(batches))]}],
        pa.schema({"summary": pa.binary()}),
    )
    summaries = serialized.rdd.map(lambda row: pickle.loads(row.summary))
    return summaries.treeAggregate(summarize_partition(iter(())), merge, merge, depth=3)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which a table's shuffle files are deleted as soon as it is written.

    Spark otherwise keeps them until garbage collection, so a chain of large sorts would need
    enough disk space for all of their shuffle files at once.
    """
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` each, without splitting any individual text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes)


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``slice_bytes`` of text in ``column``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch[column], slice_bytes)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
