"""List and read folders of text files as DataFrames.

Spark's readers skip empty files and those named ``_*`` or ``.*``, but empty files matter because
failed requests produce them. Each folder is therefore listed once into a materialized table, giving
all downstream steps a consistent set of files. File sizes determine how many tasks read them.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from glob import escape
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_valid_utf8, sequence, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillroom.scratch import materialize
from stillroom.shipping import ship_package
from stillroom.sources.folders import Folder
from stillroom.sources.tables import ANY_FILE_AGE, empty_table

Batches = Iterator[pa.RecordBatch]
Reader = Callable[[BinaryIO, dict[str, Any]], Any]

LISTING_SCHEMA = "file_name string, size long, modified_at timestamp"

# Target maximum for average bytes per task, in-memory batch size, and estimated file open cost.
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_OPENING_BYTES = 256 << 10
# Estimated cost of listing a file, in bytes.
_NAMING_BYTES = 16 << 10


@dataclass(frozen=True)
class Listing:
    """A listing of a folder's top-level ``files``, with at least the ``LISTING_SCHEMA`` columns."""

    uri: str
    files: DataFrame
    count: int = 0
    total_bytes: int = 0
    largest_bytes: int = 0

    @classmethod
    def of(cls, path: str, files_df: DataFrame) -> Listing:
        materialized_df = materialize(files_df)
        stats = materialized_df.agg(F.count("*"), F.sum("size"), F.max("size")).first()
        return cls(
            Folder(files_df.sparkSession, path).arrow_uri,
            materialized_df,
            *(n or 0 for n in stats),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Listing:
        return cls("file:///", empty_table(spark, LISTING_SCHEMA))

    def where(self, condition: Column) -> Listing:
        """Filter the listing. Size statistics are not recomputed and become upper bounds."""
        return replace(self, files=self.files.filter(condition))

    def bodies(self, max_bytes: int | None = None) -> DataFrame:
        """Read each file's full text into ``body``, skipping files over ``max_bytes`` if set."""
        files_df = (
            self.files
            if max_bytes is None
            else self.files.filter(col("size") <= max_bytes)
        )
        return self.read_text(files_df, lambda file, _: file.read())

    def blocks(self, block_bytes: int) -> DataFrame:
        """Return one row per ``block`` offset for each file larger than ``block_bytes``."""
        offsets = sequence(lit(0), col("size") - 1, lit(block_bytes))
        return self.files.filter(col("size") > block_bytes).withColumn(
            "block", explode(offsets)
        )

    def line_blocks(self, block_bytes: int) -> DataFrame:
        """Return ``blocks`` with a ``body`` column holding the lines that start in each block."""

        def read_lines(file: BinaryIO, row: dict[str, Any]) -> bytes:
            start, end = (
                _find_line_start(file, row["block"] + n) for n in (0, block_bytes)
            )
            file.seek(start)
            return file.read(end - start)

        return self.read_text(self.blocks(block_bytes), read_lines)

    def read_text(self, df: DataFrame, reader: Reader) -> DataFrame:
        """Decode ``reader`` output into ``body``, replacing invalid UTF-8 and stripping nothing."""
        text = make_valid_utf8(col("body").cast("string"))
        return self.read(df, reader, "body binary").withColumn("body", text)

    def read(self, df: DataFrame, reader: Reader, column_ddl: str) -> DataFrame:
        """Add the column defined by ``column_ddl``, calling ``reader`` on each row and its file."""
        spark, uri = df.sparkSession, self.uri
        (spark_field,) = StructType.fromDDL(column_ddl)
        (arrow_field,) = to_arrow_schema(StructType([spark_field]))

        def read_partition(batches: Batches) -> Batches:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                values, buffered_size = [], 0
                for end, row in enumerate(batch.to_pylist(), 1):
                    path = f"{root}/{row['file_name']}"
                    with io.BufferedReader(filesystem.open_input_file(path)) as file:
                        values.append(reader(file, row))
                    buffered_size += len(values[-1])
                    if buffered_size >= _BATCH_BYTES or end == len(batch):
                        chunk = batch[end - len(values) : end]
                        yield chunk.append_column(
                            arrow_field, pa.array(values, arrow_field.type)
                        )
                        values, buffered_size = [], 0

        ship_package(spark)
        return df.repartition(self.tasks).mapInArrow(
            read_partition, StructType([*df.schema, spark_field])
        )

    @property
    def tasks(self) -> int:
        """The number of read tasks: up to one per core for small inputs, more for large ones."""
        cost_bytes = self.total_bytes + self.count * _OPENING_BYTES
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            cost_bytes // _TASK_BYTES, min(cost_bytes // _BATCH_BYTES + 1, cores)
        )


def list_files(
    spark: SparkSession, path: str, pattern: str = "*", recursive: bool = False
) -> Listing:
    """List a folder's files matching ``pattern``, or just ``path`` if it is a file."""
    folder = Folder(spark, path)
    if folder.is_file():
        parent, name = folder.path.rsplit("/", 1)
        folder, pattern, recursive = Folder(spark, parent), escape(name), False
    elif not folder.exists():
        raise FileNotFoundError(f"No file or folder {path}")
    uri = folder.arrow_uri
    schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))

    def list_folder(_: Batches) -> Batches:
        filesystem, root = fs.FileSystem.from_uri(uri)
        matched_files = [
            (entry.path.removeprefix(root).lstrip("/"), entry.size, entry.mtime)
            for entry in filesystem.get_file_info(
                fs.FileSelector(root, recursive=recursive)
            )
            if entry.is_file and fnmatchcase(entry.base_name, pattern)
        ]
        if matched_files:
            yield from pa.table(list(zip(*matched_files)), schema=schema).to_batches(
                1 << 16
            )

    files_df = spark.range(1, numPartitions=1).mapInArrow(list_folder, LISTING_SCHEMA)
    return Listing.of(folder.path, files_df)


def stream_listing(
    spark: SparkSession, path: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per matching file in a folder, excluding those where ``is_ignored_file``."""
    folder = Folder(spark, path)
    # Recursive lookup disables partition inference. Files in subfolders are filtered out below.
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true", **ANY_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(folder.path).select(
        substr("path", lit(len(folder.path) + 2)).alias("file_name"),
        col("length").alias("size"),
        col("modificationTime").alias("modified_at"),
    )
    return files_df.filter(~col("file_name").contains("/") & ~is_ignored_file())


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for starting a query that reads ``stream_listing``.

    By default, Spark runs one discovery task per new file and assumes a file open cost when sizing
    partitions. A listing never opens the files, so a single task can handle thousands.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(_NAMING_BYTES),
    }


def is_ignored_file() -> Column:
    """Return a predicate matching the empty or hidden files that Spark's readers skip."""
    return (col("size") == 0) | col("file_name").rlike(r"\A[_.]")


def _find_line_start(file: BinaryIO, offset: int) -> int:
    """Return the position of the first line start at or after ``offset``, or of EOF."""
    if offset == 0:
        return 0
    file.seek(min(offset - 1, file.seek(0, io.SEEK_END)))
    file.readline()
    return file.tell()
