"""Write intermediate and output tables to the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from stillroom.session import is_local, run_concurrently
from stillroom.sources.folders import Folder

_RUN_FOLDER = f"stillroom-{uuid.uuid4().hex}"
_COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stillroom-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{shared_root(spark)}/{_RUN_FOLDER}/{purpose}-{uuid.uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folders, invalidating any DataFrames that read them."""
    Folder(spark, f"{shared_root(spark)}/{_RUN_FOLDER}").remove()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path exists.

    ``compact`` enables zstd compression, which benefits large tables of names and identifiers.
    """
    rows.write.options(**(_COMPACT if compact else {})).parquet(
        path, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage.

    The table survives executor loss. Unlike caching, this also gives the planner accurate size
    statistics and allows column pruning in downstream reads.
    """
    return write_table(rows, scratch_folder(rows.sparkSession, "step"), None, compact)


class LoopCheckpointer:
    """Materializes loop state, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._current: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating DataFrames that read the previous one."""
        return self.advance_all({"state": rows})["state"]

    def advance_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Checkpoint a multi-table state and delete the previous checkpoint."""
        spark = next(iter(tables.values())).sparkSession
        path = scratch_folder(spark, "pass")
        saved_tables = save_tables(tables, path)
        if self._current:
            self._current.remove()
        self._current = Folder(spark, path)
        return saved_tables


def save_tables(
    tables: Mapping[str, DataFrame], output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<name>.parquet`` in ``output_dir`` or a scratch folder.

    Returns DataFrames that read the saved tables, keyed by name.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = output_dir or scratch_folder(spark, "output")
    writes = [
        partial(write_table, df, f"{folder}/{name}.parquet")
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def save_table(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Save a single table using ``save_tables``."""
    return save_tables({name: rows}, output_dir)[name]


def save_partitioned_table(
    name: str, rows: DataFrame, kind: Column, output_dir: str | None
) -> DataFrame:
    """Save a table in a single pass, partitioned by the ``kind`` expression."""
    folder = output_dir or scratch_folder(rows.sparkSession, "output")
    saved_df = write_table(
        rows.withColumn("kind", kind), f"{folder}/{name}.parquet", ["kind"]
    )
    return saved_df.drop("kind")
