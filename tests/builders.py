"""Builders for small input tables and folders. All names and records in the tests are synthetic."""

from __future__ import annotations

import json
import os
import time
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillroom.schemas import TABLES

NOON = datetime(2024, 3, 9, 12)


def arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts (missing keys are null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, rows: Sequence[dict | tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def add_rows(
    folder: Path | str, name: str, rows: Sequence[dict | tuple], days_old: int = 0
) -> None:
    """Add one Parquet file to an input table."""
    path = Path(folder, f"{name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, TABLES[name]), path)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLES:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_folder(folder: Path, files: Mapping[str, object]) -> str:
    """Write files to ``folder``, keeping strings verbatim and serializing other values as JSON."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            (body if isinstance(body, str) else json.dumps(body)).encode()
        )
    return str(folder)


def flavor(
    mix_sid: str | None, vendor: str | None, name: str | None, **fields: object
) -> dict:
    """Build a confirmed flavor record."""
    record = {"mix_sid": mix_sid, "name": name, "vendor": {"mix_sid": vendor}}
    return {
        **record,
        "slug": None,
        "density": None,
        "confirmed": True,
        "rejected": False,
        **fields,
    }


def vendor(
    mix_sid: str | None, name: str | None, code: str | None, **fields: object
) -> dict:
    return {
        "mix_sid": mix_sid,
        "name": name,
        "abbreviation": code,
        "slug": None,
        **fields,
    }


def with_page_positions(
    records: Sequence[dict], page: str = "page1.json"
) -> list[dict]:
    """Add the source page, position and default timestamps to each record."""
    timestamps = {"fetched_at": NOON, "landed_at": NOON}
    return [
        {"src_file": page, "src_pos": n, **timestamps, **r}
        for n, r in enumerate(records)
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcast_plans(df: DataFrame) -> list[str]:
    """Return the broadcast subplans chosen from planner estimates, before adaptive execution."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    plans = []
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "BroadcastExchange":
            plans.append(node.toString())
    return plans
