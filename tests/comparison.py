"""Run DuckDB queries on the input tables and compare the results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.schemas import TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert_same_table(result.toArrow(), run_sql(data_dir, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*table.to_pydict().values())
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
