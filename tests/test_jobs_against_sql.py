"""Tests that every job with a SQL equivalent matches DuckDB and has a scalable query plan."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from stillroom import plans, scratch, streaming
from stillroom.catalog import CATALOG_TABLES
from stillroom.jobs import discover_jobs
from stillroom.session import ALLOW_DUPLICATE_KEYS_CONF
from tests.builders import get_executed_plan
from tests.comparison import assert_same_table, run_sql

JOBS = discover_jobs()
STATEMENTS = {
    name.lower(): statement
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}
UNSCALABLE_PLAN_PATTERNS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window over a single partition": r"Window .*\n.*\n.*SinglePartition",
    "a lookup whose hot keys cannot be split": r"SortMergeJoin \[coalesce.*\n.*\n(?!.*Exchange)",
}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = get_executed_plan(df)
    assert [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ] == []
    return df


@pytest.fixture(scope="module")
def folders(sample, odd_data, no_data) -> dict[str, str]:
    return {"sample": sample, "odd_rows": odd_data, "no_rows": no_data}


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected tests concurrently, since a single job leaves most cores idle.

    The edge-case dataset runs with broadcast joins disabled to mimic large tables, in a session
    that is not configured for page parsing.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")

    def run_job(name: str, tables: str) -> pa.Table:
        session = no_broadcast_session if tables == "odd_rows" else spark
        return assert_scalable_plan(JOBS[name](session, folders[tables])).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    original_write = scratch.write_table
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            scratch,
            "write_table",
            lambda df, *args: original_write(assert_scalable_plan(df), *args),
        )
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd_rows"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(runs, folders, name, tables):
    assert_same_table(
        runs[name, tables].result(), run_sql(folders[tables], STATEMENTS[name])
    )


@pytest.mark.parametrize("tables", ["no_rows"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(runs, name, tables):
    zero_counts = {
        "import_until_stable": [(1, "vendor", 0, 0, 0, 0), (1, "flavor", 0, 0, 0, 0)],
        "publish_catalog": [(table, 0, 0, 0) for table in CATALOG_TABLES],
    }
    rows = [tuple(row.values()) for row in runs[name, tables].result().to_pylist()]
    assert rows == zero_counts.get(name, [])
