"""Tests for writing named files from Spark tasks and reading them back."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from stillroom.session import settings
from stillroom.sources.files import write_files, write_lines
from stillroom.sources.lines import number_lines, scan_lines
from stillroom.sources.listing import list_files
from tests.builders import table, write_folder

FILES_SCHEMA = "file_path string, body string"


def test_round_trip_preserves_file_names_and_contents(spark, tmp_path):
    output_dir = tmp_path / "a folder"
    contents = {
        "a.txt": "é\r\n🍓",
        "empty": "",
        "_under": "1",
        ".dot": "2",
        "b %41+.gz": "plain",
    }
    write_files(
        table(spark, [*contents.items(), ("deeper/c.txt", "3")], FILES_SCHEMA),
        str(output_dir),
    )

    files_df = list_files(spark, str(output_dir)).bodies()
    assert dict(files_df.select("file_name", "body").collect()) == contents
    assert {path.name for path in output_dir.iterdir()} == {*contents, "deeper"}


def test_list_files_lists_once_and_distributes_all_files_across_tasks(spark, tmp_path):
    names = [f"{prefix}{n}.json" for prefix in ("_", ".", "p") for n in range(60)]
    listing = list_files(
        spark, write_folder(tmp_path, dict.fromkeys(names, "[]")), "*.json"
    )
    write_folder(tmp_path, {"landed later.json": "[]"})
    rows = (
        listing.bodies()
        .select("file_name", spark_partition_id().alias("task"))
        .collect()
    )

    assert (listing.count, listing.total_bytes) == (180, 360)
    assert sorted(row.file_name for row in rows) == sorted(names)
    assert (
        len({row.task for row in rows if row.file_name.startswith("_")})
        == listing.tasks
        > 1
    )


def test_list_files_treats_single_file_path_literally(spark, tmp_path):
    write_folder(tmp_path, {"a[1]*.txt": "one", "a1.txt": "other"})
    assert [
        row.body
        for row in list_files(spark, f"{tmp_path}/a[1]*.txt").bodies().collect()
    ] == ["one"]
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/nowhere")


def test_write_files_succeeds_after_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 30 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    contents = {f"{n}.txt": str(n) * 20_000 for n in range(100)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        files_df = table(spark, list(contents.items()), FILES_SCHEMA).coalesce(1)
        write_files(
            files_df.mapInArrow(fail_first_attempt, FILES_SCHEMA), str(tmp_path)
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == contents


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out"):
        write_files(
            table(spark, [("../outside", "x")], FILES_SCHEMA), str(tmp_path / "inside")
        )
    assert not (tmp_path / "outside").exists()


def test_large_file_round_trips_across_partitions(spark, partitioned, tmp_path):
    lines = [("large +%.md", n, f"line {n}" if n % 7 else "") for n in range(1, 3001)]
    lines += [("small.md", 1, "only")]
    reversed_df = table(
        spark, lines[::-1], "file_name string, line_no long, line string"
    )
    write_lines(reversed_df, ["line_no"], str(tmp_path))

    assert (tmp_path / "large +%.md").read_text().splitlines() == [
        line for *_, line in lines[:-1]
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            sorted(number_lines(scan_lines(spark, str(tmp_path), "*.md")).collect())
            == lines
        )
