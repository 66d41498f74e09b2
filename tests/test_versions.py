"""Tests for atomic multi-table commits and scratch table locations."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from stillroom.scratch import materialize, shared_root
from stillroom.sources import versions
from stillroom.sources.catalog_store import CatalogStore, read_catalog
from stillroom.sources.versions import (
    VersionConflict,
    VersionedFolder,
    retry_on_conflict,
)


def table_row_counts(folder: VersionedFolder, version=None) -> list[int]:
    return [
        folder.table(version or folder.latest(), name, "id long").count()
        for name in "ab"
    ]


def test_failed_publish_is_not_visible_and_can_be_retried(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    first_version = folder.publish(
        folder.latest(), {"a": spark.range(1), "b": spark.range(1)}
    )
    failing_df = spark.range(2).select(raise_error("lost").cast("long").alias("id"))

    with pytest.raises(Exception, match="lost"):
        folder.publish(first_version, {"a": spark.range(2), "b": failing_df})
    assert table_row_counts(folder) == [1, 1]

    folder.publish(folder.latest(), {"a": spark.range(2), "b": spark.range(2)})
    assert table_row_counts(folder) == [2, 2]
    assert table_row_counts(folder, folder.version(1)) == [1, 1]


def test_appends_are_compacted_only_when_folder_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 2)
    folder = VersionedFolder(spark, str(tmp_path))
    for row_count, folder_count in [(3, 1), (6, 2), (9, 1)]:
        version = folder.publish(folder.latest(), {}, additions={"a": spark.range(3)})
        assert (table_row_counts(folder), len(version.folders["a"])) == (
            [row_count, 0],
            folder_count,
        )


def test_compacts_small_appends_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 3)
    folder = VersionedFolder(spark, str(tmp_path))
    first_version = folder.publish(folder.latest(), {"a": spark.range(50_000)})
    for _ in range(3):
        last_version = folder.publish(
            folder.latest(), {}, additions={"a": spark.range(1)}
        )
    assert table_row_counts(folder) == [50_003, 0]
    assert last_version.folders["a"][:-1] == first_version.folders["a"]


def test_copied_folder_reads_its_own_files(spark, tmp_path):
    original = VersionedFolder(spark, str(tmp_path / "original"))
    original.publish(original.latest(), {"a": spark.range(1)})
    copy = VersionedFolder(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "backup"))
    )
    files = copy.table(copy.latest(), "a", "id long").inputFiles()
    assert files and all("/backup/" in path for path in files)


def test_commit_from_stale_version_raises_conflict(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.latest()
    folder.commit(base_version, {}, {"writer": "first"})
    with pytest.raises(VersionConflict):
        folder.commit(base_version, {}, {"writer": "second"})
    assert folder.latest().notes == {"writer": "first"}


def test_concurrent_commits_do_not_lose_updates(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))

    def commit_table(name: str) -> None:
        retry_on_conflict(
            lambda: folder.commit(folder.latest(), {name: ["somewhere"]}),
            max_attempts=40,
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit_table, map(str, range(40))))
    assert folder.latest().number == len(folder.latest().folders) == 40


def test_latest_version_retains_unchanged_tables(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in range(1, 20):
        folder.commit(folder.latest(), {f"table{version_number}": ["somewhere"]})
        assert folder.latest().number == len(folder.latest().folders) == version_number


def test_new_store_is_empty_but_reading_missing_catalog_raises(spark, tmp_path):
    catalog = CatalogStore(spark, str(tmp_path)).read()
    assert all(df.isEmpty() for df in catalog.tables().values())
    with pytest.raises(FileNotFoundError):
        read_catalog(spark, str(tmp_path))


def test_materialize_writes_to_shared_storage(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
