"""Test that incremental loads scale with batch size and match a full catalog load."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

from stillroom.catalog import Feeds
from stillroom.operators.key_filter import hash_keys, prefilter_by_keys
from stillroom.operators.sync import rerun_sync, sync_catalog
from stillroom.plans.imports import skip_flavor_conflicts
from stillroom.plans.imports_sql import SKIP_FLAVOR_CONFLICTS
from stillroom.schemas import TABLES
from stillroom.sources import id_ranges
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.id_ranges import merge_rows
from stillroom.sources.tables import read_feeds
from stillroom.sources.versions import VersionedFolder
from tests.builders import (
    flavor,
    with_page_positions,
    get_executed_plan,
    table,
    vendor,
    write_tables,
)


def shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def write_test_catalog(folder: Path, n_flavors: int) -> str:
    vendors = range(n_flavors // 10)
    flavors = range(n_flavors)
    return write_tables(
        folder,
        vendor=[(n, f"Vendor {n}", None, f"V{n % 1000}") for n in vendors],
        vendor_identifier=[(n, 2, f"v{n}") for n in vendors],
        flavor=[(3 * n, n // 10, f"Flavor {n}", None, None) for n in flavors],
        flavor_identifier=[(3 * n, 2, f"f{n}") for n in flavors],
    )


def build_single_page_feeds(spark, records: list[dict]) -> Feeds:
    vendors_df = table(
        spark,
        with_page_positions([vendor("v1", "Vendor 1", "V1")]),
        TABLES["vendor_feed"],
    )
    return Feeds(
        vendors_df, table(spark, with_page_positions(records), TABLES["flavor_feed"])
    )


def write_catalog_with_matching_feeds(folder: Path, n_flavors: int) -> str:
    """Write a catalog and feeds that match except for one unlinked flavor with a different slug."""
    names = [sha256(str(n).encode()).hexdigest() for n in range(n_flavors)]
    records = [
        flavor(f"f{n}", "v1", name, slug=name[::-1]) for n, name in enumerate(names)
    ]
    return write_tables(
        folder,
        vendor=[(1, "Alder", None, "ALD")],
        vendor_identifier=[(1, 2, "v1")],
        flavor=[
            (n, 1, name, name[::-1] if n else "old", None)
            for n, name in enumerate(names)
        ],
        flavor_identifier=[(n, 2, f"f{n}") for n in range(1, n_flavors)],
        vendor_feed=with_page_positions([vendor("v1", "Alder", "ALD")]),
        flavor_feed=with_page_positions(records),
    )


def test_rerun_does_not_shuffle_full_rows_for_unchanged_records(
    spark, partitioned, tmp_path
):
    data_dir = write_catalog_with_matching_feeds(tmp_path, 5000)
    first_sync = sync_catalog(
        read_catalog(spark, data_dir), read_feeds(spark, data_dir)
    )
    bytes_before = shuffle_write_bytes(spark)
    assert rerun_sync(first_sync).flavors.counts() == ("flavor", 0, 1, 0, 5000)
    assert shuffle_write_bytes(spark) - bytes_before < 5000 * 64


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "string(id % 50000) AS name")
    ids_df = spark.range(0, 200_000, 1000)
    names_df = table(spark, [("7",), (None,)], "name string")
    key_hashes_df = hash_keys(ids_df, [["id"]]).union(hash_keys(names_df, [["name"]]))
    filtered_df = prefilter_by_keys(df, [["id"], ["name"]], key_hashes_df)
    actual_ids = {row.id for row in filtered_df.collect()}
    assert (
        actual_ids >= {*range(0, 200_000, 1000), *range(7, 200_000, 50_000)}
        and len(actual_ids) < 210
    )
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_range_count_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    for name, value in {
        "RANGE_ROWS": 10,
        "MAX_RANGES": 6,
        "MAX_FILES_PER_RANGE": 2,
    }.items():
        monkeypatch.setattr(id_ranges, name, value)
    store = VersionedFolder(spark, str(tmp_path))
    schema = "id long, value int"
    rows = dict.fromkeys([-(2**63), *range(-5, 20), 2**40], 0)
    version = store.publish(
        store.latest(), {"a": table(spark, [*rows.items()], schema)}
    )
    range_counts = []
    for value in (1, 2, 3):
        first_new_id = max(rows) + 1
        upserts = dict.fromkeys(
            [-(2**63), 7, *range(first_new_id, first_new_id + 25)], value
        )
        upserts_df = table(spark, [*upserts.items()], schema)
        folders = merge_rows(store, version, "a", upserts_df, first_new_id)
        version = store.commit(version, {"a": folders})
        rows = rows | upserts
        assert sorted(store.table(version, "a", schema).collect()) == sorted(
            rows.items()
        )
        range_counts.append(len(folders))
    assert range_counts[0] <= 6 < range_counts[1] and range_counts[2] <= 6
    assert (
        merge_rows(store, version, "a", upserts_df.limit(0), max(rows) + 1) == folders
    )


def test_merge_splits_oversized_range_and_drops_empty_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_ranges, "RANGE_ROWS", 10)
    store = VersionedFolder(spark, str(tmp_path))

    def merge_and_commit(added, removed=None) -> list[str]:
        folders = merge_rows(store, store.latest(), "a", added, removed=removed)
        return store.commit(store.latest(), {"a": folders}).folders["a"]

    old_folders = merge_and_commit(spark.range(0, 3000, 100))
    new_folders = merge_and_commit(
        spark.range(1201, 1231), removed=spark.range(0, 1000)
    )
    assert (
        len(old_folders) == 3
        and len(new_folders) == 4
        and set(old_folders) & set(new_folders) == {old_folders[-1]}
    )
    ids = [row.id for row in store.table(store.latest(), "a", "id long").collect()]
    assert sorted(ids) == sorted([*range(1000, 3000, 100), *range(1201, 1231)])


def test_merge_does_not_fragment_unchanged_rows_into_small_files(
    spark, partitioned, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_ranges, "RANGE_ROWS", 100)
    store = VersionedFolder(spark, str(tmp_path))
    for upserts_df, first_new_id in [
        (spark.range(500), 0),
        (spark.range(0, 500, 50), 500),
    ]:
        folders = merge_rows(store, store.latest(), "a", upserts_df, first_new_id)
        store.commit(store.latest(), {"a": folders})
    stored_df = store.table(store.latest(), "a", "id long")
    assert sorted(row.id for row in stored_df.collect()) == list(range(500))
    assert len(folders) == 5 and len(stored_df.inputFiles()) <= 2 * len(folders)
