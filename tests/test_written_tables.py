"""Tests for the output tables that jobs write in addition to the report they return."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from stillroom.jobs import discover_jobs
from stillroom.plans import (
    deduplication,
    densities,
    downloads,
    merging,
    publishing,
    sheet_files,
)
from stillroom.sources import archives
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.pages import Download
from tests.builders import (
    NOON,
    flavor,
    with_page_positions,
    get_executed_plan,
    read_rows,
    row_multiset,
    vendor,
    write_tables,
)


def read_sorted_columns(data_dir, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row[c] for c in columns) for row in read_rows(data_dir, table_name)
    )


def test_page_jobs_write_failed_pages_and_parsed_records(spark, tmp_path):
    bodies = {
        1: "[{}, {}]",
        2: '{"error": 429}',
        4: "",
        5: "[" + ",".join(["{}"] * 100) + "]",
    }
    pages = [(f"flavors/page{n}.json", NOON, NOON, body) for n, body in bodies.items()]
    data_dir = write_tables(tmp_path, feed_pages=pages)
    downloads.audit_feed_pages(spark, data_dir, data_dir)
    downloads.read_flavor_pages(spark, data_dir, data_dir)
    downloads.read_pages_until_bad(spark, data_dir, data_dir)

    assert read_sorted_columns(data_dir, "pages_to_fetch", "page", "reason") == [
        (2, "not_array"),
        (3, "missing"),
        (4, "unreadable"),
        (6, "after_full_last_page"),
    ]
    assert read_sorted_columns(data_dir, "bad_pages", "src_file") == [
        ("page2.json",),
        ("page4.json",),
    ]
    record_positions = read_sorted_columns(data_dir, "flavors", "src_file", "src_pos")
    assert record_positions == [("page1.json", 0), ("page1.json", 1)]


def test_scraper_error_lines_are_written_to_rejected_partition(spark, tmp_path):
    list_files = [
        ("scrape1.ALD", "ALD", "tagged_list", "Fig  PG\nFailed to parse: Haw 10 PG\n")
    ]
    data_dir = write_tables(tmp_path, sheet_files=list_files)
    sheet_files.read_name_lists(spark, data_dir, data_dir)
    rejected_df = spark.read.parquet(f"{data_dir}/list_lines.parquet/kind=rejected")
    assert rejected_df.select("row_no", "line").collect() == [
        (2, "Failed to parse: Haw 10 PG")
    ]


def test_reexport_removes_stale_pages_and_is_readable_as_download(spark, tmp_path):
    output_dir = str(tmp_path / "export")
    for row_count in (250, 101):
        flavors = [(n, 1, f"Fig {n}", None, None) for n in range(row_count)]
        data_dir = write_tables(tmp_path / str(row_count), flavor=flavors)
        publishing.export_feed_pages(spark, data_dir, output_dir)

    file_names = {path.name for path in Path(output_dir, "flavors").iterdir()}
    assert file_names == {"page1.json", "page2.json", "_STARTED", "_COMPLETE"}
    feed = Download(spark, output_dir).flavors()
    assert sorted(feed.pages().collect()) == [
        ("page1.json", None, 100),
        ("page2.json", None, 1),
    ]
    assert row_multiset(feed.records(), "confirmed", "rejected") == {(True, False): 101}


def test_density_backfill_is_idempotent(spark, odd_data, tmp_path):
    first_run_df = densities.backfill_density(spark, odd_data, str(tmp_path))
    for name in ("vendor.parquet", "sheet_rows.parquet"):
        shutil.copytree(f"{odd_data}/{name}", tmp_path / name)
    second_run_df = densities.backfill_density(spark, str(tmp_path))

    assert ("filled",) in row_multiset(first_run_df, "action")
    assert ("filled",) not in row_multiset(second_run_df, "action")
    before_df, after_df = (
        read_catalog(spark, str(folder)).flavor for folder in (odd_data, tmp_path)
    )
    assert row_multiset(after_df.drop("density")) == row_multiset(
        before_df.drop("density")
    )


def test_vendor_deduplication_is_idempotent(spark, odd_data, tmp_path):
    first_run_df = deduplication.merge_duplicate_vendors(spark, odd_data, str(tmp_path))
    merged = read_catalog(spark, str(tmp_path))
    second_run_df = deduplication.merge_duplicate_vendors(
        spark, odd_data, str(tmp_path)
    )

    assert set(row_multiset(merged.vendor, "id")) == set(
        row_multiset(first_run_df, "survivor_id")
    )
    assert merged.vendor.count() < first_run_df.count()
    assert merged.flavor.count() == len(read_rows(odd_data, "flavor"))
    assert set(row_multiset(second_run_df, "group_size", "flavors_moved")) == {(1, 0)}
    for name, df in read_catalog(spark, str(tmp_path)).tables().items():
        assert row_multiset(df) == row_multiset(merged.tables()[name])


def test_flavor_deduplication_preserves_identifiers_and_is_idempotent(
    spark, odd_data, tmp_path
):
    first_run_df = deduplication.merge_duplicate_flavors(spark, odd_data, str(tmp_path))
    original = read_catalog(spark, odd_data)
    merged = read_catalog(spark, str(tmp_path))
    second_run_df = deduplication.merge_duplicate_flavors(
        spark, odd_data, str(tmp_path)
    )

    assert merged.flavor.count() == first_run_df.count() < original.flavor.count()
    identifier_sets = [
        set(row_multiset(catalog.flavor_identifier.drop("flavor_id")))
        for catalog in (original, merged)
    ]
    assert identifier_sets[0] == identifier_sets[1]
    assert set(row_multiset(second_run_df, "merged")) == {(0,)}
    for name, df in read_catalog(spark, str(tmp_path)).tables().items():
        assert row_multiset(df) == row_multiset(merged.tables()[name])


def test_insert_conflicting_with_updated_name_is_written_to_unloaded_records(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        vendor_feed=with_page_positions([vendor("v1", "Alder", "ALD")]),
        flavor_feed=with_page_positions(
            [flavor("new", "v1", "Fig"), flavor("old", "v1", "Fig")]
        ),
        vendor=[(1, "Alder", None, "ALD")],
        flavor=[(1, 1, "Haw")],
        flavor_identifier=[(1, 2, "old")],
    )
    merging.merge_flavors(spark, data_dir, str(tmp_path))
    assert read_sorted_columns(
        tmp_path, "unloaded_records", "identifier", "outcome"
    ) == [("new", "conflict")]
    assert "FullOuter" not in get_executed_plan(
        merging.import_change_log(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job, needed",
    [
        ("append_vendors", ["vendors/page1.json"]),
        ("read_flavor_pages", ["flavors/page1.json"]),
        ("read_delimited_sheets", ["a.csv"]),
        ("read_markdown_sheets", ["a.md"]),
        ("read_name_lists", ["scrape.A"]),
        ("profile_feed_fields", []),
        ("compare_feed_downloads", []),
    ],
)
def test_job_restores_only_required_files(spark, tmp_path, monkeypatch, job, needed):
    layouts = {"a.csv": "sku", "a.md": "sku", "scrape.A": "list"}
    data_dir = write_tables(
        tmp_path / "data",
        feed_pages=[
            (f"{feed}/page1.json", NOON, NOON, "[]") for feed in ("flavors", "vendors")
        ],
        sheet_files=[(name, "A", layout, "x") for name, layout in layouts.items()],
    )
    restore_dir = tmp_path / "restored"
    monkeypatch.setattr(archives, "scratch_folder", lambda *_: str(restore_dir))
    discover_jobs()[job](spark, data_dir)
    assert [
        str(path.relative_to(restore_dir)) for path in restore_dir.rglob("*.*")
    ] == needed
