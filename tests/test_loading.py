"""Tests for loading files into a published catalog, using the CLI where a command exists."""

from __future__ import annotations
from decimal import Decimal

import pytest

from stillroom.cli import parse_arguments
from stillroom.operators.reports import LoadReport, count_rows
from stillroom.plans.imports import first_catalog_load, import_catalog_strict
from stillroom.plans.imports_sql import IMPORT_CATALOG_STRICT
from stillroom.sources.catalog_store import CatalogStore
from stillroom.sources.id_ranges import is_range_partitioned
from tests.builders import (
    flavor,
    with_page_positions,
    read_rows,
    row_multiset,
    vendor,
    write_folder,
    write_tables,
)
from tests.command_line import command
from tests.comparison import assert_matches_sql


@pytest.fixture
def download(tmp_path) -> str:
    pages = {
        "vendors/page1.json": [
            vendor("v1", "Alder", "ALD", id=5),
            vendor("v2", None, "BIR", id=6),
        ],
        "flavors/page10.json": [flavor("f1", "v1", "Fig", density=1.04)],
        "flavors/page2.json": [
            flavor("f2", "v1", "Fig"),
            flavor("f3", "v1", "Haw", density="n/a"),
        ],
        "flavors/page3.json": "",
    }
    return write_folder(tmp_path / "download", pages)


def test_import_publishes_catalog_with_quarantined_records_and_pages(
    spark, download, tmp_path, capsys
):
    assert (
        command(spark, "import", download, tmp_path / "catalog", "--supplier", 9) == 0
    )

    store = CatalogStore(spark, str(tmp_path / "catalog"))
    version = store.latest()
    assert store.read().flavor.collect() == [(1, 1, "Fig", None, Decimal("1.04"))]
    assert store.read().flavor_identifier.collect() == [(1, 9, "f1")]
    invalid_df = store.table(
        version, "invalid_records", "raw_density string, reason string"
    )
    assert invalid_df.collect() == [("n/a", "bad_density")]
    bad_pages_df = store.table(
        version, "bad_pages", "feed string, src_file string, reason string"
    )
    assert bad_pages_df.collect() == [("flavors", "page3.json", "unreadable")]
    assert "Staged 1 vendors and 2 flavors" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option, message",
    [("--strict", "1 invalid records"), ("--on-bad-file=fail", "page3.json")],
)
def test_rejected_import_publishes_nothing(
    spark, download, tmp_path, capsys, option, message
):
    assert command(spark, "import", download, tmp_path / "catalog", option) == 1
    assert message in capsys.readouterr().err
    assert CatalogStore(spark, str(tmp_path / "catalog")).latest().number == 0


def test_missing_directories_and_versions_are_reported(spark, tmp_path, capsys):
    missing_dir = tmp_path / "nowhere"
    assert (
        command(spark, "stream-import", missing_dir, tmp_path, tmp_path / "progress")
        == 1
    )
    assert "No download" in capsys.readouterr().err
    assert command(spark, "diff", tmp_path, 0, 5) == 1
    assert "No version 5" in capsys.readouterr().err


def test_strict_import_commits_valid_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        vendor_feed=with_page_positions(
            [vendor("v1", "Alder", "ALD"), vendor("unused", None, None)]
        ),
        flavor_feed=with_page_positions(
            [flavor("f1", "v1", "Fig"), flavor(None, None, None, confirmed=False)]
        ),
        vendor=[(1, "Birch", None, "BIR")],
    )
    result_df = import_catalog_strict(spark, data_dir)
    assert row_multiset(result_df, "committed", "vendors_after", "flavors_after") == {
        (True, 2, 1): 3
    }
    assert_matches_sql(result_df, data_dir, IMPORT_CATALOG_STRICT)


def test_append_and_tidy_preserve_range_partitioning(spark, download, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    for args in (
        ["import", download],
        ["append-vendors", f"{download}/vendors"],
        ["tidy"],
    ):
        assert command(spark, *args, store.location) == 0
    assert sorted(row.id for row in store.read().vendor.collect()) == [1, 5]
    assert is_range_partitioned(store, store.latest(), "vendor")
    assert store.latest().folders["flavor"] == store.version(1).folders["flavor"]


def test_import_sheets_resolves_vendors_from_file_names(spark, tmp_path, capsys):
    sheets = {
        "ald.csv": "Name,SKU,Gallon,SG\nTwin Pear Flavor,007,,1.2\n",
        "ald.csv.md": "Name | SKU\n--- | ---\nOnly In The Twin | 1\n",
        "alder_data.md": "Name | SKU | SG | Flash | lb\n-|-|-|-|-\nPear (Twin) | 7 | 1.04449\n",
        "readme.md": "a | b\n-|-\nNot A Sheet | 1\n",
    }
    sheets_dir = write_folder(tmp_path / "sheets", sheets)
    data_dir = write_tables(
        tmp_path / "data", vendor_directory=[("Alder ", " ALD", None)]
    )
    vendor_directory_path = f"{data_dir}/vendor_directory.parquet"
    assert (
        command(spark, "import-sheets", sheets_dir, vendor_directory_path, data_dir)
        == 0
    )

    store = CatalogStore(spark, data_dir)
    assert store.read().flavor.collect() == [
        (1, 1, "Pear (Twin)", None, Decimal("1.0445"))
    ]
    assert store.read().flavor_identifier.collect() == [(1, 4, "ALD:pear twin")]
    conflicts_df = store.table(
        store.latest(), "sheet_conflicts", "field string, chosen double"
    )
    assert conflicts_df.collect() == [("specific_gravity", 1.04)]
    assert "readme.md|no_vendor" in capsys.readouterr().out


def test_ingest_sheets_handles_directory_without_index(spark, tmp_path):
    sheets = {
        "ald.csv": 'Name\t"Notes, long"\nFig\tJammy',
        "scrape2.AlderHouse": "Haw  PG\nSloe NF\nSorb",
        "ald_empty.csv": "",
        "ald_header_only.csv": "a,b,c\n",
        "bir.md": "-|-|-\nFig|\n",
        "ald.pdf": "Fig",
    }
    sheets_dir = write_folder(tmp_path / "sheets", sheets)
    data_dir = write_tables(
        tmp_path / "data", vendor_directory=[("Alder House", "ALD", None)]
    )
    paths = [sheets_dir, f"{data_dir}/vendor_directory.parquet", tmp_path]
    assert (
        command(spark, "ingest-sheets", *paths, "--report", tmp_path / "files.parquet")
        == 0
    )

    assert {tuple(row.values()) for row in read_rows(tmp_path, "files")} == {
        ("ald.csv", "delimited", "notes", "ALD", 1, "ok"),
        ("scrape2.AlderHouse", "list", "tagged_list", "ALD", 3, "ok"),
        ("ald_empty.csv", "delimited", None, "ALD", 0, "no_layout"),
        ("ald_header_only.csv", "delimited", "rates", "ALD", 0, "ok"),
        ("bir.md", "markdown", "shop", None, 1, "no_vendor"),
        ("ald.pdf", None, None, "ALD", 0, "no_layout"),
    }
    assert [row["description"] for row in read_rows(tmp_path, "table_rows")] == [
        "Jammy"
    ]
    assert {row["name"] for row in read_rows(tmp_path, "list_rows")} == {
        "Haw",
        "Sloe",
        "Sorb",
    }
    assert len(read_rows(tmp_path, "unrecognised_files")) == 3


def test_repaired_download_can_be_imported(spark, download, tmp_path):
    records = [flavor("f1", "v1", "Outdated"), flavor("f9", "v1", "Sloe")]
    pages = {
        "flavors/page10.json": records[::-1],
        "vendors/page1.json": [vendor("v9", "Elm", "E")],
    }
    earlier_dir = write_folder(tmp_path / "earlier", pages)
    output_dir = tmp_path / "repaired"
    assert (
        command(
            spark, "repair-download", download, earlier_dir, output_dir, "--flavors", 12
        )
        == 0
    )

    lost_pages = {
        (row["feed"], row["page"]) for row in read_rows(output_dir, "lost_pages")
    }
    assert lost_pages == {
        ("flavors", page) for page in range(1, 13) if page not in (2, 10)
    }
    assert len(read_rows(output_dir, "vendor_feed")) == 2
    loaded_rows = row_multiset(
        first_catalog_load(spark, str(output_dir)), "identifier", "name"
    )
    assert loaded_rows == {("f1", "Fig"): 1, ("f9", "Sloe"): 1}


def test_repair_download_accepts_prefix_and_reports_ignored_files(
    spark, tmp_path, capsys
):
    pages = {
        "flavors/p.1.json": [flavor("f1", "v1", "Fig")],
        "flavors/stray.json": [{}],
    }
    latest_dir = write_folder(tmp_path / "latest", pages)
    earlier_dir = write_folder(
        tmp_path / "earlier", {"flavors/p.1.json": [flavor("f1", "v1", "Old")]}
    )
    options = ["--flavors", 1, "--prefix", "p."]
    assert (
        command(spark, "repair-download", latest_dir, earlier_dir, tmp_path, *options)
        == 0
    )

    assert [row["name"] for row in read_rows(tmp_path, "flavor_feed")] == ["Fig"]
    assert [row["src_file"] for row in read_rows(tmp_path, "ignored_files")] == [
        "stray.json"
    ]
    assert "stray.json" in capsys.readouterr().out


def test_tidy_keeps_previous_version_readable(spark, tmp_path):
    links = [(1, 2, "v1"), (1, 2, "v1"), (9, 2, "dangling")]
    catalog_dir = write_tables(
        tmp_path, vendor=[(1, "Alder", None, "ALD")], vendor_identifier=links
    )
    assert command(spark, "tidy", catalog_dir) == 0

    store = CatalogStore(spark, catalog_dir)
    assert store.read().vendor_identifier.collect() == [(1, 2, "v1")]
    assert count_rows(store.read(store.version(0)).tables())["vendor_identifier"] == 3

    assert (
        command(spark, "diff", catalog_dir, 0, 1, "--report", tmp_path / "diff.parquet")
        == 0
    )
    (diff_row,) = read_rows(tmp_path, "diff")
    assert tuple(diff_row.values()) == (
        "vendor",
        9,
        "removed",
        "link",
        "2:dangling",
        None,
    )


def test_audit_pages_accepts_custom_prefix(spark, tmp_path):
    pages = {
        "flavors/p.1.json": [{}] * 100,
        "flavors/p.3.json": [{}],
        "flavors/pa4.json": [],
    }
    download_dir = write_folder(tmp_path / "download", pages)
    report_path = tmp_path / "audit.parquet"
    assert (
        command(
            spark,
            "audit-pages",
            download_dir,
            "--prefix",
            "p.",
            "--report",
            report_path,
        )
        == 0
    )
    statuses = {row["page"]: row["status"] for row in read_rows(tmp_path, "audit")}
    assert statuses == {2: "missing", 3: "short"}


def test_job_accepts_cli_parameters(spark, tmp_path):
    flavors = [
        (n, 1, None, None, Decimal(density)) for n, density in enumerate("11119")
    ]
    data_dir = write_tables(tmp_path, flavor=flavors)
    report_path = tmp_path / "report.parquet"
    args = ["density_outliers", data_dir, "min_densities=5", "--report", report_path]
    assert command(spark, "run", *args) == 0
    assert [row["flavor_id"] for row in read_rows(tmp_path, "report")] == [4]


@pytest.mark.parametrize("setting", ["unknown=1", "min_densities=few"])
def test_invalid_job_parameter_raises_usage_error(setting):
    with pytest.raises(SystemExit):
        parse_arguments(["run", "density_outliers", "tables", setting])


def test_load_report_throughput_counts_only_staged_rows():
    record_counts = {
        ("flavor", "skipped"): 50,
        ("flavor", "duplicate"): 8,
        ("vendor", "inserted"): 2,
    }
    assert LoadReport(record_counts, elapsed_seconds=2.5).rows_per_second == 4
