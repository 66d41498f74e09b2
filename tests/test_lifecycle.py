"""Tests for source record version history and for archiving records withdrawn by the source."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from stillroom.archiving import archive_withdrawn
from stillroom.catalog import FLAVOR
from stillroom.operators import history
from stillroom.operators.history import collapse_versions
from stillroom.operators.merge import get_next_id
from stillroom.sources.catalog_store import CatalogStore
from stillroom.sources.tables import read_feeds
from tests.builders import (
    flavor,
    with_page_positions,
    read_rows,
    row_multiset,
    table,
    write_folder,
    write_tables,
)
from tests.command_line import command

CATALOG = {
    "vendor": [(n, f"Vendor {n}", None, "V") for n in (1, 2, 3)],
    "vendor_identifier": [(1, 2, "v1"), (2, 2, "v2"), (3, 2, "v3")],
    "flavor": [
        (n, vendor_id, f"Flavor {n}", None, None)
        for n, vendor_id in enumerate([1, 1, 1, 2, 3, 3])
    ],
    "flavor_identifier": [
        *[
            (1, 2, "listed"),
            (1, 2, "gone"),
            (2, 2, "on a lost page"),
            (3, 2, "gone"),
            (3, 1, "x"),
        ],
        *[(4, 2, "now rejected"), (5, 2, "gone"), (5, 2, "gone"), (-9, 2, "gone")],
    ],
}
LATEST = [
    flavor("listed", None, None),
    flavor("now rejected", "v3", "Haw", rejected=True),
]
EARLIER = [flavor("on a lost page", "v1", "Fig"), flavor("now rejected", "v3", "Haw")]


def assert_no_data_loss(store: CatalogStore, archive: CatalogStore) -> None:
    original = store.read(store.version(0))
    remaining = store.read()
    archived = archive.read()
    for name, df in original.tables().items():
        assert row_multiset(remaining.tables()[name]) + row_multiset(
            archived.tables()[name]
        ) == row_multiset(df)


def test_archive_moves_only_unreferenced_rows_and_is_idempotent(
    spark, tmp_path, capsys
):
    store = CatalogStore(spark, write_tables(tmp_path / "catalog", **CATALOG))
    archive = CatalogStore(spark, str(tmp_path / "archive"))
    pages = {
        "flavors/a.json": LATEST,
        "flavors/b.json": "[",
        "vendors/a.json": [{"mix_sid": "v1"}],
    }
    latest_dir = write_folder(tmp_path / "latest", pages)
    earlier_dir = write_folder(tmp_path / "earlier", {"flavors/page1.json": EARLIER})
    args = ["archive", latest_dir, earlier_dir, store.location, archive.location]
    assert command(spark, *args, "--report", tmp_path / "actions.parquet") == 0

    assert "b.json" in capsys.readouterr().out
    rows = sorted(read_rows(tmp_path, "actions"), key=itemgetter("entity", "entity_id"))
    assert [(row["action"], row["links_moved"]) for row in rows] == [
        *[("not_from_source", 0), ("live", 0), ("live", 0), ("shared", 0)],
        *[
            ("archived", 1),
            ("archived", 2),
            ("live", 0),
            ("in_use", 0),
            ("archived", 1),
        ],
    ]
    assert_no_data_loss(store, archive)
    assert get_next_id(store.read(), FLAVOR) == 6

    assert command(spark, *args) == 0
    assert (store.latest().number, archive.latest().number) == (1, 1)


@pytest.mark.parametrize("stopped", ["catalog", "archive"])
def test_archive_rerun_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch, stopped
):
    data_dir = write_tables(
        tmp_path / "catalog", **CATALOG, flavor_feed=with_page_positions(LATEST)
    )
    stores = {
        name: CatalogStore(spark, str(tmp_path / name))
        for name in ("catalog", "archive")
    }
    downloads = [read_feeds(spark, data_dir)]

    def fail_commit(*_) -> None:
        raise OSError("made-up power cut")

    monkeypatch.setattr(stores[stopped], "commit", fail_commit)
    with pytest.raises(OSError, match="power cut"):
        archive_withdrawn(*stores.values(), downloads)
    monkeypatch.undo()
    archive_withdrawn(*stores.values(), downloads)

    assert_no_data_loss(*stores.values())
    archived = stores["archive"].read()
    assert sorted(row.id for row in archived.flavor.collect()) == [2, 4, 5]
    # The downloads contain no vendor records at all, which does not imply any were withdrawn.
    assert archived.vendor.isEmpty()


@pytest.mark.parametrize("records_per_task", [50, 100_000])
def test_collapse_versions_is_unaffected_by_hot_key_splitting(
    spark, partitioned, monkeypatch, records_per_task
):
    monkeypatch.setattr(history, "MAX_RECORDS_PER_TASK", records_per_task)
    rng = Random(1)
    values_by_key = {
        "hot": [
            v
            for _ in range(60)
            for v in [rng.choice(["a", "b", None])] * rng.randint(1, 12)
        ],
        "steady": ["a"] * 700 + ["b"],
        **{f"k{n}": rng.choices(["a", None], k=n) for n in range(1, 9)},
    }
    expected = {}
    for key, values in values_by_key.items():
        runs = [list(run) for _, run in groupby(enumerate(values), itemgetter(1))]
        for version, run in enumerate(runs, 1):
            expected[key, *run[0], version, len(run), version == len(runs)] = 1

    rows = [
        (key, *record)
        for key, values in values_by_key.items()
        for record in enumerate(values)
    ]
    records_df = table(
        spark, [*rows[::-1], (None, 0, "a")], "key string, n int, value string"
    )
    assert (
        row_multiset(collapse_versions(records_df, "key", ["n"], ["value"])) == expected
    )
