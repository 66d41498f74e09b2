"""Streams end in the same state however they are cut, stopped and replayed."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pytest
from stillroom.plans.downloads_sql import PAGES
from stillroom.schemas import TABLES
from stillroom.sources.catalog_store import CatalogStore
from stillroom.streaming import final_state_sql, sinks
from stillroom.streaming.daily_import import stream_import_catalog, sync_stream
from stillroom.streaming.flavor_records import stream_flavor_updates, stream_new_flavors
from stillroom.streaming.inbox import Inbox
from stillroom.streaming.ledger import Ledger
from stillroom.streaming.page_monitor import stream_page_monitor
from stillroom.streaming.vendor_wait import stream_vendor_wait
from tests.builders import (
    add_rows,
    flavor,
    row_multiset,
    table,
    vendor,
    write_folder,
    write_tables,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_rows import generate_edge_case_tables
from tests.simple_import import assert_same_catalog, catalog_rows, reference_import

STREAMED_TABLES = ("feed_pages", "flavor_feed", "vendor_feed")


def run_with_commit_failure(run, store_class, *, after_commit: bool) -> None:
    """Run a job that dies at its first commit, either just before or just after it."""
    commit = store_class.commit

    def dying_commit(*arguments):
        if after_commit:
            commit(*arguments)
        raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(store_class, "commit", dying_commit)
        run()


@pytest.mark.parametrize(
    "job",
    [
        stream_page_monitor,
        stream_flavor_updates,
        stream_new_flavors,
        stream_vendor_wait,
    ],
)
def test_late_arrivals_and_crashes_do_not_change_the_result(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(sinks, "MAX_CHANGE_SETS", 2)
    tables = generate_edge_case_tables(seed=5)
    arriving = {
        name: Random(1).sample(rows := tables.pop(name), len(rows))
        for name in STREAMED_TABLES
    }
    data_dir = write_tables(tmp_path / "data", **tables)

    def arrive(part: int) -> None:
        for name, rows in arriving.items():
            add_rows(data_dir, name, rows[part::4], days_old=30 * part)

    def run():
        return job(spark, data_dir, str(tmp_path / "output"))

    arrive(0)
    run_with_commit_failure(run, sinks.StreamStore, after_commit=True)
    arrive(1)
    run_with_commit_failure(run, sinks.StreamStore, after_commit=False)
    arrive(2)
    run()
    arrive(3)
    result = run()
    statement = getattr(final_state_sql, job.__name__.upper())

    if job is stream_new_flavors:
        result = result.drop("identifier")
        statement = f"SELECT vendor_id, name FROM ({statement})"
    assert_matches_sql(result, data_dir, statement)

    written = set(tmp_path.rglob("*.parquet"))
    run()
    assert set(tmp_path.rglob("*.parquet")) == written


def test_daily_loads_match_the_simple_import_day_by_day(spark, odd_data, tmp_path):
    def decoded(feed: str) -> list[dict]:
        days = f"SELECT src_file, landed_at::DATE AS day FROM page_files WHERE feed = '{feed}'"
        statement = f"WITH {PAGES} FROM paged_{feed} JOIN ({days}) USING (src_file)"
        return run_sql(odd_data, statement).to_pylist()

    vendors = decoded("vendors")
    flavors = decoded("flavors")
    before = after = catalog_rows(odd_data)
    days = sorted({record["day"] for record in flavors})
    for day in days:
        after = reference_import(
            after, vendors, [row for row in flavors if row["day"] == day]
        )

    result = stream_import_catalog(spark, odd_data, str(tmp_path))
    assert len(days) > 1
    assert_same_catalog(CatalogStore(spark, str(tmp_path)).read(), after)
    old_ids = {row["id"]: row["id"] for row in before["flavor"]}
    codes = {row["id"]: row["code"] for row in after["vendor"]}
    links = {tuple(link.values()) for link in after["flavor_identifier"]}
    counts = Counter(flavor_id for flavor_id, supplier, _ in links if supplier == 2)
    assert row_multiset(
        result, "id", "old_id", "vendor_code", "identifiers"
    ) == Counter(
        (
            row["id"],
            old_ids.get(row["id"]),
            codes.get(row["vendor_id"]),
            counts[row["id"]],
        )
        for row in after["flavor"]
    )
    assert row_multiset(
        stream_import_catalog(spark, odd_data, str(tmp_path))
    ) == row_multiset(result)


def test_many_pages_are_taken_in_by_few_tasks(spark, tmp_path):
    def tasks_run() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalTasks()

    n_pages = 50 * spark.sparkContext.defaultParallelism
    pages = {f"page{n}.json": [flavor(f"f{n}", "v1", "Fig")] for n in range(n_pages)}
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    folder = write_folder(tmp_path / "pages", pages)
    before = tasks_run()
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    inbox.take_in(folder, None)
    assert tasks_run() - before < n_pages / 2
    assert (
        sum(inbox.pages_of(day).records().count() for day in inbox.deliveries())
        == n_pages
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


class PageArrivalSimulator:
    """A download whose flavor pages land one by one, and the catalog that follows it."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.store = CatalogStore(spark, str(folder / "catalog"))
        write_folder(
            folder / "feeds", {"vendors/page1.json": [vendor("v1", "Alder", "ALD")]}
        )

    def land(self, page: str, day: int, body: list | str) -> None:
        path = Path(write_folder(self.folder / "feeds/flavors", {page: body}), page)
        os.utime(path, (datetime(2024, 3, day, tzinfo=UTC).timestamp(),) * 2)

    def run(self, today: int, progress: str = "progress") -> list:
        locations = (
            str(self.folder / "feeds"),
            self.store.location,
            str(self.folder / progress),
        )
        return sync_stream(self.spark, *locations, today=date(2024, 3, today))

    def names(self, version: int | None = None) -> dict[int, str]:
        catalog = self.store.read(version and self.store.version(version))
        return dict(catalog.flavor.select("id", "name").collect())

    def correct(self, old_name: str, new_name: str) -> None:
        """Publish a change as another job would."""
        flavors = self.store.read().flavor.replace(old_name, new_name, "name")
        self.store.publish(self.store.latest(), {"flavor": flavors})

    def applied(self) -> list[str]:
        entries = Ledger(self.store, self.store.latest()).entries()
        return sorted(row.src_file for row in entries.collect())


def test_a_page_belongs_to_the_day_it_landed_however_late_it_is_seen(spark, tmp_path):
    pages = PageArrivalSimulator(spark, tmp_path)
    pages.land("page2.json", 4, [flavor("f2", "v1", "Fig")])
    assert pages.run(today=4) == []
    pages.land("page3.json", 20, [flavor("f3", "v1", "Fig"), flavor("f4", "v1", "Haw")])
    run_with_commit_failure(
        lambda: pages.run(today=20), CatalogStore, after_commit=False
    )
    run_with_commit_failure(
        lambda: pages.run(today=21), CatalogStore, after_commit=True
    )
    assert len(pages.run(today=21)) == 1

    pages.land("page1.json", 4, [flavor("f1", "v1", "Fig")])
    pages.land("_page4.json", 4, [flavor("f5", "v1", "Straggler")])
    pages.land("page5.json", 4, "")
    run_with_commit_failure(
        lambda: pages.run(today=21), CatalogStore, after_commit=True
    )
    first_day, _ = pages.run(today=21)
    assert pages.run(today=22) == []

    assert pages.names() == {1: "Straggler", 2: "Fig", 3: "Haw"}
    links = pages.store.read().flavor_identifier.select("identifier", "flavor_id")
    assert sorted(links.collect()) == [("f1", 2), ("f3", 2), ("f4", 3), ("f5", 1)]
    bad_pages = pages.store.table(first_day.version, "bad_pages", "src_file string")
    assert bad_pages.collect() == [("page5.json",)]
    assert pages.applied() == ["_page4.json", *(f"page{n}.json" for n in (1, 2, 3, 5))]
    # The two days and then their redo, which readers get in one step.
    assert pages.store.latest().number == 3
    assert [sorted(pages.names(n).values()) for n in (1, 2)] == [
        ["Fig"],
        ["Fig", "Haw"],
    ]


def test_a_late_page_does_not_undo_what_another_job_published(spark, tmp_path):
    pages = PageArrivalSimulator(spark, tmp_path)
    pages.land("page2.json", 4, [flavor("f2", "v1", "Fig")])
    pages.run(today=5)
    by_hand = table(spark, [(50, 1, "By Hand")], TABLES["flavor"])
    pages.store.publish(pages.store.latest(), {}, additions={"flavor": by_hand})
    pages.correct("Fig", "Black Fig")
    pages.land("page1.json", 4, [flavor("f1", "v1", "Haw")])
    pages.run(today=5)
    assert pages.names() == {1: "Black Fig", 50: "By Hand", 51: "Haw"}

    # This page is loaded together with the late one before it, but not with the first.
    pages.land("page0.json", 4, [flavor("f0", "v1", "Sloe")])
    pages.run(today=5)
    assert pages.run(today=5, progress="progress after a loss") == []
    assert pages.names() == {1: "Black Fig", 50: "By Hand", 51: "Sloe", 52: "Haw"}
    assert pages.applied() == ["page0.json", "page1.json", "page2.json"]
