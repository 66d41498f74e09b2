"""Tests for the merge rules, using hand-computed cases and the pure-Python reference import."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from stillroom.catalog import CATALOG_TABLES, Catalog, Feeds
from stillroom.operators import merge
from stillroom.operators.merge import MergeOptions
from stillroom.operators.sync import LoadResult, rerun_sync, sync_catalog
from stillroom.plans.imports import import_until_stable
from stillroom.schemas import TABLES
from stillroom.sources.catalog_store import read_catalog
from stillroom.sources.tables import read_feeds
from tests.builders import (
    flavor,
    with_page_positions,
    read_rows,
    row_multiset,
    table,
    vendor,
    write_tables,
)
from tests.odd_rows import generate_edge_case_tables
from tests.simple_import import assert_same_catalog, catalog_rows, reference_import


def run_load(spark, vendors, flavors, options=MergeOptions(), **catalog) -> LoadResult:
    feeds = Feeds(
        table(spark, with_page_positions(vendors), TABLES["vendor_feed"]),
        table(spark, with_page_positions(flavors), TABLES["flavor_feed"]),
    )
    tables = (
        table(spark, catalog.get(name, []), TABLES[name]) for name in CATALOG_TABLES
    )
    return sync_catalog(Catalog(*tables), feeds, options)


def outcomes(result: LoadResult) -> dict[str, str]:
    return dict(result.outcomes().select("identifier", "outcome").collect())


@pytest.fixture(scope="module")
def worked_load(spark) -> LoadResult:
    return run_load(
        spark,
        [
            vendor("v1", "Alder", "ALD", slug="alder"),
            vendor("v2", "Birch", "BIR", slug="birch"),
            vendor("v3", "Cedar", "CED", slug="cedar"),
            vendor("v4", "Dogwood", "DOG"),
            vendor("v5", "Cedar", "CED", slug="cedar-again"),
            vendor("v6", "Elm", "TOOLONG"),
            vendor("v1", "Alder, listed again", "ALD"),
        ],
        [
            flavor("f1", "v1", "Black Fig", slug="black-fig"),
            flavor("f2", "v2", "Plum", slug="plum", density="1.05", rejected=None),
            flavor("f3", "v3", "Quince", slug="quince", density="1.03125"),
            flavor("f4", "v5", "Quince"),
            flavor("f5", "v4", "Medlar", confirmed=None),
            flavor("f6", "v1", "Damson", rejected=True),
            flavor("f7", "v1", "Fig"),
            flavor("f8", "v1", "Sloe", slug="sloe-a"),
            flavor("f9", "v1", "Sloe", slug="sloe-b", density="1.08"),
            flavor("f10", "v6", "Haw"),
            flavor("f11", "v1", "Lime"),
            flavor("f12", "v2", "Lime"),
            flavor("f13", "unlisted", "Pear"),
            flavor("f14", "v2", "Sorb"),
        ],
        vendor=[(1, "Old Alder", "old-alder", "ALD"), (2, "Birch", "birch-old", "BIR")],
        vendor_identifier=[(1, 2, "v1")],
        flavor=[
            (10, 1, "Fig", "fig", Decimal("1.0000")),
            (11, 2, "Plum", "plum-old", Decimal("1.0100")),
            (12, 1, "Sloe", "sloe", Decimal("1.0200")),
            (13, 1, "Yuzu", "yuzu", Decimal("0.9900")),
            (14, 7, "Without a vendor", None, None),
        ],
        flavor_identifier=[
            (10, 2, "f1"),
            (12, 2, "f9"),
            (13, 2, "f12"),
            (20, 2, "f14"),
        ],
    )


def test_assigns_expected_outcome_to_each_record(worked_load):
    assert outcomes(worked_load) == {
        "v1": "updated",
        "v2": "adopted",
        "v3": "inserted",
        "v5": "adopted",
        "v6": "invalid",
        "f1": "updated",
        "f2": "adopted",
        "f3": "inserted",
        "f4": "duplicate",
        "f5": "skipped",
        "f6": "skipped",
        "f7": "adopted",
        "f8": "adopted",
        "f9": "updated",
        "f10": "unresolved",
        "f11": "conflict",
        "f12": "updated",
        "f13": "invalid",
        "f14": "inserted",
    }


def test_adopted_vendors_are_unchanged_and_new_ids_skip_dangling_references(
    worked_load,
):
    assert sorted(worked_load.catalog().vendor.collect()) == [
        (1, "Alder", "alder", "ALD"),
        (2, "Birch", "birch-old", "BIR"),
        (8, "Cedar", "cedar", "CED"),
    ]


def test_flavor_updates_write_nulls_and_preserve_vendor_id(worked_load):
    assert sorted(worked_load.catalog().flavor.collect()) == [
        (10, 1, "Black Fig", "black-fig", None),
        (11, 2, "Plum", "plum-old", Decimal("1.0100")),
        (12, 1, "Sloe", "sloe-b", Decimal("1.0800")),
        (13, 1, "Lime", None, None),
        (14, 7, "Without a vendor", None, None),
        (21, 8, "Quince", "quince", Decimal("1.0313")),
        (22, 2, "Sorb", None, None),
    ]


def test_links_match_on_pre_update_names(worked_load):
    changes = worked_load.changes()
    assert sorted(changes.vendor_identifier.collect()) == [
        (2, 2, "v2"),
        (8, 2, "v3"),
        (8, 2, "v5"),
    ]
    assert sorted(changes.flavor_identifier.collect()) == [
        (10, 2, "f7"),
        (11, 2, "f2"),
        (12, 2, "f8"),
        (21, 2, "f3"),
    ]


def test_adopted_rows_are_updated_on_next_load(worked_load):
    changes = rerun_sync(worked_load).changes()
    assert changes.vendor.collect() == [(2, "Birch", "birch", "BIR")]
    # f1 precedes f7 among the identifiers of flavor 10, so f7 is inserted as a new, unlinked row.
    assert sorted(changes.flavor.collect()) == [
        (11, 2, "Plum", "plum", Decimal("1.05")),
        (12, 1, "Sloe", "sloe-a", None),
        (23, 1, "Fig", None, None),
    ]
    assert changes.flavor_identifier.collect() == [(13, 2, "f11")]


def test_rerun_sync_matches_fresh_sync(spark, odd_data, monkeypatch):
    feeds = read_feeds(spark, odd_data)
    rerun_result = rerun_sync(sync_catalog(read_catalog(spark, odd_data), feeds))
    monkeypatch.setattr(merge, "MIN_SETTLED_SHARE", float("inf"))
    fresh_result = sync_catalog(rerun_result.flavors.before, feeds)
    assert row_multiset(rerun_result.outcomes()) == row_multiset(
        fresh_result.outcomes()
    )
    assert row_multiset(rerun_result.flavors.updates) == row_multiset(
        fresh_result.flavors.updates
    )


@pytest.mark.parametrize(
    "scope, outcome", [("any", "updated"), ("supplier", "inserted")]
)
def test_match_scope_controls_matching_on_other_supplier_links(spark, scope, outcome):
    result = run_load(
        spark,
        [vendor("v1", "Alder", "ALD")],
        [flavor("f1", "v1", "Fig")],
        MergeOptions(match_scope=scope),
        flavor=[(1, 9, "Unrelated", None, None)],
        flavor_identifier=[(1, 3, "f1")],
    )
    assert outcomes(result)["f1"] == outcome


@pytest.mark.parametrize("wrong", [{"match_scope": "all"}, {"id_order": "name"}])
def test_merge_options_reject_unknown_values(wrong):
    with pytest.raises(ValueError):
        MergeOptions(**wrong)


@pytest.mark.parametrize("seed, supplier, scope", [(2, 2, "any"), (3, 1, "supplier")])
def test_load_matches_reference_import(
    spark, partitioned, tmp_path, seed, supplier, scope
):
    tables = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path, **tables)
    result = sync_catalog(
        read_catalog(spark, data_dir),
        read_feeds(spark, data_dir),
        MergeOptions(supplier, scope),
    )
    feeds = (tables["vendor_feed"], tables["flavor_feed"])
    expected = reference_import(
        catalog_rows(data_dir), *feeds, supplier, scope == "supplier"
    )
    assert_same_catalog(result.catalog(), expected)


def test_import_until_stable_publishes_when_max_runs_is_reached(
    spark, odd_data, tmp_path
):
    feeds = [read_rows(odd_data, name) for name in ("vendor_feed", "flavor_feed")]
    history_df = import_until_stable(spark, odd_data, str(tmp_path), max_runs=1)
    assert row_multiset(history_df, "run_no") == {(1,): 2}
    expected = reference_import(catalog_rows(odd_data), *feeds)
    assert_same_catalog(read_catalog(spark, str(tmp_path)), expected)


def test_import_until_stable_matches_repeated_reference_import(
    spark, odd_data, tmp_path
):
    feeds = [read_rows(odd_data, name) for name in ("vendor_feed", "flavor_feed")]
    before = None
    after = catalog_rows(odd_data)
    expected = []
    while after != before:
        before = after
        after = reference_import(after, *feeds)
        for entity in ("vendor", "flavor"):
            old_rows, new_rows, link_table = (
                before[entity],
                after[entity],
                f"{entity}_identifier",
            )
            rows_updated = sum(old != new for old, new in zip(old_rows, new_rows))
            links_added = len(after[link_table]) - len(before[link_table])
            counts = (
                len(new_rows) - len(old_rows),
                rows_updated,
                links_added,
                len(new_rows),
            )
            expected.append((len(expected) // 2 + 1, entity, *counts))

    assert len(expected) >= 6
    assert row_multiset(import_until_stable(spark, odd_data, str(tmp_path))) == Counter(
        expected
    )
    assert_same_catalog(read_catalog(spark, str(tmp_path)), after)
