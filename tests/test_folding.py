"""Tests that deduplication preserves id ranges, unique ids and concurrent changes for loads."""

from __future__ import annotations

import pytest
from stillroom.plans.deduplication import (
    merge_duplicate_flavors,
    merge_duplicate_vendors,
)
from stillroom.sources.catalog_store import CatalogStore
from tests.builders import flavor, row_multiset, table, vendor, write_tables
from tests.command_line import command


@pytest.fixture
def store(spark, tmp_path) -> CatalogStore:
    """Return a catalog store in which vendor 2 duplicates 1 and flavor 40 duplicates 39.

    Flavors 39 and 40 both become duplicates of 31 once the vendors are merged.
    """
    flavors = [(n, 1, f"Flavor {n}", None, None) for n in range(1, 39)]
    flavors += [(39, 2, "Flavor 31", None, None), (40, 2, "Flavor 31", "spare", None)]
    vendors = [(1, "Alder", None, "ALD"), (2, "ALDER ", None, "ald")]
    links = {"vendor_identifier": [(1, 2, "v1")], "flavor_identifier": [(40, 2, "f40")]}
    return CatalogStore(
        spark, write_tables(tmp_path, vendor=vendors, flavor=flavors, **links)
    )


def test_merged_ids_resolve_transitively_to_surviving_row(spark, store, tmp_path):
    merge_duplicate_flavors(spark, store.location, store.location)
    assert command(spark, "fold", store.location, "--report", tmp_path / "report") == 0
    expected = [("vendor", 2, 1), ("flavor", 39, 31), ("flavor", 40, 31)]
    assert row_multiset(spark.read.parquet(str(tmp_path / "report"))) == dict.fromkeys(
        expected, 1
    )
    assert row_multiset(store.read().flavor_identifier) == {(31, 2, "f40"): 1}
    assert command(spark, "fold", tmp_path / "no catalog") == 1
