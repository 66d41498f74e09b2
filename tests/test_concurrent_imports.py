"""Test that concurrent imports produce the same catalog as sequential imports."""

from __future__ import annotations

import pytest
from stillroom.plans.downloads_sql import PAGES
from stillroom.plans.imports import concurrent_imports
from stillroom.sources.catalog_store import CatalogStore
from tests.builders import flavor, read_rows, vendor
from tests.comparison import run_sql
from tests.simple_import import assert_same_catalog, catalog_rows, reference_import


def test_import_retries_merge_after_commit_conflict(spark, odd_data, tmp_path):
    entities = ("vendor", "flavor")
    initial = catalog_rows(odd_data)
    earlier = reference_import(
        initial, *(read_rows(odd_data, f"{name}_feed") for name in entities)
    )
    decoded = (
        run_sql(odd_data, f"WITH {PAGES} FROM paged_{name}s") for name in entities
    )
    latest = reference_import(earlier, *(records.to_pylist() for records in decoded))

    result = concurrent_imports(spark, odd_data, str(tmp_path)).collect()
    assert_same_catalog(CatalogStore(spark, str(tmp_path)).read(), latest)
    codes = {row["id"]: row["code"] for row in latest["vendor"]}
    expected = []
    for name in entities:
        snapshots = {"latest": latest, "earlier": earlier, "given": initial}
        load_by_id = {
            row["id"]: load
            for load, tables in snapshots.items()
            for row in tables[name]
        }
        for row in latest[name]:
            links = [
                link
                for link in latest[f"{name}_identifier"]
                if link[f"{name}_id"] == row["id"]
            ]
            link_keys = sorted(
                {f"{link['data_supplier_id']}:{link['identifier']}" for link in links}
            )
            created_by = load_by_id[row["id"]]
            code = codes.get(row.get("vendor_id", row["id"]))
            lineage = (
                name,
                row["id"],
                row["id"] if created_by == "given" else None,
                created_by,
                code,
            )
            expected.append(
                (
                    *lineage,
                    *map(row.get, ("name", "slug", "density")),
                    link_keys,
                    len(links),
                )
            )
    assert sorted(map(tuple, result)) == sorted(expected)
    assert {row.made_by for row in result} == {"given", "earlier", "latest"}
