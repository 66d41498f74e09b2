"""Conflict detection across multiple unique keys matches row-by-row insert semantics."""

from __future__ import annotations

from random import Random

import pytest

from stillroom.cli import parse_arguments
from stillroom.operators import unique_keys
from stillroom.operators.merge import MergeOptions
from stillroom.operators.unique_keys import UniqueKey, find_conflicts
from stillroom.sources.catalog_store import CatalogStore
from tests.builders import (
    flavor,
    row_multiset,
    table,
    vendor,
    write_folder,
    write_tables,
)
from tests.command_line import command

ROWS_SCHEMA = "id long, shop int, a string, b string, c string"
CONFLICT_COLUMNS = ("id", "broken_keys", "blocker_id", "blocker_label")


def reference_conflicts(
    rows: list[dict], target: list[dict], keys: list[UniqueKey]
) -> dict:
    def get_key_values(row: dict) -> list[tuple]:
        key_values = [
            (key.name, *(row.get(column) for column in key.parts)) for key in keys
        ]
        return [value for value in key_values if None not in value]

    existing, inserted, conflicts = {}, {}, {}
    for row in sorted(target, key=lambda row: -row["id"]):
        existing |= dict.fromkeys(get_key_values(row), row["id"])
    for row in rows:
        violations = [
            value
            for value in get_key_values(row)
            if value in existing or value in inserted
        ]
        if violations:
            blocker_ids = [
                [index[value] for value in violations if value in index]
                for index in (existing, inserted)
            ]
            key_names = ",".join(value[0] for value in violations)
            conflicts[
                row["id"], key_names, *(min(ids, default=None) for ids in blocker_ids)
            ] = 1
        else:
            inserted |= dict.fromkeys(get_key_values(row), row["id"])
    return conflicts


def assert_matches_reference(
    spark, rows: list[dict], target: list[dict], *keys: str
) -> dict:
    parsed_keys = list(map(UniqueKey.parse, keys))
    source_df = table(spark, rows[::-1], ROWS_SCHEMA).selectExpr("*", "id AS label")
    conflicts_df = find_conflicts(
        source_df, table(spark, target, ROWS_SCHEMA), parsed_keys, ["id"], label="label"
    )
    expected = reference_conflicts(rows, target, parsed_keys)
    assert row_multiset(conflicts_df, *CONFLICT_COLUMNS) == expected
    return expected


@pytest.mark.parametrize(
    "keys", [("a=shop,a", "b=shop,b"), ("c=c", "a=shop,a", "b=b")], ids=len
)
def test_matches_reference_with_nulls_and_key_skew(spark, monkeypatch, keys):
    monkeypatch.setattr(unique_keys, "CLAIMS_PER_SLICE", 300)
    rng = Random(len(keys))

    def generate_row(row_id: int) -> dict:
        values = {c: rng.choice([None, *[str(rng.randrange(150))] * 5]) for c in "abc"}
        hot_key = {"b": "hot"} if row_id % 3 == 0 and row_id < 1000 else {}
        return {
            "id": row_id,
            "shop": rng.choice([1, 1, 1, 2, None]),
            **values,
            **hot_key,
        }

    rows = list(map(generate_row, range(600)))
    target = list(map(generate_row, range(1000, 1040)))
    conflicts = assert_matches_reference(spark, rows, target, *keys)
    assert any(
        existing_id and inserted_id for _, _, existing_id, inserted_id in conflicts
    )


def test_skipped_rows_do_not_block_inserts_in_long_conflict_chain(spark, monkeypatch):
    monkeypatch.setattr(unique_keys, "CLAIMS_PER_SLICE", 4000)
    rows = [{"id": n, "a": str(n // 2), "b": str((n + 1) // 2)} for n in range(5000)]
    conflicts = assert_matches_reference(
        spark, rows, [{"id": 9000, "b": "0"}], "a=a", "b=b"
    )
    assert sorted(row_id for row_id, *_ in conflicts) == list(range(0, 5000, 2))


@pytest.mark.parametrize(
    "keys", [["slug"], ["=slug"], ["k=upper(name)"], ["k=id"], ["k=name"] * 2]
)
def test_rejects_malformed_keys(keys):
    with pytest.raises(ValueError, match="nique key"):
        MergeOptions(unique_keys=tuple(map(UniqueKey.parse, keys)))


def test_import_commits_only_non_conflicting_records(spark, tmp_path):
    catalog_dir = write_tables(
        tmp_path / "catalog",
        vendor=[(1, "Alder", None, "ALD")],
        flavor=[(1, 1, "Fig", "freed", None), (2, 1, "Haw", "haw", None)],
        flavor_identifier=[(1, 2, "update")],
    )
    records = [
        flavor("same name", "v1", "FIG", slug="free"),
        flavor("freed slug", "v1", "Plum", slug="freed"),
        flavor("loser's slug", "v1", "Sloe", slug="free"),
        flavor("taken slug", "v1", "Sorb", slug="free"),
        flavor("update", "v1", "Fig", slug="haw"),
    ]
    pages = {
        "vendors/page1.json": [vendor("v1", "Alder", "ALD")],
        "flavors/page1.json": records,
    }
    key_args = [
        "--unique-key",
        "name=vendor_id,lower(name)",
        "--unique-key",
        "slug=slug",
    ]
    assert (
        command(
            spark,
            "import",
            write_folder(tmp_path / "pages", pages),
            catalog_dir,
            *key_args,
        )
        == 0
    )

    store = CatalogStore(spark, catalog_dir)
    slugs = dict(store.read().flavor.select("name", "slug").collect())
    assert slugs == {"Fig": "haw", "Haw": "haw", "Plum": "freed", "Sloe": "free"}
    linked_identifiers = {
        row.identifier for row in store.read().flavor_identifier.collect()
    }
    assert linked_identifiers == {"update", "freed slug", "loser's slug"}
    conflicts_df = store.table(
        store.latest(), "key_conflicts", "identifier string, broken_keys string"
    )
    assert dict(conflicts_df.collect()) == {"same name": "name", "taken slug": "slug"}


def test_unknown_key_column_is_a_usage_error():
    with pytest.raises(SystemExit):
        parse_arguments(["import", "pages", "catalog", "--unique-key", "k=colour"])
