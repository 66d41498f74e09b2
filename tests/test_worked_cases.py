"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from decimal import Decimal

import pytest

from stillroom.jobs import discover_jobs
from stillroom.plans.pairings import description_mentions
from tests.builders import (
    NOON,
    flavor,
    with_page_positions,
    row_multiset,
    vendor,
    write_tables,
)

JOBS = discover_jobs()
ALDER = (1, "Alder", None, "ALD")


@pytest.fixture
def report(spark, tmp_path, request) -> Callable[..., set[tuple]]:
    """Return a runner for the job the test is named after. It asserts output rows are unique."""

    def run(**tables) -> set[tuple]:
        job = JOBS[request.node.name.removeprefix("test_")]
        rows = job(spark, write_tables(tmp_path, **tables)).collect()
        distinct_rows = {
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run


def sheet(*rows: tuple[str, str | None, dict]) -> list[dict]:
    """Build sheet rows for vendor ALD from (layout, name, cells) tuples, numbered from 1."""
    return [
        {"row_id": n, "vendor_code": "ALD", "layout": layout, "name": name, **cells}
        for n, (layout, name, cells) in enumerate(rows, 1)
    ]


def pages(bodies: dict[str, object]) -> list[tuple]:
    return [
        (f"{path}.json", NOON, NOON, json.dumps(body)) for path, body in bodies.items()
    ]


def test_profile_feed_fields(report):
    first_page = [{"a": 1, "b": None}, {"a": "1"}, 7]
    second_page = [{"a": 2.5}, {}]
    bodies = {
        "flavors/page1": first_page,
        "flavors/page2": second_page,
        "vendors/page1": {"a": 1},
    }
    assert report(feed_pages=pages(bodies)) == {
        ("flavors", "a", "number", 2, 2, 0.5),
        ("flavors", "a", "string", 1, 1, 0.25),
        ("flavors", "b", "null", 1, 1, 0.25),
    }


def test_compare_feed_downloads(report):
    old = [flavor("same", "v1", "Fig", density="1.0400"), flavor("edited", "v1", "Haw")]
    new = [flavor("same", "v1", "Fig", density=1.04), flavor("edited", "v2", "Haws")]
    old += [flavor("gone", "v1", "Sloe"), flavor("same", "v1", "A later copy")]
    new += [flavor("new", "v1", "Sorb")]
    assert report(
        flavor_feed=with_page_positions(old), feed_pages=pages({"flavors/page1": new})
    ) == {
        ("edited", "edited", "name,vendor", "Haw", "Haws"),
        ("gone", "removed", None, "Sloe", None),
        ("new", "added", None, None, "Sorb"),
    }


def test_repair_download(report):
    earlier_records = [
        flavor("f1", "v1", "Old"),
        flavor("f2", "v1", "Haw"),
        flavor("f2", "v1", "Later"),
    ]
    bodies = {
        "flavors/page2": [flavor("f1", "v1", "Fig")],
        "flavors/page3": {},
        "vendors/page1": [],
    }
    assert report(
        feed_pages=pages(
            {**bodies, "flavors/page04": [flavor("f2", "v1", "On no page")]}
        ),
        flavor_feed=with_page_positions(
            [*earlier_records, flavor(None, "v1", "No identifier")], "page2.json"
        ),
        vendor_feed=with_page_positions([vendor("v1", "Alder", "ALD")]),
    ) == {
        ("flavors", "latest", "page2.json", 0, "f1", "Fig", None, 79),
        ("flavors", "earlier", "page2.json", 1, "f2", "Haw", None, 79),
    }


def test_duplicate_feed_identifiers(report):
    records = with_page_positions(
        [flavor("f1", "v1", "Fig")] * 2 + [flavor("f2", "v1", "Haw")], "page2.json"
    )
    records += with_page_positions(
        [flavor(None, "v1", "Sloe")] * 2 + [flavor("f1", "v1", None)], "page10.json"
    )
    assert report(
        flavor_feed=records,
        vendor_feed=with_page_positions([vendor("f2", "Alder", "ALD")] * 2),
    ) == {
        ("flavor", "f1", 3, 2, 2, "page10.json", 2, None),
        ("vendor", "f2", 2, 1, 1, "page1.json", 0, "Alder"),
    }


def test_orphan_vendor_references(report):
    records = [flavor("f0", "listed", "Fig"), *[flavor("f1", "known", "Haw")] * 2]
    records += [
        flavor(None, "unknown", "Sloe"),
        flavor("f2", "unused", "Sorb", rejected=True),
    ]
    assert report(
        flavor_feed=with_page_positions(records),
        vendor_feed=with_page_positions([vendor("listed", "Birch", "BIR")]),
        vendor=[ALDER],
        vendor_identifier=[(0, 2, "known"), (1, 2, "known"), (1, 3, "unknown")],
    ) == {
        ("known", 2, 1, "page1.json", 1, 1, "Alder"),
        ("unknown", 1, 0, "page1.json", 3, None, None),
    }


def test_cross_supplier_collisions(report):
    assert report(
        flavor_feed=with_page_positions(
            [flavor("7", "v1", "Fig"), flavor("7", "v1", "Later")]
        ),
        flavor=[(1, 1, "Haw"), (2, 1, "Fig")],
        flavor_identifier=[
            (1, 3, "7"),
            (1, 3, "7"),
            (2, 1, "7"),
            (2, 2, "7"),
            (9, 1, "7"),
        ],
    ) == {("flavor", "7", 3, 1, "Haw", "Fig")}


def test_preview_flavor_changes(report):
    assert report(
        flavor_feed=with_page_positions(
            [flavor("f1", "v1", "Fig", density=".5"), flavor("f2", "v1", "Later")]
        ),
        vendor_feed=with_page_positions([vendor("v1", "Alder", "ALD")]),
        vendor_identifier=[(4, 2, "v1")],
        flavor=[(1, 3, "Fig", "fig", None)],
        flavor_identifier=[(1, 2, "f1"), (1, 2, "f2")],
    ) == {
        (1, "slug", "f1", "fig", None, "erased"),
        (1, "density", "f1", None, "0.5000", "filled"),
        (1, "vendor_id", "f1", "3", "4", "changed"),
    }


def test_stale_flavor_links(report):
    records = [flavor("ok", None, None), flavor("no", "v1", "Haw", rejected=True)]
    links = [
        (1, "ok"),
        (1, "no"),
        (2, "no"),
        (2, "maybe"),
        (3, "maybe"),
        (4, "gone"),
        (9, "gone"),
    ]
    assert report(
        flavor_feed=with_page_positions(
            [*records, flavor("maybe", "v1", "Sloe", confirmed=None)]
        ),
        flavor=[(n, 1, "Fig") for n in range(1, 6)],
        flavor_identifier=[
            (5, 1, "gone"),
            *((n, 2, identifier) for n, identifier in links),
        ],
    ) == {
        (2, 1, "Fig", 2, "rejected", NOON),
        (3, 1, "Fig", 1, "unconfirmed", NOON),
        (4, 1, "Fig", 1, "absent", None),
    }


def test_sheet_duplicate_keys(report):
    rows = sheet(
        ("sku", "Fig", {"sku": "012"}),
        ("sku", ' "Fig"', {"sku": "012 "}),
        ("sku", "Haw", {"sku": "012"}),
        ("sku", "fig", {"sku": "12"}),
        ("rates", "Fig", {}),
    )
    assert report(sheet_rows=rows) == {
        ("ALD", "sku", "name", "Fig", 2, 1, 2, True),
        ("ALD", "sku", "sku", "012", 3, 1, 3, False),
    }


def test_verify_markdown_twins(report):
    bodies = {
        "a.csv": "Name,Rate\nFig,1%\nHaw,NA",
        "a.csv.md": "-|-\nHaw |\nFig | 1%",
        "b.csv": "Name\nFig\nFig\nFig",
        "b.csv.md": "-|-\nFig |\nSloe |",
        "c.csv": "Name\nFig",
    }
    assert report(
        sheet_files=[(name, "ALD", "rates", body) for name, body in bodies.items()]
    ) == {
        ("a.csv", "in_sync", 2, 2, 0, 0),
        ("b.csv", "outdated", 3, 2, 2, 1),
        ("c.csv", "no_twin", 1, 0, 1, 0),
    }


def test_resolve_listed_names(report):
    names = ["Fig", "Fig (Ripe)", "Rum & Haw", "Rum-Sloe", "Al's Sorb"]
    assert report(
        sheet_files=[("scrape.ALD", "ALD", "list", "FIG\nFIG\nRum\nAl\nYuzu")],
        vendor=[ALDER],
        flavor=[(9, 2, "Yuzu"), *((n, 1, name) for n, name in enumerate(names, 1))],
    ) == {
        ("ALD", "FIG", "whole", 1, 1, "Fig"),
        ("ALD", "Rum", "cut", 2, None, None),
        ("ALD", "Al", "cut", 1, 5, "Al's Sorb"),
        ("ALD", "Yuzu", "unknown", 0, None, None),
    }


def test_lab_compound_report(report):
    cells = ["1", "2", ">9", "9", "ND", "At Lab", "junk"]
    rows = [
        ("lab", "Fig", {"diacetyl_ppm": cell, "acetoin_ppm": "ND"}) for cell in cells
    ]
    assert report(sheet_rows=sheet(*rows)) == {
        ("ALD", "diacetyl", 7, 4, 1, 1, 1, 5.5, 9, 3),
        ("ALD", "acetyl_propionyl", 7, 0, 0, 0, 7, None, None, None),
        ("ALD", "acetoin", 7, 0, 7, 0, 0, None, None, None),
    }


def test_link_flavor_substances(report):
    rows = sheet(
        ("lab", "Ripe Fig", {"diacetyl_ppm": "ND", "acetoin_ppm": "ND"}),
        ("lab", "Fig (Ripe)", {"diacetyl_ppm": "0", "acetoin_ppm": "At Lab"}),
        ("shop", "ripe fig", {"description": "Alcohol, or ethanol"}),
        ("shop", "Haw", {"description": "Water"}),
    )
    assert report(
        sheet_rows=rows,
        ingredient_terms=[("alcohol", "ethanol"), ("ethanol", "ethanol")],
        vendor=[ALDER],
        flavor=[(5, 1, "Ripe Fig Flavor"), (6, 1, "Haw"), (7, 2, "Ripe Fig")],
    ) == {
        (5, "lab", "diacetyl", "measured", 0, 1, 2),
        (5, "lab", "acetoin", "pending", None, 1, 2),
        (5, "lab", "acetyl_propionyl", "unknown", None, 2, 1),
        (5, "label", "ethanol", "declared", None, 1, 3),
    }


def test_product_source_coverage(report):
    records = [flavor("f1", "v1", "Sloe"), flavor("f2", "v1", "Yuzu", confirmed=False)]
    assert report(
        vendor=[ALDER],
        flavor=[
            (1, 1, "Ripe Fig"),
            (2, 1, "FIG, ripe"),
            (3, 1, "Haw"),
            (4, 9, "No Vendor"),
        ],
        flavor_feed=with_page_positions([*records, flavor("f3", "v2", "No Vendor")]),
        vendor_feed=with_page_positions(
            [vendor("v1", "Alder", "ALD"), vendor("v1", "Later", "LAT")]
        ),
        sheet_rows=sheet(("notes", "Fig (Ripe)", {}), ("notes", "NA", {})),
        sheet_files=[("scrape.ALD", "ALD", "tagged_list", "Sloe PG\nSorb NF")],
    ) == {
        ("ALD", "fig ripe", 1, 2, 0, 0, 1, 0, "backed"),
        ("ALD", "haw", 3, 1, 0, 0, 0, 0, "unbacked"),
        ("ALD", "sloe", None, 0, 1, 0, 0, 1, "in_feed"),
        ("ALD", "sorb", None, 0, 0, 0, 0, 1, "published"),
        ("ALD", "yuzu", None, 0, 0, 1, 0, 0, "skipped_only"),
    }


def test_carrier_profile(report):
    rows = sheet(
        ("shop", "Fig", {"description": "Water"}),
        ("shop", "fig", {"description": "Alcohol"}),
        ("shop", "Haw", {"description": "Alcohol and water"}),
        ("shop", "Sloe", {"description": "Secret"}),
        ("lab", "Fig", {"specific_gravity": "0.5", "flash_point": "70"}),
        ("lab", "Haw", {"specific_gravity": "1", "flash_point": ">60"}),
        ("lab", "Not In The Shop", {"flash_point": "50"}),
    )
    assert report(
        sheet_rows=rows, ingredient_terms=[("alcohol", "ethanol"), ("water", "water")]
    ) == {
        ("ethanol+water", 2, 1, 0.75, 2, 1, 70),
        ("", 1, 1, None, 0, 0, None),
    }


def test_description_mentions(report):
    rows = sheet(
        ("notes", "Haw", {"description": "Haw likes RIPE-fig, and fig."}),
        ("launch", "haw", {"description": "Not figs, but a fig"}),
        ("notes", "Ripe Fig", {}),
        ("notes", "Fig", {"description": "Hawthorn or sloe"}),
        ("shop", "Sloe", {"description": "Haw"}),
    )
    assert report(sheet_rows=rows) == {
        ("ALD", "haw", "fig", 2),
        ("ALD", "haw", "ripe fig", 1),
    }


def test_description_mentions_with_many_products_per_vendor(spark, tmp_path):
    notes = [
        ("notes", f"Fig {n}", {"description": f"Try fig {n + 1}."}) for n in range(1500)
    ]
    mentions_df = description_mentions(
        spark, write_tables(tmp_path, sheet_rows=sheet(*notes))
    )
    assert set(mentions_df.collect()) == {
        ("ALD", f"fig {n}", f"fig {n + 1}", 1) for n in range(1499)
    }


def test_catalog_integrity_audit(report):
    findings_by_id = {
        1: ["duplicate_key", "repeated_link"],
        2: ["duplicate_key", "shared_identifier"],
        3: ["null_key", "no_vendor", "unlinked"],
        9: ["dangling_link", "shared_identifier"],
    }
    assert report(
        vendor=[ALDER],
        vendor_identifier=[(1, 2, "a")],
        flavor=[(1, 1, "Fig"), (2, 1, "Fig"), (3, 8, None)],
        flavor_identifier=[(1, 2, "a"), (1, 2, "a"), (2, 1, "a"), (9, 1, "a")],
    ) == {
        ("flavor", n, finding)
        for n, findings in findings_by_id.items()
        for finding in findings
    }


def test_catalog_listing(report):
    assert report(
        vendor=[ALDER],
        vendor_identifier=[(8, 2, "v8")],
        flavor=[(1, 1, "Fig", "fig", Decimal(1)), (2, 8, "Haw")],
        flavor_identifier=[(1, 2, "b"), (1, 10, "c"), (1, 2, "b"), (9, 2, "dangling")],
    ) == {
        (1, "Fig", "fig", 1, 1, "Alder", "ALD", ("10:c", "2:b"), ()),
        (2, "Haw", None, None, 8, None, None, (), ("2:v8",)),
    }


def test_merge_duplicate_flavors(report):
    assert report(
        flavor=[
            (1, 1, None),
            (2, 2, "Fig", ""),
            (3, 2, "Fig", "fig", Decimal(1)),
            (4, 2, None),
        ],
        flavor_identifier=[(1, 2, "a"), (2, 2, "a"), (3, 1, "b"), (4, 1, "a")],
    ) == {(1, 1, None, "", 1, 2, ("1:b", "2:a")), (4, 2, None, None, None, 0, ("1:a",))}


def test_translate_supplier_identifiers(report):
    source_links = [(1, "7"), (1, "7"), (2, "07"), (1, "8"), (3, "8"), (9, "9")]
    assert report(
        flavor=[(n, 1, "Fig") for n in (1, 2, 3)],
        flavor_identifier=[
            (1, 2, "a"),
            (3, 2, "b"),
            (9, 2, "c"),
            *((n, 1, i) for n, i in source_links),
        ],
    ) == {
        ("7", 1, 1, "translated", "a"),
        ("07", 1, 0, "no_target", None),
        ("8", 2, 2, "ambiguous", None),
        ("9", 0, 0, "dangling", None),
    }


def test_reconcile_vendor_directory(report):
    directory = [
        (" ALDER", "ald ", " b.example"),
        ("Alder", "ALD", "c.example"),
        ("Birch", "BIR"),
    ]
    catalog = [("Birches", "BIR"), ("Cedar", "CED"), ("Cedars", "CED"), ("Fir", "FIR")]
    assert report(
        vendor_directory=[
            *directory,
            ("Cedar", "CED"),
            ("Elm", "ELM"),
            ("No Code", ""),
        ],
        vendor=[
            ALDER,
            *((n, name, None, code) for n, (name, code) in enumerate(catalog, 2)),
        ],
    ) == {
        ("ALD", "agree", 1, 1, 1, "b.example"),
        ("BIR", "differ", 1, 1, 2, None),
        ("CED", "ambiguous", 1, 2, 3, None),
        ("ELM", "directory_only", 1, 0, None, None),
        ("FIR", "catalog_only", 0, 1, 5, None),
    }


def test_flavors_across_vendors(report):
    rows = [
        (1, "Ripe Fig", Decimal(1)),
        (2, "Fig (Ripe)", Decimal(2)),
        (2, "Ripe Fig", None),
    ]
    rows += [(1, "Haw", None), (1, "haw", None), (1, "**", None), (2, "**", None)]
    flavors = [
        (n, vendor_id, name, None, density)
        for n, (vendor_id, name, density) in enumerate(rows)
    ]
    assert report(flavor=flavors) == {("fig ripe", "Ripe Fig", 2, 3, 1, 1.5, 2)}


def test_substitutes_are_similar_products_from_other_vendors(spark, tmp_path):
    names_by_vendor = {
        "ALD": ["Ripe Fig", "Wild Haw"],
        "BIR": ["Fig (Ripe)", "Haw, Wild"],
        "CED": ["Tar"],
    }
    rows = [
        ("notes", name, {"vendor_code": code})
        for code in names_by_vendor
        for name in names_by_vendor[code]
    ]
    substitutes_df = JOBS["suggest_substitutes"](
        spark, write_tables(tmp_path, sheet_rows=sheet(*rows))
    )
    pairs = list(zip(names_by_vendor["ALD"], names_by_vendor["BIR"]))
    assert row_multiset(substitutes_df, "name", "substitute_name") == Counter(
        pairs + [p[::-1] for p in pairs]
    )
