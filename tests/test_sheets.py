"""Tests for sheet parsing and type conversion, using synthetic cells and hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from stillroom.functions.densities import parse_density
from stillroom.functions.text import name_key
from stillroom.operators.cells import (
    clean_cells,
    parse_product_labels,
    unpivot_measurements,
    unpivot_usage_rates,
)
from stillroom.operators.ingredients import find_ingredients
from stillroom.operators.name_matching import match_names
from stillroom.plans.sheet_reports import usage_rate_rollup
from stillroom.schemas import TABLES
from stillroom.session import settings
from stillroom.sources.archives import restore_sheets
from stillroom.sources.sheets import (
    DELIMITED,
    MARKDOWN,
    NAME_LIST,
    SheetFolder,
    parse_sheets,
)
from stillroom.sources.tables import read_table
from tests.builders import get_executed_plan, row_multiset, table
from tests.odd_rows import NBSP


def cells(spark, values):
    return table(spark, [(value, value) for value in values], "raw string, cell string")


def collect_by_raw(df, *columns) -> dict:
    return {raw: tuple(values) for raw, *values in df.select("raw", *columns).collect()}


def parse_sheet_body(spark, sheet_format, layout: str, body: str):
    files = [(f"sheet{sheet_format.suffix}", "ALD", layout, body)]
    return parse_sheets(table(spark, files, TABLES["sheet_files"]), sheet_format)


def test_clean_cells_trims_unquotes_once_and_normalises_nulls(spark):
    expected = {
        f"{NBSP}ND\t": "ND",
        ' "a ""b"" c " ': 'a "b" c',
        '"""a"""': '"a"',
        '"': '"',
        "na": "na",
        **dict.fromkeys(['" NA"', '""', " ", None]),
    }
    assert dict(clean_cells(cells(spark, expected), ["cell"]).collect()) == expected


def test_parses_usage_rates(spark):
    expected = {
        ".5 - 4%": ("range", Decimal("0.5"), 4),
        "0.25 –2.005 %": ("range", Decimal("0.25"), Decimal("2.01")),
        "100": ("single", 100, 100),
        "NA": ("missing", None, None),
        **dict.fromkeys(["100.001", "1.004-1.001", "1-99999"], ("invalid", None, None)),
        **dict.fromkeys(["1.", "1%\n"], ("invalid", None, None)),
    }
    rates_df = unpivot_usage_rates(cells(spark, expected), ["raw"], ["cell"])
    assert (
        collect_by_raw(rates_df, "status", "rate_min_pct", "rate_max_pct") == expected
    )


def test_parses_measurements(spark):
    expected = {
        "> 199.4": (Decimal("199.4"), "above"),
        "$9.30": (Decimal("9.3"), "exact"),
        ".0000005": (Decimal("0.000001"), "exact"),
        "nd": (None, "not_detected"),
        "AT LAB": (None, "pending"),
        "": (None, "missing"),
        **dict.fromkeys(["n", "$ 1", "-1", "999999.9999995"], (None, "invalid")),
    }
    measurements_df = unpivot_measurements(cells(spark, expected), ["raw"], ["cell"])
    assert collect_by_raw(measurements_df, "value", "status") == expected


def test_parses_densities(spark):
    expected = {
        " -1.00005 ": Decimal("-1.0001"),
        "9.999949999999999999999": Decimal("9.9999"),
        "105e-2": Decimal("1.05"),
        **dict.fromkeys(["0e99", "1e-999999999"], 0),
        **dict.fromkeys(["9.99995", "1e999999999", "1d", "NaN", ".", "1\n"]),
    }
    df = cells(spark, expected)
    assert dict(df.select("raw", parse_density(df.cell)).collect()) == expected


def test_parses_product_labels(spark):
    expected = {
        "Birch Sap Flavor (PG) **": ("Birch Sap", "PG", None, False, True),
        "DX Mead V2 II": ("Mead", None, 2, True, False),
        "Al's Rum & Fig-Haw DX v1234": (
            "Al's Rum & Fig-Haw DX v1234",
            None,
            None,
            False,
            False,
        ),
        "a(b(c)d)": ("a(b d)", "c", None, False, False),
        "DX**Flavor": (None, None, None, True, True),
    }
    parsed_df = parse_product_labels(cells(spark, expected), "cell")
    assert (
        collect_by_raw(parsed_df, "base_name", "qualifier", "version", "dx", "starred")
        == expected
    )


def test_name_key_normalises_names(spark):
    expected = {
        "Pear (Twin) Flavor": "pear twin",
        "RUM&Éclair": "and eclair rum",
        "**": "",
    }
    assert (
        dict(cells(spark, expected).select("raw", name_key("cell")).collect())
        == expected
    )


def test_delimited_cells_follow_quoting_rules(spark):
    body = '\nName,Rate\r\n"a,""b""" c,5"x, NA\r\n\n"open,1\n,,x,surplus'
    parsed_df = parse_sheet_body(spark, DELIMITED, "rates", body)
    assert parsed_df.select("row_no", "name", "use_rate", "category").collect() == [
        (1, 'a,"b" c', '5"x', " NA"),
        (2, "open,1", None, None),
        (3, None, None, "x"),
    ]


def test_detects_tab_delimiter_from_header_and_preserves_commas_in_long_cells(spark):
    long_cell = 'a, "b" ' * 50_000
    body = 'Name\tRate\n"' + long_cell.replace('"', '""') + '"\t1,5'
    parsed_df = parse_sheet_body(spark, DELIMITED, "rates", body)
    assert parsed_df.select("name", "use_rate").collect() == [(long_cell, "1,5")]


def test_markdown_rows_start_after_first_header_separator(spark):
    body = "Prose | here\n---\nName | Note\n:-- | --\r\n"
    body += "A \\| B | \tx | surplus\nno pipe\n- | -\nC |"
    parsed_df = parse_sheet_body(spark, MARKDOWN, "notes", body)
    assert parsed_df.select("row_no", "name", "description").collect() == [
        (1, "A | B", "\tx"),
        (2, "-", "-"),
        (3, "C", None),
    ]


def test_tagged_lists_split_name_and_carrier_tag(spark):
    body = f"{NBSP}Fig   PG \n\nFailed to parse: Haw 10 PG\nSloe\tNF\nPG"
    parsed_df = parse_sheet_body(spark, NAME_LIST, "tagged_list", body)
    assert parsed_df.select("name", "tag", "status").collect() == [
        ("Fig", "PG", "ok"),
        (None, None, "rejected"),
        ("Sloe\tNF", None, "untagged"),
        ("PG", None, "untagged"),
    ]


@pytest.mark.parametrize("sheet_format", [DELIMITED, MARKDOWN, NAME_LIST])
def test_block_read_matches_whole_file_read(spark, partitioned, odd_data, sheet_format):
    expected = row_multiset(
        parse_sheets(read_table(spark, odd_data, "sheet_files"), sheet_format)
    )
    folder = replace(restore_sheets(spark, odd_data), max_whole_bytes=100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        assert row_multiset(folder.read(sheet_format)) == expected


@pytest.mark.parametrize(
    "sheet_format, layout, body, names",
    [
        (
            DELIMITED,
            "rates",
            b"\nName\nA\xff\xe2\x82\r\nB\r",
            ["Name", "A\ufffd\ufffd", "B\r"],
        ),
        (MARKDOWN, "notes", b"-|-\nprose|\n-|-\r\nA\xff|\nB|\r", ["A\ufffd", "B"]),
        (
            NAME_LIST,
            "tagged_list",
            b"A\xff PG\r\n\nB PG\r",
            ["\ufeffA\ufffd", "B PG\r"],
        ),
    ],
)
def test_byte_decoding_is_independent_of_file_size_and_name(
    spark, tmp_path, sheet_format, layout, body, names
):
    # Synthetic input with a byte-order mark, invalid UTF-8 and a trailing bare CR.
    index = [
        (f"{stem}{sheet_format.suffix}", "ALD", layout) for stem in ("sheet", "_sheet")
    ]
    for file_name, *_ in index:
        (tmp_path / file_name).write_bytes(b"\xef\xbb\xbf" + body)
    folder = SheetFolder(
        spark, str(tmp_path), table(spark, index, TABLES["sheet_files"])
    )
    whole_file_rows = sorted(folder.read(sheet_format).collect())
    assert [row.name for row in whole_file_rows] == names * 2
    assert (
        sorted(replace(folder, max_whole_bytes=4).read(sheet_format).collect())
        == whole_file_rows
    )


def test_cleaning_and_casting_allow_predicate_pushdown_and_column_pruning(
    spark, odd_data
):
    plan = get_executed_plan(usage_rate_rollup(spark, odd_data))
    assert "EqualTo(layout,rates)" in plan
    assert (
        "struct<vendor_code:string,layout:string,use_rate:string,category:string>"
        in plan
    )


def test_joined_and_inlined_vocabularies_find_same_ingredients(spark, odd_data):
    rows_df, vocabulary_df = (
        read_table(spark, odd_data, t) for t in ("sheet_rows", "ingredient_terms")
    )
    inlined = row_multiset(find_ingredients(rows_df, ["row_id"], vocabulary_df))
    assert (
        row_multiset(
            find_ingredients(rows_df, ["row_id"], vocabulary_df, max_inline_terms=1)
        )
        == inlined
    )
    assert {row[1] for row in inlined} == {
        "propylene glycol",
        "triacetin",
        "ethanol",
        None,
    }


def test_matches_only_unambiguous_names(spark):
    left = [
        "Fig",
        "Pear (Twin)",
        "Medlor",
        "Quince",
        "Rum & Haw",
        "Haw and Rum",
        "Yuzu",
    ]
    right = ["Fig", "Twin Pear", "Medlar", "Quinces", "Quinze", "Rum Haw And"]
    schema = "k int, name string"
    input_dfs = (
        table(spark, [(1, name) for name in names], schema) for names in (left, right)
    )
    assert set(row_multiset(match_names(*input_dfs, ["k"]).drop("k"))) == {
        ("Fig", "Fig", "exact", None),
        ("Pear (Twin)", "Twin Pear", "normalised", None),
        ("Medlor", "Medlar", "fuzzy", 1),
        *((name, None, "ambiguous", None) for name in left[3:6]),
        *((None, name, "ambiguous", None) for name in right[3:]),
        ("Yuzu", None, "unmatched", None),
    }
