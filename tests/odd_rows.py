"""Small input tables in which the awkward cases are the usual ones.

Everything here is made up for the tests, the corrupted pages and cells included. Values are drawn
from short lists, so that identifiers, names and links collide in every way.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from stillroom.schemas import DELIMITED_LAYOUTS, LAYOUTS
from tests.builders import NOON

NBSP = "\N{NO-BREAK SPACE}"

NAMES = [
    *(
        "Fig",
        "fig",
        " Fig",
        f"Fig{NBSP}",
        "FIG Flavor",
        '"Fig"',
        "Plum",
        "Plums",
        "Sloe",
        "Aloe",
    ),
    *("Twin Pear", "Pear (Twin)", "Twin Per", "Crème Brûlée", "Creme Brulee", "NA"),
    *(
        "Rum & Raisin",
        "Raisin and Rum",
        "Rum",
        "Baker's Rye",
        "Baker",
        "Medlar",
        "Medlor",
    ),
    *(
        "DX Mead II Flavor (PG) **",
        "Mead v12 ((x) y) () v3",
        "DX",
        "***",
        "Flavor",
        "",
        None,
    ),
    *("霧果 🍓 Sorbet", "霧果 🍇 Sorbet", 'Say "Hi" | Bye', "🍓" * 200, "x" * 201),
]
VENDOR_NAMES = [
    "Alder",
    "alder ",
    "Birch",
    "Cedar",
    "Dogwood",
    "Elm",
    "Fir",
    "",
    None,
    "y" * 201,
]
CODES = ["ALD", " ald", "BIR", "CED", "DOG", "🍓" * 5, "", None, "TOOLONG"]
SHEET_CODES = ["ALD", "ALD", "BIR", "CED", "", "a/b %+*"]
VENDOR_SIDS = ["v0"] * 6 + [f"v{n}" for n in range(1, 22)] + ["v1 ", "", None]
DENSITIES = [
    *(
        "1.04",
        "1.0400",
        "0.98765",
        ".98",
        "1.",
        "+1.5",
        " 1.02 ",
        "1.05e0",
        "105E-2",
        "-1.00005",
    ),
    *("9.99994", None, None, None) * 4,
    *("9.99995", "1,04", "n/a", "", "\t1.0", "1e3", "١"),
]
NUMBERS = [
    *(
        "1.04",
        "1.045",
        "1.0449",
        ".98",
        "8.68",
        "$9.30",
        ">199.4",
        "> 74",
        "99.5",
        "200",
        "0",
    ),
    *(
        "ND",
        "nd",
        f"{NBSP}At Lab",
        "NA",
        "",
        '"1.1"',
        "1.",
        "-1",
        "1e2",
        "999999.9999995",
        None,
    ),
]
RATES = [
    *(
        ".5-5%",
        "0.25 –2.00%",
        "1%",
        "1 - 3 %",
        "2",
        "0.005-0.015",
        "100",
        " 2-2% ",
        '"1-2%"',
    ),
    *(
        "100.001",
        "3-1%",
        "1.004-1.001",
        "1-2-3%",
        "1,5%",
        "1%%",
        "12345-2",
        "NA",
        "",
        None,
    ),
]
DESCRIPTIONS = [
    "Propylene Glycol andTriacetin with NATURAL & Artifical notes.",
    "Alcohol, ethanol and artificial things. Try it with fig, or Twin  Pear!",
    '"Goes with ""Plum"" and rum & raisin, not with plums or figs."',
    "Sloe\r\nsloe | crème brûlée, Baker's rye",
    *("Medlar", "", "NA", None),
]
TEXTS = [
    *("0123", "123", "65E17", "Fruit", "fruit\t", "none"),
    *('""', '"', '" a ""b"" "', "NA", "", None),
]
TERMS = [
    ("propylene glycol", "propylene glycol"),
    ("Triacetin", "triacetin"),
    ("ethanol", "ethanol"),
    ("alcohol", "ethanol"),
    ("a.c", "never as a pattern"),
]
BAD_BODIES = [
    *("", " ", "[]", "null", '{"error": 429}', "<html></html>"),
    *('[{"name": "Fig"}', "[1] x", "[1]]"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """The rows of every input table."""
    rng = Random(seed)
    return {
        **generate_edge_case_catalog(rng),
        "flavor_feed": _with_positions(rng, [_flavor_record(rng) for _ in range(400)]),
        "vendor_feed": _with_positions(rng, _vendor_records(rng)),
        "feed_pages": _pages(rng),
        "sheet_rows": [_sheet_row(rng, row_id) for row_id in range(500)],
        "sheet_files": _sheet_files(rng),
        "vendor_directory": [
            (
                rng.choice(VENDOR_NAMES),
                code,
                rng.choice([None, "", " a.example", "b.example"]),
            )
            for code in [*CODES, "ALD", "BIR ", "ONLY"]
        ],
        "ingredient_terms": TERMS,
    }


def generate_edge_case_catalog(rng: Random) -> dict[str, list]:
    densities = [
        None,
        *map(Decimal, ("1.0400", "1.0401", "1.0450", "0.9877", "9.9999", "-1.0001")),
    ]
    flavor_ids = [2**32 + 2 * n for n in range(160)]
    suppliers = [1, 1, 2, 2, 2, 3, 4, 7]
    return {
        "vendor": [
            (n, rng.choice(VENDOR_NAMES), "old", rng.choice(CODES))
            for n in range(1, 19)
        ],
        "vendor_identifier": [(1, 2, "v0"), (2, 4, "ALD")]
        + [
            (rng.randint(1, 21), rng.choice(suppliers), f"v{rng.randrange(16)}")
            for _ in range(30)
        ],
        "flavor": [
            (
                n,
                rng.choice([1, 1, 1, 2, 3, 4, 40]),
                rng.choice(NAMES),
                "old",
                rng.choice(densities),
            )
            for n in flavor_ids[:150]
        ],
        "flavor_identifier": [(flavor_ids[0], 4, "ALD:fig")] * 2
        + [
            (rng.choice(flavor_ids), rng.choice(suppliers), _sid(rng))
            for _ in range(500)
        ],
    }


def _sid(rng: Random) -> str:
    return f"f{rng.randrange(450)}{rng.choice(['', ' '])}"


def _flavor_record(rng: Random) -> dict:
    return {
        "mix_sid": rng.choice([_sid(rng)] * 30 + [None]),
        "name": rng.choice(NAMES),
        "slug": rng.choice(["old", "new", "", None] * 8 + ["s" * 201]),
        "density": rng.choice(DENSITIES),
        "confirmed": rng.choice([True] * 15 + [False, None]),
        "rejected": rng.choice([False, None] * 8 + [True]),
        "vendor": rng.choice([{"mix_sid": rng.choice(VENDOR_SIDS)}] * 30 + [None]),
    }


def _vendor_records(rng: Random) -> list[dict]:
    return [
        {
            "id": rng.choice([None, *range(10, 40)]),
            "mix_sid": rng.choice(VENDOR_SIDS),
            "name": rng.choice(VENDOR_NAMES[:3] * 3 + VENDOR_NAMES),
            "slug": rng.choice(["old", "new", None]),
            "abbreviation": rng.choice(CODES[:3] * 3 + CODES),
        }
        for _ in range(60)
    ]


def _random_timestamps(rng: Random) -> dict:
    fetched_at = NOON + timedelta(minutes=30 * rng.randrange(20, 40))
    return {
        "fetched_at": fetched_at,
        "landed_at": fetched_at
        + timedelta(minutes=rng.choice([0, 10, 11, 24 * 60, 30 * 60])),
    }


def _with_positions(rng: Random, records: list[dict]) -> list[dict]:
    return [
        {
            **record,
            **_random_timestamps(rng),
            "src_file": f"page{n % 12 + 1}.json",
            "src_pos": n // 12,
        }
        for n, record in enumerate(records)
    ]


def _maybe_corrupt_record(rng: Random, record: dict) -> object:
    """Mostly the record itself, else with a field of another type, without one, or no object."""
    field = rng.choice([*record, "Name", "extra"])
    other = rng.choice(
        [0, 1, 1.5, 12.0, "", "0", "false", True, False, [], {"mix_sid": 7}]
    )
    without = {name: value for name, value in record.items() if name != field}
    return rng.choice(
        [record] * 12 + [{**record, field: other}] * 5 + [without, None, 7, {}]
    )


def _pages(rng: Random) -> list[dict]:
    def body(records: list[dict]) -> str:
        elements = [_maybe_corrupt_record(rng, record) for record in records]
        return json.dumps(
            elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    sizes = {"page1.json": 99, "page2.json": 40, "page10.json": 101, "page40.json": 100}
    strays = [
        "page2.json.tmp",
        "page03.json",
        "_a.json",
        "é %41+.json",
        "old/a.json",
        "a=b/c.json",
    ]
    bodies = {
        f"flavors/{name}": body([_flavor_record(rng) for _ in range(size)])
        for name, size in (sizes | dict.fromkeys(strays, 4)).items()
    }
    bodies |= {
        f"flavors/page{n}.json": bad for n, bad in enumerate(BAD_BODIES, start=21)
    }
    bodies |= {
        "vendors/page2.json": body(_vendor_records(rng)),
        "other/page1.json": "[1]",
    }
    return [
        {"file_path": path, "body": text, **_random_timestamps(rng)}
        for path, text in bodies.items()
    ]


def _cell(rng: Random, column: str) -> str | None:
    if (
        column in ("flash_point", "specific_gravity", "weight_per_gallon")
        or "ppm" in column
    ):
        return rng.choice(NUMBERS)
    pools = {
        "name": NAMES,
        "use_rate": RATES,
        "starting_rate": RATES,
        "description": DESCRIPTIONS,
    }
    return rng.choice(pools.get(column, TEXTS))


def _sheet_row(rng: Random, row_id: int) -> dict:
    layout = rng.choice([*LAYOUTS, "unknown"])
    cells = {
        column: _cell(rng, column) for column in LAYOUTS.get(layout, LAYOUTS["lab"])
    }
    return {
        "row_id": 3 * row_id,
        "vendor_code": rng.choice(SHEET_CODES),
        "layout": layout,
        **cells,
    }


def _sheet_files(rng: Random) -> list[tuple]:
    def text(lines: list[str]) -> str:
        end = rng.choice(["\n", "\r\n", "\n\n"])
        return end.join(lines) + rng.choice(["", end])

    def quoted(cell: str) -> str:
        escaped = '"' + cell.replace('"', '""')
        return rng.choice(
            [cell, cell, escaped + '"', escaped + '"', escaped + '" tail"', escaped]
        )

    files = [
        ("empty.csv", "ALD", "sku", ""),
        ("prose.md", "ALD", "lab", "a | b\nno rule"),
    ]
    files += [
        ("lone.csv.md", "ALD", "sku", "-|-\nFig|1"),
        ("odd.csv", "ALD", "unknown", "a\nb"),
    ]
    for n, layout in enumerate([*LAYOUTS] * 3):
        code, own = rng.choice(SHEET_CODES), LAYOUTS[layout]
        widths = [rng.randint(1, 12) for _ in range(14)]
        rows = [
            [_cell(rng, c) or "" for c in (*own, "extra")[:width]] for width in widths
        ]
        piped = [" | ".join(cell.replace("|", "\\|") for cell in row) for row in rows]
        markdown = text(
            ["Prose | with a pipe", "---", "A | B", ":-- | --:", *piped, "--- | ---"]
        )
        if layout in DELIMITED_LAYOUTS:
            separator = rng.choice(",\t")
            lines = [
                separator.join(map(quoted, row)) for row in [["A", "B"], *rows, rows[0]]
            ]
            files.append((f"sheet {n}.csv", code, layout, text(["", *lines])))
            files += [(f"sheet {n}.csv.md", code, layout, markdown)] * (n % 3 > 0)
        else:
            files.append((f"_sheet{n}.md", code, layout, markdown))
    files.append(("same.csv", "BIR", "rates", "h\nFig,NA\n"))
    files.append(("same.csv.md", "BIR", "rates", "-|-\nFig |"))
    for n, layout in enumerate(["list", "tagged_list"] * 2):
        tags = ["", " PG", "    NF", "\tPG", " pg"]
        lines = [
            f"{name or ''}{rng.choice(tags)}"
            for name in [*NAMES, "Failed to parse: Fig"]
        ]
        files.append((f"scrape{n}.X", rng.choice(CODES[:5]), layout, text(lines)))
    return files
