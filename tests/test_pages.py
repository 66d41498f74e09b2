"""Tests for JSON page decoding. The malformed page bodies are synthetic."""

from __future__ import annotations

import json
import shutil
from random import Random

import pytest

from stillroom.session import ALLOW_DUPLICATE_KEYS_CONF, parsing_json
from stillroom.sources import pages as page_source
from stillroom.sources.folders import Folder
from stillroom.sources.page_audit import audit_pages
from stillroom.sources.pages import (
    BadPage,
    Download,
    IncompleteFeed,
    decode_pages,
    parse_pages,
    read_json_pages,
    write_json_pages,
)
from tests.builders import row_multiset, table, write_folder

FILES_SCHEMA = "file_name string, body string"


def decode_values(spark, values, field_type: str) -> dict:
    """Map each raw JSON value to its decoded value in a field of the given type."""
    files_df = table(
        spark, [(value, f'[{{"field": {value}}}]') for value in values], FILES_SCHEMA
    )
    return dict(
        decode_pages(files_df, f"field {field_type}")
        .select("src_file", "field")
        .collect()
    )


def test_string_fields_accept_strings_and_format_numbers_as_plain_decimals(spark):
    expected = {
        '" a\\u00e9\\n"': " aé\n",
        '"1.50"': "1.50",
        "1.50": "1.5",
        "100": "100",
        "100.0": "100",
        "1e2": "100",
        "-1.25E-7": "-0.000000125",
        "1.5e22": "15000000000000000000000",
        "12345678901234567890123": "12345678901234567890123",
        **dict.fromkeys(["null", "true", "[1]", '{"a": "b"}', "1e400"]),
    }
    assert decode_values(spark, expected, "string") == expected


def test_boolean_fields_are_true_unless_empty_string_zero_false_or_null(spark):
    falsy = ["null", "false", "0", "0.0", "-0", "0e0", '""']
    truthy = ["true", "1", "-0.5", '"false"', '"0"', '" "', "[]", "{}"]
    expected = {value: value in truthy for value in falsy + truthy}
    assert decode_values(spark, expected, "boolean") == expected


def test_bigint_fields_accept_only_64_bit_json_integers(spark):
    expected = {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
        '"7"': None,
    }
    assert decode_values(spark, expected, "bigint") == expected


@pytest.mark.parametrize("max_whole_bytes", [0, 1000])
def test_page_must_be_exactly_one_array(spark, monkeypatch, max_whole_bytes):
    monkeypatch.setattr(page_source, "MAX_WHOLE_PAGE_BYTES", max_whole_bytes)
    expected = {
        **dict.fromkeys(["[]", " [1]\n", '[{"a": 1, "a": 2}]']),
        **dict.fromkeys(["null", '"[1]"', '{"error": 1}'], "not_array"),
        **dict.fromkeys(["", "[1", '["a', "[1,]", "['a']", "[NaN]"], "unreadable"),
        **dict.fromkeys(
            ["[1] x", "[1]]", "[1][2]", "[1],[2]", '[1],"end of page"'], "unreadable"
        ),
    }
    pages_df = parse_pages(
        table(spark, [(body, body) for body in expected], FILES_SCHEMA)
    )
    assert dict(pages_df.select("file_name", "fault").collect()) == expected


def test_reading_pages_restores_session_config(spark, tmp_path):
    session = spark.newSession()
    body = '[{"name": "a", "name": "b"}]'
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    write_folder(tmp_path, {"vendors/page1.json": body, "flavors/page1.json": body})
    feeds = Download(session, str(tmp_path)).feeds()
    pages_df = Download(session, str(tmp_path)).pages()
    assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
    assert [row_multiset(feed.records(), "name") for feed in feeds] == [{("b",): 1}] * 2
    assert row_multiset(pages_df, "fault", "records") == {(None, 1): 2}
    with pytest.raises(RuntimeError, match="parsing_json"):
        parse_pages(table(session, [], FILES_SCHEMA))

    first = parsing_json(session)
    second = parsing_json(session)
    for context in (first, second):
        context.__enter__()
    for context, expected in ((first, "true"), (second, "false")):
        context.__exit__(None, None, None)
        assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == expected


@pytest.fixture
def folder(tmp_path) -> str:
    pages = {
        "page1.json": [{"n": 1}],
        "page10.json": {"error": 1},
        "page11.json": [{"n": 11}],
    }
    pages |= {"page2.json": "", "page3.json": [{"n": 3}], "page4.json.tmp": [{"n": 4}]}
    return write_folder(tmp_path / "flavors", pages)


@pytest.mark.parametrize(
    "policy, numbers", [("quarantine", [1, 3, 11]), ("stop", [1, 11])]
)
def test_bad_pages_are_quarantined_or_stop_the_feed(spark, folder, policy, numbers):
    feed = read_json_pages(spark, folder, "n bigint", policy)
    assert sorted(row.n for row in feed.records().collect()) == numbers
    reasons = dict(feed.bad_pages().collect())
    assert reasons == {"page10.json": "not_array", "page2.json": "unreadable"}


@pytest.mark.parametrize("policy, error", [("fail", BadPage), ("ignore", ValueError)])
def test_fail_policy_and_unknown_policy_raise(spark, folder, policy, error):
    with pytest.raises(error):
        read_json_pages(spark, folder, "n bigint", policy)


def test_missing_download_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Download(spark, str(tmp_path / "nowhere")).flavors()


def test_audit_covers_all_expected_pages(spark, folder, tmp_path):
    audit_df = audit_pages(
        Download(spark, str(tmp_path)).pages(), expected_pages=20_001, page_size=1
    )
    assert row_multiset(audit_df, "status") == {
        ("full",): 3,
        ("not_array",): 1,
        ("unreadable",): 1,
        ("missing",): 19_996,
    }


def test_audit_uses_expected_page_count_per_feed(spark, folder, tmp_path):
    audit_df = audit_pages(
        Download(spark, str(tmp_path)).pages(), {"flavors": 12, "vendors": 2}
    )
    assert row_multiset(audit_df.filter("status = 'missing'"), "feed") == {
        ("flavors",): 7,
        ("vendors",): 2,
    }


def edge_case_bodies(rng: Random) -> list[str]:
    """Generate pages with JSON delimiters inside strings, plus truncated and mutated copies."""

    def random_text() -> str:
        return "".join(
            rng.choices(
                ['"', "\\", "\\" * 30, ",", "]", "[", "}", "{", " ", "é🍓"], k=8
            )
        )

    def random_record() -> object:
        return rng.choice(
            [{"text": random_text(), "more": [[random_text(), 1], {"a": None}]}] * 3
            + [random_text(), []]
        )

    values = [[random_record() for _ in range(rng.randrange(8))] for _ in range(40)]
    values += [
        {f"{random_text()}{n}": random_record() for n in range(5)} for _ in range(5)
    ] + [random_text() * 5]
    well_formed = [
        json.dumps(v, indent=rng.choice([None, 3]), ensure_ascii=False) for v in values
    ]
    edit_points = [(body, rng.randrange(len(body))) for body in well_formed * 2]
    mutated = [
        body[:pos] + rng.choice(',]["} ') + body[pos + 1 :] for body, pos in edit_points
    ]
    pad, items = " " * 60, ", ".join(["1"] * 40)
    padded = [
        f"{pad}[{items}]{pad}",
        f"[{pad}]",
        pad,
        f"[{items},{pad}]",
        f"[{pad},{items}]",
    ]
    concatenated = [
        f"[{items},{pad},{items}]",
        f"[{items}],[{items}]",
        f"[{items}][{items}]",
    ]
    return [
        *well_formed,
        *(body[:pos] for body, pos in edit_points),
        *mutated,
        *padded,
        *concatenated,
    ]


def reference_decode(file_name: str, body: str) -> list[tuple]:
    try:
        value = json.loads(body)
    except ValueError:
        return [(file_name, None, None, "unreadable")]
    if not isinstance(value, list):
        return [(file_name, None, None, "not_array")]
    texts = [
        element.get("text") if isinstance(element, dict) else None for element in value
    ]
    return [(file_name, n, text, None) for n, text in enumerate(texts)] or [
        (file_name, None, None, None)
    ]


def test_decoding_is_independent_of_chunk_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(page_source, "MAX_WHOLE_PAGE_BYTES", 23)
    bodies = {
        f"page{n}.json": body for n, body in enumerate(edge_case_bodies(Random(1)))
    }
    expected = {row: 1 for page in bodies.items() for row in reference_decode(*page)}
    folder = write_folder(tmp_path / "flavors", bodies)

    assert row_multiset(read_json_pages(spark, folder, "text string").rows) == expected
    assert (
        row_multiset(
            decode_pages(table(spark, [*bodies.items()], FILES_SCHEMA), "text string")
        )
        == expected
    )
    record_count = (
        Download(spark, str(tmp_path)).pages().agg({"records": "sum"}).first()[0]
    )
    assert record_count == sum(position is not None for _, position, *_ in expected)


def export(spark, output_dir: str, n_records: int) -> None:
    with Folder(spark, output_dir).replacing("flavors") as path:
        write_json_pages(spark.range(n_records), path, ["id"], page_size=2)


def test_detects_export_interrupted_between_renames(spark, tmp_path):
    download = Download(spark, str(tmp_path))
    original_move = Folder.move

    def fail_on_final_rename(self, name: str, new_name: str) -> None:
        if new_name == "flavors":
            raise OSError("made-up power cut")
        original_move(self, name, new_name)

    export(spark, download.folder, 5)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Folder, "move", fail_on_final_rename)
        export(spark, download.folder, 3)
    for read in (download.flavors, download.pages):
        with pytest.raises(IncompleteFeed, match="has not ended"):
            read()

    export(spark, download.folder, 3)
    assert download.flavors().records().count() == 3
    assert download.vendors().records().isEmpty()


def test_rejects_partially_copied_or_concurrently_replaced_export(
    spark, tmp_path, monkeypatch
):
    export(spark, str(tmp_path), 5)
    for missing_file, message in [
        ("page2.json", "has 2 pages"),
        ("_COMPLETE", "has not ended"),
    ]:
        ignore = shutil.ignore_patterns(missing_file)
        partial_copy = shutil.copytree(
            tmp_path / "flavors", tmp_path / f"no {missing_file}", ignore=ignore
        )
        with pytest.raises(IncompleteFeed, match=message):
            read_json_pages(spark, str(partial_copy), "id bigint")

    monkeypatch.setattr(
        page_source, "decode_feed", lambda *_: export(spark, str(tmp_path), 5)
    )
    with pytest.raises(IncompleteFeed, match="exported again"):
        Download(spark, str(tmp_path)).flavors()
