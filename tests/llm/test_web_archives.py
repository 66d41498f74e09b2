"""Test WARC round trips and corruption detection. All pages and corruption are synthetic."""

from __future__ import annotations

import hashlib
import io
import struct
from random import Random

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from stillroom.llm import warc_format
from stillroom.llm.corpus import SCHEMAS
from stillroom.llm.queries import archive_pages
from stillroom.llm.queries_sql import ARCHIVE_PAGES
from stillroom.llm.warc_format import (
    FrameReader,
    InvalidArchive,
    format_record,
    parse_record,
)
from stillroom.llm.web_archives import extract_page_id, read_archives, write_archives
from tests.builders import read_rows, row_multiset, table
from tests.comparison import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_extra_columns, write_corpus

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-03-04T00:00:00Z",
}
RECORD = format_record(FIELDS, b"hello")
RESPONSE = ("response", None)


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_archived_pages_match_sql_and_python_references(
    spark, partitioned, sample, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        None,
        *["é" * 500] * 200,
        *["x" * 999] * 2,
        *[prose(1, 400)] * 2,
    ]
    pages = read_rows(sample, "pages") + [
        (-n, None, html) for n, html in enumerate(bodies, 1)
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    result_df = archive_pages(spark, data_dir, str(tmp_path / "an archive"))
    expected = duckdb.read_parquet(f"{data_dir}/pages.parquet").query(
        "pages", ARCHIVE_PAGES
    )
    assert_same_table(result_df.toArrow(), expected.to_arrow_table())
    payloads = {
        p["page_id"]: (p["html"] or "").encode() for p in read_rows(data_dir, "pages")
    }
    for row in result_df.collect():
        payload = payloads[row.page_id]
        max_id = max(page_id for page_id, other in payloads.items() if other == payload)
        kind = (
            ("revisit", max_id)
            if len(payload) >= 1000 and max_id > row.page_id
            else RESPONSE
        )
        assert row[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    magic_bytes = {
        path.read_bytes()[:4] for path in (tmp_path / "an archive").iterdir()
    }
    assert magic_bytes == {struct.pack("<I", warc_format.DICTIONARY_MAGIC)}


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    long_text = prose(1, 200_000)
    fake_header = "\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [
        (1, "http://a.example/é\r\nX: y", fake_header),
        (2, None, long_text),
        (3, "", None),
    ]
    df = table(
        spark,
        [*pages, pages[1], (3, "", "loses"), (None, "", "no id")],
        SCHEMAS["pages"],
    )
    path = str(tmp_path / "archive")
    assert (
        write_archives(with_extra_columns(df, "payload", "key", "original"), path) == 3
    )
    records_df = read_archives(spark, path).select(
        extract_page_id("record_id"), "target_uri", "payload"
    )
    assert sorted(records_df.collect()) == [
        (1, "http://a.example/%C3%A9%0D%0AX:%20y", fake_header.encode()),
        (2, "about:blank", long_text.encode()),
        (3, "about:blank", b""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(df, path)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archive_pages(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_decodes_frames_with_raw_or_compressed_dictionary(store):
    contents = [
        format_record(FIELDS, Random(n).randbytes(9 * n * n)) for n in range(60)
    ]
    dictionary = zstandard.train_dictionary(2000, contents, k=64, d=8)
    frames = list(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, contents)
    )
    dict_frame = build_skippable_frame(
        warc_format.DICTIONARY_MAGIC, store(dictionary.as_bytes())
    )
    file = dict_frame + build_skippable_frame(0x184D2A50, bytes(20_000)).join(frames)

    reader = FrameReader(io.BytesIO(file))
    assert [(reader.offset, data) for data in reader] == [
        *zip(map(file.index, frames), contents)
    ]
    with pytest.raises(InvalidArchive, match="cannot be decoded"):
        list(FrameReader(io.BytesIO(frames[0])))
    for size in (3, 20, len(dict_frame) + 5, len(file) - 1):
        with pytest.raises(InvalidArchive, match="ends inside"):
            list(FrameReader(io.BytesIO(file[:size])))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "WARC version"),
        (b"WARC-Date", b"WARC-Time", "warc-date is missing"),
        (b"2024-03-04T", b"4 March ", "warc-date is malformed"),
        (b"WARC-Type: ", b"WARC-Type ", "not a field"),
        (b"Length: 5", b"Length: -5", "content-length is malformed"),
        (b"Length: 5", b"Length: 4", "stated 4 bytes"),
        (b"Length: 5", b"Length: 6", "stated 6 bytes"),
        (RECORD, RECORD * 2, "stated 5 bytes"),
        (b"hello", b"jello", "does not match"),
        (b"sha1:", b"sha1:!", "digest is malformed"),
        (b"resource", b"revisit", "warc-profile is missing"),
    ],
)
def test_rejects_malformed_records(old, new, complaint):
    with pytest.raises(InvalidArchive, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_parses_folded_repeated_and_mixed_case_headers():
    record = parse_record(
        RECORD.replace(b"WARC-Type", b"X: a\r\n\tb\r\nx: c\r\nwarc-TYPE")
    )
    assert (record.fields["x"], record.fields["warc-type"]) == ("a b, c", "resource")


def test_reads_hidden_and_nested_files(spark, tmp_path):
    names = ["a.warc.zst", "_b.warc.zst", ".c.warc.zst", "_old/k=v/d.warc.zst"]
    (tmp_path / "_old/k=v").mkdir(parents=True)
    for name in names:
        (tmp_path / name).write_bytes(zstandard.compress(RECORD))
    assert row_multiset(read_archives(spark, str(tmp_path)), "file_name") == {
        (n,): 1 for n in names
    }


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid, corrupt = map(
        zstandard.compress, (RECORD, RECORD.replace(b"hello", b"jello"))
    )
    (tmp_path / "crawl.warc.zst").write_bytes(corrupt + valid + valid[:-9])
    records_df = read_archives(spark, str(tmp_path), strict=False)
    assert set(row_multiset(records_df, "offset", "payload", "error")) == {
        (0, None, "The content does not match its warc-block-digest."),
        (len(corrupt), b"hello", None),
        (len(corrupt + valid), None, "The file ends inside a frame."),
    }
    with pytest.raises(PythonException, match="crawl.warc.zst, offset 0"):
        read_archives(spark, str(tmp_path)).collect()
