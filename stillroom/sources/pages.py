"""Read and write paginated feeds, where each page is a file holding one JSON array of records.

Spark's JSON reader does not expose array positions, and returns a row of nulls for both an error
object and a truncated file. Parsing each page as a variant preserves positions and distinguishes
these cases.

Results do not depend on page size. Large pages are first split into top-level elements: files in
parallel tasks (``json_pieces``), and bodies stored in a table by a streaming parser.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    from_json,
    get,
    lit,
    ltrim,
    max_by,
    octet_length,
    posexplode_outer,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from stillroom.functions.json_values import as_flag, as_integer, as_text
from stillroom.functions.rules import first_matching_label
from stillroom.operators.keys import union_by_name, drop_nulls
from stillroom.operators.numbering import assign_ids
from stillroom.schemas import FEEDS, PAGE_SIZE
from stillroom.scratch import materialize
from stillroom.session import ALLOW_DUPLICATE_KEYS_CONF, parsing_json, run_concurrently
from stillroom.sources.files import write_files
from stillroom.sources.folders import Folder
from stillroom.sources.json_pieces import cut_pieces, read_pieces
from stillroom.sources.listing import Listing, list_files

PAGE_PATTERN = "*.json"
PAGE_PREFIX = "page"

# Maximum size of a page parsed without splitting. Spark limits an encoded variant to 128 MiB.
MAX_WHOLE_PAGE_BYTES = 8 * 1024 * 1024

# Marker files written before and after an export's pages. The second stores the page count.
STARTED_MARK = "_STARTED"
COMPLETE_MARK = "_COMPLETE"

# Read schemas for feed records. Density stays a string until it is validated.
FLAVOR_RECORD = (
    "mix_sid string, name string, slug string, density string, confirmed boolean, "
    "rejected boolean, vendor struct<mix_sid: string>"
)
VENDOR_RECORD = (
    "id bigint, mix_sid string, name string, slug string, abbreviation string"
)

# Page fault codes: the page is not a single complete JSON value, or the value is not an array.
UNREADABLE = "unreadable"
NOT_ARRAY = "not_array"

BAD_FILE_POLICIES = ("quarantine", "stop", "fail")
BadFilePolicy = Literal["quarantine", "stop", "fail"]

_END_MARK = f"end of page {uuid.uuid4().hex}"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_DECODERS = {
    StringType(): as_text,
    LongType(): as_integer,
    BooleanType(): as_flag,
    VariantType(): lambda value: value,
}


class BadPage(ValueError):
    """Raised under the ``fail`` policy when a page is not a single complete JSON array."""


class IncompleteFeed(RuntimeError):
    """Raised when a feed's export is still running, was interrupted or is missing pages."""


@dataclass(frozen=True)
class Feed:
    """Decoded pages: one row per record, plus a null-``src_pos`` row per page without records."""

    rows: DataFrame

    def records(self) -> DataFrame:
        return drop_nulls(self.rows, ["src_pos"]).drop("fault")

    def bad_pages(self) -> DataFrame:
        return drop_nulls(self.rows, ["fault"]).select(
            "src_file", col("fault").alias("reason")
        )

    def pages(self) -> DataFrame:
        """Return each page's ``fault``, if any, and its record count as ``records``."""
        return self.rows.groupBy("src_file", "fault").agg(
            count("src_pos").alias("records")
        )


@dataclass(frozen=True)
class Download:
    """A download folder with one subfolder of pages per feed.

    A missing subfolder is treated as an empty feed unless an export to it is pending.
    """

    spark: SparkSession
    folder: str

    def has(self, feed: str) -> bool:
        root = Folder(self.spark, self.folder)
        if not root.exists():
            raise FileNotFoundError(f"No download in {self.folder}")
        if root.awaits(feed):
            raise IncompleteFeed(f"The export of {feed} to {self.folder} has not ended")
        return root.has(feed)

    def pages(self) -> DataFrame:
        """Return each page's ``feed`` and ``file_name`` with its ``fault`` or ``records`` count."""

        def parse_feed(feed: str) -> DataFrame:
            listing = self.has(feed) and list_pages(self.spark, f"{self.folder}/{feed}")
            return parse_files(listing or Listing.empty(self.spark)).withColumn(
                "feed", lit(feed)
            )

        record_count = F.sum(array_size("elements")).cast("int").alias("records")
        with parsing_json(self.spark):
            chunks = union_by_name(
                run_concurrently(
                    self.spark, *(partial(parse_feed, feed) for feed in FEEDS)
                )
            )
            return materialize(
                chunks.groupBy("feed", "file_name", "fault").agg(record_count)
            )

    def read(
        self, feed: str, schema: str, on_bad_file: BadFilePolicy = "quarantine"
    ) -> Feed:
        if not self.has(feed):
            return decode_feed(Listing.empty(self.spark), schema, on_bad_file)
        return read_json_pages(self.spark, f"{self.folder}/{feed}", schema, on_bad_file)

    def flavors(self, on_bad_file: BadFilePolicy = "quarantine") -> Feed:
        return self.read("flavors", FLAVOR_RECORD, on_bad_file)

    def vendors(self, on_bad_file: BadFilePolicy = "quarantine") -> Feed:
        return self.read("vendors", VENDOR_RECORD, on_bad_file)

    def feeds(self, on_bad_file: BadFilePolicy = "quarantine") -> list[Feed]:
        """Decode the vendor and flavor feeds concurrently and return them in that order."""
        return run_concurrently(
            self.spark,
            lambda: self.vendors(on_bad_file),
            lambda: self.flavors(on_bad_file),
        )


def get_bad_pages(vendors: Feed, flavors: Feed) -> DataFrame:
    """Return the malformed pages of both feeds, each with its ``feed`` and ``reason``."""
    feeds = {"vendors": vendors, "flavors": flavors}
    return union_by_name(
        feed.bad_pages().withColumn("feed", lit(name)) for name, feed in feeds.items()
    )


def parse_pages(files: DataFrame) -> DataFrame:
    """Replace each ``body`` with its array ``elements``, or with a ``fault`` if it is invalid.

    The parsers stop after the first value and would accept trailing garbage. To detect it, the
    body is wrapped in an array with a random sentinel, which is the second element only if the
    body is a single value. Large bodies are parsed as one variant per element, never as a whole.

    If the session is not from ``build_session``, build and run the query inside ``parsing_json``.
    """
    if files.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"Parse pages within parsing_json, or set {ALLOW_DUPLICATE_KEYS_CONF}."
        )
    wrapped_body = concat(lit("["), "body", lit(f',"{_END_MARK}"]'))
    is_small = octet_length("body") <= MAX_WHOLE_PAGE_BYTES
    sentinel = when(is_small, try_variant_get("_json", "$[1]", "string")).otherwise(
        get(from_json(wrapped_body, "array<string>", _STRICT_JSON), 1)
    )
    elements = when(
        is_small, try_variant_get("_json", "$[0]", "array<variant>")
    ).otherwise(from_json("body", "array<variant>", _STRICT_JSON))
    is_array = when(
        sentinel == _END_MARK, ltrim("body", lit(" \t\r\n")).startswith("[")
    )
    fault_rules = {NOT_ARRAY: ~col("_is_array"), UNREADABLE: col("elements").isNull()}
    return (
        files.withColumn("_json", when(is_small, try_parse_json(wrapped_body)))
        .withColumn("_is_array", is_array)
        .withColumn("elements", when(col("_is_array"), elements))
        .withColumn("fault", first_matching_label(fault_rules, otherwise=None))
        .drop("body", "_json", "_is_array")
    )


def parse_files(listing: Listing) -> DataFrame:
    """Apply ``parse_pages`` to a listing. Large pages give a row per chunk, offset by ``first_pos``.

    Chunks are parsed twice because all of a page's chunks must be valid before any emits records.
    """
    small_pages = parse_pages(listing.bodies(MAX_WHOLE_PAGE_BYTES)).withColumn(
        "first_pos", lit(0)
    )
    if listing.largest_bytes <= MAX_WHOLE_PAGE_BYTES:
        return small_pages
    parsed_chunks = parse_pages(
        read_pieces(listing, cut_pieces(listing, MAX_WHOLE_PAGE_BYTES))
    )
    chunk_stats = parsed_chunks.withColumn("records", array_size("elements")).drop(
        "elements"
    )
    page_window = Window.partitionBy("file_name")
    first_pos = F.sum("records").over(page_window.orderBy("start")) - col("records")
    page_fault = max_by("fault", col("fault") == UNREADABLE).over(page_window)
    chunks = materialize(
        chunk_stats.withColumns(
            {"fault": page_fault, "first_pos": first_pos.cast("int")}
        )
    )
    valid_chunks = parse_pages(
        read_pieces(listing, chunks.filter(col("fault").isNull()))
    )
    bad_pages = drop_nulls(chunks, ["fault"]).filter(col("start") == 0)
    return union_by_name([small_pages, valid_chunks, bad_pages]).select(
        small_pages.columns
    )


def decode_pages(
    files: DataFrame | Listing, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode pages into ``Feed`` rows with the ``schema`` fields and the input columns in ``keep``.

    ``files`` is a listing or a DataFrame with ``file_name`` and ``body``. JSON type mismatches
    become null, except that numbers can be read as strings and any value as a boolean.
    """
    if isinstance(files, Listing):
        parsed = parse_files(files)
    else:
        parsed = parse_pages(files).withColumn("first_pos", lit(0))
    elements = parsed.select("*", posexplode_outer("elements").alias("pos", "element"))
    return elements.select(
        col("file_name").alias("src_file"),
        (col("first_pos") + col("pos")).alias("src_pos"),
        *_decode_fields(StructType.fromDDL(schema), "$"),
        "fault",
        *keep,
    )


def decode_feed(
    files: Listing, schema: str, on_bad_file: BadFilePolicy = "quarantine"
) -> Feed:
    """Decode page files and materialize the result for reuse.

    ``quarantine`` reports bad pages separately, ``stop`` also skips every page whose name sorts
    after the first unreadable one, and ``fail`` raises ``BadPage``.
    """
    if on_bad_file not in BAD_FILE_POLICIES:
        raise ValueError(
            f"on_bad_file must be one of {BAD_FILE_POLICIES}: {on_bad_file!r}"
        )
    with parsing_json(files.files.sparkSession):
        feed = Feed(materialize(decode_pages(files, schema)))
    if on_bad_file == "stop":
        return take_until_unreadable(feed)
    if on_bad_file == "fail" and (
        first_bad_page := feed.bad_pages().orderBy("src_file").first()
    ):
        raise BadPage(f"{first_bad_page.src_file}: {first_bad_page.reason}")
    return feed


def take_until_unreadable(feed: Feed) -> Feed:
    """Keep pages up to and including the first unreadable one, in file name order."""
    cutoff_file = (
        feed.rows.filter(col("fault") == UNREADABLE).agg(F.min("src_file")).first()[0]
    )
    return (
        feed
        if cutoff_file is None
        else Feed(feed.rows.filter(col("src_file") <= cutoff_file))
    )


def list_pages(spark: SparkSession, path: str) -> Listing:
    """List the pages at ``path``, which may be a folder or a single file.

    Raises ``IncompleteFeed`` if an exported folder has no completion marker or its page count
    does not match the marker.
    """
    marker = _read_export_marker(Folder(spark, path))
    listing = list_files(spark, path, PAGE_PATTERN)
    if marker and marker["pages"] != listing.count:
        raise IncompleteFeed(
            f"{path} has {listing.count} pages, but {marker['pages']} were exported"
        )
    return listing


def read_json_pages(
    spark: SparkSession,
    path: str,
    schema: str,
    on_bad_file: BadFilePolicy = "quarantine",
) -> Feed:
    """Decode the pages at ``path``. Raise ``IncompleteFeed`` if re-exported mid-read."""
    folder = Folder(spark, path)
    marker = _read_export_marker(folder)
    feed = decode_feed(list_pages(spark, path), schema, on_bad_file)
    if _read_export_marker(folder) != marker:
        raise IncompleteFeed(f"{path} was exported again while it was being read")
    return feed


def write_json_pages(
    records: DataFrame, path: str, order_by: Sequence[str], page_size: int = PAGE_SIZE
) -> None:
    """Write sorted records to a new folder as ``page1.json``, ``page2.json`` and so on.

    Only the last page can be partial. Readers reject the folder until all pages are written.
    """
    folder = Folder(records.sparkSession, path)
    folder.add_text(STARTED_MARK, "")
    record_json = to_json(struct(*records.columns), {"ignoreNullFields": "false"})
    numbered_records = assign_ids(records, order_by, start=0, column="_number").select(
        expr(f"_number div {page_size} + 1").alias("page"),
        struct("_number", record_json.alias("json")).alias("record"),
    )
    joined_json = array_join(sort_array(collect_list("record"))["json"], ",")
    pages = numbered_records.groupBy("page").agg(
        concat(lit("["), joined_json, lit("]")).alias("body")
    )
    file_path = format_string(f"{PAGE_PREFIX}%d.json", "page")
    write_pages = partial(write_files, pages.withColumn("file_path", file_path), path)
    _, record_count = run_concurrently(
        records.sparkSession, write_pages, numbered_records.count
    )
    marker = {
        "export": uuid.uuid4().hex,
        "pages": -(-record_count // page_size),
        "records": record_count,
    }
    folder.add_text(COMPLETE_MARK, json.dumps(marker))


def page_number(file_name: Column | str, prefix: str = PAGE_PREFIX) -> Column:
    """Extract N from ``<prefix>N.json``, or return null if the name does not match."""
    pattern = rf"\A\Q{prefix}\E([1-9][0-9]{{0,7}})\.json\z"
    return regexp_extract(file_name, pattern, 1).try_cast("bigint")


def _read_export_marker(folder: Folder) -> dict | None:
    """Return the completion marker's metadata, or None if the folder is not an export."""
    if folder.has(COMPLETE_MARK):
        return json.loads(folder.read_text(COMPLETE_MARK))
    if folder.has(STARTED_MARK):
        raise IncompleteFeed(f"The export to {folder.path} has not ended")
    return None


def _decode_fields(fields: StructType, path: str) -> list[Column]:
    return [
        _decode(field.dataType, f"{path}.{field.name}").alias(field.name)
        for field in fields
    ]


def _decode(data_type: DataType, path: str) -> Column:
    if isinstance(data_type, StructType):
        return struct(_decode_fields(data_type, path))
    return _DECODERS[data_type](try_variant_get("element", path, "variant"))
