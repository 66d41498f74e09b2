"""Read and write web pages as folders of Zstandard-compressed WARC files.

Files are streamed one record at a time, so a task's memory use does not depend on file size.
"""

from __future__ import annotations

import io
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    substring,
    when,
)

from stillroom.llm import warc_format
from stillroom.llm.corpus import deduplicate_by_key, sanitize_text
from stillroom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    slice_batches,
)
from stillroom.llm.warc_format import FrameReader, InvalidArchive
from stillroom.operators.keys import skew_safe_join
from stillroom.scratch import materialize
from stillroom.sources.folders import Folder
from stillroom.sources.listing import list_files
from stillroom.sources.output_folders import output_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Output columns copied verbatim from WARC header fields.
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# The dictionary is trained on the leading bytes of a sample of pages. It only affects file size.
_SAMPLE_PAGES = 512
_SAMPLE_BYTES = 4096
_DICTIONARY_BYTES = 32 << 10


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per page to a new folder and return the record count.

    The payload is UTF-8 encoded ``html`` (empty if null), and a null ``url`` becomes
    ``about:blank``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    highest ``page_id`` is stored as a response and the others as revisits of it. Rows are
    deduplicated by ``page_id``, keeping the lowest ``html``; rows with a null ``page_id`` are
    dropped. Empty input produces an empty folder. Other columns are ignored, and each task holds
    a few copies of one page in memory at a time.
    """
    spark = pages.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(path)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = deduplicate_by_key(pages, "page_id", "html").select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(payloads, timestamp)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        first_row = next(rows, None)
        if first_row is None:
            return
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        with folder.create(
            f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        ) as stream:
            stream.write(
                warc_format.build_dictionary_frame(dictionary) if dictionary else b""
            )
            for n_records, row in enumerate(chain([first_row], rows), 1):
                stream.write(compressor.compress(_format_page_record(timestamp, **row)))
        yield {"n_records": [n_records]}

    marked_payloads = _mark_revisits(payloads, min_revisit_bytes)
    with output_folder(spark, path) as folder:
        record_counts = map_partitions(
            marked_payloads, write_partition, pa.schema({"n_records": pa.int64()})
        )
        return record_counts.agg(F.sum("n_records")).first()[0] or 0


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all ``.warc.zst`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``payload_digest`` is the hex-encoded SHA-1. A revisit has a null ``payload`` but carries the
    size and digest of the referenced payload. An invalid record raises an error if ``strict``;
    otherwise it produces a row with its file name, offset and ``error``. If a frame cannot be
    decoded, the remaining records in that file cannot be located.
    """
    listing = list_files(spark, path, "*.warc.zst", recursive=True)
    uri = listing.uri

    def read_files(batches: Batches) -> Iterator[Columns]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                yield from _batch_rows(
                    _read_file(name, io.BufferedReader(stream, 1 << 20), strict)
                )

    file_names = listing.files.select("file_name").repartition(listing.tasks)
    return map_partitions(file_names, read_files, RECORD_SCHEMA)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record ID written by ``write_archives``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _mark_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page ID for each revisit, grouping by digest instead of full payload."""
    # Small payloads get a unique key rather than null, which would become a hot key.
    digest = when(octet_length("payload") >= min_bytes, sha2("payload", 256))
    keyed = payloads.withColumn("key", coalesce(digest, col("page_id").cast("string")))
    groups = keyed.groupBy("key").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    originals = materialize(groups.filter(col("n") > 1).drop("n"))
    original_id = nullif(col("original"), col("page_id"))
    return (
        skew_safe_join(keyed, originals, ["key"])
        .withColumn("original", original_id)
        .drop("key")
    )


def _format_page_record(
    timestamp: str, page_id: int, url: str, payload: bytes, original: int | None = None
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": warc_format.compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return warc_format.format_record(fields | revisit_fields, http_header)


def _train_dictionary(payloads: DataFrame, timestamp: str) -> bytes | None:
    """Train a Zstandard dictionary on sample pages, or return None if there are too few."""
    truncated_cols = {
        name: substring(name, 1, _SAMPLE_BYTES) for name in ("url", "payload")
    }
    sample = payloads.withColumns(truncated_cols).take(_SAMPLE_PAGES)
    records = [_format_page_record(timestamp, *row) for row in sample]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _read_file(
    file_name: str, stream: io.BufferedReader, strict: bool
) -> Iterator[dict]:
    reader = FrameReader(stream)

    def handle_invalid_record(error: InvalidArchive) -> dict:
        if strict:
            raise InvalidArchive(
                f"{file_name}, offset {reader.offset}: {error}"
            ) from error
        return {"file_name": file_name, "offset": reader.offset, "error": str(error)}

    frames = iter(reader)
    while True:
        try:
            content = next(frames, None)
            if content is None:
                return
            record = warc_format.parse_record(content)
        except InvalidArchive as error:
            yield handle_invalid_record(error)
        else:
            field_values = {
                column: record.fields.get(field)
                for column, field in _FIELD_COLUMNS.items()
            }
            yield {
                "file_name": file_name,
                "offset": reader.offset,
                **field_values,
                **record._asdict(),
            }


def _batch_rows(rows: Iterator[dict]) -> Iterator[Columns]:
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            batch_bytes += len(row.get("payload") or b"") + 1024
            if batch_bytes >= SLICE_BYTES:
                break
        yield {name: [row.get(name) for row in batch] for name in RECORD_SCHEMA.names}
