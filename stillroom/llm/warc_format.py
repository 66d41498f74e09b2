"""Parse and serialize WARC records and their framing in ``.warc.zst`` files.

A file may begin with a skippable frame that contains a Zstandard dictionary, optionally
compressed. Each record is stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers for skippable frames and for the dictionary frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# Supported WARC versions, and the header fields required in every record.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

MAX_DICTIONARY_BYTES = 32 << 20
# Spark's size limit for a single value.
MAX_RECORD_BYTES = 1 << 31

_BLANK_LINE = b"\r\n\r\n"
_FRAME_HEADER = struct.Struct("<II")
_READ_BYTES = 1 << 13
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"\d{1,18}", re.ASCII)
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE
)


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase ``fields`` keys.

    Revisit records have a payload size and digest but no payload.
    """

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def compute_labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the digest and length of ``block`` to its header."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(f"\r\n{name}: {value}" for name, value in all_fields.items())
    return b"".join(
        [VERSIONS[-1], header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its fields, length and digests."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise InvalidArchive(f"The block does not end after the stated {length} bytes.")
    block = body[:length]
    _verify_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH_PATTERN.search(http_header)
        algorithm, digest = _parse_digest(fields, "warc-payload-digest")
        size = int(length_match[1]) if length_match else None
        return Record(fields, None, size, digest.hex() if algorithm == "sha1" else None)
    # Skip truncated or chunked payloads: their digest covers different bytes from those stored.
    if (
        "warc-truncated" not in fields
        and b"transfer-encoding:" not in http_header.lower()
    ):
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload), hashlib.sha1(payload).hexdigest())


class FrameReader:
    """Iterate over a file's decompressed frames. ``offset`` is the start of the current frame."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unused = b""
        self._position = 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while header := self._read(_FRAME_HEADER.size):
                self.offset = self._position - len(header)
                if len(header) < _FRAME_HEADER.size:
                    raise InvalidArchive("The file ends inside a frame.")
                magic, size = _FRAME_HEADER.unpack(header)
                if magic == DICTIONARY_MAGIC and self.offset == 0:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary(size))
                elif magic in SKIPPABLE_MAGICS:
                    self._skip(size)
                else:
                    yield self._decode(header, decompressor, MAX_RECORD_BYTES)
        except zstandard.ZstdError as error:
            raise InvalidArchive(f"The frame cannot be decoded: {error}") from error

    def _dictionary(self, size: int) -> zstandard.ZstdCompressionDict:
        if size > MAX_DICTIONARY_BYTES:
            raise InvalidArchive(f"The dictionary claims to have {size} bytes.")
        content = self._read(size)
        if len(content) < size:
            raise InvalidArchive("The file ends inside its dictionary.")
        if content.startswith(zstandard.FRAME_HEADER):
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(content)
                .read(MAX_DICTIONARY_BYTES)
            )
        return zstandard.ZstdCompressionDict(content)

    def _decode(
        self, header: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        frame = decompressor.decompressobj()
        content = bytearray(frame.decompress(header))
        while not frame.eof:
            content += frame.decompress(self._read_more(_READ_BYTES))
            if len(content) > max_bytes:
                raise InvalidArchive(f"The frame holds more than {max_bytes} bytes.")
        self._unused = frame.unused_data + self._unused
        self._position -= len(frame.unused_data)
        return bytes(content)

    def _skip(self, size: int) -> None:
        while size:
            size -= len(self._read_more(min(size, _READ_BYTES)))

    def _read_more(self, size: int) -> bytes:
        content = self._read(size)
        if not content:
            raise InvalidArchive("The file ends inside a frame.")
        return content

    def _read(self, size: int) -> bytes:
        buffer = self._unused + self._stream.read(max(size - len(self._unused), 0))
        content, self._unused = buffer[:size], buffer[size:]
        self._position += len(content)
        return content


def _parse_fields(header: bytes) -> dict[str, str]:
    version, _, raw_fields = header.partition(b"\r\n")
    if version not in VERSIONS:
        raise InvalidArchive(
            f"The record starts with {version[:20]!r}, not with a WARC version."
        )
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_fields.decode(errors="replace")).split(
        "\r\n"
    ):
        field_match = _FIELD_PATTERN.fullmatch(line)
        if not field_match:
            raise InvalidArchive(f"The header line {line[:40]!r} is not a field.")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in MANDATORY_FIELDS:
        if not fields.get(name):
            raise InvalidArchive(f"The field {name} is missing.")
    for name, pattern in (
        ("content-length", _LENGTH_PATTERN),
        ("warc-date", _DATE_PATTERN),
    ):
        if not pattern.fullmatch(fields[name]):
            raise InvalidArchive(
                f"The field {name} is malformed: {fields[name][:40]!r}."
            )
    if fields["warc-type"] == "revisit" and "warc-profile" not in fields:
        raise InvalidArchive("The field warc-profile is missing.")
    return fields


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str | None, bytes]:
    """Parse a base16 or base32 digest field into its algorithm (None if unsupported) and bytes."""
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in ("sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise InvalidArchive(
            f"The field {name} is malformed: {value[:40]!r}."
        ) from error


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).digest() != digest:
        raise InvalidArchive(f"The content does not match its {name}.")
