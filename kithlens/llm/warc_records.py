"""Serialize and parse WARC records (ISO 28500), recovering valid records from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
REPEATABLE_FIELDS = {"warc-concurrent-to", "warc-protocol"}
DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

# Data exceeding these limits is quarantined as corrupt or as a decompression bomb.
MAX_HEADER_BYTES = 1 << 24
MAX_MEMBER_BYTES = 1 << 30
INFLATE_STEP = 1 << 13


class Record(NamedTuple):
    """A validated record. In a gzip file, ``start`` and ``end`` are the offsets of the enclosing member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, with the first validation error found in it."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the Base32 digest of ``data``, prefixed with the algorithm name."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE))


def salvage_records(
    data: bytes, may_be_compressed: bool = True
) -> Iterator[Record | Gap]:
    """Yield an archive's records and gaps in order. Together they cover all of its bytes.

    Records may be uncompressed or in gzip members. After a validation error, parsing resumes at the
    next gzip magic number or version line that passes validation.
    """
    offset, gap = 0, None
    while offset < len(data):
        try:
            read = (
                _read_member
                if may_be_compressed and data.startswith(GZIP_MAGIC, offset)
                else _read_record
            )
            entries, end = read(data, offset)
        except CorruptRecordError as error:
            gap = gap or Gap(offset, len(data), str(error))
            next_match = RECORD_START_PATTERN.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _read_member(data: bytes, start: int) -> tuple[Iterable[Record | Gap], int]:
    decompressor, content, end = zlib.decompressobj(GZIP_WBITS), bytearray(), start
    while not decompressor.eof:
        if end == len(data):
            raise CorruptRecordError("gzip member is cut short")
        if len(content) > MAX_MEMBER_BYTES:
            raise CorruptRecordError("gzip member is too large")
        chunk = data[end : end + INFLATE_STEP]
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("gzip member is corrupt") from error
        end += len(chunk) - len(decompressor.unused_data)
    return (
        entry._replace(start=start, end=end)
        for entry in salvage_records(bytes(content), may_be_compressed=False)
    ), end


def _read_record(data: bytes, start: int) -> tuple[Iterable[Record], int]:
    if not data.startswith(VERSION_LINES, start):
        raise CorruptRecordError("no version line")
    header_end = data.find(BLANK_LINE, start, start + MAX_HEADER_BYTES)
    if header_end < 0:
        raise CorruptRecordError("header does not end")
    fields = _parse_header_fields(data[start + len(VERSION_LINES[0]) : header_end])
    if not MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("mandatory field is missing or unreadable")
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(BLANK_LINE, block_end):
        raise CorruptRecordError("block does not end where its length says")
    block = data[block_start:block_end]
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block digest differs")
    end = block_end + len(BLANK_LINE)
    return [Record(start, end, fields, block)], end


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse fields by lowercase name. Gzip magic bytes or a duplicate name mean the header overran into the next record."""
    if GZIP_MAGIC in header:
        raise CorruptRecordError("header runs into a gzip member")
    fields: dict[str, str] = {}
    for line in (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not colon or name in fields and name not in REPEATABLE_FIELDS:
            raise CorruptRecordError("header line is malformed")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _verify_digest(expected: str, data: bytes) -> bool:
    """Return whether a Base32 or hex digest matches ``data``. Missing digests and unknown algorithms always pass."""
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )
