"""Write pages as ``.warc.gz`` web archives, and read archives that may be corrupt.

All I/O uses Spark's built-in readers and writers, so any Hadoop file system is supported and task
retries leave no partial or duplicate output.
"""

import base64
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kithlens.llm.texts import text_or_empty
from kithlens.llm.warc_records import (
    BLANK_LINE,
    GZIP_WBITS,
    Gap,
    Record,
    serialize_record,
    salvage_records,
)
from kithlens.operators.screens import split_by_bloom_filter
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.storage.folders import change_extension, publishing
from kithlens.storage.scratch import materialize

# The WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length: *([0-9]{1,18})\b")
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
BYTES_PER_BATCH = 1 << 23

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write each ``page_id, url, html`` row as a WARC record in its own gzip member, to a new directory.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest
    id becomes the response record and the others become revisits of it. Pages with no duplicate are
    not shuffled, so there is about one file per input split.

    A null ``html`` is treated as empty and a null ``url`` becomes ``about:blank``. Characters not allowed
    in a URI are percent-encoded. The id is written to a ``Page-ID`` field; null ids are omitted and sort
    last. Only one of a set of duplicate rows is the response. Empty input produces one empty file.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).selectExpr(
        "*",
        "unhex(sha2(payload, 256)) AS content",
        "unhex(sha1(payload)) AS sha1",
        "length(payload) AS size",
    )
    content_hashes = materialize(
        rows.where(F.col("size") >= revisit_from_bytes).select("content", "page_id")
    )
    originals = content_hashes.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where("copies > 1"))

    candidates, unique_rows = split_by_bloom_filter(rows, "content", originals)
    duplicate_index = (
        F.row_number().over(Window.partitionBy("content", "page_id").orderBy("url")) - 1
    )
    joined = salted_join(
        candidates,
        originals,
        "content",
        "left",
        find_hot_keys(content_hashes, "content"),
    )
    is_duplicate = F.expr("copies IS NOT NULL AND NOT page_id <=> original")
    joined = joined.withColumn(
        "payload", F.when(~is_duplicate, F.col("payload"))
    ).withColumn("repeat", duplicate_index)
    is_revisit = is_duplicate | F.expr("copies IS NOT NULL AND repeat > 0")
    joined = joined.withColumn(
        "refers_to", F.when(is_revisit, _record_id("original", F.lit(0), path))
    )
    records = joined.unionByName(
        unique_rows.withColumn("repeat", F.lit(0)), allowMissingColumns=True
    )
    record_id = _record_id("page_id", "repeat", path).alias("record_id")
    records = records.select(
        "page_id", "url", "payload", "sha1", "size", record_id, "refers_to"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_rows = zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
            members = [
                _build_truncated_gzip_member(
                    _build_page_record(*page, date), compression_level
                )
                for page in page_rows
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    with publishing(pages.sparkSession, path) as staging_path:
        records.mapInArrow(to_gzip_members, "member binary").selectExpr(
            "string(member)"
        ).write.text(staging_path, lineSep="\0")
        change_extension(pages.sparkSession, staging_path, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain or gzip archives into one ``ENTRY_SCHEMA`` row per valid record or quarantined gap.

    A gap is a corrupt byte range. It has only ``file, offset, length`` and ``gap_reason``, and does not
    affect later records. For a revisit, ``payload_bytes`` is the Content-Length in its HTTP header.
    Empty files produce no rows. Each task reads whole files, which Spark limits to 2 GB.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for entry in salvage_records(content.as_py()):
                    fields = (
                        {"gap_reason": entry.reason}
                        if isinstance(entry, Gap)
                        else _record_to_entry(entry)
                    )
                    rows.append(
                        {
                            "file": file,
                            "offset": entry.start,
                            "length": entry.end - entry.start,
                            **fields,
                        }
                    )
                    buffered_bytes += 1024 + len(fields.get("payload", b""))
                    if buffered_bytes > BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(ENTRY_SCHEMA)
    )


def salvage_warc(
    spark: SparkSession, paths: str | list[str], output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Convert archives to a new Parquet directory in one pass, and return the valid records and the gaps."""
    entries = read_warc(spark, paths).withColumn(
        "kind", F.expr("if(gap_reason IS NULL, 'record', 'gap')")
    )
    with publishing(spark, output_path) as staging_path:
        entries.write.partitionBy("kind").parquet(staging_path)
    stored = spark.read.schema(entries.schema).parquet(output_path)
    gaps = stored.where("kind = 'gap'").select("file", "offset", "length", "gap_reason")
    return stored.where("kind = 'record'").drop("kind", "gap_reason"), gaps


def resolve_revisits(
    records: DataFrame, source_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the ``source_column`` of the record each revisit refers to, or null for other rows."""
    records = materialize(records)
    targets = records.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min(source_column).alias(output_column)
    )
    revisits = salted_join(
        records.where("refers_to_record IS NOT NULL"),
        targets,
        "refers_to_record",
        "left",
    )
    return records.where("refers_to_record IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _record_id(page_id: str, duplicate_index: str | Column, path: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's id without a lookup."""
    md5_hex = F.md5(
        F.concat_ws(" ", F.lit(path), F.hex("content"), duplicate_index, page_id)
    )
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: bytes,
    size: int,
    record_id: str,
    refers_to: str | None,
    date: str,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, URI_PUNCTUATION),
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, HTTP_HEADER % size + (b"" if refers_to else payload)
    )


def _build_truncated_gzip_member(record: bytes, compression_level: int) -> bytes:
    """Return a gzip member without its trailing zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed length. It is nonzero for records of
    16 MB or more, in which case an empty member is appended to supply the zero.
    """
    member = zlib.compress(record, compression_level, GZIP_WBITS)
    return (
        member + zlib.compress(b"", compression_level, GZIP_WBITS)
        if member[-1]
        else member
    )[:-1]


def _record_to_entry(record: Record) -> dict[str, object]:
    get_field = record.fields.get
    header = None
    payload = record.block
    if get_field("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(BLANK_LINE)
    size = len(payload)
    if get_field("warc-type") == "revisit":
        length_match = HTTP_LENGTH.search(header or b"")
        size = int(length_match[1]) if length_match else None
    id_match = re.fullmatch("-?[0-9]{1,19}", get_field("page-id", ""))
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "payload_digest": get_field("warc-payload-digest"),
        "payload_bytes": size,
        "http_header": header,
        "payload": payload,
    }
