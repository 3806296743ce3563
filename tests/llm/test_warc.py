"""Tests for WARC round trips and recovery of corrupt archives. All corruption is synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kithlens.llm import queries
from kithlens.llm.warc import read_warc, resolve_revisits, salvage_warc, write_warc
from kithlens.llm.warc_records import Gap, Record, serialize_record, salvage_records
from tests.llm.corpora import create_df
from tests.support import to_multiset, collect_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(number):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize_record(fields, random.Random(number).randbytes(40 * number))


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_plan):
    nested_warc = "WARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f é 😀\r\n\r\n"
    long_html = "very long " * 1_800_000
    pages = [
        (5, "http://a.example/", "same"),
        (3, "http://b.example/", "same"),
        (3, "http://b.example/", "same"),
        (None, "http://c.example/", "same"),
        (3, "http://d.example/a b\r\nWARC-Type: é", nested_warc),
        (-(2**63), None, None),
        (7, "http://e.example/", ""),
        (8, "http://f.example/", long_html),
    ]
    pages_df = create_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS content", "3 AS size", "4 AS repeat"
    )
    write_warc(pages_df.repartition(2), f"{tmp_path}/out")
    records_df = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out"), "payload", "earlier"
    )
    columns = [
        "page_id",
        "url",
        "record_type",
        "payload_bytes",
        "string(coalesce(earlier, payload))",
    ]
    assert collect_multiset(records_df.selectExpr(*columns)) == to_multiset(
        [
            (5, "http://a.example/", "revisit", 4, "same"),
            (3, "http://b.example/", "response", 4, "same"),
            (3, "http://b.example/", "revisit", 4, "same"),
            (None, "http://c.example/", "revisit", 4, "same"),
            (
                3,
                "http://d.example/a%20b%0D%0AWARC-Type:%20%C3%A9",
                "response",
                len(nested_warc.encode()),
                nested_warc,
            ),
            (-(2**63), "about:blank", "response", 0, ""),
            (7, "http://e.example/", "revisit", 0, ""),
            (8, "http://f.example/", "response", len(long_html), long_html),
        ]
    )
    assert records_df.select("record_id").distinct().count() == len(pages)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_write_warc_respects_revisit_size_threshold_and_rejects_existing_output(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, f"{tmp_path}/out", revisit_from_bytes=4)
    revisits_df = read_warc(spark, f"{tmp_path}/out").filter("record_type = 'revisit'")
    assert collect_multiset(
        revisits_df.select("page_id", "payload_digest")
    ) == to_multiset([(4, f"sha1:{sha1(b'abcd')}")])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.tuples(*[st.booleans()] * 6),
    st.integers(0, 1800),
    st.integers(0, 300),
    st.binary(max_size=30),
)
@example((False, True, True, False, False, False), 0, 255, b"WARC/1.0\r")
def test_salvage_recovers_all_records_outside_corrupt_range(
    gzip_flags, start, num_removed, inserted_bytes
):
    chunks = [
        gzip.compress(record(n), mtime=0) if use_gzip else record(n)
        for n, use_gzip in enumerate(gzip_flags)
    ]
    intact = b"".join(chunks)
    # Inject synthetic corruption by replacing a byte range.
    corrupted = intact[:start] + inserted_bytes + intact[start + num_removed :]
    entries = list(salvage_records(corrupted))
    assert [entry.start for entry in entries] + [len(corrupted)] == [0] + [
        entry.end for entry in entries
    ]
    originals = list(salvage_records(intact))
    unaffected = {
        entry.block
        for entry in originals
        if entry.end <= start or entry.start >= start + num_removed
    }
    recovered = {entry.block for entry in entries if isinstance(entry, Record)}
    assert unaffected <= recovered <= {entry.block for entry in originals}


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"junk", "no version line"),
        (record(1)[:30], "header line is malformed"),
        (
            record(1).replace(b"WARC-Date", b"Date"),
            "mandatory field is missing or unreadable",
        ),
        (record(1)[:-10], "block does not end where its length says"),
        (record(1)[:-10] + b"change\r\n\r\n", "block digest differs"),
        (gzip.compress(record(1))[:-8] + bytes(8), "gzip member is corrupt"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    before, gap, after = salvage_records(record(0) + damaged + record(2))
    assert gap == Gap(before.end, before.end + len(damaged), reason)
    assert after.fields["warc-record-id"] == "<urn:test:2>"


def test_salvage_stores_records_and_logs_gaps(spark, tmp_path):
    first, second, third = (gzip.compress(record(number)) for number in (1, 2, 3))
    (tmp_path / "in/late").mkdir(parents=True)
    (tmp_path / "in/cut.warc.gz").write_bytes(first + b"junk" + second + third[:50])
    (tmp_path / "in/late/whole.warc.gz").write_bytes(
        gzip.compress(record(4) + record(5))
    )
    (tmp_path / "in/empty.warc").touch()
    records_df, gaps_df = salvage_warc(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected_records = to_multiset(
        (f"<urn:test:{number}>", 40 * number) for number in (1, 2, 4, 5)
    )
    assert (
        collect_multiset(records_df.select("record_id", "payload_bytes"))
        == expected_records
    )
    expected_gaps = [
        (len(first), 4, "no version line"),
        (len(first + second) + 4, 50, "gzip member is cut short"),
    ]
    assert collect_multiset(gaps_df.drop("file")) == to_multiset(expected_gaps)


def test_archived_pages_query_returns_metadata_for_every_page(
    spark, medium_dataset, tmp_path
):
    pages = pq.read_table(f"{medium_dataset}/pages.parquet").to_pylist()
    rows = [tuple(page.values()) for page in pages] + [
        (10_000 + n, "copy", pages[n % 3]["html"]) for n in range(9)
    ]
    create_df(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(rows):
        type_and_original_id = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append(
            (page_id, len(html.encode()), sha1(html.encode()), *type_and_original_id)
        )
        first_id_by_html.setdefault(html, page_id)
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == to_multiset(expected)
