"""Test line reading and field parsing. The malformed lines here are synthetic test data."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kithlens.functions.text import parse_field
from kithlens.plans.audit import input_file_audit
from kithlens.plans.routing import route_by_delimiter, route_by_field_type
from kithlens.session import settings
from kithlens.sources.counts import read_counts, write_counts
from kithlens.sources.layouts import PROFILES
from kithlens.sources.lines import read_lines
from kithlens.sources.numbering import add_line_numbers
from kithlens.sources.records import parse_records, read_sources, screen, stage_lines
from kithlens.sources.rejects import read_rejected, select_rejected_lines
from kithlens.sources.tally import tally
from tests.networks import write_text
from tests.support import to_multiset, collect_multiset

INTEGER_PARSE_CASES = {
    "7": 7,
    "+7": 7,
    "007": 7,
    "-0": 0,
    "0" * 30 + "7": 7,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        ["9223372036854775808", "", "+", " 7", "7 ", "7\n", "7.0", "7.", "1e3", "+-7"]
    ),
    **dict.fromkeys(["７", "\ufeff7", '"7"']),
}


@pytest.fixture
def tiny_blocks(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    df = spark.createDataFrame([(text,) for text in INTEGER_PARSE_CASES], "text string")
    assert (
        dict(df.select("text", parse_field(F.col("text"), "bigint")).collect())
        == INTEGER_PARSE_CASES
    )


def test_read_lines_combines_files_directories_globs_and_gzip(spark, tmp_path):
    first_path = write_text(tmp_path / "a" / "part.csv", ["1"])
    write_text(tmp_path / "b" / "part.csv", ["2"])
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"3\r\n4\r\n"))
    paths = [
        str(tmp_path / "a"),
        first_path,
        first_path,
        str(tmp_path / "b" / "*.csv"),
        str(tmp_path / "c.csv.gz"),
    ]
    assert collect_multiset(read_lines(spark, paths).select("raw_line")) == to_multiset(
        [("1",), ("2",), ("3",), ("4",)]
    )


def test_line_numbers_continue_across_file_splits(spark, tmp_path, tiny_blocks):
    for name, line_count in (("long.csv", 400), ("short.csv", 30)):
        write_text(tmp_path / name, range(1, line_count + 1))
    numbered_lines = add_line_numbers(
        read_lines(spark, str(tmp_path)), F.expr("raw_line % 7 = 0")
    ).collect()
    assert len(numbered_lines) == 400 // 7 + 30 // 7
    assert all(line.line_id == int(line.raw_line) for line in numbered_lines)


def test_stage_lines_preserves_raw_text_and_line_number_of_rejects(
    spark, tmp_path, tiny_blocks
):
    lines = [f"oops {n}" if n % 20 == 0 else f"{n},Ada,B,1,golf" for n in range(1, 101)]
    staged_df = stage_lines(
        read_lines(spark, write_text(tmp_path / "profiles.csv", lines)), PROFILES
    )
    rejected_df = select_rejected_lines(screen(staged_df, PROFILES)).select(
        "line_id", "raw_line"
    )
    assert collect_multiset(rejected_df) == to_multiset(
        (n, f"oops {n}") for n in range(20, 101, 20)
    )


def test_tally_reads_input_once_and_numbers_rejected_lines(
    spark, tmp_path, tiny_blocks
):
    path = write_text(
        tmp_path / "profiles.csv",
        ["oops" if n % 20 == 0 else f"{n},,,{n % 2}" for n in range(1, 101)],
    )
    validated_df = screen(parse_records(read_lines(spark, path), PROFILES), PROFILES)
    totals_df, rejected_df = tally(
        validated_df, {"code": "country_code"}, {"people": F.count_distinct("page_id")}
    )
    write_text(path, [])
    assert collect_multiset(totals_df) == to_multiset([(0, 45), (1, 50)])
    assert collect_multiset(rejected_df.select("line_id", "raw_line")) == to_multiset(
        (n, "oops") for n in range(20, 101, 20)
    )


def test_each_source_is_parsed_with_its_own_schema(spark, tmp_path):
    path = write_text(tmp_path / "feed.csv", ["1,2,3,4,5"])
    tables = read_sources(
        spark, dict.fromkeys(["profiles", "friendships", "access_log"], path)
    )
    records = [tuple(table.first()) for table in tables.values()]
    assert records == [(1, "2", "3", 4, "5"), (1, 2, 3, "4"), (1, 2, 3, 4, 5)]


def test_counts_round_trip_through_text_and_malformed_input_raises(spark, tmp_path):
    counts_df = spark.createDataFrame(
        [(-(2**63), 1), (0, 2**40)], "id bigint, n bigint"
    )
    write_counts(counts_df, str(tmp_path / "counts"))
    assert collect_multiset(
        read_counts(spark, str(tmp_path / "counts"))
    ) == collect_multiset(counts_df)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_counts(spark, write_text(tmp_path / "damaged", ["1\tmany"])).collect()


def test_routes_accesses_and_friendships_by_fourth_field_type(spark, tmp_path):
    fourth_fields = ["3", "+3", "003", "work", "2147483648", " 3 ", ""]
    lines = [f"0,{i},9,{text}" for i, text in enumerate(fourth_fields)]
    feed_path = write_text(tmp_path / "feed.csv", [*lines, "0,7,9", "0,x,9,3"])
    routed_df = route_by_field_type(spark, feed_path, str(tmp_path / "out"))
    assert collect_multiset(routed_df) == to_multiset(
        ("access" if i < 3 else "friendship", i, 9) for i in range(8)
    )
    assert collect_multiset(
        read_rejected(spark, str(tmp_path / "out")).select("line_id", "raw_line")
    ) == to_multiset([(9, "0,x,9,3")])


def test_routes_profiles_and_counts_by_delimiter(spark, tmp_path):
    feed_path = write_text(
        tmp_path / "feed", ["1,Ada,B", "2\t15", "3,Tab\tby", "4", "5\t6,7", "6;Ada"]
    )
    routed_df = route_by_delimiter(spark, feed_path, str(tmp_path / "out"))
    expected = [
        ("profile", 1, "Ada"),
        ("count", 2, "15"),
        ("profile", 3, "Tab\tby"),
        ("count", 4, None),
    ]
    assert collect_multiset(routed_df) == to_multiset(expected)
    assert read_rejected(spark, str(tmp_path / "out")).count() == 2


def test_audit_assigns_each_line_to_first_matching_category(spark, tmp_path):
    lines = [
        "",
        " ",
        "1,2,3",
        "1,2,3,4",
        "1,2,3,4,5",
        "1,2,3,4,5,",
        "1,2,3,2147483648,5",
    ]
    path = write_text(tmp_path / "any.csv", lines)
    assert collect_multiset(input_file_audit(spark, path, path, path)) == to_multiset(
        [
            ("profiles", "any.csv", 7, 1, 2, 1, 3, 1),
            ("friendships", "any.csv", 7, 1, 1, 0, 5, 3),
            ("access", "any.csv", 7, 1, 3, 1, 2, 1),
        ]
    )


def test_subdirectories_are_read_once(spark, tmp_path):
    write_text(tmp_path / "a.csv", ["1"])
    nested_path = write_text(tmp_path / "late" / "day=2" / "b.csv", ["2"])
    write_text(tmp_path / "_rejected" / "c.csv", ["3"])
    assert collect_multiset(
        read_lines(spark, [str(tmp_path), nested_path]).select("raw_line")
    ) == to_multiset([("1",), ("2",)])


def test_byte_order_mark_is_preserved_on_first_line(spark, tmp_path, tiny_blocks):
    lines = [f"{n},Ada,B,1,golf" for n in range(100)]
    write_text(tmp_path / "with mark.csv", ["\ufeff" + lines[0], *lines[1:]])
    write_text(tmp_path / "plain.csv", [*lines, "oops"])
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\ufeff7,Ben,B,1,golf\n".encode())
    )
    validated_df = screen(
        parse_records(read_lines(spark, str(tmp_path)), PROFILES), PROFILES
    )
    totals_df, rejected_df = tally(
        validated_df, {"code": "country_code"}, {"lines": F.count("*")}
    )
    assert collect_multiset(totals_df) == to_multiset([(1, 199)])
    expected = [(1, "\ufeff0,Ada,B,1,golf"), (1, "\ufeff7,Ben,B,1,golf"), (101, "oops")]
    assert collect_multiset(rejected_df.select("line_id", "raw_line")) == to_multiset(
        expected
    )


def test_strict_read_raises_on_malformed_line_despite_column_pruning(spark, tmp_path):
    valid_path = write_text(tmp_path / "clean.csv", ["1,2,3,4,5"])
    malformed_path = write_text(tmp_path / "damaged.csv", ["1,2,3,4,5", "1,2,3,4,n/a"])
    assert (
        read_sources(spark, {"access_log": valid_path}, strict=True)[
            "access_log"
        ].count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="damaged.csv: not an integer: access_time"
    ):
        read_sources(spark, {"access_log": malformed_path}, strict=True)[
            "access_log"
        ].select("by_who").collect()
