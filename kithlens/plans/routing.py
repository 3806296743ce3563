"""Split feeds that mix two record types, classifying each line by its content alone."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.session import run_concurrently
from kithlens.sources.counts import read_counts, write_counts
from kithlens.sources.layouts import FRIENDSHIPS, Layout
from kithlens.sources.lines import Paths, read_lines
from kithlens.sources.records import (
    select_accepted,
    parse_records,
    project_fields,
    screen,
    stage_validated_lines,
)
from kithlens.sources.rejects import select_rejected_lines, write_rejected
from kithlens.sources.tally import tally
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import scratch_scope

PROFILES_OR_COUNTS = Layout(
    "profiles or counts", {"id": "bigint", "payload": "string"}, required=("id",)
)

FRIENDSHIPS_OR_ACCESSES = Layout(
    "friendships or accesses",
    {
        "record_id": "bigint",
        "person_id": "bigint",
        "page_id": "bigint",
        "access_type": "int",
    },
    required=("person_id", "page_id"),
)


@scratch_scope()
def save_friend_counts(
    spark: SparkSession, friendship_files: Paths, counts_path: str
) -> DataFrame:
    """Count friendships per ``friend_id``, save the counts as ``id<TAB>count`` text and return them."""
    records = parse_records(
        read_lines(spark, friendship_files), FRIENDSHIPS, ["friend_id"]
    )
    lines = screen(records, FRIENDSHIPS, ["friend_id"])
    counts, rejected_df = tally(
        lines, {"page_id": "friend_id"}, {"friend_count": F.count("*")}
    )
    _publish_with_rejects(
        rejected_df,
        counts_path,
        lambda staging_path: write_counts(counts, staging_path, "append"),
    )
    return read_counts(spark, counts_path, *counts.columns)


def route_by_delimiter(
    spark: SparkSession, feed_files: Paths, output_path: str
) -> DataFrame:
    """Separate profile lines, which contain a comma, from tab-separated count lines.

    Writes and returns ``kind, id, payload``, where the payload is the name or the count as a string.
    """
    is_profile = F.col("raw_line").contains(",")
    fields = {"id": (0, "bigint"), "payload": (1, "string")}
    records = project_fields(
        read_lines(spark, feed_files), fields, F.when(is_profile, ",").otherwise("\t")
    )
    labelled_df = records.withColumn(
        "kind", F.when(is_profile, "profile").otherwise("count")
    )
    return _write_by_kind(
        screen(labelled_df, PROFILES_OR_COUNTS), output_path, "id", "payload"
    )


def route_by_field_type(
    spark: SparkSession, feed_files: Paths, output_path: str
) -> DataFrame:
    """Separate access lines, whose fourth field is a 32-bit integer, from friendship lines.

    Writes and returns ``kind, person_id, page_id``.
    """
    fields = ["person_id", "page_id", "access_type"]
    records = parse_records(
        read_lines(spark, feed_files), FRIENDSHIPS_OR_ACCESSES, fields
    )
    labelled_df = records.withColumn(
        "kind", F.expr("if(access_type IS NULL, 'friendship', 'access')")
    )
    return _write_by_kind(
        screen(labelled_df, FRIENDSHIPS_OR_ACCESSES),
        output_path,
        "person_id",
        "page_id",
    )


@scratch_scope()
def _write_by_kind(screened: DataFrame, output_path: str, *columns: str) -> DataFrame:
    screened = stage_validated_lines(screened)
    valid_df = select_accepted(screened, "kind", *columns)
    _publish_with_rejects(
        select_rejected_lines(screened),
        output_path,
        valid_df.write.mode("append").partitionBy("kind").parquet,
    )
    return (
        valid_df.sparkSession.read.schema(valid_df.schema)
        .parquet(output_path)
        .select(*valid_df.columns)
    )


def _publish_with_rejects(
    rejected_df: DataFrame, output_path: str, write_output: Callable[[str], None]
) -> None:
    spark = rejected_df.sparkSession
    with publishing(spark, output_path) as staging_path:
        run_concurrently(
            spark,
            lambda: write_output(staging_path),
            lambda: write_rejected(rejected_df, staging_path),
        )
