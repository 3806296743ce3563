"""Validate each input file against its record layout before running the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.operators.relational import union_all
from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIPS, PROFILES, Layout
from kithlens.sources.lines import Paths, read_lines
from kithlens.sources.records import (
    BAD_INTEGER,
    EMPTY_LINE,
    SHORT_LINE,
    parse_records,
    screen,
)


def input_file_audit(
    spark: SparkSession,
    profile_files: Paths,
    friendship_files: Paths,
    access_files: Paths,
) -> DataFrame:
    """Count the lines in each file that are empty, short, unparseable, valid, or valid with extra fields."""
    inputs = (
        (profile_files, PROFILES),
        (friendship_files, FRIENDSHIPS),
        (access_files, ACCESS_LOG),
    )
    return union_all(
        audit_lines(read_lines(spark, paths), layout) for paths, layout in inputs
    )


def audit_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Count lines per file name using the loaders' validation rules. Wide lines are valid lines with extra fields."""
    validated_df = screen(parse_records(lines_df, layout, layout.required), layout)
    return validated_df.groupBy(F.lit(layout.source).alias("source"), "file_name").agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"count_if(reason = '{EMPTY_LINE}') AS empty_lines"),
        F.expr(f"count_if(reason = '{SHORT_LINE}') AS short_lines"),
        F.expr(f"count_if(startswith(reason, '{BAD_INTEGER}')) AS bad_integer_lines"),
        F.expr("count_if(reason IS NULL) AS good_lines"),
        F.expr(
            f"count_if(reason IS NULL AND field_count > {len(layout.fields)}) AS wide_lines"
        ),
    )
