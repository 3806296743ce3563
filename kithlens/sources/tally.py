"""Single-pass aggregation of raw lines that also collects the rejected ones.

Reading and parsing text dominates the cost of a report, so it is done only once. Rejected lines pass through
the job's first aggregation as separate groups and are then filtered out of its small, materialized result.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.sources.numbering import (
    block_aggregates,
    has_text_lines,
    number_lines_by_block,
    add_serial_numbers,
)
from kithlens.sources.rejects import REJECTED_COLUMNS
from kithlens.storage.scratch import materialize

# Metadata columns for a line's origin and validation status. All other columns are parsed fields.
LINE_COLUMNS = {*REJECTED_COLUMNS, "file_name", "block_start", "serial", "field_count"}


class AggregationResult(NamedTuple):
    """The aggregates of the accepted lines, along with the rejected lines."""

    totals: DataFrame
    rejected: DataFrame


def tally(
    validated_df: DataFrame,
    group_keys: Mapping[str, str],
    aggregations: Mapping[str, Column],
    having: str = "true",
) -> AggregationResult:
    """Aggregate accepted lines by ``group_keys`` (``{alias: field}``) and filter the groups by ``having``."""
    fields = [name for name in validated_df.columns if name not in LINE_COLUMNS]
    is_text = has_text_lines(validated_df)
    entries_df = (
        _build_text_entries(validated_df, fields)
        if is_text
        else _build_archive_entries(validated_df, fields)
    )
    aggregated_df = materialize(
        entries_df.groupBy(
            *(F.col(field).alias(name) for name, field in group_keys.items()), "origin"
        )
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
            *(block_aggregates() if is_text else ()),
        )
        .filter(f"origin IS NOT NULL OR ({having})")
    )
    origins_df = aggregated_df.filter("origin IS NOT NULL")
    if is_text:
        rejected_df = number_lines_by_block(
            origins_df.select("origin.*", "first_serial", "size")
        )
    else:
        rejected_df = origins_df.select("origin.*")
    return AggregationResult(
        aggregated_df.filter("origin IS NULL").select(*group_keys, *aggregations),
        rejected_df.select(*REJECTED_COLUMNS),
    )


def _build_archive_entries(validated_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select each line's fields, plus an ``origin`` struct that is set only for rejected lines."""
    origin_expr = (
        f"if(reason IS NULL, null, struct({', '.join(REJECTED_COLUMNS)})) AS origin"
    )
    return validated_df.selectExpr("source", *fields, origin_expr)


def _build_text_entries(validated_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Emit a row of fields for each accepted line, plus an ``origin`` row for every line so lines can be counted."""
    detail_columns = ", ".join(
        name
        for name in ("line_id", "reason", "raw_line")
        if name in validated_df.columns
    )
    line_expr = f"if(reason IS NULL, null, struct(serial, {detail_columns})) AS line"
    exploded_df = add_serial_numbers(validated_df).withColumn(
        "is_record", F.expr("explode(array(true, false))")
    )
    return exploded_df.filter("reason IS NULL OR NOT is_record").selectExpr(
        "source",
        *(f"if(is_record, {field}, null) AS {field}" for field in fields),
        f"if(is_record, null, struct(source, file_path, block_start, {line_expr})) AS origin",
        "serial",
    )
