"""Parse and validate raw lines into typed records.

The format is headerless and comma-separated, with no quoting, escaping or trimming. Each job declares
its required fields; a line missing one is rejected, and other fields are not validated.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.text import parse_field
from kithlens.sources.layouts import (
    ACCESS_LOG,
    FRIENDSHIP_TIMES,
    FRIENDSHIPS,
    PROFILES,
    Layout,
)
from kithlens.sources.lines import Paths, read_lines
from kithlens.sources.numbering import add_serial_numbers
from kithlens.storage.scratch import materialize

EMPTY_LINE = "empty line"
SHORT_LINE = "too few fields"
BAD_INTEGER = "not an integer: "

LAYOUTS = {
    "profiles": PROFILES,
    "friendships": FRIENDSHIPS,
    "friendship_times": FRIENDSHIP_TIMES,
    "access_log": ACCESS_LOG,
}


def project_fields(
    lines: DataFrame,
    fields: Mapping[str, tuple[int, str]],
    separator: str | Column = ",",
) -> DataFrame:
    """Add ``field_count`` and one typed column per ``name: (position, type)`` entry to ``lines``.

    ``separator`` is a regular expression passed to ``split``. An empty line has zero fields.
    """
    parts = F.col("_parts")
    record = F.struct(
        F.expr("if(raw_line = '', 0, size(_parts)) AS field_count"),
        *(
            parse_field(F.get(parts, position), sql_type).alias(name)
            for name, (position, sql_type) in fields.items()
        ),
    )
    # The generator blocks predicate pushdown. With a plain projection, each pushed-down filter would re-parse the line.
    split_df = lines.withColumn("_parts", F.split("raw_line", separator))
    return split_df.select(*lines.columns, F.inline(F.array(record)))


def parse_records(
    lines: DataFrame, layout: Layout, fields: Iterable[str] | None = None
) -> DataFrame:
    """Parse the given fields of a layout (default: all) and add them to ``lines`` as typed columns."""
    field_names = layout.fields if fields is None else fields
    return project_fields(
        lines,
        {name: (layout.position(name), layout.fields[name]) for name in field_names},
    )


def stage_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines once into a staging table that multiple jobs can validate against their own required fields.

    The raw text is kept only for the few lines that a job might reject.
    """
    return stage_validated_lines(screen(parse_records(lines, layout), layout)).drop(
        "source", "reason"
    )


def stage_validated_lines(validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines so valid and rejected rows share one scan. Only rejected rows keep their raw text."""
    return materialize(
        add_serial_numbers(validated_df).withColumn(
            "raw_line", F.expr("if(reason IS NULL, null, raw_line)")
        )
    )


def rejection_reason(layout: Layout, required_fields: Sequence[str]) -> Column:
    """Return a parsed line's rejection reason, or null if valid. Required strings must be present but may be empty."""
    reason = F.when(F.expr("field_count = 0"), EMPTY_LINE)
    reason = reason.when(
        F.expr(f"field_count <= {max(map(layout.position, required_fields))}"),
        SHORT_LINE,
    )
    for name in required_fields:
        if layout.fields[name] != "string":
            reason = reason.when(F.isnull(name), BAD_INTEGER + name)
    return reason


def screen(
    records: DataFrame, layout: Layout, required_fields: Sequence[str] | None = None
) -> DataFrame:
    """Validate parsed lines, adding their ``source`` and a rejection ``reason`` that is null for valid lines.

    ``required_fields`` defaults to the layout's required fields.
    """
    reason = rejection_reason(layout, required_fields or layout.required)
    return records.withColumns({"source": F.lit(layout.source), "reason": reason})


def select_accepted(validated_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the given columns from the lines that passed validation in ``screen``."""
    return validated_df.filter("reason IS NULL").select(*columns)


def read_records(
    spark: SparkSession, paths: Paths, layout: Layout, strict: bool = False
) -> DataFrame:
    """Return a lazy, typed view of raw files for ad hoc queries.

    Malformed lines are dropped. If ``strict``, the first one fails the job that reads the view.
    """
    validated_df = screen(parse_records(read_lines(spark, paths), layout), layout)
    if not strict:
        return select_accepted(validated_df, *layout.fields)
    error_message = F.format_string(
        "%s: %s in line '%s'", "file_path", "reason", "raw_line"
    )
    return validated_df.filter(
        F.assert_true(F.isnull("reason"), error_message).isNull()
    ).select(*layout.fields)


def read_sources(
    spark: SparkSession, inputs: Mapping[str, Paths], strict: bool = False
) -> dict[str, DataFrame]:
    """Read each input, such as ``profiles`` or ``access_log``, with ``read_records`` and its matching layout."""
    return {
        table: read_records(spark, paths, LAYOUTS[table], strict)
        for table, paths in inputs.items()
    }
