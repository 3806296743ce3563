"""Quarantine rejected lines in a ``_rejected`` subdirectory of the output they were excluded from.

Spark and Hadoop ignore that subdirectory when reading the output, and the two are published together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.sources.numbering import add_line_numbers

REJECTED_FOLDER = "_rejected/lines"
REJECTED_COLUMNS = ("source", "file_path", "line_id", "reason", "raw_line")
REJECTED_SCHEMA = (
    "source string, file_path string, line_id bigint, reason string, raw_line string"
)


class RejectedLineError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that ``screen`` rejected, with their source, file, line number and reason."""
    return add_line_numbers(validated_df, F.isnotnull("reason")).select(
        *REJECTED_COLUMNS
    )


def fail_on_rejected(lines: DataFrame) -> None:
    """Raise ``RejectedLineError`` on the first line found with a rejection ``reason``."""
    rejected_row = (
        lines.filter("reason IS NOT NULL")
        .select("file_path", "reason", "raw_line")
        .first()
    )
    if rejected_row:
        raise RejectedLineError(
            f"{rejected_row.file_path}: {rejected_row.reason} in line {rejected_row.raw_line!r}"
        )


def write_rejected(rejected_df: DataFrame, output_path: str) -> None:
    """Write rejected lines as JSON Lines inside an output directory."""
    rejected_df.write.json(f"{output_path}/{REJECTED_FOLDER}")


def read_rejected(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rejected lines of an output directory. For a stored table, pass ``<table>/commit=*``."""
    return spark.read.schema(REJECTED_SCHEMA).json(f"{output_path}/{REJECTED_FOLDER}")
