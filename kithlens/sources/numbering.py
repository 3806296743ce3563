"""Compute line numbers for text files that are split into blocks and read by multiple tasks.

A line number is the line's position in its block plus the line counts of the file's preceding blocks.
Only the lines that need a number are shuffled; the rest are just counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.operators.relational import union_all
from kithlens.storage.scratch import materialize

BLOCK_KEYS = ["file_path", "block_start"]


def has_text_lines(lines: DataFrame) -> bool:
    """Return whether ``lines`` includes a text file scan. Archived lines are already numbered."""
    return "block_start" in lines.columns


def add_serial_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` column, consecutive within each block, to an unfiltered scan of text lines."""
    if not has_text_lines(lines) or "serial" in lines.columns:
        return lines
    return lines.withColumn("serial", F.monotonically_increasing_id())


def block_aggregates() -> list[Column]:
    """Return the aggregates that ``number_lines_by_block`` uses to find each block's first serial and line count."""
    return [F.expr("min(serial) AS first_serial"), F.expr("count(*) AS size")]


def number_lines_by_block(aggregated_df: DataFrame) -> DataFrame:
    """Flatten the selected lines and assign their line numbers.

    ``aggregated_df`` holds the ``block_aggregates`` of all lines, grouped by the block key columns
    and by ``line``: a struct of ``serial`` and the other columns for selected lines, null for the rest.
    """
    block_keys = aggregated_df.drop("line", "first_serial", "size").columns
    file_window = Window.partitionBy(
        *(name for name in block_keys if name != "block_start")
    ).orderBy("block_start")
    block_offsets = (
        aggregated_df.groupBy(*block_keys)
        .agg(F.min("first_serial").alias("first_serial"), F.sum("size").alias("size"))
        .select(
            *block_keys,
            (F.sum("size").over(file_window) - F.expr("size + first_serial - 1")).alias(
                "shift"
            )
        )
    )
    selected_lines = aggregated_df.filter("line IS NOT NULL").select(
        *block_keys, "line.*"
    )
    text_lines = selected_lines.join(block_offsets, block_keys).withColumn(
        "line_id", F.expr("serial + shift")
    )
    return union_all([text_lines, selected_lines.filter("block_start IS NULL")]).drop(
        "serial", "shift"
    )


def add_line_numbers(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the lines of an unfiltered scan that match ``condition``, with a ``line_id`` (1-based per text file)."""
    if not has_text_lines(lines):
        return lines.filter(condition)
    lines = add_serial_numbers(lines)
    line = F.when(
        condition, F.struct(*(name for name in lines.columns if name not in BLOCK_KEYS))
    )
    return number_lines_by_block(
        materialize(
            lines.groupBy(*BLOCK_KEYS, line.alias("line")).agg(*block_aggregates())
        )
    )
