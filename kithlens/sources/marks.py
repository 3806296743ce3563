"""Preserve byte order marks (BOMs) at the start of text files.

Spark's text reader strips a leading BOM, but a BOM makes a number unparseable anywhere else, including in an
archived copy of the file. For consistency, executors check each file's first bytes and the BOM is restored.
"""

import codecs
import re
from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.relational import union_all
from kithlens.operators.screens import split_by_bloom_filter
from kithlens.sources.numbering import has_text_lines, add_line_numbers
from kithlens.storage.scratch import materialize


def restore_byte_order_marks(
    lines: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Restore the BOMs stripped from ``lines``. Pass its ``file_path`` values as ``files`` to avoid an extra scan.

    Lines from files with a BOM are returned with a ``line_id``, like archived lines.
    """
    if not has_text_lines(lines):
        return lines
    bom_files = materialize(
        _find_files_with_bom(
            lines.select("file_path").distinct() if files is None else files
        )
    )
    if bom_files.isEmpty():
        return lines
    candidate_df, no_bom_df = split_by_bloom_filter(lines, "file_path", bom_files)
    numbered_df = add_line_numbers(candidate_df, F.lit(True)).drop("block_start")
    first_lines = bom_files.withColumns(
        {"line_id": F.lit(1), "mark": F.lit(codecs.BOM_UTF8.decode())}
    )
    joined_df = numbered_df.join(first_lines, ["file_path", "line_id"], "left")
    return union_all(
        [
            no_bom_df,
            joined_df.withColumn("raw_line", F.concat_ws("", "mark", "raw_line")).drop(
                "mark"
            ),
        ]
    )


def _find_files_with_bom(files: DataFrame) -> DataFrame:
    """Return the files that start with a UTF-8 BOM. Files on filesystems Arrow cannot access are assumed to have none."""

    def filter_bom_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_file_system(scheme: str, host: str) -> tuple[FileSystem | None, str]:
            try:
                return FileSystem.from_uri(
                    f"{re.sub('^s3[an]$', 's3', scheme)}://{host}/"
                )
            except (pa.ArrowException, OSError):
                return None, ""

        def has_bom(uri: str) -> bool:
            scheme, host, path, *_ = urlsplit(uri)
            file_system, root = get_file_system(scheme, host)
            if file_system is None:
                return False
            with file_system.open_input_stream(
                root.rstrip("/") + unquote(path)
            ) as file:
                return file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

        for batch in batches:
            yield batch.filter(
                pa.array(map(has_bom, batch["file_path"].to_pylist()), pa.bool_())
            )

    return files.select("file_path").mapInArrow(filter_bom_files, "file_path string")
