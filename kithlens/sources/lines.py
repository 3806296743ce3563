"""Read input files as a DataFrame of raw lines.

An input is any mix of text files, directories (read recursively), glob patterns and line archives.
An archive is a path ending in ``.parquet`` that stores many input files as ``line_id, file_name, raw_line``.
"""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kithlens.operators.relational import union_all
from kithlens.sources.marks import restore_byte_order_marks
from kithlens.storage import folders

Paths = str | Sequence[str]

ARCHIVE_SCHEMA = "line_id bigint, file_name string, raw_line string"
FILES_SCHEMA = "file_path string, file_name string, line_count bigint, bytes bigint, modified bigint"
FILE_COLUMNS = ("_metadata.file_path", "_metadata.file_name")


def is_archive(path: str) -> bool:
    """Return whether a path refers to a line archive."""
    return str(path).rstrip("/").endswith(".parquet")


def scan_text(reader: DataFrameReader | DataStreamReader, paths: Paths) -> DataFrame:
    """Read the lines of text files as a batch or streaming DataFrame."""
    lines = reader.text(paths, recursiveFileLookup=True)
    return lines.selectExpr(
        *FILE_COLUMNS, "_metadata.file_block_start AS block_start", "value AS raw_line"
    )


def scan_archive(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read an archive as a batch or streaming DataFrame, with ``file_path`` set to ``<archive>/<file_name>``."""
    lines = reader.schema(ARCHIVE_SCHEMA).parquet(path, recursiveFileLookup=True)
    file_path = F.concat(
        F.lit(f"{folders.qualify_path(lines.sparkSession, path)}/"), "file_name"
    )
    return lines.select(
        file_path.alias("file_path"), "file_name", "line_id", "raw_line"
    )


def _get_parent_folders(path: str) -> list[str]:
    return [path[:index] for index, char in enumerate(path) if char == "/"]


def split_paths_by_format(
    spark: SparkSession, paths: Paths
) -> tuple[list[str], list[str]]:
    """Return text paths and archive paths, dropping duplicates and paths nested under another input path."""
    input_paths = (
        [str(paths)]
        if isinstance(paths, (str, PathLike))
        else [str(path) for path in paths]
    )
    if not input_paths:
        raise ValueError("an input needs at least one path")
    if len(input_paths) > 1:
        unique_paths = {folders.qualify_path(spark, path) for path in input_paths}
        input_paths = sorted(
            path
            for path in unique_paths
            if unique_paths.isdisjoint(_get_parent_folders(path))
        )
    return [path for path in input_paths if not is_archive(path)], [
        path for path in input_paths if is_archive(path)
    ]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files or directories into a single DataFrame of ``file_path, file_name, raw_line``.

    Archived lines also have a ``line_id``. Text lines have ``block_start`` instead, from which
    ``add_line_numbers`` computes the line number on demand.
    """
    text_paths, archive_paths = split_paths_by_format(spark, paths)
    scans = [scan_archive(spark.read, path) for path in archive_paths]
    if text_paths:
        scans.append(
            restore_byte_order_marks(
                scan_text(spark.read, text_paths), _list_text_files(spark, text_paths)
            )
        )
    return union_all(scans)


def _list_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return listing.selectExpr(
        *FILE_COLUMNS, "length AS bytes", "unix_millis(modificationTime) AS modified"
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the input files, with ``line_count`` for archived files and ``bytes`` and ``modified`` for text files.

    Text files are listed without being opened.
    """
    text_paths, archive_paths = split_paths_by_format(spark, paths)
    grouped_archives = (
        scan_archive(spark.read, path).groupBy("file_path", "file_name")
        for path in archive_paths
    )
    listings = [
        grouped.agg(F.count("*").alias("line_count")) for grouped in grouped_archives
    ]
    if text_paths:
        listings.append(_list_text_files(spark, text_paths).distinct())
    return union_all(listings).to(StructType.fromDDL(FILES_SCHEMA))
