"""Incremental file discovery: find the delivered files that a table has not yet ingested."""

import re
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.operators.relational import union_all
from kithlens.operators.skew import salted_join
from kithlens.sources.lines import (
    FILES_SCHEMA,
    Paths,
    split_paths_by_format,
    list_files,
    scan_archive,
    scan_text,
)
from kithlens.sources.marks import restore_byte_order_marks
from kithlens.storage.scratch import materialize
from kithlens.storage.tables import CommitLog

FILES_FOLDER = "_files/list"
PATHS_PER_SCAN = 10_000

# Supported sort expressions for text files. Numbers are zero-padded so that they sort numerically.
FILE_ORDERS = {"path": "file_path", "modified": "string(modified)"}
NUMBER_WIDTH = 20


class DeliveryError(ValueError):
    """Raised when files cannot be ingested without losing or duplicating lines."""


@dataclass(frozen=True)
class Delivery:
    """A batch of input files and their lines."""

    files: DataFrame
    lines: DataFrame

    def record(self, commit_path: str) -> None:
        """Write the file manifest into the commit that ingests these files."""
        self.files.write.json(f"{commit_path}/{FILES_FOLDER}")


def read_ingested_files(table: CommitLog) -> DataFrame:
    """Return all files ingested into a table, with their ``list_files`` metadata as of ingestion."""
    manifest_paths = [
        f"{table.folder(commit_number)}/{FILES_FOLDER}"
        for commit_number in table.numbers()
    ]
    return table.spark.read.schema(FILES_SCHEMA).json(manifest_paths)


def find_new_delivery(
    spark: SparkSession, paths: Paths, table: CommitLog, known_by: str = "file_path"
) -> Delivery | None:
    """Return the files under ``paths`` not yet ingested, matched on ``file_path`` or ``file_name``, or None.

    Raises ``DeliveryError`` if a known file has a different length. The file list is materialized and archived
    lines are joined to it. New text files are scanned by explicit path, so ingested ones are never opened.
    """
    input_files = list_files(spark, paths).withColumn("file", F.struct("*"))
    grouped_files = union_all([input_files, read_ingested_files(table)]).groupBy(
        known_by
    )
    file_status = materialize(
        grouped_files.agg(
            F.min("file").alias("file"),
            F.expr("count_if(file IS NULL) = 0 AS is_new"),
            F.expr("count(*) > 1 AS is_repeated"),
            F.expr(
                "min(bytes) < max(bytes) OR min(line_count) < max(line_count) AS has_changed"
            ),
        ).filter("file IS NOT NULL")
    )
    changed_path, has_new_files, has_duplicates = file_status.selectExpr(
        "min(if(has_changed, file.file_path, null))",
        "bool_or(is_new)",
        "bool_or(is_repeated)",
    ).first()
    if changed_path:
        raise DeliveryError(
            f"{changed_path} has changed: it is known to {table.path} with another length"
        )
    if not has_new_files:
        return None

    new_files = file_status.filter("is_new").select("file.*")
    text_paths, archive_paths = split_paths_by_format(spark, paths)
    scans = [scan_archive(spark.read, path) for path in archive_paths]
    if scans and has_duplicates:
        scans = [
            salted_join(
                union_all(scans),
                new_files.select("file_path"),
                "file_path",
                "left_semi",
            )
        ]
    if text_paths:
        scans += _read_text_lines(
            new_files.filter("bytes IS NOT NULL").select("file_path")
        )
    return Delivery(new_files, union_all(scans))


def _read_text_lines(files: DataFrame) -> list[DataFrame]:
    """Read the listed files, if any. Collecting their paths is safe, as Spark already holds the full listing."""
    escaped_paths = (
        re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(row.file_path))
        for row in files.toLocalIterator()
    )
    scans = [
        scan_text(files.sparkSession.read, list(batch))
        for batch in batched(escaped_paths, PATHS_PER_SCAN)
    ]
    return [restore_byte_order_marks(union_all(scans), files)] if scans else []


def build_file_sort_keys(delivery: Delivery, table: CommitLog, order: str) -> DataFrame:
    """Return ``file_path, file_place``, a string sort key that orders a delivery's files among all ingested files.

    Archived files have a null key because their lines are numbered across files. They cannot be ordered
    against text files, so mixing the two raises ``DeliveryError``, as do two text files with the same key.
    """
    if order not in FILE_ORDERS:
        raise ValueError(f"order must be one of {sorted(FILE_ORDERS)}, not {order!r}")
    zero_padded = F.regexp_replace(
        F.expr(FILE_ORDERS[order]), "[0-9]+", "0" * NUMBER_WIDTH + "$0"
    )
    sort_key = F.when(
        F.isnotnull("bytes"),
        F.regexp_replace(zero_padded, f"0*([0-9]{{{NUMBER_WIDTH},}})", "$1"),
    )
    conflict_key = F.explode(F.array_compact(F.array(sort_key, F.lit(""))))
    files = delivery.files.unionByName(read_ingested_files(table)).withColumn(
        "rivals", conflict_key
    )
    conflict_candidates = files.groupBy("rivals").agg(
        F.expr("min(struct(bytes IS NULL AS is_archived, file_path)) AS one"),
        F.expr("max(struct(bytes IS NULL AS is_archived, file_path)) AS other"),
    )
    if conflict := conflict_candidates.filter(
        "if(rivals = '', one.is_archived != other.is_archived, one != other)"
    ).first():
        raise DeliveryError(
            f"nothing tells whether {conflict.one.file_path} or {conflict.other.file_path} came later"
        )
    return delivery.files.select("file_path", sort_key.alias("file_place"))
