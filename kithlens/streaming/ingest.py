"""Streaming ingestion of access log files."""

from collections import defaultdict

from pyspark.sql import DataFrame

from kithlens.functions.clock import day_of
from kithlens.operators.periods import get_day_ranges
from kithlens.operators.relational import except_distinct_pairs
from kithlens.operators.screens import apply_bloom_filter
from kithlens.session import run_concurrently
from kithlens.sources.layouts import ACCESS_LOG
from kithlens.sources.marks import restore_byte_order_marks
from kithlens.sources.records import select_accepted, screen, stage_lines
from kithlens.sources.rejects import select_rejected_lines, write_rejected
from kithlens.storage import folders
from kithlens.storage.tables import COMMIT, CommitLog
from kithlens.streaming.runner import run_stream

STORED_SCHEMA = f"{ACCESS_LOG.schema}, access_day bigint"


def stream_access_ingest(
    access_lines: DataFrame, table_path: str, every: str | None = None
) -> DataFrame:
    """Ingest access log lines into a table partitioned by day, deduplicating resent records.

    Duplicates can arrive arbitrarily late, so stateful deduplication would keep the entire log in the state
    store. Because a duplicate has the same timestamp as its original, each batch instead lists and reads only
    the day partitions it touches, and shuffles only the rows that pass a Bloom filter built from the batch.
    """
    table = CommitLog(access_lines.sparkSession, table_path)
    day_index = _DayCommitIndex(table)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = screen(
            stage_lines(restore_byte_order_marks(batch_df), ACCESS_LOG), ACCESS_LOG
        )
        incoming_df = select_accepted(validated_df, *ACCESS_LOG.fields)
        existing_df = apply_bloom_filter(
            day_index.read(get_day_ranges(incoming_df, "access_time")),
            incoming_df.columns,
            incoming_df,
        )
        new_df = except_distinct_pairs(incoming_df, existing_df).withColumn(
            "access_day", day_of("access_time")
        )
        writer = (
            new_df.hint("rebalance", "access_day")
            .write.mode("append")
            .partitionBy("access_day")
        )
        with table.commit(batch_id) as staging_path:
            rejected_df = select_rejected_lines(validated_df)
            run_concurrently(
                table.spark,
                lambda: writer.parquet(staging_path),
                lambda: write_rejected(rejected_df, staging_path),
            )

    run_stream(access_lines, table, commit_batch, every)
    return table.scan(STORED_SCHEMA).drop("access_day", COMMIT)


class _DayCommitIndex:
    """Maps each day to its partition folders across commits. Each commit is listed only once per stream run."""

    def __init__(self, table: CommitLog):
        self._table = table
        self._folders: dict[int, list[str]] = defaultdict(list)
        self._listed = 0

    def read(self, day_ranges: list[tuple[int, int]]) -> DataFrame:
        """Read the committed records for the days in ``day_ranges`` (inclusive)."""
        for commit_path in map(
            self._table.folder, range(self._listed, self._table.next_number())
        ):
            for name in folders.list_child_names(self._table.spark, commit_path):
                if name.startswith("access_day="):
                    self._folders[int(name.partition("=")[2])].append(
                        f"{commit_path}/{name}"
                    )
            self._listed += 1
        days = [
            day
            for day in self._folders
            if any(first_day <= day <= last_day for first_day, last_day in day_ranges)
        ]
        reader = self._table.spark.read.schema(ACCESS_LOG.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *(folder for day in days for folder in self._folders[day])
        )
