"""Helpers for reading file streams and writing them to versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kithlens.session import settings
from kithlens.sources.layouts import Layout
from kithlens.sources.lines import is_archive, scan_archive, scan_text
from kithlens.storage import folders
from kithlens.storage.scratch import scratch_scope
from kithlens.storage.tables import CommitLog, KeyedTable

CHECKPOINT_FOLDER = "_checkpoint"

# State is never evicted, so keep it on disk in RocksDB and upload only each batch's changelog.
# Values already set on the session take precedence over these defaults.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark skips new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed records from the Parquet files that arrive in a folder."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(layout.schema)
        .parquet(folder)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from a folder of text files or from a line archive."""
    scan_fn = scan_archive if is_archive(folder) else scan_text
    return scan_fn(_build_stream_reader(spark, files_per_batch), folder)


def run_stream(
    stream_df: DataFrame,
    table: CommitLog,
    commit_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``commit_batch(batch_df, batch_id)`` once per micro-batch. Aggregated streams emit only updated rows.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes
    the available data and returns; the next call resumes from the checkpoint inside the table's folder.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{table.path}/{CHECKPOINT_FOLDER}"
    if table.numbers() and not folders.exists(spark, checkpoint_path):
        raise FileExistsError(
            f"{table.path} has commits but no stream checkpoint to resume from"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            commit_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    with settings(
        spark, {key: spark.conf.get(key, value) for key, value in STATE_OPTIONS.items()}
    ):
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> DataFrame:
    """Merge ``compute_changes(batch_df)`` into the table for each micro-batch and return the table's final rows."""
    run_stream(
        stream_df,
        table,
        lambda batch_df, batch_id: table.merge(compute_changes(batch_df), batch_id),
        every,
    )
    return table.read()
