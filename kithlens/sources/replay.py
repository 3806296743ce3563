"""Replay a stored table in batches to backfill an incremental job from historical data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.storage import folders
from kithlens.storage.scratch import new_scratch_path

DELIVERIES = 3


def split_into_deliveries(
    df: DataFrame, by: str, num_deliveries: int = DELIVERIES
) -> list[str]:
    """Hash-partition all rows, unchanged, into up to ``num_deliveries`` Parquet directories and return their paths.

    Rows with the same value of ``by`` go to the same directory. No shuffle is required.
    """
    spark = df.sparkSession
    base_path = new_scratch_path(spark)
    partition_key = F.expr(
        f"concat(pmod(xxhash64(`{by}`), {num_deliveries:d}), '.parquet')"
    )
    df.withColumn("delivery", partition_key).write.partitionBy("delivery").parquet(
        base_path
    )
    return [
        f"{base_path}/{name}"
        for name in folders.list_child_names(spark, base_path)
        if name.startswith("delivery=")
    ]


def replay_as_stream(df: DataFrame, num_batches: int = DELIVERIES) -> DataFrame:
    """Return a file stream that replays all rows, unchanged, in about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    source_path = new_scratch_path(spark)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        source_path
    )
    num_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(source_path)
    )
