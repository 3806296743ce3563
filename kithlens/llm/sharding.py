"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no assignment table is stored. Adding
a shard moves a proportional share of rows into it, and no rows move between existing shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.session import get_shuffle_partitions
from kithlens.storage.folders import publishing

# The multiplier of the 64-bit linear congruential generator that the paper uses.
LCG_MULTIPLIER = 2862933555777941757
BUCKETS_PER_PARTITION = 16


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized across keys, with about ``ln(num_shards)`` jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * np.uint64(LCG_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_of(key: str | Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is treated as a regular key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(F.xxhash64(key))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_column: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based, contiguous ``slot`` within that shard.

    Rows with the same ``key`` share a shard. Slots are ordered by a hash of ``id_column``, a deterministic
    permutation in which rows that stay in a shard keep their relative order when shards are added.
    Duplicate ids, including null, get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced.

    To avoid processing a whole shard in one task, each shard is split into buckets by hash range (the
    ``lane`` column). Buckets are numbered in parallel, then offset by the sizes of the preceding buckets.
    """
    bucket_bits = max(
        1,
        (
            BUCKETS_PER_PARTITION
            * get_shuffle_partitions(df.sparkSession)
            // max(num_shards, 1)
        ).bit_length(),
    )
    sort_hash = F.xxhash64(F.lit("slot"), id_column)
    bucketed = df.select(
        F.struct(*(df[f"`{name}`"] for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
        F.col(id_column).alias("identity"),
        shard_of(key, num_shards).alias("shard"),
        sort_hash.alias("draw"),
    ).withColumn(
        "lane", F.expr(f"struct(shard, shiftright(draw, {64 - bucket_bits}) AS number)")
    )
    cumulative_window = Window.partitionBy("lane.shard").orderBy("lane.number")
    bucket_offsets = (
        bucketed.groupBy("lane")
        .count()
        .withColumn("first", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy("draw", "identity")
    )
    numbered = bucketed.withColumn("place", row_number).join(
        bucket_offsets, "lane", "left"
    )
    return numbered.selectExpr("row.*", "shard", "first + place - 1 AS slot")


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that would move when resharding, with their ``shard`` and ``new_shard``."""
    with_shards = df.withColumns(
        {"shard": shard_of(key, num_shards), "new_shard": shard_of(key, new_num_shards)}
    )
    return with_shards.filter("shard != new_shard")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    id_column: str = "doc_id",
) -> None:
    """Publish the result of ``assign_shards`` as a new Parquet directory partitioned by shard."""
    with publishing(df.sparkSession, path) as staging_path:
        assign_shards(df, num_shards, key, id_column).write.partitionBy(
            "shard"
        ).parquet(staging_path)
