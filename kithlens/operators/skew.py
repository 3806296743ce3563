"""Hot key detection, with salted joins and aggregations to mitigate data skew.

A key is hot when it alone would fill half of an average shuffle partition, so the number of hot
keys is bounded by a small multiple of the partition count regardless of table size.
Hot keys only affect partitioning. Results are the same whichever keys are classified as hot.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.operators.sketches import MIN_SHARE, find_frequent_values
from kithlens.session import get_shuffle_partitions

# Session option: keys with fewer rows than this are too small to be worth salting.
MIN_ROWS_OPTION = "spark.kithlens.hotKeyMinRows"
DEFAULT_MIN_ROWS = 100_000

SALT_BUCKETS_PER_PARTITION = 16


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes key columns of any type, including nulls."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


@dataclass(frozen=True)
class HotKeys:
    """Mapping from each hot key's hash to its number of salt buckets."""

    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true when the row's key is hot."""
        return F.expr(
            f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    def piece_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        return F.when(
            self.contains(keys), F.expr(f"map({entries})[{_key_hash_sql(keys)}]")
        ).otherwise(1)


NO_HOT_KEYS = HotKeys({})


def find_hot_keys(
    df: DataFrame,
    *keys: str,
    row_count: int | None = None,
    partitions: int | None = None,
) -> HotKeys:
    """Detect hot keys in a single scan of the key columns, shuffling only sketches.

    Pass ``row_count``, if known, to skip the scan when the table is too small to contain a hot key.
    Pass ``partitions`` when the shuffle will use a partition count other than the session default.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_OPTION, str(DEFAULT_MIN_ROWS)))
    if row_count is not None and row_count < min_rows:
        return NO_HOT_KEYS
    partitions = partitions or get_shuffle_partitions(spark)
    min_share = max(0.5 / partitions, MIN_SHARE)
    frequent_df = find_frequent_values(
        df, F.expr(_key_hash_sql(keys)), min_share
    ).filter(f"count >= {min_rows}")
    total_buckets = SALT_BUCKETS_PER_PARTITION * partitions
    return HotKeys(
        {
            key_hash: math.ceil(total_buckets * count / total)
            for key_hash, count, total in frequent_df.collect()
        }
    )


def find_hot_ids(df: DataFrame, *columns: str, row_count: int | None = None) -> HotKeys:
    """Detect hot ids across several id columns in a single scan."""
    return find_hot_keys(
        df.select(F.explode(F.array(*columns)).alias("id")), "id", row_count=row_count
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially skewed table to one with few rows per key, salting the hot keys.

    Hot key rows in ``skewed_df`` are distributed across salt buckets, and only the hot key rows in
    ``lookup_df`` are replicated to each bucket. Without hot keys this is a plain join. In both cases
    Spark broadcasts a side only if it measures it as small. Join key types must match on both sides.

    Pass ``hot`` when ``skewed_df`` is expensive to recompute and a cheaper table has the same hot keys.
    ``also_on`` lists additional join keys that are excluded from hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied rows")
    keys = [on] if isinstance(on, str) else list(on)
    hot = find_hot_keys(skewed_df, *keys) if hot is None else hot
    if not hot:
        return skewed_df.join(lookup_df, [*keys, *also_on], how)
    if [skewed_df.schema[key].dataType for key in keys] != [
        lookup_df.schema[key].dataType for key in keys
    ]:
        raise TypeError(f"the types of {keys} differ between the two sides")
    num_buckets = hot.piece_count(keys)
    # Hashing the input partition id spreads duplicate rows and stays deterministic across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *skewed_df.columns), num_buckets)
    salted_df = skewed_df.withColumn(
        "_piece", F.when(hot.contains(keys), salt).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, *also_on, "_piece"], how).drop(
        "_piece"
    )


def salted_aggregate(
    df: DataFrame,
    key: str,
    agg_specs: Mapping[str, tuple[Callable, Column | str]],
    num_partitions: int,
    hot: HotKeys,
) -> DataFrame:
    """Aggregate by ``key`` after repartitioning into ``num_partitions``, avoiding map-side aggregation.

    Use this when input rows are smaller than their partial aggregates would be. ``agg_specs`` maps each
    output column to an aggregate function and its argument. The function must be able to merge its
    own results, because hot keys are first aggregated per salt bucket.
    """
    agg_exprs = [
        agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()
    ]
    if not hot:
        return df.repartition(num_partitions, key).groupBy(key).agg(*agg_exprs)
    salted_df = df.withColumn(
        "_piece", F.pmod(F.hash(*df.columns), hot.piece_count([key]))
    )
    partial_agg_df = (
        salted_df.repartition(num_partitions, key, "_piece")
        .groupBy(key, "_piece")
        .agg(*agg_exprs)
    )
    return partial_agg_df.groupBy(key).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items())
    )
