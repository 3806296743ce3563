"""Fixed-size sketches of large columns.

Each task builds a sketch of its own rows. The sketches are merged in two stages, first within each merge
bucket and then across buckets, so that no task has to merge one sketch from every input split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_BUCKETS = 1024

# This lower bound follows from Spark's frequent-items sketch tracking at most a million items.
MIN_SHARE = 1e-5


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.expr(f"spark_partition_id() % {MERGE_BUCKETS}"))


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``item, count, total`` for every non-null value that occurs in at least ``min_share`` of the rows.

    The frequent-items sketch never underestimates a count and overestimates it by less than ``min_share / 2``
    of the total. There are therefore no false negatives, and at most ``2 / min_share`` rows are returned.
    """
    if min_share < MIN_SHARE:
        raise ValueError(
            f"a share of {min_share} is too small for a sketch; count the values instead"
        )
    max_items = math.ceil(2 / min_share)
    capacity = max(1024, 4 * max_items)
    partials = (
        _add_merge_bucket(df.select(value.alias("item")).filter("item IS NOT NULL"))
        .groupBy("_lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch"),
            F.expr("count(*) AS size"),
        )
    )
    merged = partials.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.expr("sum(size) AS total"),
    )
    items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items}))", "total"
    )
    return items.filter(F.col("count") >= F.floor(F.col("total") * min_share))


def approx_top_values(df: DataFrame, value: Column, max_items: int) -> DataFrame:
    """Return ``item``: up to ``max_items`` distinct non-null values with the highest estimated frequency.

    Values in more than ``2 / max_items`` of the rows are always included. Rarer ones may vary between runs.
    """
    capacity = max(1024, 4 * max_items)
    items = _add_merge_bucket(df.select(value.alias("item")).filter("item IS NOT NULL"))
    partials = items.groupBy("_lane").agg(
        F.expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch")
    )
    merged = partials.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch")
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items}))"
    ).select("item")


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str, precision: int
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` with ``2 ** precision`` registers per group. Intended for a few large groups."""
    partials = (
        _add_merge_bucket(df)
        .groupBy(*keys, "_lane")
        .agg(F.hll_sketch_agg(value_col, precision).alias("sketch"))
    )
    return partials.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
