"""Top-k and global ordering operators that never move a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.operators.groups import Order, range_partition_and_sort


def top_k(df: DataFrame, by: str, k: int, tie_breaker: str) -> DataFrame:
    """Return the ``k`` rows with the largest ``by``, breaking ties by ascending ``tie_breaker``."""
    return df.orderBy(F.desc(by), tie_breaker).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], by: str, k: int, tie_breaker: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Each task emits only its local top ``k`` per group, which shrinks hot groups before the shuffle.
    Spark applies this optimisation itself for a small ``k``; for a large ``k`` it is done explicitly.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(by), tie_breaker)
        return candidates.withColumn("place", F.row_number().over(window)).filter(
            f"place <= {k:d}"
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task", "place")
    return rank_and_limit(df, *keys)


def key_sort_column(key: str, as_text: bool = False) -> Column:
    """Return the sort column for ``key``. With ``as_text`` the order is lexicographic, so 10 precedes 2."""
    return F.col(key).cast("string") if as_text else F.col(key)


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Sort globally by ``key``, using as many tasks as the data size requires."""
    return df.orderBy(key_sort_column(key, as_text))


def add_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number. ``order`` must have no ties.

    Only the partition sizes, one row per shuffle partition, are gathered in one task and broadcast.
    """
    partitioned = range_partition_and_sort(df, order)
    sizes = partitioned.groupBy("_slice").agg(
        F.expr("max(_serial) AS last_serial"), F.expr("count(*) AS size")
    )
    # ``_slice`` is never null, so all sizes fall into a single window partition.
    running_window = Window.partitionBy(F.isnull("_slice")).orderBy("_slice")
    offsets = sizes.select(
        "_slice",
        (F.sum("size").over(running_window) - F.col("last_serial")).alias("_shift"),
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_slice")
    return with_offsets.select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )


def explode_range(
    df: DataFrame, end_col: str, output_col: str, step: int = 4096
) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 1 to ``end_col``, which must be positive.

    Long ranges are split into chunks of ``step`` and repartitioned before being exploded. Spark estimates
    the result to be as small as the input, so a sort-merge join hint keeps it from being broadcast.
    """
    chunks = df.withColumn(
        "_start", F.expr(f"explode(sequence(1L, {end_col}, {step}L))")
    )
    numbers = F.expr(
        f"explode(sequence(_start, least(_start + {step - 1}, {end_col})))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, numbers)
        .drop("_start", end_col)
        .hint("merge")
    )
