"""Skew-tolerant window operations for groups that may be too large for a single task.

A window function sends each group to one task. ``apply_per_group`` does that only for non-skewed
groups. Hot groups are range-partitioned into consecutive slices, which are scanned in parallel and
then adjusted with one carry value per slice. The same job works with either scanner.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kithlens.operators.skew import HotKeys, find_hot_keys
from kithlens.session import get_shuffle_partitions, estimate_task_count
from kithlens.storage.scratch import materialize

Order = Sequence[str | Column]

# A task buffers its rows once per sort or aggregation in the job, at many times their shuffle size.
ROWS_PER_TASK = 500_000


class GroupScanner:
    """Window operations for groups that fit in one task. ``order`` must have no ties within a group."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over the row's group."""
        return df.withColumn(name, F.sum(value).over(Window.partitionBy(*self.keys)))

    def running_sum(
        self, df: DataFrame, order: Order, name: str, value: Column
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` within the group, including the current row."""
        return df.withColumn(
            name, F.sum(value).over(_cumulative_window(self.keys, order))
        )

    def previous(
        self, df: DataFrame, order: Order, name: str, value: Column
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for the first row of the group."""
        return df.withColumn(
            name, F.lag(value).over(Window.partitionBy(*self.keys).orderBy(*order))
        )

    def place(self, df: DataFrame, order: Order, name: str) -> DataFrame:
        """Add the 1-based row number within the group."""
        return self.running_sum(df, order, name, F.lit(1))


class RangePartitionedGroupScanner(GroupScanner):
    """Window operations for a bounded number of very large groups.

    The broadcast tables have one row per slice and group, so their size is bounded by the number of
    shuffle partitions plus the number of hot keys.
    """

    SLICES_PER_PARTITION = 4

    def total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        keyed = df.withColumn("_group", F.struct(*self.keys))
        totals = keyed.groupBy("_group").agg(F.sum(value).alias(name))
        return keyed.join(F.broadcast(totals), "_group").drop("_group")

    def running_sum(
        self, df: DataFrame, order: Order, name: str, value: Column
    ) -> DataFrame:
        partitioned = self._sliced(df, order, value)
        preceding_window = _cumulative_window(["_group"], ["_slice"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.coalesce(F.sum(F.sum("_value")).over(preceding_window), F.lit(0))
        local_sum = F.sum("_value").over(
            _cumulative_window(["_group", "_slice"], ["_serial"])
        )
        return self._patched(partitioned, carry).select(
            *df.columns, (F.col("_carry") + local_sum).alias(name)
        )

    def previous(
        self, df: DataFrame, order: Order, name: str, value: Column
    ) -> DataFrame:
        partitioned = self._sliced(df, order, value)
        carry = F.lag(F.max_by("_value", "_serial")).over(
            Window.partitionBy("_group").orderBy("_slice")
        )
        window = Window.partitionBy("_group", "_slice").orderBy("_serial")
        lagged = F.when(F.row_number().over(window) == 1, F.col("_carry")).otherwise(
            F.lag("_value").over(window)
        )
        return self._patched(partitioned, carry).select(*df.columns, lagged.alias(name))

    def _sliced(self, df: DataFrame, order: Order, value: Column) -> DataFrame:
        num_partitions = self.SLICES_PER_PARTITION * get_shuffle_partitions(
            df.sparkSession
        )
        keyed = df.withColumns({"_group": F.struct(*self.keys), "_value": value})
        return range_partition_and_sort(keyed, [*self.keys, *order], num_partitions)

    @staticmethod
    def _patched(partitioned: DataFrame, carry: Column) -> DataFrame:
        carry_values = partitioned.groupBy("_group", "_slice").agg(
            carry.alias("_carry")
        )
        return partitioned.join(F.broadcast(carry_values), ["_group", "_slice"])


def _cumulative_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def range_partition_and_sort(
    df: DataFrame, order: Order, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and a ``_serial`` that increments within it.

    The result is materialized because Spark may choose different range boundaries on each evaluation.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*order).withColumns(position_cols)
    )


def apply_per_group(
    df: DataFrame,
    key: str,
    job: Callable[[DataFrame, GroupScanner], DataFrame],
    hot: HotKeys | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Run ``job(df, scanner)``, which must process each ``key`` group independently.

    Non-skewed groups are shuffled once, after which all of the job's scans and aggregations are
    partition-local. The task count scales with the row count, so memory per task does not grow with the table.
    Pass ``hot`` and ``row_count`` when ``df`` is expensive to compute and a cheaper table can provide them.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    num_tasks = estimate_task_count(spark, row_count, ROWS_PER_TASK)
    if hot is None:
        hot = find_hot_keys(
            df,
            key,
            row_count=row_count,
            partitions=max(num_tasks, get_shuffle_partitions(spark)),
        )
    if not hot:
        return job(df.repartition(num_tasks, key), GroupScanner([key]))
    is_hot = hot.contains([key])
    non_skewed = job(
        df.filter(~is_hot).repartition(num_tasks, key), GroupScanner([key])
    )
    return non_skewed.unionByName(
        job(df.filter(is_hot), RangePartitionedGroupScanner([key]))
    )
