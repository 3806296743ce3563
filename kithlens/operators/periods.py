"""Time-based partitioning, so that no task or batch has to process the full time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.clock import day_of, period_of


def assign_periods(
    df: DataFrame, time_col: str, length: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add each row's ``period`` of ``length`` seconds and ``second``, its offset from the period start.

    Rows up to ``look_back`` seconds before a period and ``look_ahead`` seconds after it are replicated
    into that period with ``is_own`` set to false. Neither margin may exceed ``length``.
    """
    replicated = df.withColumn("_shift", F.expr("explode(array(-1, 0, 1))")).select(
        *df.columns,
        (period_of(time_col, length) + F.col("_shift")).alias("period"),
        F.expr(f"pmod(`{time_col}`, {length}) - _shift * {length} AS second"),
        F.expr("_shift = 0 AS is_own"),
    )
    return replicated.filter(
        F.col("second").between(-look_back, length - 1 + look_ahead)
    )


def get_day_ranges(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return ``first, last`` ranges covering every day present in ``time_col``, so other days can be skipped.

    Days are bucketed on a log scale by distance from the median, and the nearest each get their own range.
    This gives under 400 ranges for any 64-bit timestamps, and outliers never widen the ranges near the median.
    """
    days = df.select(day_of(time_col).alias("day"))
    offset = F.col("day") - days.select(F.percentile_approx("day", 0.5, 100)).scalar()
    buckets = days.withColumn(
        "ring", F.signum(offset) * F.floor(4 * F.log2(F.abs(offset) + 1))
    ).groupBy("ring")
    return sorted(row[1:] for row in buckets.agg(F.min("day"), F.max("day")).collect())
