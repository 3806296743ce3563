"""Epoch-second arithmetic that stays exact for negative and extremely large timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

MAX_TIME = 2**63 - 1


def period_of(column: str, seconds: int) -> Column:
    """Compute ``floor(time / seconds)`` using integer arithmetic."""
    return F.expr(
        f"(`{column}` div {seconds:d}) - if(`{column}` % {seconds:d} < 0, 1, 0)"
    )


def day_of(column: str) -> Column:
    """Return the epoch day of a timestamp."""
    return period_of(column, DAY)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, or ``MAX_TIME`` if either is null or the difference overflows."""
    return F.coalesce(F.try_subtract(end, start), F.lit(MAX_TIME))


def latest_time(column: str) -> Column:
    """Aggregate to the maximum timestamp, clamping negative values to 0. Return null if there is none."""
    return F.expr(f"max(if(`{column}` < 0, 0, `{column}`))")


def is_idle(column: str, now: int, days: float) -> Column:
    """Check whether a timestamp is at least ``days`` before ``now``."""
    return F.col(column) <= now - days * DAY


def days_since(column: str, now: int) -> Column:
    """Return the days from a timestamp to ``now``, rounded to two decimal places.

    The report format depends on the order of the floating-point operations: dividing by 86400 in one
    step rounds some halfway cases differently.
    """
    idle_seconds = F.lit(now) - F.col(column)
    return F.floor(idle_seconds / 60.0 / 60.0 / 24.0 * 100.0 + 0.5) / 100.0
