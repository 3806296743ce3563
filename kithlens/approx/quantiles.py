"""Approximate percentiles of per-person metrics, for choosing report thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.functions.clock import latest_time

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_activity_quantiles(
    friendships: DataFrame,
    access_log: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
    now: int = defaults.NOW,
) -> DataFrame:
    """Return ``metric, percentile, population, estimate`` for friend counts, accesses and idle time.

    Each estimate is an observed value with a rank error of at most ``population / accuracy``.
    """
    degree_metrics = (
        friendships.selectExpr(
            "stack(2, 'out_degree', person_id, 'in_degree', friend_id) AS (metric, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("metric", "id")
        .agg(F.count("*").alias("value"))
    )
    activity_metrics = (
        visits(access_log, "person_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("accesses"),
            (now - latest_time("access_time")).alias("idle_seconds"),
        )
        .unpivot([], ["accesses", "idle_seconds"], "metric", "value")
        .filter("value IS NOT NULL")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        activity_metrics.union(degree_metrics.drop("id"))
        .groupBy("metric")
        .agg(
            F.count("*").alias("population"),
            F.percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
    )
    exploded = summaries.selectExpr(
        "metric", "population", "posexplode(estimates) AS (at, estimate)"
    )
    return exploded.select(
        "metric",
        F.lit(list(percentiles))[F.col("at")].alias("percentile"),
        "population",
        "estimate",
    )
