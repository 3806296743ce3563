"""Activity metrics over time. Negative and future timestamps are not corrected.

Accesses are pre-aggregated into periods. A window partition for one person or page then holds one row
per period, so its size depends on the log's time span rather than on traffic volume, such as a crawler's.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.functions.aggregates import best_by, smallest_row
from kithlens.functions.clock import DAY, day_of, elapsed, period_of
from kithlens.operators.periods import assign_periods
from kithlens.operators.ranking import top_k_per_group


def _visits_with_day(access_log: DataFrame, *non_null_cols: str) -> DataFrame:
    return visits(access_log, "access_time", *non_null_cols).withColumn(
        "access_day", day_of("access_time")
    )


def daily_activity(access_log: DataFrame) -> DataFrame:
    """Count each day's accesses, distinct visitors and pages, and people seen for the first or last time."""
    dated_visits = _visits_with_day(access_log)
    person_window = Window.partitionBy("person_id")
    person_days = (
        dated_visits.groupBy("person_id", "access_day")
        .count()
        .withColumns(
            {
                "first_day": F.min("access_day").over(person_window),
                "last_day": F.max("access_day").over(person_window),
            }
        )
    )
    visitor_counts = person_days.groupBy("access_day").agg(
        F.sum("count").alias("accesses"),
        F.count("person_id").alias("active_people"),
        F.expr("count(if(access_day = first_day, person_id, null)) AS new_people"),
        F.expr("count(if(access_day = last_day, person_id, null)) AS last_seen_people"),
    )
    page_counts = dated_visits.groupBy("access_day").agg(
        F.count_distinct("page_id").alias("pages_opened")
    )
    return visitor_counts.join(page_counts, "access_day").select(
        "access_day",
        "accesses",
        "active_people",
        "pages_opened",
        "new_people",
        "last_seen_people",
    )


def retention_cohorts(access_log: DataFrame) -> DataFrame:
    """Compute the number and share of people first seen on ``cohort_day`` who are active ``day_offset`` days later."""
    retained_counts = (
        _visits_with_day(access_log, "person_id")
        .select("person_id", "access_day")
        .distinct()
        .withColumn(
            "cohort_day", F.min("access_day").over(Window.partitionBy("person_id"))
        )
        .groupBy("cohort_day", F.expr("access_day - cohort_day AS day_offset"))
        .agg(F.count("*").alias("people"))
    )
    with_cohort_size = retained_counts.withColumn(
        "cohort_size", F.max("people").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn("retention", F.expr("people / cohort_size"))


def trending_pages(access_log: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """Return each day's ``k`` pages with the largest day-over-day increase in accesses."""
    daily_counts = (
        _visits_with_day(access_log, "page_id")
        .groupBy("page_id", "access_day")
        .agg(F.count("*").alias("accesses"))
    )
    page_window = Window.partitionBy("page_id").orderBy("access_day")
    is_consecutive_day = (
        F.lag("access_day").over(page_window) == F.col("access_day") - 1
    )
    gains = (
        daily_counts.withColumn(
            "previous_accesses",
            F.when(is_consecutive_day, F.lag("accesses").over(page_window)).otherwise(
                0
            ),
        )
        .withColumn("gain", F.expr("accesses - previous_accesses"))
        .filter("gain > 0")
    )
    top_pages = top_k_per_group(gains, ["access_day"], "gain", k, "page_id")
    return top_pages.select(
        "access_day", "place", "page_id", "accesses", "previous_accesses", "gain"
    )


def comebacks(access_log: DataFrame, days: float = defaults.IDLE_DAYS) -> DataFrame:
    """Find every reactivation after at least ``days`` of inactivity, and its landing page.

    Such a gap cannot fit inside a period of the same length, so only each period's first and last access are needed.
    """
    min_idle_seconds = round(days * DAY)
    period_bounds = (
        visits(access_log, "person_id", "access_time")
        .groupBy(
            "person_id", period_of("access_time", min_idle_seconds).alias("period")
        )
        .agg(
            smallest_row("access_time", "page_id").alias("first"),
            F.max("access_time").alias("last_time"),
        )
    )
    previous_access_time = F.lag("last_time").over(
        Window.partitionBy("person_id").orderBy("period")
    )
    gaps = period_bounds.withColumn("left_time", previous_access_time).select(
        "person_id",
        "left_time",
        F.col("first.access_time").alias("return_time"),
        elapsed("left_time", "first.access_time").alias("idle_seconds"),
        F.col("first.page_id").alias("return_page"),
    )
    return gaps.filter(f"left_time IS NOT NULL AND idle_seconds >= {min_idle_seconds}")


def peak_visit_rate(access_log: DataFrame, seconds: int = 60) -> DataFrame:
    """Return each visitor's peak access count in a window of ``seconds``, and when it was first reached.

    The sliding window runs over per-second counts, partitioned by visitor and period to keep partitions small.
    """
    counts_per_second = (
        visits(access_log, "person_id", "access_time")
        .groupBy("person_id", "access_time")
        .count()
    )
    sliding_window = (
        Window.partitionBy("person_id", "period")
        .orderBy("second")
        .rangeBetween(1 - seconds, 0)
    )
    return (
        assign_periods(
            counts_per_second,
            "access_time",
            length=100 * seconds,
            look_back=seconds - 1,
        )
        .withColumn("rate", F.sum("count").over(sliding_window))
        .filter("is_own")
        .groupBy("person_id")
        .agg(
            F.max("rate").alias("peak_accesses"),
            best_by("access_time", "rate").alias("peak_time"),
            F.sum("count").alias("accesses"),
        )
    )
