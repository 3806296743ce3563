"""Per-page and per-visitor metrics from the access log. Duplicate rows and self-visits are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.profiles import identities, join_counts
from kithlens.functions.clock import days_since, is_idle, latest_time
from kithlens.operators.ranking import top_k
from kithlens.operators.relational import count_by, filter_not_null


def visits(access_log: DataFrame, *required_cols: str) -> DataFrame:
    """Rename the visitor and page columns to ``person_id`` and ``page_id``; drop rows with null ``required_cols``."""
    return filter_not_null(
        access_log.withColumnsRenamed({"by_who": "person_id", "what_page": "page_id"}),
        *required_cols
    )


def access_counts(access_log: DataFrame) -> DataFrame:
    """Return ``page_id, accesses`` for every visited page."""
    return count_by(access_log, "what_page", "page_id", "accesses")


def page_view_counts(access_log: DataFrame) -> DataFrame:
    """Return ``page_id, accesses, visitors``: total accesses and distinct visitors per page."""
    return (
        visits(access_log, "page_id")
        .groupBy("page_id")
        .agg(
            F.count("*").alias("accesses"),
            F.count_distinct("person_id").alias("visitors"),
        )
    )


def most_accessed(access_log: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """Return ``page_id, accesses`` for the ``k`` most visited pages, breaking ties by smallest id."""
    return top_k(access_counts(access_log), "accesses", k, "page_id")


def with_owners(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the owner's ``name, nationality, has_profile`` to a small DataFrame keyed by ``page_id``.

    The semi join lets Spark filter out the other profiles during the scan instead of shuffling them.
    """
    owners = (
        identities(profiles)
        .join(pages, "page_id", "left_semi")
        .withColumn("found", F.lit(True))
    )
    return pages.join(owners, "page_id", "left").selectExpr(
        "page_id",
        "name",
        "nationality",
        *pages.drop("page_id").columns,
        "found IS NOT NULL AS has_profile"
    )


def top_pages_including_unvisited(
    counts: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` rows of ``page_id, accesses`` with their owners, counting unvisited profiles as 0.

    An unvisited profile can only reach the top ``k`` if it has one of the ``k`` smallest ids, so the rest are pruned.
    """
    fallback_ids = (
        filter_not_null(profiles, "page_id")
        .select("page_id")
        .distinct()
        .orderBy("page_id")
        .limit(k)
    )
    candidates = join_counts(fallback_ids, top_k(counts, "accesses", k, "page_id"))
    return with_owners(top_k(candidates, "accesses", k, "page_id"), profiles)


def top_pages(
    access_log: DataFrame, profiles: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Return the ``k`` most visited pages and their owners. Unvisited pages are excluded."""
    return with_owners(most_accessed(access_log, k).select("page_id"), profiles)


def top_pages_with_counts(
    access_log: DataFrame, profiles: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Like ``top_pages``, but add ``accesses`` and rank unvisited profiles with a count of 0."""
    return top_pages_including_unvisited(access_counts(access_log), profiles, k)


def visit_counts(access_log: DataFrame) -> DataFrame:
    """Return ``person_id, accesses, distinct_pages``, ignoring accesses with a null visitor or page."""
    return (
        visits(access_log, "person_id", "page_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("accesses"),
            F.count_distinct("page_id").alias("distinct_pages"),
        )
    )


def having_repeats(counts: DataFrame) -> DataFrame:
    """Filter to visitors with more ``accesses`` than ``distinct_pages``."""
    return counts.filter("accesses != distinct_pages")


def repeat_visitors(access_log: DataFrame) -> DataFrame:
    """Return the visitors who revisited a page, with their ``accesses`` and ``distinct_pages``."""
    return having_repeats(visit_counts(access_log))


def last_access(access_log: DataFrame) -> DataFrame:
    """Return ``person_id, last_time`` for every visitor with a timestamped access. Negative times are clamped to 0."""
    timestamped_visits = visits(access_log, "person_id", "access_time")
    return timestamped_visits.groupBy("person_id").agg(
        latest_time("access_time").alias("last_time")
    )


def idle_at_least(
    last_accesses: DataFrame, now: int = defaults.NOW, days: float = defaults.IDLE_DAYS
) -> DataFrame:
    """Filter to rows whose ``last_time`` is at least ``days`` before ``now``."""
    return last_accesses.filter(is_idle("last_time", now, days))


def with_days_since(
    df: DataFrame, time_col: str = "last_time", now: int = defaults.NOW
) -> DataFrame:
    """Add ``days_since_access``, the days from ``time_col`` to ``now`` rounded to two decimals."""
    return df.withColumn("days_since_access", days_since(time_col, now))


def get_inactive_visitors(last_accesses: DataFrame, now: int, days: float) -> DataFrame:
    """Return ``person_id, days_since_access`` for visitors whose ``last_time`` is at least ``days`` before ``now``."""
    return with_days_since(idle_at_least(last_accesses, now, days), now=now).drop(
        "last_time"
    )


def inactive_users(
    access_log: DataFrame, now: int = defaults.NOW, days: float = defaults.IDLE_DAYS
) -> DataFrame:
    """Return ``person_id, days_since_access`` for inactive users. Users with no accesses are excluded."""
    return get_inactive_visitors(last_access(access_log), now, days)


def visit_stats(access_log: DataFrame, now: int = defaults.NOW) -> DataFrame:
    """Return access count, distinct pages and recency per visitor, including rows with a null page or time."""
    stats = (
        visits(access_log, "person_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("accesses"),
            F.count_distinct("page_id").alias("distinct_pages"),
            latest_time("access_time").alias("last_time"),
        )
    )
    return with_days_since(stats, now=now)
