"""Friend counts. Friendships are directed edges; duplicate rows and self-loops are counted.

"Number of friends" has two meanings here: how often a person is named as a friend (in-degree,
used by ``friend_counts``) and how many friends they declared (out-degree, used for the average).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.analytics.profiles import join_counts, names, with_names
from kithlens.operators.relational import count_by, add_scalar_columns, filter_not_null


def in_degree(friendships: DataFrame) -> DataFrame:
    """Return ``page_id, friend_count``: the number of incoming edges per person."""
    return count_by(friendships, "friend_id", "page_id", "friend_count")


def out_degree(friendships: DataFrame) -> DataFrame:
    """Return ``person_id, friend_count``: the number of outgoing edges per person."""
    return count_by(friendships, "person_id", "person_id", "friend_count")


def friend_counts(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``page_id, name, friend_count`` for everyone who has a profile or is named as a friend."""
    return join_counts(names(profiles), in_degree(friendships))


def person_degrees(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``person_id, out_degree, in_degree`` for every id in either table."""
    endpoints = friendships.selectExpr(
        "stack(2, person_id, 1, 0, friend_id, 0, 1) AS (person_id, declared, named)"
    )
    profile_ids = profiles.selectExpr("page_id", "0", "0")
    return (
        filter_not_null(endpoints.union(profile_ids), "person_id")
        .groupBy("person_id")
        .agg(F.sum("declared").alias("out_degree"), F.sum("named").alias("in_degree"))
    )


def degree_distribution(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count people per ``direction`` and ``degree``, and add the share of people with at least that degree.

    The window partitions stay small: they hold one row per distinct degree, and ``n`` friendships
    produce at most about ``sqrt(2 * n)`` distinct degrees.
    """
    degrees = person_degrees(friendships, profiles)
    histogram = (
        degrees.selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("people"))
    )
    direction_window = Window.partitionBy("direction")
    cumulative_count = F.sum("people").over(direction_window.orderBy(F.desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("people").over(direction_window)
    )


def table_counts(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a single row with ``friendship_rows`` and ``profile_rows``."""
    return add_scalar_columns(
        friendships.agg(F.count("*").alias("friendship_rows")),
        profiles.agg(F.count("*").alias("profile_rows")),
    )


def mean_degree(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the table row counts and their ratio ``mean_degree``, which is null if there are no profiles.

    The denominator includes people who declared no friends, so this is not the mean of ``out_degree``.
    """
    counts = table_counts(friendships, profiles)
    return counts.withColumn(
        "mean_degree", F.try_divide("friendship_rows", "profile_rows")
    )


def mean_degree_value(friendships: DataFrame, profiles: DataFrame) -> Column:
    """Return the mean degree as a scalar subquery, usable in an expression on any DataFrame."""
    return mean_degree(friendships, profiles).select("mean_degree").scalar()


def above_threshold(degrees: DataFrame, threshold: float | Column) -> DataFrame:
    """Filter to rows whose ``friend_count`` is strictly above the threshold."""
    return degrees.filter(F.col("friend_count") > threshold)


def above_average_users(
    friendships: DataFrame, profiles: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return ``person_id, friend_count`` for people whose out-degree exceeds ``threshold`` (default: the mean)."""
    cutoff = (
        mean_degree_value(friendships, profiles) if threshold is None else threshold
    )
    return above_threshold(out_degree(friendships), cutoff)


def above_average_users_named(
    friendships: DataFrame, profiles: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Like ``above_average_users``, but add each person's ``name``, which is null if they have no profile."""
    return with_names(above_average_users(friendships, profiles, threshold), profiles)
