"""Friendship declaration times and the conversion funnel from first visit to friendship."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.activity import visits
from kithlens.functions.clock import day_of, elapsed
from kithlens.operators.groups import GroupScanner, apply_per_group
from kithlens.operators.relational import filter_not_null
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import keeps_only_result, materialize


def dated_friendships(friendships: DataFrame, friendship_times: DataFrame) -> DataFrame:
    """Return ``person_id, friend_id, declared_time`` using each id's earliest time; drop self-loops and undated rows."""
    valid_times = filter_not_null(friendship_times, "declared_time")
    earliest_times = valid_times.groupBy("friendship_id").agg(
        F.min("declared_time").alias("declared_time")
    )
    edges = friendships.filter("person_id != friend_id").select(
        "friendship_id", "person_id", "friend_id"
    )
    return salted_join(edges, earliest_times, "friendship_id").drop("friendship_id")


def timed_visits(access_log: DataFrame) -> DataFrame:
    """Return ``person_id, page_id, access_time``, excluding self-visits and rows with a null in any of the three."""
    non_self_visits = visits(access_log, "access_time").filter("person_id != page_id")
    return non_self_visits.select("person_id", "page_id", "access_time")


@keeps_only_result
def friendship_funnel(
    access_log: DataFrame, friendships: DataFrame, friendship_times: DataFrame
) -> DataFrame:
    """Compute the daily funnel from first visit to a stranger, to friendship, to mutual friendship.

    Returns ``contact_day, contacts, befriended, reciprocated, median_wait_seconds``. A stranger is someone
    with no friendship in either direction before the visit. For an even number of waits, the lower median is used.
    """
    declarations = dated_friendships(friendships, friendship_times).selectExpr(
        "stack(2, person_id, friend_id, 'forth', friend_id, person_id, 'back')",
        "declared_time",
    )
    events = timed_visits(access_log).selectExpr(
        "person_id", "page_id", "'contact' AS kind", "access_time AS time"
    )
    first_time_aggs = [
        F.expr(f"min(if(kind = '{kind}', time, null)) AS {kind}")
        for kind in ("contact", "forth", "back")
    ]
    pairs = (
        events.union(declarations).groupBy("person_id", "page_id").agg(*first_time_aggs)
    )
    wait = F.when(F.isnotnull("forth"), elapsed("contact", "forth"))
    wait_histogram = materialize(
        pairs.filter("contact = least(contact, forth, back)")
        .groupBy(day_of("contact").alias("contact_day"), wait.alias("wait"))
        .agg(
            F.count("*").alias("contacts"),
            F.count("forth").alias("befriended"),
            F.expr("count(forth, back) AS mutual"),
        )
    )

    def aggregate_by_day(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        cumulative = scanner.running_sum(
            scanner.total(df, "total", F.col("befriended")),
            ["wait"],
            "so_far",
            F.col("befriended"),
        )
        return cumulative.groupBy("contact_day").agg(
            F.expr("sum(contacts) AS contacts"),
            F.expr("sum(befriended) AS befriended"),
            F.expr("sum(mutual) AS reciprocated"),
            F.expr("min(if(2 * so_far >= total, wait, null)) AS median_wait_seconds"),
        )

    return apply_per_group(wait_histogram, "contact_day", aggregate_by_day)
