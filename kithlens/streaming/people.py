"""Streaming jobs that maintain tables of users.

Each job uses a streaming aggregation, which pre-aggregates hot keys before the shuffle and emits only
the keys that a batch updated. Those keys are applied to the target table as upserts or deletes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import having_repeats, last_access, visits
from kithlens.analytics.contacts import pair_status
from kithlens.functions.clock import is_idle
from kithlens.storage.scratch import materialize
from kithlens.storage.tables import KeyedTable
from kithlens.streaming.runner import upsert_stream


def stream_inactive_users(
    access_log: DataFrame,
    table_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of inactive users, deleting those who become active again."""
    schema = "person_id bigint, last_time bigint, idle_seconds bigint"
    table = KeyedTable(access_log.sparkSession, table_path, schema, ["person_id"])
    table.bind(now=now, days=days)
    status_df = last_access(access_log).withColumns(
        {
            "idle_seconds": now - F.col("last_time"),
            "removed": ~is_idle("last_time", now, days),
        }
    )
    return upsert_stream(status_df, table, every=every)


def stream_unvisited_friends(
    friendships: DataFrame,
    access_log: DataFrame,
    table_path: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of never-visited friends, regardless of whether the friendship or the visit arrives first."""
    schema = "person_id bigint, friend_id bigint"
    table = KeyedTable(
        friendships.sparkSession, table_path, schema, ["person_id", "friend_id"]
    )
    friend_pairs_df = pair_status(friendships, access_log).filter("declared")
    return upsert_stream(
        friend_pairs_df.selectExpr(
            "person_id", "page_id AS friend_id", "visited AS removed"
        ),
        table,
        every=every,
    )


def stream_repeat_visitors(
    access_log: DataFrame, table_path: str, every: str | None = None
) -> DataFrame:
    """Maintain a table of users who visited at least one page more than once.

    The streaming state holds one count per user and page, plus a total per user. For users already in the
    table, pages first seen in a batch are added to the stored distinct page count. Other users had no repeat
    visits before the batch, so their distinct page count is their total accesses minus the batch's repeats.
    """
    schema = "person_id bigint, accesses bigint, distinct_pages bigint"
    table = KeyedTable(access_log.sparkSession, table_path, schema, ["person_id"])
    # In a stream, current_timestamp() is the batch timestamp, which is restored from the checkpoint on replay.
    timestamped_df = visits(access_log, "person_id", "page_id").withColumn(
        "batch_time", F.current_timestamp()
    )
    counts_df = (
        timestamped_df.selectExpr(
            "person_id", "batch_time", "explode(array(page_id, null)) AS page_id"
        )
        .groupBy("person_id", "page_id")
        .agg(
            F.count("*").alias("accesses"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        user_stats_df = materialize(
            batch_df.groupBy("person_id").agg(
                F.expr("count_if(is_new AND page_id IS NOT NULL) AS new_pages"),
                F.expr("sum(if(page_id IS NULL, 0, accesses - 1)) AS repeats"),
                F.expr("max(accesses) AS accesses"),
            )
        )
        joined_df = user_stats_df.join(
            table.read(matching=user_stats_df.select("person_id")).drop("accesses"),
            "person_id",
            "left",
        )
        distinct_pages_expr = (
            "coalesce(distinct_pages + new_pages, accesses - repeats) AS distinct_pages"
        )
        return having_repeats(
            joined_df.selectExpr("person_id", "accesses", distinct_pages_expr)
        )

    return upsert_stream(counts_df, table, compute_changes, every)


def stream_above_average_users(
    friendships: DataFrame,
    profiles: DataFrame,
    table_path: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of users whose friend count is above the mean, which rises with every friendship.

    The mean never decreases, so only users with a new friendship can enter the table, and the only other
    users to recheck are those already in it. An empty batch yields a null mean and changes nothing.
    """
    table = KeyedTable(
        friendships.sparkSession,
        table_path,
        "person_id bigint, friend_count bigint",
        ["person_id"],
    )
    profile_count = profiles.count()
    table.bind(profile_rows=profile_count)
    counts_df = friendships.rollup("person_id").agg(
        F.count("*").alias("friend_count"), F.expr("grouping_id() = 1 AS is_total")
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        batch_df = materialize(batch_df)
        mean = F.try_divide(
            batch_df.filter("is_total").select("friend_count").scalar(),
            F.lit(profile_count),
        )
        is_above_mean = F.col("friend_count") > mean
        disqualified_df = table.read().filter(~is_above_mean)
        candidates_df = disqualified_df.union(
            batch_df.filter(F.isnotnull("person_id") & is_above_mean).drop("is_total")
        )
        latest_counts_df = candidates_df.groupBy("person_id").agg(
            F.max("friend_count").alias("friend_count")
        )
        return latest_counts_df.withColumn("removed", ~is_above_mean)

    return upsert_stream(counts_df, table, compute_changes, every)
