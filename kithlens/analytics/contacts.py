"""Compare declared friendships with actual visits for each person-page pair.

The two tables are unioned and aggregated by pair instead of joined. Partial aggregation then collapses
duplicates before the shuffle, and hot keys (popular pages, crawlers) are spread across their pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import idle_at_least, last_access, visits
from kithlens.functions.clock import DAY
from kithlens.operators.groups import ROWS_PER_TASK
from kithlens.operators.periods import assign_periods
from kithlens.operators.relational import except_distinct_pairs, filter_not_null
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.session import estimate_task_count

# Length of the periods in which visits are matched to return visits, as a multiple of the maximum wait.
WINDOWS_PER_PERIOD = 4


def interactions(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Union both tables as ``person_id, page_id, is_access``, keeping duplicates."""
    declarations = friendships.selectExpr(
        "person_id", "friend_id AS page_id", "false AS is_access"
    )
    return declarations.union(access_log.selectExpr("by_who", "what_page", "true"))


def contact_counts(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return ``person_id, page_id, declarations, accesses`` for every pair, including pairs with a null id."""
    return (
        interactions(friendships, access_log)
        .groupBy("person_id", "page_id")
        .agg(
            F.expr("count_if(NOT is_access) AS declarations"),
            F.expr("count_if(is_access) AS accesses"),
        )
    )


def pair_status(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return ``declared`` and ``visited`` flags for every person-page pair with a friendship or an access."""
    return (
        filter_not_null(interactions(friendships, access_log), "person_id", "page_id")
        .groupBy("person_id", "page_id")
        .agg(
            F.expr("bool_or(NOT is_access) AS declared"),
            F.expr("bool_or(is_access) AS visited"),
        )
    )


def unvisited_friends(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return the distinct ``person_id, friend_id`` pairs where the person never visited the friend's page."""
    edges = filter_not_null(
        friendships.select("person_id", "friend_id"), "person_id", "friend_id"
    )
    return except_distinct_pairs(edges, access_log.select("by_who", "what_page"))


def edges_without_visit(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return the friendship rows with no matching access, keeping all columns and duplicates."""
    visited_pairs = access_log.selectExpr(
        "by_who AS person_id", "what_page AS friend_id"
    ).distinct()
    return salted_join(
        friendships, visited_pairs, ["person_id", "friend_id"], "left_anti"
    ).select(*friendships.columns)


def visited_non_friends(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """Return ``person_id, page_id, accesses`` for visits between people with no friendship in either direction."""
    symmetric_edges = friendships.selectExpr(
        "stack(2, person_id, friend_id, friend_id, person_id) AS (person_id, friend_id)"
    )
    contacts = contact_counts(symmetric_edges, access_log)
    return contacts.filter("person_id != page_id AND declarations = 0").select(
        "person_id", "page_id", "accesses"
    )


def page_audience_mix(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """Count each page's accesses by anonymous visitors, its owner, people who befriended it, and strangers."""
    audience = F.expr("""CASE WHEN person_id IS NULL THEN 'anonymous'
                WHEN person_id = page_id THEN 'own'
                WHEN declarations > 0 THEN 'friend'
                ELSE 'stranger' END""")
    totals = [
        F.expr(f"sum(if(audience = '{kind}', accesses, 0)) AS {kind}_accesses")
        for kind in ("anonymous", "own", "friend", "stranger")
    ]
    contacts = contact_counts(friendships, access_log).filter(
        "page_id IS NOT NULL AND accesses > 0"
    )
    return contacts.withColumn("audience", audience).groupBy("page_id").agg(*totals)


def friend_attention(
    friendships: DataFrame,
    access_log: DataFrame,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Count each person's distinct declared friends, how many they never visited, and how many are inactive."""
    inactive = idle_at_least(last_access(access_log), now, days).selectExpr(
        "person_id AS friend_id", "true AS gone"
    )
    edges = friendships.filter("person_id != friend_id").select(
        "person_id", "friend_id"
    )
    flagged_edges = salted_join(edges, inactive, "friend_id", "left").selectExpr(
        "person_id", "friend_id", "coalesce(gone, false) AS gone", "false AS visited"
    )
    non_self_visits = access_log.filter("by_who != what_page").selectExpr(
        "by_who", "what_page", "null", "true"
    )
    pairs = (
        flagged_edges.union(non_self_visits)
        .groupBy("person_id", "friend_id")
        .agg(F.max("gone").alias("gone"), F.max("visited").alias("visited"))
        .filter("gone IS NOT NULL")
    )
    friend_stats = pairs.groupBy("person_id").agg(
        F.count("*").alias("friends"),
        F.expr("count_if(NOT visited) AS unvisited"),
        F.count_if("gone").alias("inactive"),
    )
    return friend_stats.withColumn("unvisited_share", F.expr("unvisited / friends"))


def returned_visits(access_log: DataFrame, within: int = DAY) -> DataFrame:
    """Return each page's visit count, how many visits its owner returned ``within`` seconds, and the mean wait.

    Visits are shuffled once, by unordered pair of people, then deduplicated and matched within each partition.
    Only hot pairs, which would overload a task, are deduplicated first and then shuffled by pair and period.
    """
    row_count = access_log.count()
    # Allow for the look-ahead rows that each period replicates from the next.
    num_partitions = estimate_task_count(
        access_log.sparkSession,
        row_count + row_count // WINDOWS_PER_PERIOD,
        ROWS_PER_TASK,
    )
    pair_key = {
        "low": F.least("person_id", "page_id"),
        "high": F.greatest("person_id", "page_id"),
    }
    non_self_visits = visits(access_log, "access_time").filter("person_id != page_id")
    keyed_visits = non_self_visits.select(
        "person_id", "page_id", "access_time"
    ).withColumns(pair_key)

    def repartition_by_pair(df: DataFrame) -> DataFrame:
        # The pair key is derived from the two ids, so recompute it afterwards instead of shuffling it.
        return (
            df.drop(*pair_key)
            .repartition(num_partitions, *pair_key.values())
            .withColumns(pair_key)
        )

    hot_keys = find_hot_keys(
        keyed_visits, *pair_key, row_count=row_count, partitions=num_partitions
    )
    if hot_keys:
        is_hot = hot_keys.contains(list(pair_key))
        delays = _compute_return_delays(
            repartition_by_pair(keyed_visits.filter(~is_hot)), within
        ).union(_compute_return_delays(keyed_visits.filter(is_hot).distinct(), within))
    else:
        delays = _compute_return_delays(repartition_by_pair(keyed_visits), within)
    return delays.groupBy("page_id").agg(
        F.count("*").alias("visits"),
        F.count("wait").alias("returned_count"),
        F.avg("wait").alias("mean_wait_seconds"),
    )


def _compute_return_delays(keyed_visits: DataFrame, within: int) -> DataFrame:
    """Return ``page_id, wait`` per distinct visit; ``wait`` is null unless it was returned ``within`` seconds.

    This is an as-of join, implemented as a window partitioned by pair (``low``, ``high``) and time period.
    """
    events = keyed_visits.selectExpr(
        "low", "high", "page_id > person_id AS upward", "access_time"
    )
    bucketed = assign_periods(
        events, "access_time", length=WINDOWS_PER_PERIOD * within, look_ahead=within
    )
    period_window = Window.partitionBy("low", "high", "period")
    # Duplicates share a rank, so only the first has rank == row_number. The next window reuses this sort.
    dedup_window = period_window.orderBy(F.desc("second"), "upward")
    deduplicated = bucketed.withColumn(
        "is_first", F.rank().over(dedup_window) == F.row_number().over(dedup_window)
    ).filter("is_first")
    look_ahead_window = period_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    next_upward = F.expr("min(if(upward, second, null))").over(look_ahead_window)
    next_downward = F.expr("min(if(upward, null, second))").over(look_ahead_window)
    wait = F.when(F.col("upward"), next_downward).otherwise(next_upward) - F.col(
        "second"
    )
    return (
        deduplicated.withColumn("wait", wait)
        .filter("is_own")
        .selectExpr(
            "if(upward, high, low) AS page_id",
            f"if(wait <= {within}, wait, null) AS wait",
        )
    )
