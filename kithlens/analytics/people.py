"""Per-person views that combine profiles, friendships and the access log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import idle_at_least, last_access
from kithlens.analytics.degrees import above_average_users_named, mean_degree_value
from kithlens.analytics.profiles import attach_profiles, identities, names, profiles_in
from kithlens.functions.clock import is_idle, latest_time
from kithlens.operators.sketches import approx_top_values
from kithlens.operators.skew import NO_HOT_KEYS, find_hot_ids, salted_join
from kithlens.session import is_broadcast_enabled
from kithlens.storage.scratch import materialize

ID_ROLES = ("as_person", "as_friend", "as_visitor", "as_page")

# Maximum number of page owners to broadcast. Caps the broadcast at a few megabytes regardless of table size.
POPULAR_PAGES = 1 << 14


def engagement_status(now: int, days: float) -> Column:
    """Classify each row as ``never``, ``inactive`` or ``active`` based on its ``last_time`` column."""
    return (
        F.when(F.isnull("last_time"), "never")
        .when(is_idle("last_time", now, days), "inactive")
        .otherwise("active")
    )


def inactive_user_profiles(
    profiles: DataFrame,
    access_log: DataFrame,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Return all profile rows of visitors inactive for at least ``days``, as a re-engagement mailing list."""
    return profiles_in(
        profiles, idle_at_least(last_access(access_log), now, days).select("person_id")
    )


def enriched_access_log(access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich every access with the name and nationality of the visitor and the page owner.

    Accesses to the ``POPULAR_PAGES`` most visited pages, or with a null page, are shuffled only by visitor and get
    their owner from a broadcast join. The rest have no hot page keys and use a regular join on the page.
    If broadcast joins are disabled in the session, all accesses use salted joins on both visitor and page.
    """
    if not is_broadcast_enabled(access_log.sparkSession):
        hot_keys = find_hot_ids(access_log, "by_who", "what_page")
        with_visitor = attach_profiles(
            access_log, profiles, "by_who", "visitor_", hot_keys
        )
        return attach_profiles(with_visitor, profiles, "what_page", "owner_", hot_keys)
    hot_keys = find_hot_ids(access_log, "by_who")
    # Materialize the approximate result so that every downstream use sees the same pages.
    popular_pages = materialize(
        approx_top_values(access_log, F.col("what_page"), POPULAR_PAGES).toDF("page_id")
    )
    popular_flags = popular_pages.selectExpr("page_id AS what_page", "true AS _popular")
    flagged_log = access_log.join(F.broadcast(popular_flags), "what_page", "left")
    is_long_tail = F.isnull("_popular") & F.isnotnull("what_page")
    long_tail_accesses, popular_accesses = (
        attach_profiles(
            flagged_log.filter(predicate).select(*access_log.columns),
            profiles,
            "by_who",
            "visitor_",
            hot_keys,
        )
        for predicate in (is_long_tail, ~is_long_tail)
    )
    popular_owners = identities(
        profiles.join(F.broadcast(popular_pages), "page_id", "left_semi"),
        "what_page",
        "owner_",
    )
    enriched_long_tail = attach_profiles(
        long_tail_accesses, profiles, "what_page", "owner_", NO_HOT_KEYS
    )
    return enriched_long_tail.unionByName(
        popular_accesses.join(F.broadcast(popular_owners), "what_page", "left")
    )


def person_summary(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Return one row per profile id with degrees, access counts, unvisited friends and engagement status.

    The log is shuffled once, by pair; each pair's counts are then attributed to both of its endpoints.
    """
    declarations = friendships.selectExpr(
        "person_id", "friend_id AS page_id", "1 AS declared", "null AS access_time"
    )
    pairs = (
        declarations.union(
            access_log.selectExpr("by_who", "what_page", "0", "access_time")
        )
        .groupBy("person_id", "page_id")
        .agg(
            F.sum("declared").alias("declarations"),
            F.expr("count_if(declared = 0) AS accesses"),
            latest_time("access_time").alias("last_time"),
        )
    )
    endpoints = pairs.selectExpr(
        "stack(2, person_id, true, page_id, false) AS (id, acts)",
        "page_id IS NOT NULL AND accesses = 0 AS neglected",
        "declarations",
        "accesses",
        "last_time",
    )
    count_exprs = {
        "in_degree": "sum(if(acts, 0, declarations))",
        "out_degree": "sum(if(acts, declarations, 0))",
        "accesses_received": "sum(if(acts, 0, accesses))",
        "accesses_made": "sum(if(acts, accesses, 0))",
        "unvisited_friends": "count_if(acts AND neglected)",
    }
    totals = endpoints.groupBy(F.col("id").alias("page_id")).agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items()),
        F.expr("max(if(acts, last_time, null)) AS last_time"),
    )
    summary = (
        names(profiles).join(totals, "page_id", "left").fillna(0, list(count_exprs))
    )
    above_average = F.coalesce(
        F.col("out_degree") > mean_degree_value(friendships, profiles), F.lit(False)
    )
    return summary.select(
        "page_id",
        "name",
        *count_exprs,
        engagement_status(now, days).alias("status"),
        above_average.alias("above_average"),
    )


def inactive_famous_users(
    friendships: DataFrame,
    profiles: DataFrame,
    access_log: DataFrame,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Return inactive users with above-average friend counts, and the visits received since their last access."""
    inactive = idle_at_least(last_access(access_log), now, days)
    inactive_above_average = materialize(
        above_average_users_named(friendships, profiles).join(inactive, "person_id")
    )
    received_accesses = access_log.selectExpr("what_page AS person_id", "access_time")
    missed_counts = (
        salted_join(
            received_accesses,
            inactive_above_average.select("person_id", "last_time"),
            "person_id",
        )
        .filter("access_time > last_time")
        .groupBy("person_id")
        .agg(F.count("*").alias("missed_accesses"))
    )
    return inactive_above_average.join(missed_counts, "person_id", "left").fillna(
        {"missed_accesses": 0}
    )


def ids_without_profile(
    profiles: DataFrame, friendships: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Return orphaned ids (referenced but without a profile), with the number of referencing rows per role."""
    references = (
        friendships.selectExpr("posexplode(array(person_id, friend_id)) AS (role, id)")
        .union(access_log.selectExpr("stack(2, 2, by_who, 3, what_page)"))
        .union(profiles.selectExpr("null", "page_id"))
    )
    role_counts = [
        F.expr(f"count_if(role = {role}) AS {name}")
        for role, name in enumerate(ID_ROLES)
    ]
    return (
        references.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*role_counts, F.expr("bool_or(role IS NULL) AS has_profile"))
        .filter("NOT has_profile")
        .drop("has_profile")
    )
