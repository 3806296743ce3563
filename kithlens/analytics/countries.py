"""Traffic and engagement by country. People without a known country are grouped under a null country code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.analytics.contacts import interactions
from kithlens.analytics.people import engagement_status
from kithlens.analytics.profiles import countries
from kithlens.functions.clock import latest_time
from kithlens.operators.ranking import top_k_per_group
from kithlens.operators.skew import salted_join


def top_pages_per_country(
    access_log: DataFrame, profiles: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Return ``country_code, place, page_id, accesses`` for the ``k`` most visited pages per visitor country."""
    page_visits = visits(access_log, "page_id").select("person_id", "page_id")
    counts = (
        salted_join(page_visits, countries(profiles, "person_id"), "person_id", "left")
        .groupBy("country_code", "page_id")
        .agg(F.count("*").alias("accesses"))
    )
    ranked = top_k_per_group(counts, ["country_code"], "accesses", k, "page_id")
    return ranked.select("country_code", "place", "page_id", "accesses")


def country_engagement(
    profiles: DataFrame,
    access_log: DataFrame,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Count each country's users by status (active, inactive, never seen) and sum their accesses."""
    visitor_stats = (
        visits(access_log, "person_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("accesses"),
            latest_time("access_time").alias("last_time"),
        )
    )
    return (
        countries(profiles, "person_id")
        .join(visitor_stats, "person_id", "left")
        .withColumn("status", engagement_status(now, days))
        .groupBy("country_code")
        .agg(
            F.count("*").alias("people"),
            F.expr("count_if(status = 'active') AS active"),
            F.expr("count_if(status = 'inactive') AS inactive"),
            F.expr("count_if(status = 'never') AS never_seen"),
            F.expr("coalesce(sum(accesses), 0) AS accesses"),
        )
    )


def country_flows(
    profiles: DataFrame, friendships: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Return ``from_country, to_country, friendship_count, accesses`` for every country pair with an interaction."""
    events = interactions(friendships, access_log)
    with_source_country = salted_join(
        events, countries(profiles, "person_id", "from_country"), "person_id", "left"
    )
    # Pre-aggregate to one row per page and source country, so the second join has no hot keys.
    page_counts = with_source_country.groupBy("from_country", "page_id").agg(
        F.expr("count_if(NOT is_access) AS friendship_count"),
        F.count_if("is_access").alias("accesses"),
    )
    flows = page_counts.join(
        countries(profiles, "page_id", "to_country"), "page_id", "left"
    )
    totals = [F.sum(name).alias(name) for name in ("friendship_count", "accesses")]
    return flows.groupBy("from_country", "to_country").agg(*totals)
