"""Exact analytics queries, run on a dataset folder with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from kithlens import defaults
from kithlens.analytics import (
    activity,
    befriending,
    contacts,
    countries,
    degrees,
    favorites,
    people,
    profiles,
    sessions,
    timeline,
)
from kithlens.operators import ranking, relational
from kithlens.operators.skew import NO_HOT_KEYS
from kithlens.sources.dataset import Dataset


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count accesses and distinct visitors per page, to distinguish wide reach from heavy use."""
    return activity.page_view_counts(Dataset(spark, folder).access_log)


def visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volume, breadth and recency of each visitor's browsing."""
    return activity.visit_stats(Dataset(spark, folder).access_log)


def person_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's out-degree and in-degree, to distinguish outgoing users from popular ones."""
    dataset = Dataset(spark, folder)
    return degrees.person_degrees(dataset.friendships, dataset.profiles)


def mean_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean number of friendships per profile, the threshold for above-average users."""
    dataset = Dataset(spark, folder)
    return degrees.mean_degree(dataset.friendships, dataset.profiles)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree and out-degree histograms, to show the skew that the mean hides."""
    dataset = Dataset(spark, folder)
    return degrees.degree_distribution(dataset.friendships, dataset.profiles)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Union friendships and accesses as person-to-page rows, for jobs that treat both as interactions."""
    dataset = Dataset(spark, folder)
    return contacts.interactions(dataset.friendships, dataset.access_log)


def pair_status(spark: SparkSession, folder: str) -> DataFrame:
    """Label each interacting person-page pair as befriended, visited or both."""
    dataset = Dataset(spark, folder)
    return contacts.pair_status(dataset.friendships, dataset.access_log)


def visited_non_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits between people with no friendship in either direction, a signal of new interest."""
    dataset = Dataset(spark, folder)
    return contacts.visited_non_friends(dataset.access_log, dataset.friendships)


def page_audience_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each page's traffic by owner, friends, strangers and anonymous visitors."""
    dataset = Dataset(spark, folder)
    return contacts.page_audience_mix(dataset.access_log, dataset.friendships)


def friend_attention(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how stale each friend list is by its never-visited and inactive friends."""
    dataset = Dataset(spark, folder)
    return contacts.friend_attention(dataset.friendships, dataset.access_log)


def returned_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Measure reciprocity: the visits that a page owner returns within a day, and the mean delay."""
    return contacts.returned_visits(Dataset(spark, folder).access_log)


def one_profile_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate profiles by id and flag ids with conflicting rows."""
    return profiles.one_profile_per_id(Dataset(spark, folder).profiles)


def nationality_hobby_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate normalized nationalities and hobbies, with subtotals."""
    return profiles.nationality_hobby_totals(Dataset(spark, folder).profiles)


def inactive_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all profile rows of inactive visitors, as a re-engagement mailing list."""
    dataset = Dataset(spark, folder)
    return people.inactive_user_profiles(dataset.profiles, dataset.access_log)


def enriched_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each access with profile details of the visitor and the page owner."""
    dataset = Dataset(spark, folder)
    return people.enriched_access_log(dataset.access_log, dataset.profiles)


def inactive_famous_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find well-connected inactive users and the visits they missed, to prioritize re-engagement."""
    dataset = Dataset(spark, folder)
    return people.inactive_famous_users(
        dataset.friendships, dataset.profiles, dataset.access_log
    )


def ids_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity: list referenced ids that have no profile, and where they occur."""
    dataset = Dataset(spark, folder)
    return people.ids_without_profile(
        dataset.profiles, dataset.friendships, dataset.access_log
    )


def top_pages_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top eight pages per visitor country, for localized front pages."""
    dataset = Dataset(spark, folder)
    return countries.top_pages_per_country(dataset.access_log, dataset.profiles)


def country_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare countries by their active, inactive and never-seen users."""
    dataset = Dataset(spark, folder)
    return countries.country_engagement(dataset.profiles, dataset.access_log)


def country_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country-to-country matrix of friendships and visits."""
    dataset = Dataset(spark, folder)
    return countries.country_flows(
        dataset.profiles, dataset.friendships, dataset.access_log
    )


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics: accesses, visitors, pages, and first-seen and last-seen visitors."""
    return timeline.daily_activity(Dataset(spark, folder).access_log)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily retention for each cohort of first-time visitors."""
    return timeline.retention_cohorts(Dataset(spark, folder).access_log)


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's eight pages with the largest day-over-day increase in accesses."""
    return timeline.trending_pages(Dataset(spark, folder).access_log)


def comebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find reactivations after five or more inactive days, and the landing page of each."""
    return timeline.comebacks(Dataset(spark, folder).access_log)


def peak_visit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Find each visitor's peak access count in a 60-second window, for bot detection."""
    return timeline.peak_visit_rate(Dataset(spark, folder).access_log)


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each visitor's accesses with a 30-minute inactivity timeout."""
    return sessions.visit_sessions(Dataset(spark, folder).access_log)


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return sessions.page_transitions(Dataset(spark, folder).access_log)


def favorite_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the pages that each person revisited, with their share of that person's accesses."""
    return favorites.favorite_pages(Dataset(spark, folder).access_log)


def shared_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """Find page pairs with three or more repeat visitors in common, for related-page recommendations."""
    return favorites.shared_favorites(Dataset(spark, folder).access_log)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full profile rows of all British users."""
    return relational.filter_equals(
        Dataset(spark, folder).profiles, "nationality", defaults.NATIONALITY
    )


def profiles_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return all profile rows of the eight most visited pages."""
    dataset = Dataset(spark, folder)
    return profiles.profiles_in(
        dataset.profiles, activity.most_accessed(dataset.access_log).select("page_id")
    )


def attach_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Join each visited page's access count with its owner's name and nationality."""
    dataset = Dataset(spark, folder)
    return profiles.attach_profiles(
        activity.access_counts(dataset.access_log),
        dataset.profiles,
        "page_id",
        hot=NO_HOT_KEYS,
    )


def join_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and in-degree of everyone who has a profile or is listed as a friend."""
    dataset = Dataset(spark, folder)
    return degrees.friend_counts(dataset.friendships, dataset.profiles)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most visited pages with their access counts."""
    counts = activity.access_counts(Dataset(spark, folder).access_log)
    return ranking.top_k(counts, "accesses", defaults.TOP_K, "page_id")


def having_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitors with more accesses than distinct pages."""
    return activity.repeat_visitors(Dataset(spark, folder).access_log)


def last_access(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's latest access time."""
    return activity.last_access(Dataset(spark, folder).access_log)


def idle_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Return visitors whose latest access is at least five days old."""
    return activity.idle_at_least(
        activity.last_access(Dataset(spark, folder).access_log)
    )


def with_days_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's latest access time and the days elapsed since then."""
    return activity.with_days_since(
        activity.last_access(Dataset(spark, folder).access_log)
    )


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming friendships for each person who has at least one."""
    return degrees.in_degree(Dataset(spark, folder).friendships)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Count outgoing friendships for each person who has at least one."""
    return degrees.out_degree(Dataset(spark, folder).friendships)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the friendships and profiles tables."""
    dataset = Dataset(spark, folder)
    return degrees.table_counts(dataset.friendships, dataset.profiles)


def with_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's out-degree along with the network's mean degree."""
    dataset = Dataset(spark, folder)
    mean_degree_df = degrees.mean_degree(dataset.friendships, dataset.profiles).select(
        "mean_degree"
    )
    return relational.add_scalar_columns(
        degrees.out_degree(dataset.friendships), mean_degree_df
    )


def above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return people whose out-degree is strictly greater than the network's mean degree."""
    dataset = Dataset(spark, folder)
    return degrees.above_average_users(dataset.friendships, dataset.profiles)


def edges_without_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full friendship rows where the person never visited the friend's page."""
    dataset = Dataset(spark, folder)
    return contacts.edges_without_visit(dataset.friendships, dataset.access_log)


def pairs_except(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct friendship pairs that are not among the visited pairs."""
    dataset = Dataset(spark, folder)
    return contacts.unvisited_friends(dataset.friendships, dataset.access_log)


def friendship_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily conversion funnel from first visits to strangers' pages to friendships."""
    dataset = Dataset(spark, folder)
    return befriending.friendship_funnel(
        dataset.access_log, dataset.friendships, dataset.friendship_times
    )
