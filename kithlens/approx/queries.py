"""Approximate queries, run on a dataset folder with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.approx import audiences, friends, quantiles
from kithlens.sources.dataset import Dataset
from kithlens.storage.scratch import new_scratch_path


def approx_page_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors per page in a single shuffle."""
    return audiences.approx_page_audience(Dataset(spark, folder).access_log)


def approx_heavy_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter pages with at least 0.2% of the traffic, using a fixed-size sketch."""
    return audiences.approx_heavy_pages(Dataset(spark, folder).access_log)


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the top eight pages."""
    return audiences.approx_audience_overlap(Dataset(spark, folder).access_log)


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of friend counts, accesses and idle time, to help set thresholds."""
    dataset = Dataset(spark, folder)
    return quantiles.approx_activity_quantiles(dataset.friendships, dataset.access_log)


def approx_friend_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many people each person can reach within two and three hops."""
    return friends.approx_friend_reach(Dataset(spark, folder).friendships)


def approx_similar_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of people with similar friend lists, which may indicate duplicate accounts."""
    return friends.approx_similar_friend_lists(Dataset(spark, folder).friendships)


def approx_unvisited_friends(spark: SparkSession, folder: str) -> DataFrame:
    """List never-visited friends for reminders, using the cheapest plan, which is also exact."""
    dataset = Dataset(spark, folder)
    return friends.approx_unvisited_friends(dataset.friendships, dataset.access_log)


def approx_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Save one visitor sketch per day and merge them to estimate daily and five-day active users."""
    summary_path = new_scratch_path(spark)
    audiences.save_daily_visitors(Dataset(spark, folder).access_log, summary_path)
    return audiences.approx_rolling_active_users(spark, summary_path)
