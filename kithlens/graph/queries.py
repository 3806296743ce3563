"""Entry points that run the graph algorithms on a dataset folder with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.graph import (
    cascades,
    communities,
    components,
    cores,
    distances,
    fame,
    suggestions,
    triangles,
)
from kithlens.sources.dataset import Dataset


def mutual_friend_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mutual friends of each friendship and flag whether it is reciprocal."""
    return triangles.mutual_friend_counts(Dataset(spark, folder).friendships)


def clustering_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's local clustering coefficient."""
    return triangles.clustering_coefficients(Dataset(spark, folder).friendships)


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to eight new friends per person, ranked by how many of their friends declared each one."""
    return suggestions.friend_suggestions(Dataset(spark, folder).friendships)


def connected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the friendship graph, ignoring direction."""
    dataset = Dataset(spark, folder)
    return components.connected_groups(dataset.friendships, dataset.profiles)


def strongly_connected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components of the directed friendship graph."""
    dataset = Dataset(spark, folder)
    return components.strongly_connected_groups(dataset.friendships, dataset.profiles)


def fame_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's PageRank score."""
    dataset = Dataset(spark, folder)
    return fame.fame_rank(dataset.friendships, dataset.profiles)


def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's distance and next hop to the person with the highest in-degree."""
    dataset = Dataset(spark, folder)
    return distances.degrees_of_separation(dataset.friendships, dataset.profiles)


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's core number by k-core decomposition."""
    return cores.core_numbers(Dataset(spark, folder).friendships)


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities by label propagation over reciprocal friendships."""
    return communities.friend_communities(Dataset(spark, folder).friendships)


def page_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Trace how page visits propagate between friends and identify the origin of each cascade."""
    dataset = Dataset(spark, folder)
    return cascades.page_cascades(
        dataset.access_log, dataset.friendships, dataset.friendship_times
    )
