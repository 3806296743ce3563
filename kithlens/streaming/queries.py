"""Entry points that replay a dataset through a streaming job in several micro-batches and return its output table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kithlens.sources.dataset import Dataset
from kithlens.sources.lines import read_lines
from kithlens.sources.replay import replay_as_stream
from kithlens.storage.scratch import new_scratch_path, scratch_scope
from kithlens.streaming import ingest, people, traffic


@contextmanager
def _replay(spark: SparkSession, folder: str) -> Iterator[tuple[Dataset, str]]:
    """Yield the dataset and an output table path. All other scratch data from the block is deleted on exit."""
    table_path = new_scratch_path(spark)
    with scratch_scope():
        yield Dataset(spark, folder), table_path


def stream_access_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest access log files incrementally, dropping duplicates no matter how late they arrive."""
    with _replay(spark, folder) as (dataset, table_path):
        return ingest.stream_access_ingest(
            replay_as_stream(read_lines(spark, dataset.access_files)), table_path
        )


def stream_hourly_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top eight pages per hour, updating the ranking when late accesses arrive."""
    with _replay(spark, folder) as (dataset, table_path):
        access_stream = replay_as_stream(
            dataset.access_log.select("what_page", "access_time")
        )
        return traffic.stream_hourly_top_pages(access_stream, table_path)


def stream_country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain access counts per country in one-hour windows that slide every 15 minutes."""
    with _replay(spark, folder) as (dataset, table_path):
        access_stream = replay_as_stream(
            dataset.access_log.select("by_who", "access_time")
        )
        return traffic.stream_country_traffic(
            access_stream, dataset.profiles, table_path
        )


def stream_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain browsing sessions, extending or merging them when late accesses arrive."""
    with _replay(spark, folder) as (dataset, table_path):
        access_stream = replay_as_stream(
            dataset.access_log.select("by_who", "access_time")
        )
        return traffic.stream_visit_sessions(access_stream, table_path)


def stream_inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of inactive users, deleting those who become active again."""
    with _replay(spark, folder) as (dataset, table_path):
        access_stream = replay_as_stream(
            dataset.access_log.select("by_who", "access_time")
        )
        return people.stream_inactive_users(access_stream, table_path)


def stream_repeat_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of users who revisited a page, with their access and distinct page counts."""
    with _replay(spark, folder) as (dataset, table_path):
        access_stream = replay_as_stream(
            dataset.access_log.select("by_who", "what_page")
        )
        return people.stream_repeat_visitors(access_stream, table_path)


def stream_unvisited_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of never-visited friends, deleting each pair on its first visit."""
    with _replay(spark, folder) as (dataset, table_path):
        friendship_stream = replay_as_stream(
            dataset.friendships.select("person_id", "friend_id")
        )
        access_stream = replay_as_stream(
            dataset.access_log.select("by_who", "what_page")
        )
        return people.stream_unvisited_friends(
            friendship_stream, access_stream, table_path
        )


def stream_above_average_users(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of users whose friend count is above the mean, which rises with every friendship."""
    with _replay(spark, folder) as (dataset, table_path):
        friendship_stream = replay_as_stream(dataset.friendships.select("person_id"))
        return people.stream_above_average_users(
            friendship_stream, dataset.profiles, table_path
        )
