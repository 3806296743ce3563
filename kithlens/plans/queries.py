"""Entry points that run each job on a dataset folder with default parameters, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.plans import (
    all_reports,
    archiving,
    audit,
    exports,
    loads,
    merges,
    reports,
    routing,
)
from kithlens.sources.dataset import Dataset
from kithlens.sources.lines import ARCHIVE_SCHEMA
from kithlens.sources.replay import split_into_deliveries
from kithlens.storage.scratch import new_scratch_path, scratch_scope


def _split_archive_into_deliveries(spark: SparkSession, archive_path: str) -> list[str]:
    return split_into_deliveries(
        spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path), by="file_name"
    )


def users_by_nationality(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List British members and their hobbies, for audience targeting by nationality."""
    return reports.users_by_nationality(
        spark, Dataset(spark, dataset_dir).profile_files, new_scratch_path(spark)
    )


def top_pages(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List the owners of the eight most visited pages."""
    dataset = Dataset(spark, dataset_dir)
    counts_path = new_scratch_path(spark)
    return reports.top_pages(
        spark,
        dataset.access_files,
        dataset.profile_files,
        counts_path,
        new_scratch_path(spark),
    )


def top_pages_with_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Rank the top eight pages with their access counts, padding with unvisited profiles if needed."""
    dataset = Dataset(spark, dataset_dir)
    return reports.top_pages_with_counts(
        spark, dataset.access_files, dataset.profile_files, new_scratch_path(spark)
    )


def pages_by_country(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count profiles by country code."""
    return reports.pages_by_country(
        spark, Dataset(spark, dataset_dir).profile_files, new_scratch_path(spark)
    )


def friend_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count each person's incoming friendships, as a measure of popularity."""
    dataset = Dataset(spark, dataset_dir)
    counts_path = new_scratch_path(spark)
    return reports.friend_counts(
        spark,
        dataset.friendship_files,
        dataset.profile_files,
        counts_path,
        new_scratch_path(spark),
    )


def repeat_visitors(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List visitors who accessed the same page more than once, which suggests they have favorites."""
    return reports.repeat_visitors(
        spark, Dataset(spark, dataset_dir).access_files, new_scratch_path(spark)
    )


def unvisited_friends(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List friendships with no matching page visit, for re-engagement reminders."""
    dataset = Dataset(spark, dataset_dir)
    return reports.unvisited_friends(
        spark, dataset.friendship_files, dataset.access_files, new_scratch_path(spark)
    )


def inactive_users(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List visitors inactive for at least five days, with their idle time, to track churn."""
    return reports.inactive_users(
        spark, Dataset(spark, dataset_dir).access_files, new_scratch_path(spark)
    )


def above_average_users(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List the ids of users who declared more friendships than the network average."""
    dataset = Dataset(spark, dataset_dir)
    return reports.above_average_users(
        spark, dataset.friendship_files, dataset.profile_files, new_scratch_path(spark)
    )


def above_average_users_named(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List the names of users who declared more friendships than the network average."""
    dataset = Dataset(spark, dataset_dir)
    return reports.above_average_users_named(
        spark, dataset.friendship_files, dataset.profile_files, new_scratch_path(spark)
    )


def run_all_reports(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Generate all ten reports, parsing the input once, and return the size of each."""
    dataset = Dataset(spark, dataset_dir)
    inputs = dataset.profile_files, dataset.friendship_files, dataset.access_files
    return all_reports.run_all_reports(spark, *inputs, new_scratch_path(spark))


def read_profiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load raw profile lines into Parquet so downstream jobs can skip text parsing."""
    return loads.read_profiles(
        spark, Dataset(spark, dataset_dir).profile_files, new_scratch_path(spark)
    )


def read_friendships(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load raw friendship lines into Parquet so downstream jobs can skip text parsing."""
    return loads.read_friendships(
        spark, Dataset(spark, dataset_dir).friendship_files, new_scratch_path(spark)
    )


def read_access_log(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load raw access lines into Parquet, partitioned by day to allow partition pruning."""
    return loads.read_access_log(
        spark, Dataset(spark, dataset_dir).access_files, new_scratch_path(spark)
    )


def input_file_audit(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count valid and malformed lines per file, to catch a bad delivery early."""
    dataset = Dataset(spark, dataset_dir)
    return audit.input_file_audit(
        spark, dataset.profile_files, dataset.friendship_files, dataset.access_files
    )


def route_by_delimiter(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Save friend counts as text, read them together with profile lines, and route each line by delimiter."""
    dataset = Dataset(spark, dataset_dir)
    counts_path = new_scratch_path(spark)
    routing.save_friend_counts(spark, dataset.friendship_files, counts_path)
    return routing.route_by_delimiter(
        spark, [counts_path, dataset.profile_files], new_scratch_path(spark)
    )


def route_by_field_type(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Route mixed friendship and access lines by field type, for feeds without source metadata."""
    dataset = Dataset(spark, dataset_dir)
    return routing.route_by_field_type(
        spark, [dataset.friendship_files, dataset.access_files], new_scratch_path(spark)
    )


def sort_by_key(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Export friend counts sorted by id, numerically and lexicographically, for consumers that merge files."""
    return exports.write_sorted_counts(
        Dataset(spark, dataset_dir).friendships,
        new_scratch_path(spark),
        new_scratch_path(spark),
    )


def person_summary(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write one denormalized summary row per member so dashboards need no joins."""
    dataset = Dataset(spark, dataset_dir)
    return exports.write_person_summary(
        dataset.profiles,
        dataset.friendships,
        dataset.access_log,
        new_scratch_path(spark),
    )


def merge_saved_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Update page counts incrementally, one delivery at a time, without rereading processed files."""
    counts_path = new_scratch_path(spark)
    with scratch_scope():
        for delivery in _split_archive_into_deliveries(
            spark, Dataset(spark, dataset_dir).access_files
        ):
            merges.merge_saved_counts(spark, delivery, counts_path)
    return merges.saved_counts(spark, counts_path)


def upsert_profiles(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Upsert each member's latest profile, one delivery at a time."""
    table_path = new_scratch_path(spark)
    with scratch_scope():
        for delivery in _split_archive_into_deliveries(
            spark, Dataset(spark, dataset_dir).profile_files
        ):
            merges.upsert_profiles(spark, delivery, table_path)
    return merges.current_profiles(spark, table_path)


def profile_history(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Build the SCD Type 2 profile history, with each version's valid line range, one delivery at a time."""
    table_path = new_scratch_path(spark)
    with scratch_scope():
        for delivery in _split_archive_into_deliveries(
            spark, Dataset(spark, dataset_dir).profile_files
        ):
            merges.profile_history(spark, delivery, table_path)
    return merges.stored_profile_history(spark, table_path)


def mixed_feed_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List friendships with no matching page visit, from a mixed feed of friendship and access lines."""
    dataset = Dataset(spark, dataset_dir)
    return reports.mixed_feed_report(
        spark, [dataset.friendship_files, dataset.access_files], new_scratch_path(spark)
    )


def archive_inactive_accounts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Archive inactive members and all rows that reference them, to keep the live tables small."""
    dataset = Dataset(spark, dataset_dir)
    return archiving.archive_inactive_accounts(
        dataset.profiles,
        dataset.friendships,
        dataset.access_log,
        new_scratch_path(spark),
    )
