"""Queries that run the readers and writers on a dataset directory, writing any output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.analytics import activity, degrees, people
from kithlens.sources import counts, lines, records, report_text
from kithlens.sources.dataset import Dataset
from kithlens.storage.scratch import new_scratch_path


def read_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the lines of all input files into one DataFrame, for searching or tracing a record to its source file."""
    dataset = Dataset(spark, dataset_dir)
    raw_lines = lines.read_lines(
        spark, [dataset.profile_files, dataset.friendship_files, dataset.access_files]
    )
    return raw_lines.select("file_name", "line_id", "raw_line")


def project_fields(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the visitor id and access time of each access line, with null for unparseable values."""
    fields = {"by_who": (1, "bigint"), "access_time": (4, "bigint")}
    raw_lines = lines.read_lines(spark, Dataset(spark, dataset_dir).access_files)
    return records.project_fields(raw_lines, fields).select("line_id", *fields)


def read_sources(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the three raw inputs directly and return the referenced ids that have no valid profile."""
    dataset = Dataset(spark, dataset_dir)
    inputs = {
        "profiles": dataset.profile_files,
        "friendships": dataset.friendship_files,
        "access_log": dataset.access_files,
    }
    return people.ids_without_profile(**records.read_sources(spark, inputs))


def read_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write per-page access counts as ``id<TAB>count`` text and read them back as ``id, n``."""
    path = new_scratch_path(spark)
    counts.write_counts(
        activity.access_counts(Dataset(spark, dataset_dir).access_log), path
    )
    return counts.read_counts(spark, path)


def render_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Compute friend counts from the typed tables and add the formatted report line to each row."""
    dataset = Dataset(spark, dataset_dir)
    return report_text.render_report(
        degrees.friend_counts(dataset.friendships, dataset.profiles), "friend_counts"
    )


def write_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write the inactive users report from the typed access log and read its lines back."""
    path = new_scratch_path(spark)
    inactive_df = activity.inactive_users(Dataset(spark, dataset_dir).access_log)
    report_text.write_report(
        report_text.render_report(inactive_df, "inactive_users"),
        path,
        order=["person_id"],
    )
    return spark.read.text(path).toDF("report_line")
