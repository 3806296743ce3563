"""Versioned tables stored as numbered folders of plain Parquet.

Each change is published atomically as one ``commit=N`` folder. An interrupted run therefore leaves
the table unchanged, and a replayed micro-batch can detect that it is already committed. Concurrent
writers are not supported.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.operators.screens import apply_bloom_filter
from kithlens.storage import folders

COMMIT = "commit"
PARAMETERS_FOLDER = "_parameters"


class CommitLog:
    """The numbered commit folders of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._next_number: int | None = None

    def folder(self, commit_number: int) -> str:
        """Return the folder path of a commit."""
        return f"{self.path}/{COMMIT}={commit_number}"

    def numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order. Only the latest folder can be incomplete."""
        names = folders.list_child_names(self.spark, self.path)
        commit_numbers = sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{COMMIT}=")
        )
        return (
            commit_numbers
            if commit_numbers and self.has(commit_numbers[-1])
            else commit_numbers[:-1]
        )

    def last_folder(self) -> str:
        """Return the folder path of the latest completed commit."""
        commit_numbers = self.numbers()
        if not commit_numbers:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return self.folder(commit_numbers[-1])

    def next_number(self) -> int:
        """Return the number following the latest completed commit. Only the first call lists the table's folder."""
        if self._next_number is None:
            self._next_number = max(self.numbers(), default=-1) + 1
        while self.has(self._next_number):
            self._next_number += 1
        return self._next_number

    def has(self, commit_number: int) -> bool:
        """Return whether a commit is complete."""
        return folders.is_finished(self.spark, self.folder(commit_number))

    def bind(self, **parameters: object) -> None:
        """Record the table's build parameters. Once it has a commit, different ones raise ``ValueError``."""
        normalized = {
            name: int(v) if isinstance(v, float) and v.is_integer() else v
            for name, v in parameters.items()
        }
        requested = ", ".join(f"{name} {value}" for name, value in normalized.items())
        parameters_path = f"{self.path}/{PARAMETERS_FOLDER}"
        history = [
            name.partition("-")[2]
            for name in folders.list_child_names(self.spark, parameters_path)
        ]
        if history[-1:] == [requested]:
            return
        if history and self.numbers():
            raise ValueError(
                f"{self.path} was built with {history[-1]}; use a new table for {requested}"
            )
        folders.mark_finished(
            self.spark, f"{parameters_path}/{len(history):06d}-{requested}"
        )

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[str]:
        """Yield a staging path that is published as the given commit (by default the next) if the block succeeds."""
        commit_number = self.next_number() if commit_number is None else commit_number
        folders.quarantine_unfinished(self.spark, self.folder(commit_number))
        with folders.publishing(self.spark, self.folder(commit_number)) as staging_path:
            yield staging_path

    def scan(
        self, schema: str, commit_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given commits (by default all completed ones), including the ``commit`` partition column."""
        commit_numbers = self.numbers() if commit_numbers is None else commit_numbers
        reader = self.spark.read.schema(f"{schema}, {COMMIT} bigint")
        if commit_numbers:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self.folder, commit_numbers))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table's contents with ``df`` without affecting readers of the previous version."""
    with CommitLog(df.sparkSession, path).commit() as staging_path:
        df.write.parquet(staging_path)


def read_replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``replace_table``."""
    return spark.read.parquet(CommitLog(spark, path).last_folder())


class KeyedTable(CommitLog):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A commit contains only the changed keys, so its cost scales with the size of the change. Every
    ``FULL_COPY_EVERY``-th commit is a full snapshot instead, which bounds the number of commits that
    readers merge; earlier commits are no longer read. Snapshots are sorted by ``sorted_by``, if given,
    so that a predicate on that column can skip most of their files.
    """

    FULL_COPY_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.sorted_by = sorted_by

    def read(
        self, matching: DataFrame | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on the key columns it contains.

        ``where`` is pushed down to the scan, so if it holds for one version of a key it must hold for all later ones.
        A Bloom filter also prunes the scanned rows, so the shuffle scales with ``matching`` rather than the table.
        """
        next_commit = self.next_number()
        active_commits = range(
            max(next_commit - 1, 0) // self.FULL_COPY_EVERY * self.FULL_COPY_EVERY,
            next_commit,
        )
        df = self.scan(f"{self.schema}, removed boolean", active_commits).filter(where)
        if matching is not None and active_commits:
            df = apply_bloom_filter(df, matching.columns, matching)
        df = self._newest(df) if len(active_commits) > 1 else df.drop(COMMIT)
        columns = [name for name in df.columns if name != "removed"]
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.filter("NOT removed").select(*columns)

    def merge(self, changes_df: DataFrame, commit_number: int | None = None) -> None:
        """Upsert one row per changed key, given the table's columns and an optional ``removed`` flag for deletes."""
        with self.merging(changes_df, commit_number):
            pass

    @contextmanager
    def merging(
        self, changes_df: DataFrame, commit_number: int | None = None
    ) -> Iterator[str]:
        """Like ``merge``, but yield the staging path so that sidecar files can be published in the same commit."""
        commit_number = self.next_number() if commit_number is None else commit_number
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", F.lit(False))
        if commit_number % self.FULL_COPY_EVERY == 0:
            changes_df = (
                self._full_copy(changes_df)
                if commit_number
                else changes_df.filter("NOT removed")
            )
        with self.commit(commit_number) as staging_path:
            changes_df.write.parquet(staging_path)
            yield staging_path

    def _full_copy(self, changes_df: DataFrame) -> DataFrame:
        current_df = self.read().withColumns(
            {"removed": F.lit(False), COMMIT: F.lit(0)}
        )
        snapshot_df = self._newest(
            changes_df.withColumn(COMMIT, F.lit(1)).unionByName(current_df)
        ).filter("NOT removed")
        return snapshot_df.orderBy(self.sorted_by) if self.sorted_by else snapshot_df

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        columns = [name for name in versions_df.columns if name != COMMIT]
        latest_values = [
            F.max_by(name, COMMIT).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*latest_values).select(*columns)
