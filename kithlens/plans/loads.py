"""Incrementally load raw files into typed Parquet tables.

Each run adds one commit containing the rows from files not yet loaded, their rejected lines and a
manifest of those files. All three are committed atomically, so reruns are idempotent. A file that
has changed since it was loaded raises an error.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from kithlens.functions.clock import day_of
from kithlens.session import run_concurrently
from kithlens.sources.deliveries import find_new_delivery
from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIPS, PROFILES, Layout
from kithlens.sources.lines import Paths
from kithlens.sources.records import (
    select_accepted,
    parse_records,
    screen,
    stage_validated_lines,
)
from kithlens.sources.rejects import (
    fail_on_rejected,
    select_rejected_lines,
    write_rejected,
)
from kithlens.storage.scratch import scratch_scope
from kithlens.storage.tables import COMMIT, CommitLog


def read_profiles(
    spark: SparkSession, profile_files: Paths, table_path: str, strict: bool = False
) -> DataFrame:
    """Load profile files into a typed table without trimming text fields. Returns the table."""
    return _load_table(spark, profile_files, PROFILES, table_path, strict)


def read_friendships(
    spark: SparkSession, friendship_files: Paths, table_path: str, strict: bool = False
) -> DataFrame:
    """Load friendship files into a typed table, preserving duplicates and edge direction. Returns the table."""
    return _load_table(spark, friendship_files, FRIENDSHIPS, table_path, strict)


def read_access_log(
    spark: SparkSession, access_files: Paths, table_path: str, strict: bool = False
) -> DataFrame:
    """Load access files into a typed table partitioned by ``access_day``. Returns the table.

    Accesses arrive roughly in time order, so each task writes to only a few partitions and no shuffle is needed.
    """
    return _load_table(
        spark,
        access_files,
        ACCESS_LOG,
        table_path,
        strict,
        access_day=day_of("access_time"),
    )


def _load_table(
    spark: SparkSession,
    paths: Paths,
    layout: Layout,
    table_path: str,
    strict: bool,
    **partition_cols: Column,
) -> DataFrame:
    table = CommitLog(spark, table_path)
    with scratch_scope():
        if delivery := find_new_delivery(spark, paths, table):
            validated_df = stage_validated_lines(
                screen(parse_records(delivery.lines, layout), layout)
            )
            if strict:
                fail_on_rejected(validated_df)
            accepted_df = select_accepted(
                validated_df,
                *layout.fields,
                *(expr.alias(name) for name, expr in partition_cols.items()),
            )
            with table.commit() as staging_dir:
                run_concurrently(
                    spark,
                    lambda: accepted_df.write.mode("append")
                    .partitionBy(*partition_cols)
                    .parquet(staging_dir),
                    lambda: write_rejected(
                        select_rejected_lines(validated_df), staging_dir
                    ),
                    lambda: delivery.record(staging_dir),
                )
    return table.scan(
        ", ".join([layout.schema, *(f"{name} bigint" for name in partition_cols)])
    ).drop(COMMIT)
