"""Incrementally merge newly delivered files into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.analytics.profiles import PROFILE_VALUES
from kithlens.operators.groups import GroupScanner, apply_per_group
from kithlens.operators.screens import apply_bloom_filter
from kithlens.session import run_concurrently
from kithlens.sources.counts import read_counts, write_counts
from kithlens.sources.deliveries import build_file_sort_keys, find_new_delivery
from kithlens.sources.layouts import ACCESS_LOG, PROFILES
from kithlens.sources.lines import Paths
from kithlens.sources.numbering import add_line_numbers
from kithlens.sources.records import parse_records, screen, stage_validated_lines
from kithlens.sources.rejects import select_rejected_lines, write_rejected
from kithlens.sources.tally import tally
from kithlens.storage.scratch import materialize, scratch_scope
from kithlens.storage.tables import CommitLog, KeyedTable

DELIVERY_ORDER = ("file_place", "line_id")
LINES_FOLDER = "_lines/table"


def merge_saved_counts(
    spark: SparkSession, access_files: Paths, counts_path: str
) -> DataFrame:
    """Merge new access files into the saved page counts and return the updated counts.

    Files are identified by name, so a redelivered file is skipped even if it arrives in another folder.
    The updated counts and the manifest of processed files are published in a single commit.
    """
    table = CommitLog(spark, counts_path)
    with scratch_scope():
        if delivery := find_new_delivery(
            spark, access_files, table, known_by="file_name"
        ):
            validated_df = screen(
                parse_records(delivery.lines, ACCESS_LOG, ["what_page"]),
                ACCESS_LOG,
                ["what_page"],
            )
            new_counts_df, rejected_df = tally(
                validated_df, {"page_id": "what_page"}, {"accesses": F.count("*")}
            )
            totals_df = (
                new_counts_df.union(saved_counts(spark, counts_path))
                .groupBy("page_id")
                .agg(F.sum("accesses").alias("n"))
            )
            with table.commit() as staging_dir:
                run_concurrently(
                    spark,
                    lambda: write_counts(totals_df, staging_dir, "append"),
                    lambda: write_rejected(rejected_df, staging_dir),
                    lambda: delivery.record(staging_dir),
                )
    return saved_counts(spark, counts_path)


def saved_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read ``page_id, accesses`` from the latest commit of ``merge_saved_counts``."""
    table = CommitLog(spark, counts_path)
    return read_counts(
        spark,
        [table.folder(commit_number) for commit_number in table.numbers()[-1:]],
        "page_id",
        "accesses",
    )


def upsert_profiles(
    spark: SparkSession, profile_files: Paths, table_path: str, order: str = "path"
) -> DataFrame:
    """Upsert profile files into a table with one row per person and return the table.

    The latest record in delivery order replaces the entire row. Archived lines are ordered by
    ``line_id``. Text files are ordered by ``path`` (natural sort) or by ``modified`` time; files that
    tie in this ordering are rejected. The latest record does not depend on when a file is merged,
    so the upsert is idempotent and files may be merged in any order.
    """
    table = _profile_table(spark, table_path)
    version_struct = F.struct(*DELIVERY_ORDER, *PROFILE_VALUES)

    def compute_changes(lines: DataFrame) -> DataFrame:
        incoming_df = materialize(
            lines.groupBy("page_id").agg(F.max(version_struct).alias("arrived"))
        )
        existing_df = table.read(matching=incoming_df.select("page_id")).select(
            "page_id", version_struct.alias("stored")
        )
        upserts_df = incoming_df.join(existing_df, "page_id", "left").filter(
            "stored IS NULL OR arrived > stored"
        )
        return upserts_df.select("page_id", "arrived.*")

    _merge_profile_files(table, profile_files, order, compute_changes)
    return current_profiles(spark, table_path)


def current_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the profiles, including ``line_id``, as of the latest commit of ``upsert_profiles``."""
    return _profile_table(spark, table_path).read().drop("file_place")


def profile_history(
    spark: SparkSession, profile_files: Paths, table_path: str, order: str = "path"
) -> DataFrame:
    """Merge profile files into an SCD Type 2 history table and return the table.

    Lines are ordered as in ``upsert_profiles``. A line that differs from the person's previous line starts
    a new version, valid from ``from_line`` until the next version starts at ``to_line``. A late-arriving
    file may split a version, so all lines are retained alongside the table and history is recomputed for
    everyone in a new file. A person's version count never decreases, so no deletes are needed.
    """
    table = _history_table(spark, table_path)

    def compute_changes(lines: DataFrame) -> DataFrame:
        retained_paths = [
            f"{table.folder(commit_number)}/{LINES_FOLDER}"
            for commit_number in table.numbers()
        ]
        retained_lines_df = apply_bloom_filter(
            spark.read.schema(lines.schema).parquet(*retained_paths), "page_id", lines
        )
        return apply_per_group(
            lines.union(retained_lines_df), "page_id", _build_profile_versions
        )

    _merge_profile_files(table, profile_files, order, compute_changes, keep_lines=True)
    return stored_profile_history(spark, table_path)


def stored_profile_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the profile versions as of the latest commit of ``profile_history``."""
    return _history_table(spark, table_path).read()


def _profile_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        table_path,
        f"{PROFILES.schema}, line_id bigint, file_place string",
        ["page_id"],
    )


def _history_table(spark: SparkSession, table_path: str) -> KeyedTable:
    value_cols_ddl = ", ".join(
        f"{name} {PROFILES.fields[name]}" for name in PROFILE_VALUES
    )
    schema = f"page_id bigint, version int, {value_cols_ddl}, from_line bigint, to_line bigint"
    return KeyedTable(spark, table_path, schema, ["page_id", "version"])


@scratch_scope()
def _merge_profile_files(
    table: KeyedTable,
    paths: Paths,
    order: str,
    changes: Callable[[DataFrame], DataFrame],
    keep_lines: bool = False,
) -> None:
    """Apply ``changes`` to the accepted lines of any new files and merge the result into the table."""
    table.bind(order=order)
    if not (delivery := find_new_delivery(table.spark, paths, table)):
        return
    file_sort_keys_df = build_file_sort_keys(delivery, table, order)
    validated_df = stage_validated_lines(
        screen(parse_records(delivery.lines, PROFILES), PROFILES)
    )
    accepted_df = add_line_numbers(validated_df, F.isnull("reason")).join(
        file_sort_keys_df, "file_path"
    )
    accepted_df = accepted_df.select(*PROFILES.fields, *DELIVERY_ORDER)
    with table.merging(changes(accepted_df)) as staging_dir:
        sidecar_writers = [
            lambda: write_rejected(select_rejected_lines(validated_df), staging_dir),
            lambda: delivery.record(staging_dir),
        ]
        if keep_lines:
            sidecar_writers.append(
                lambda: accepted_df.write.parquet(f"{staging_dir}/{LINES_FOLDER}")
            )
        run_concurrently(table.spark, *sidecar_writers)


def _build_profile_versions(lines: DataFrame, people: GroupScanner) -> DataFrame:
    order_cols = [*DELIVERY_ORDER, "profile"]
    lines = lines.select(
        "page_id", *DELIVERY_ORDER, F.struct(*PROFILE_VALUES).alias("profile")
    )
    version_starts_df = (
        people.previous(lines, order_cols, "before", F.col("profile"))
        .filter("NOT profile <=> before")
        .drop("before")
    )
    versioned_df = people.place(version_starts_df, order_cols, "version")
    history_df = people.previous(
        versioned_df, [F.desc("version")], "to_line", F.col("line_id")
    )
    return history_df.selectExpr(
        "page_id",
        "int(version) AS version",
        "profile.*",
        "line_id AS from_line",
        "to_line",
    )
