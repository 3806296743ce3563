"""Move inactive accounts, and all rows that reference them, from live tables to archive tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import idle_at_least, last_access
from kithlens.operators.relational import union_all
from kithlens.operators.skew import find_hot_ids, salted_join
from kithlens.session import run_concurrently
from kithlens.storage.scratch import materialize, scratch_scope
from kithlens.storage.tables import CommitLog

# Table name -> (record id column, person id columns).
TABLES = {
    "profiles": ("page_id", ["page_id"]),
    "friendships": ("friendship_id", ["person_id", "friend_id"]),
    "access_log": ("access_id", ["by_who", "what_page"]),
}
TIER_NAMES = {False: "live", True: "archive"}


def archive_inactive_accounts(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    output_root: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Split each table into live and archive tiers, archiving rows that reference anyone inactive for ``days`` or more.

    The six output tables keep all columns unchanged. Once row counts are reconciled, they are published
    in a single commit that replaces the previous run's output. Use ``read_shelf`` to read one.
    Returns their records as ``source, record_id, person_id, other_id, archived``.
    """
    spark = profiles.sparkSession
    with scratch_scope(), CommitLog(spark, output_root).commit() as staging_dir:
        inactive_df = materialize(
            idle_at_least(last_access(access_log), now, days).select("person_id")
        )
        inputs = zip(TABLES, (profiles, friendships, access_log), strict=True)
        run_concurrently(
            spark,
            *(
                partial(_split_live_and_archived, name, df, inactive_df, staging_dir)
                for name, df in inputs
            ),
        )
    return union_all(
        _read_tier_records(spark, output_root, name, archived)
        for name in TABLES
        for archived in TIER_NAMES
    )


def read_shelf(
    spark: SparkSession, output_root: str, table: str, archived: bool = False
) -> DataFrame:
    """Read the live or archive tier of ``profiles``, ``friendships`` or ``access_log`` from the latest commit."""
    return spark.read.parquet(
        f"{CommitLog(spark, output_root).last_folder()}/{TIER_NAMES[archived]}/{table}"
    )


def _split_live_and_archived(
    name: str, rows: DataFrame, inactive: DataFrame, draft: str
) -> None:
    flagged_df = materialize(_flag_inactive_rows(rows, TABLES[name][1], inactive))
    for archived, tier in TIER_NAMES.items():
        flagged_df.filter(F.col("archived") == archived).select("row.*").write.parquet(
            f"{draft}/{tier}/{name}"
        )
    written_count = rows.sparkSession.read.parquet(
        *(f"{draft}/{tier}/{name}" for tier in TIER_NAMES.values())
    ).count()
    if written_count != (expected_count := rows.count()):
        raise RuntimeError(
            f"{name} has {expected_count} rows, but {written_count} were stored; did it change meanwhile?"
        )


def _flag_inactive_rows(
    rows: DataFrame, person_id_cols: Sequence[str], inactive: DataFrame
) -> DataFrame:
    hot_ids = find_hot_ids(rows, *person_id_cols)
    flagged_df = rows.select(F.struct("*").alias("row"), F.lit(False).alias("archived"))
    for column in person_id_cols:
        keyed_df = flagged_df.withColumn("person_id", F.col("row")[column])
        joined_df = salted_join(
            keyed_df,
            inactive.withColumn("idle", F.lit(True)),
            "person_id",
            "left",
            hot_ids,
        )
        flagged_df = joined_df.selectExpr(
            "row", "archived OR idle IS NOT NULL AS archived"
        )
    return flagged_df


def _read_tier_records(
    spark: SparkSession, output_root: str, name: str, archived: bool
) -> DataFrame:
    record_id_col, (person_id_col, *other_id_cols) = TABLES[name]
    return read_shelf(spark, output_root, name, archived).selectExpr(
        f"'{name}' AS source",
        f"{record_id_col} AS record_id",
        f"{person_id_col} AS person_id",
        f"bigint({other_id_cols[0] if other_id_cols else 'null'}) AS other_id",
        f"{archived} AS archived",
    )
