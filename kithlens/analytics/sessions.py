"""Clickstream analysis of each person's time-ordered accesses: sessionization and page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.functions.clock import elapsed
from kithlens.operators.groups import GroupScanner, apply_per_group
from kithlens.storage.scratch import materialize


def visit_sessions(access_log: DataFrame, gap: int = defaults.SESSION_GAP) -> DataFrame:
    """Return one row per browsing session. A session ends after more than ``gap`` seconds of inactivity."""
    order_cols = ["access_time", "page_id"]

    def sessionize(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        df = df.groupBy("person_id", *order_cols).count()
        df = scanner.previous(df, order_cols, "previous_time", F.col("access_time"))
        is_session_start = (elapsed("previous_time", "access_time") > gap).cast("int")
        df = scanner.running_sum(df, order_cols, "session_number", is_session_start)
        return df.groupBy(
            "person_id", F.col("session_number").cast("int").alias("session_number")
        ).agg(
            F.min("access_time").alias("start_time"),
            F.max("access_time").alias("end_time"),
            F.sum("count").alias("accesses"),
            F.count_distinct("page_id").alias("distinct_pages"),
        )

    valid_visits = visits(access_log, "person_id", "access_time").select(
        "person_id", *order_cols
    )
    return apply_per_group(valid_visits, "person_id", sessionize)


def page_transitions(
    access_log: DataFrame, gap: int = defaults.SESSION_GAP
) -> DataFrame:
    """Count page-to-page transitions within sessions, as ``from_page, to_page, moves, share``."""
    order_cols = ["access_time", "access_id", "page_id"]

    def extract_transitions(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        lagged = scanner.previous(
            df.distinct(), order_cols, "before", F.struct("access_time", "page_id")
        )
        page_changes = lagged.filter(
            (elapsed("before.access_time", "access_time") <= gap)
            & F.expr("before.page_id != page_id")
        )
        return page_changes.selectExpr(
            "before.page_id AS from_page", "page_id AS to_page"
        )

    def compute_shares(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        df = df.groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))
        df = scanner.total(df, "leaving", F.col("moves"))
        return df.selectExpr(
            "from_page", "to_page", "moves", "moves / leaving AS share"
        )

    valid_visits = visits(access_log, "person_id", "page_id", "access_time").select(
        "person_id", *order_cols
    )
    transitions = apply_per_group(valid_visits, "person_id", extract_transitions)
    return apply_per_group(materialize(transitions), "from_page", compute_shares)
