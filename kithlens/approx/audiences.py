"""Approximate distinct visitor counts and heavy-hitter pages, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import most_accessed, visits
from kithlens.functions.clock import day_of
from kithlens.operators.sketches import build_hll_sketches, find_frequent_values
from kithlens.storage.tables import CommitLog

DAILY_SCHEMA = "access_day bigint, sketch binary"
DAILY_PRECISION = 14
OVERLAP_PRECISION = 16

# Capped because the audience overlap collects one sketch per compared page into a single row.
MAX_COMPARED_PAGES = 256


def approx_page_audience(access_log: DataFrame, precision: int = 12) -> DataFrame:
    """Return ``page_id, accesses, visitors_estimate``, with a standard error of ``1.04 / sqrt(2 ** precision)``.

    This takes one shuffle of at most one small sketch per page and task, whereas the exact count needs
    two shuffles and one row per visitor.
    """
    return (
        visits(access_log, "person_id", "page_id")
        .groupBy("page_id")
        .agg(
            F.count("*").alias("accesses"),
            F.hll_sketch_estimate(F.hll_sketch_agg("person_id", precision)).alias(
                "visitors_estimate"
            ),
        )
    )


def save_daily_visitors(access_log: DataFrame, summary_path: str) -> DataFrame:
    """Merge accesses into the saved daily sketches (at most about 16 KB each) and return all saved days.

    Sketches ignore duplicates, so the merge is idempotent and late-arriving rows can be added at any time.
    """
    spark = access_log.sparkSession
    dated_visits = visits(access_log, "person_id", "access_time").withColumn(
        "access_day", day_of("access_time")
    )
    new_sketches = build_hll_sketches(
        dated_visits, ["access_day"], "person_id", DAILY_PRECISION
    )
    all_sketches = new_sketches.union(_read_daily_sketches(spark, summary_path))
    with CommitLog(spark, summary_path).commit() as staging_path:
        all_sketches.groupBy("access_day").agg(
            F.hll_union_agg("sketch").alias("sketch")
        ).write.parquet(staging_path)
    return _read_daily_sketches(spark, summary_path).select("access_day")


def approx_rolling_active_users(spark: SparkSession, summary_path: str) -> DataFrame:
    """Estimate daily and trailing five-day active users using only the saved sketches."""
    exploded_sketches = _read_daily_sketches(spark, summary_path).withColumn(
        "ahead", F.expr("explode(sequence(0, 4))")
    )
    return (
        exploded_sketches.groupBy(F.expr("access_day + ahead").alias("day"))
        .agg(
            F.expr(
                "max(if(ahead = 0, hll_sketch_estimate(sketch), null)) AS daily_estimate"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS merged"),
        )
        .filter("daily_estimate IS NOT NULL")
        .selectExpr(
            "day AS access_day",
            "daily_estimate",
            "greatest(merged, daily_estimate) AS five_day_estimate",
        )
    )


def _read_daily_sketches(spark: SparkSession, summary_path: str) -> DataFrame:
    commit_log = CommitLog(spark, summary_path)
    return commit_log.scan(DAILY_SCHEMA, commit_log.numbers()[-1:]).select(
        "access_day", "sketch"
    )


def approx_heavy_pages(access_log: DataFrame, share: float = 0.002) -> DataFrame:
    """Return ``page_id, accesses_estimate`` for all pages with at least ``share`` of the traffic.

    Pages with less than half that share are never included.
    """
    heavy_hitters = find_frequent_values(access_log, F.col("what_page"), share)
    return heavy_hitters.selectExpr("item AS page_id", "count AS accesses_estimate")


def approx_audience_overlap(
    access_log: DataFrame, k: int = defaults.TOP_K
) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the ``k`` most visited pages."""
    if k > MAX_COMPARED_PAGES:
        raise ValueError(f"at most {MAX_COMPARED_PAGES} pages can be compared")
    top_pages = F.broadcast(most_accessed(access_log, k).select("page_id"))
    top_page_visits = visits(access_log).join(top_pages, "page_id", "left_semi")
    page_sketches = build_hll_sketches(
        top_page_visits, ["page_id"], "person_id", OVERLAP_PRECISION
    )
    pairs = (
        page_sketches.selectExpr(
            "sort_array(collect_list(struct(page_id, sketch))) AS pages"
        )
        .selectExpr("pages", "posexplode(pages) AS (at, a)")
        .selectExpr("a", "explode(slice(pages, at + 2, size(pages))) AS b")
    )
    cardinalities = pairs.selectExpr(
        "a.page_id AS page_a",
        "b.page_id AS page_b",
        "hll_sketch_estimate(a.sketch) + hll_sketch_estimate(b.sketch) AS apart",
        "hll_sketch_estimate(hll_union(a.sketch, b.sketch)) AS combined_estimate",
    )
    intersection_expr = "greatest(apart - combined_estimate, 0) AS shared_estimate"
    return cardinalities.selectExpr(
        "page_a", "page_b", intersection_expr, "combined_estimate"
    )
