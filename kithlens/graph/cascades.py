"""Page visit cascades: how visits to a page propagate through the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.befriending import dated_friendships, timed_visits
from kithlens.functions.clock import DAY, elapsed
from kithlens.operators.relational import union_all
from kithlens.operators.skew import find_hot_ids, find_hot_keys, salted_join
from kithlens.session import run_concurrently
from kithlens.storage.scratch import keeps_only_result, materialize

VISIT_KEYS = ["page_id", "person_id"]

# Per-person Bloom filter of visited pages: two 64-bit masks, with each page setting one bit in each.
PAGE_BITMASK_EXPRS = {
    f"marks_{seed}": f"shiftleft(1L, int(xxhash64({seed}, page_id) & 63))"
    for seed in range(2)
}


@keeps_only_result
def page_cascades(
    access_log: DataFrame,
    friendships: DataFrame,
    friendship_times: DataFrame,
    within: int = DAY,
) -> DataFrame:
    """Attribute each first visit to a page to a cascade of earlier visits by friends.

    Returns ``page_id, person_id, first_time, source_id, origin_id, depth, cascade_size``. The source
    is the already declared friend with the latest first visit in the preceding ``within`` seconds,
    with ties broken by the smaller id. The origin is the root of the cascade, ``depth`` hops away.
    """
    first_visits = (
        timed_visits(access_log)
        .groupBy(*VISIT_KEYS)
        .agg(F.min("access_time").alias("first_time"))
    )
    arcs = dated_friendships(friendships, friendship_times).groupBy(
        "person_id", "friend_id"
    )
    first_visits, arcs = run_concurrently(
        access_log.sparkSession,
        lambda: materialize(first_visits),
        lambda: materialize(arcs.agg(F.min("declared_time").alias("declared_time"))),
    )
    is_source = elapsed("friend_time", "first_time").between(1, within) & F.expr(
        "declared_time <= first_time"
    )
    latest_source = F.expr(
        "min(struct(~friend_time, friend_id)).friend_id AS source_id"
    )
    attributed_visits = _with_origins(
        _find_shared_pages(first_visits, arcs, within)
        .filter(is_source)
        .groupBy(*VISIT_KEYS)
        .agg(latest_source)
    )

    cascade_sizes = attributed_visits.groupBy("page_id", "origin_id").agg(
        F.expr("count(*) + 1 AS cascade_size")
    )
    origins = cascade_sizes.selectExpr(
        "page_id", "origin_id AS person_id", "cascade_size"
    )
    cascade_members = union_all(
        [
            salted_join(attributed_visits, cascade_sizes, ["page_id", "origin_id"]),
            origins,
        ]
    )
    return first_visits.join(cascade_members, VISIT_KEYS, "left").selectExpr(
        *first_visits.columns,
        "source_id",
        "coalesce(origin_id, person_id) AS origin_id",
        "coalesce(depth, 0) AS depth",
        "coalesce(cascade_size, 1) AS cascade_size",
    )


def _find_shared_pages(
    first_visits: DataFrame, arcs: DataFrame, within: int
) -> DataFrame:
    """Join each friendship to the pages both people visited, with their ``first_time`` and ``friend_time``.

    Only the side with fewer pages is expanded and probed against the other, which avoids fan-out from crawlers.
    Rows are filtered before the shuffle if the other side's bitmasks exclude the page or the friendship came too late.
    """
    hot_keys = find_hot_ids(arcs, "person_id", "friend_id")
    bitmask_aggs = [
        F.expr(f"bit_or({bit_expr}) AS {mask_col}")
        for mask_col, bit_expr in PAGE_BITMASK_EXPRS.items()
    ]
    person_stats = first_visits.groupBy("person_id").agg(
        F.count("*").alias("count"), *bitmask_aggs
    )
    arcs_with_stats = salted_join(arcs, person_stats, "person_id", hot=hot_keys)
    friend_stats = person_stats.toDF(
        *(f"friend_{name}" for name in ("id", "count", *PAGE_BITMASK_EXPRS))
    )
    arcs_with_stats = salted_join(
        arcs_with_stats, friend_stats, "friend_id", hot=hot_keys
    ).withColumn("own", F.expr("count <= friend_count"))
    pairs = arcs_with_stats.selectExpr(
        "if(own, person_id, friend_id) AS lister",
        "if(own, friend_id, person_id) AS other",
        "own",
        "declared_time",
        *(
            f"if(own, friend_{mask_col}, {mask_col}) AS {mask_col}"
            for mask_col in PAGE_BITMASK_EXPRS
        ),
    )
    matches_bitmasks = F.expr(
        " AND ".join(
            f"({mask_col} & {bit_expr}) != 0"
            for mask_col, bit_expr in PAGE_BITMASK_EXPRS.items()
        )
    )
    declared_within_window = ~F.col("own") & (
        elapsed("lister_time", "declared_time") <= within
    )
    candidates = salted_join(
        pairs,
        first_visits.toDF("page_id", "lister", "lister_time"),
        "lister",
        hot=hot_keys,
    )
    candidates = candidates.filter(
        matches_bitmasks
        & (F.expr("declared_time <= lister_time") | declared_within_window)
    ).drop(*PAGE_BITMASK_EXPRS)
    shared_pages = salted_join(
        candidates,
        first_visits.toDF("page_id", "other", "other_time"),
        "other",
        hot=hot_keys,
        also_on=["page_id"],
    )
    return shared_pages.selectExpr(
        "page_id",
        "declared_time",
        "if(own, lister, other) AS person_id",
        "if(own, other, lister) AS friend_id",
        "if(own, lister_time, other_time) AS first_time",
        "if(own, other_time, lister_time) AS friend_time",
    )


def _with_origins(attributed_visits: DataFrame) -> DataFrame:
    """Add ``origin_id`` and ``depth`` by pointer jumping. Each iteration doubles the span of unresolved paths."""
    join_keys = ["page_id", "origin_id"]
    unresolved = materialize(
        attributed_visits.selectExpr(
            "*", "source_id AS origin_id", "1 AS depth", "false AS has_arrived"
        )
    )
    resolved_batches = []
    while row_count := unresolved.count():
        all_paths = union_all([unresolved, *resolved_batches])
        next_pointers = all_paths.selectExpr(
            "page_id",
            "person_id AS origin_id",
            "struct(origin_id, depth, has_arrived) AS next",
        )
        extended_paths = materialize(
            salted_join(
                unresolved,
                next_pointers,
                join_keys,
                "left",
                find_hot_keys(unresolved, *join_keys, row_count=row_count),
            ).selectExpr(
                *attributed_visits.columns,
                "coalesce(next.origin_id, origin_id) AS origin_id",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.has_arrived, true) AS has_arrived",
            )
        )
        resolved_batches.append(extended_paths.filter("has_arrived"))
        unresolved = extended_paths.filter("NOT has_arrived")
    return union_all([unresolved, *resolved_batches]).drop("has_arrived")
