"""Streaming jobs that aggregate traffic over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics.activity import visits
from kithlens.analytics.profiles import countries
from kithlens.functions.clock import DAY, HOUR, elapsed, period_of
from kithlens.operators.periods import get_day_ranges
from kithlens.operators.ranking import top_k_per_group
from kithlens.operators.screens import apply_bloom_filter
from kithlens.storage.scratch import materialize, scratch_scope
from kithlens.storage.tables import KeyedTable
from kithlens.streaming.runner import upsert_stream


def stream_hourly_top_pages(
    access_log: DataFrame,
    table_path: str,
    k: int = defaults.TOP_K,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ``k`` pages per hour. Late accesses can change the ranking of any past hour.

    Counts only increase, so the only candidates are the previous top ``k`` and the pages updated by the batch.
    """
    schema = "hour_start bigint, place int, page_id bigint, accesses bigint"
    table = KeyedTable(
        access_log.sparkSession, table_path, schema, ["hour_start", "place"]
    )
    table.bind(k=k)
    counts_df = (
        visits(access_log, "page_id", "access_time")
        .groupBy((period_of("access_time", HOUR) * HOUR).alias("hour_start"), "page_id")
        .agg(F.count("*").alias("accesses"))
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        candidates_df = (
            table.read()
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy("hour_start", "page_id")
            .agg(
                F.max("accesses").alias("accesses"),
                F.max("place").alias("old_place"),
                F.expr("bool_or(place IS NULL) AS grew"),
            )
        )
        top_pages_df = top_k_per_group(
            candidates_df, ["hour_start"], "accesses", k, "page_id"
        )
        return top_pages_df.filter("grew OR place != old_place").drop(
            "old_place", "grew"
        )

    return upsert_stream(counts_df, table, compute_changes, every)


def stream_country_traffic(
    access_log: DataFrame,
    profiles: DataFrame,
    table_path: str,
    window: int = HOUR,
    slide: int = 900,
    every: str | None = None,
) -> DataFrame:
    """Maintain access counts per visitor country in ``window``-second windows that start every ``slide`` seconds.

    Each batch is pre-aggregated by visitor and slide before the country lookup, which reduces a hot key such
    as a crawler to one row per slide, and then by country before it is exploded into the overlapping windows.
    Only the lookup rows and stored windows that the batch touches are shuffled.
    """
    if window % slide:
        raise ValueError("window must be a multiple of slide")
    schema = "window_start bigint, country_code int, accesses bigint"
    table = KeyedTable(
        access_log.sparkSession, table_path, schema, ["window_start", "country_code"]
    )
    table.bind(window=window, slide=slide)

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        visitor_counts_df = materialize(
            batch_df.groupBy(
                "person_id", period_of("access_time", slide).alias("slide")
            ).count()
        )
        country_counts_df = (
            visitor_counts_df.join(
                apply_bloom_filter(country_lookup_df, "person_id", visitor_counts_df),
                "person_id",
                "left",
            )
            .groupBy("slide", "country_code")
            .agg(F.sum("count").alias("accesses"))
        )
        window_starts_expr = f"explode(transform(sequence(0, {window // slide - 1}), back -> (slide - back) * {slide}))"
        increments_df = country_counts_df.selectExpr(
            f"{window_starts_expr} AS window_start",
            "country_code",
            "accesses",
            "true AS changed",
        )
        affected_windows_df = visitor_counts_df.selectExpr(
            f"{window_starts_expr} AS window_start"
        ).distinct()
        totals = increments_df.unionByName(
            table.read(matching=affected_windows_df), allowMissingColumns=True
        ).groupBy(*table.keys)
        totals = totals.agg(
            F.sum("accesses").alias("accesses"), F.max("changed").alias("changed")
        )
        return totals.filter("changed").drop("changed")

    with scratch_scope():
        country_lookup_df = materialize(countries(profiles, "person_id"))
        return upsert_stream(
            visits(access_log, "access_time").select("person_id", "access_time"),
            table,
            compute_changes,
            every,
        )


def stream_visit_sessions(
    access_log: DataFrame,
    table_path: str,
    gap: int = defaults.SESSION_GAP,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's browsing sessions, extending or merging them when late accesses arrive.

    Accesses in the same ``gap``-second bucket share a session, so each batch is pre-aggregated to one interval
    per user and bucket. These are merged with the user's stored sessions around the same days, which are also
    limited to one per bucket, so a hot key such as a crawler does not skew the window partitions.
    """
    schema = "person_id bigint, start_time bigint, end_time bigint, accesses bigint"
    table = KeyedTable(
        access_log.sparkSession,
        table_path,
        schema,
        ["person_id", "start_time"],
        "end_time",
    )
    table.bind(gap=gap)

    def build_overlap_predicate(first_day: int, last_day: int) -> str:
        """Match sessions that could merge with an interval starting on these days. ``end_time`` never decreases."""
        return f"end_time >= {first_day * DAY - gap} AND start_time <= {(last_day + 1) * DAY + 2 * gap}"

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        intervals_df = materialize(
            batch_df.groupBy("person_id", period_of("access_time", gap).alias("period"))
            .agg(
                F.min("access_time").alias("start_time"),
                F.max("access_time").alias("end_time"),
                F.count("*").alias("accesses"),
            )
            .drop("period")
        )
        predicate = (
            " OR ".join(
                build_overlap_predicate(*day_range)
                for day_range in get_day_ranges(intervals_df, "start_time")
            )
            or "false"
        )
        existing_df = table.read(
            matching=intervals_df.select("person_id"), where=predicate
        )
        existing_df = existing_df.withColumn("stored_start", F.col("start_time"))
        return _merge_sessions(
            existing_df.unionByName(intervals_df, allowMissingColumns=True), gap
        )

    visits_df = visits(access_log, "person_id", "access_time").select(
        "person_id", "access_time"
    )
    return upsert_stream(visits_df, table, compute_changes, every)


def _merge_sessions(intervals_df: DataFrame, gap: int) -> DataFrame:
    """Return upserts for sessions that contain a new interval, and deletes for the stored sessions they supersede."""
    person_window = Window.partitionBy("person_id").orderBy(
        "start_time", "stored_start"
    )
    max_previous_end = F.max("end_time").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        intervals_df.withColumn(
            "starts", (elapsed(max_previous_end, "start_time") > gap).cast("int")
        )
        .withColumn(
            "session",
            F.sum("starts").over(
                person_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("person_id", "session")
        .agg(
            F.expr("min(start_time) AS first_time"),
            F.expr("max(end_time) AS end_time"),
            F.expr("sum(accesses) AS accesses"),
            F.expr("collect_list(stored_start) AS stored_starts"),
            F.expr("bool_or(stored_start IS NULL) AS changed"),
        )
        .filter("changed")
    )
    exploded_df = merged_df.withColumn(
        "start_time", F.expr("explode(array_union(array(first_time), stored_starts))")
    )
    return exploded_df.selectExpr(
        "person_id",
        "start_time",
        "end_time",
        "accesses",
        "start_time != first_time AS removed",
    )
