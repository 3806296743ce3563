"""Standard report jobs that read raw files and write a directory of ``key<TAB>value`` lines.

Each job validates only the fields it uses and quarantines invalid lines, or fails on them if ``strict``.
It fails if the output directory exists, leaves no partial output if interrupted, and returns the report rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.analytics import activity, degrees, profiles
from kithlens.functions.clock import latest_time
from kithlens.operators.ranking import key_sort_column, top_k
from kithlens.operators.relational import union_all
from kithlens.plans.report_run import ReportInput, ReportRun, report_run
from kithlens.plans.routing import FRIENDSHIPS_OR_ACCESSES
from kithlens.session import run_concurrently
from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIPS, PROFILES
from kithlens.sources.records import stage_validated_lines


def users_by_nationality(
    spark: SparkSession,
    profile_files: ReportInput,
    output_path: str,
    nationality: str = defaults.NATIONALITY,
    strict: bool = False,
) -> DataFrame:
    """Report the users of a given nationality and their hobbies."""
    with report_run(spark, output_path, strict) as run:
        lines = run.screen(
            profile_files, PROFILES, ["nationality"], also=["name", "hobby"]
        )
        profiles_df = run.rows(lines, "nationality", "name", "hobby")
        run.write(
            profiles.users_by_nationality(profiles_df, nationality),
            "users_by_nationality",
        )
    return run.published_rows()


def top_pages(
    spark: SparkSession,
    access_files: ReportInput,
    profile_files: ReportInput,
    counts_path: str,
    output_path: str,
    k: int = defaults.TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Report the owners of the ``k`` most visited pages and save those pages' access counts."""
    with report_run(spark, output_path, strict, counts_path) as run:
        top_pages_df, profiles_df = run_concurrently(
            spark,
            lambda: run.save_counts(
                top_k(_count_page_accesses(run, access_files), "accesses", k, "page_id")
            ),
            lambda: _load_profiles(run, profile_files, "name", "nationality"),
        )
        run.write(
            activity.with_owners(top_pages_df.select("page_id"), profiles_df),
            "top_pages",
            order=["page_id"],
        )
    return run.published_rows()


def top_pages_with_counts(
    spark: SparkSession,
    access_files: ReportInput,
    profile_files: ReportInput,
    output_path: str,
    k: int = defaults.TOP_K,
    strict: bool = False,
) -> DataFrame:
    """Report the ``k`` most visited pages with owners and access counts. Unvisited profiles are also ranked."""
    with report_run(spark, output_path, strict) as run:
        counts, profiles_df = run_concurrently(
            spark,
            lambda: _count_page_accesses(run, access_files),
            lambda: _load_profiles(run, profile_files, "name", "nationality"),
        )
        top_pages_df = activity.top_pages_including_unvisited(counts, profiles_df, k)
        run.write(
            top_pages_df, "top_pages_with_counts", order=[F.desc("accesses"), "page_id"]
        )
    return run.published_rows()


def pages_by_country(
    spark: SparkSession,
    profile_files: ReportInput,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report the number of pages per country code."""
    with report_run(spark, output_path, strict) as run:
        lines = run.screen(profile_files, PROFILES, ["country_code"])
        counts = run.tally(
            lines, {"country_code": "country_code"}, page_count=F.count("*")
        )
        run.write(counts, "pages_by_country", order=["country_code"])
    return run.published_rows()


def friend_counts(
    spark: SparkSession,
    friendship_files: ReportInput,
    profile_files: ReportInput,
    counts_path: str,
    output_path: str,
    strict: bool = False,
    text_order: bool = False,
) -> DataFrame:
    """Report each user's name and incoming friendship count, and save the counts by id.

    Lines are sorted by id numerically, or lexicographically (10 before 2) if ``text_order`` is set.
    """
    with report_run(spark, output_path, strict, counts_path) as run:
        lines = run.screen(friendship_files, FRIENDSHIPS, ["friend_id"])
        counts, profiles_df = run_concurrently(
            spark,
            lambda: run.save_counts(
                run.tally(lines, {"page_id": "friend_id"}, friend_count=F.count("*"))
            ),
            lambda: _load_profiles(run, profile_files, "name"),
        )
        named_counts = profiles.join_counts(profiles.names(profiles_df), counts)
        run.write(
            named_counts,
            "friend_counts",
            order=[key_sort_column("page_id", text_order)],
        )
    return run.published_rows()


def repeat_visitors(
    spark: SparkSession,
    access_files: ReportInput,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report the users who visited the same page more than once."""
    with report_run(spark, output_path, strict) as run:
        counts = run.tally(
            run.screen(access_files, ACCESS_LOG, ["by_who", "what_page"]),
            {"person_id": "by_who"},
            accesses=F.count("*"),
            distinct_pages=F.count_distinct("what_page"),
        )
        run.write(
            activity.having_repeats(counts), "repeat_visitors", order=["person_id"]
        )
    return run.published_rows()


def unvisited_friends(
    spark: SparkSession,
    friendship_files: ReportInput,
    access_files: ReportInput,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report each user's declared friends whose page the user never visited."""
    with report_run(spark, output_path, strict) as run:
        friendship_lines = run.screen(
            friendship_files, FRIENDSHIPS, ["person_id", "friend_id"]
        )
        access_lines = run.screen(access_files, ACCESS_LOG, ["by_who", "what_page"])
        lines = union_all(
            [
                friendship_lines,
                access_lines.withColumnsRenamed(
                    {"by_who": "person_id", "what_page": "friend_id"}
                ),
            ]
        )
        _write_unvisited_friends(run, lines, F.col("source") == ACCESS_LOG.source)
    return run.published_rows()


def mixed_feed_report(
    spark: SparkSession, feed_files: ReportInput, output_path: str, strict: bool = False
) -> DataFrame:
    """Report unvisited friends from a single feed of unlabeled friendship and access lines.

    A line is classified as an access if its fourth field is a 32-bit integer, and otherwise as a friendship.
    """
    with report_run(spark, output_path, strict) as run:
        lines = run.screen(
            feed_files,
            FRIENDSHIPS_OR_ACCESSES,
            ["person_id", "page_id"],
            also=["access_type"],
        )
        _write_unvisited_friends(
            run,
            lines.withColumnRenamed("page_id", "friend_id"),
            F.isnotnull("access_type"),
        )
    return run.published_rows()


def inactive_users(
    spark: SparkSession,
    access_files: ReportInput,
    output_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Report inactive users and the number of days since their last access."""
    with report_run(spark, output_path, strict) as run:
        lines = run.screen(access_files, ACCESS_LOG, ["by_who", "access_time"])
        last_access_df = run.tally(
            lines, {"person_id": "by_who"}, last_time=latest_time("access_time")
        )
        run.write(
            activity.get_inactive_visitors(last_access_df, now, days),
            "inactive_users",
            order=["person_id"],
        )
    return run.published_rows()


def above_average_users(
    spark: SparkSession,
    friendship_files: ReportInput,
    profile_files: ReportInput,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Report the users whose declared friendship count exceeds the mean per profile line."""
    with report_run(spark, output_path, strict) as run:
        run.write(
            _find_above_average_users(run, friendship_files, profile_files),
            "above_average_users",
            order=["person_id"],
        )
    return run.published_rows()


def above_average_users_named(
    spark: SparkSession,
    friendship_files: ReportInput,
    profile_files: ReportInput,
    output_path: str,
    threshold: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report, by name, the users whose declared friendship count exceeds ``threshold`` (default: the mean)."""
    with report_run(spark, output_path, strict) as run:
        above_average_df = _find_above_average_users(
            run, friendship_files, profile_files, threshold
        )
        profiles_df = run.parse(profile_files, PROFILES, ["page_id", "name"])
        run.write(
            profiles.with_names(above_average_df, profiles_df),
            "above_average_users_named",
        )
    return run.published_rows()


def _count_page_accesses(run: ReportRun, access_files: ReportInput) -> DataFrame:
    lines = run.screen(access_files, ACCESS_LOG, ["what_page"])
    return run.tally(lines, {"page_id": "what_page"}, accesses=F.count("*"))


def _load_profiles(
    run: ReportRun, profile_files: ReportInput, *fields: str
) -> DataFrame:
    """Return ``page_id`` and ``fields`` for the valid profiles, parsing the input only once."""
    lines = run.screen(profile_files, PROFILES, ["page_id"], also=fields)
    return run.rows(
        lines if isinstance(profile_files, DataFrame) else stage_validated_lines(lines),
        "page_id",
        *fields
    )


def _write_unvisited_friends(
    run: ReportRun, lines: DataFrame, is_access: Column
) -> None:
    group_keys = {"person_id": "person_id", "friend_id": "friend_id"}
    unvisited_pairs = run.tally(
        lines, group_keys, visited=F.bool_or(is_access), having="NOT visited"
    )
    run.write(
        unvisited_pairs.drop("visited"), "unvisited_friends", order=list(group_keys)
    )


def _find_above_average_users(
    run: ReportRun,
    friendship_files: ReportInput,
    profile_files: ReportInput,
    threshold: float | None = None,
) -> DataFrame:
    """Return users above ``threshold`` or the mean friend count over all non-empty profile lines, valid or not."""
    lines = run.screen(friendship_files, FRIENDSHIPS, ["person_id"])
    counts = run.tally(lines, {"person_id": "person_id"}, friend_count=F.count("*"))
    if threshold is not None:
        return degrees.above_threshold(counts, threshold)
    profile_line_count = (
        run.parse(profile_files, PROFILES)
        .selectExpr("count_if(field_count > 0)")
        .scalar()
    )
    return degrees.above_threshold(
        counts,
        F.try_divide(
            counts.selectExpr("sum(friend_count)").scalar(), profile_line_count
        ),
    )
