"""Run all ten reports as a single job that can resume after a failure."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithlens.operators.relational import union_all
from kithlens.plans import reports
from kithlens.plans.report_run import ROWS_FOLDER
from kithlens.session import run_concurrently
from kithlens.sources.layouts import ACCESS_LOG, FRIENDSHIPS, PROFILES
from kithlens.sources.lines import Paths, read_lines
from kithlens.sources.records import stage_lines
from kithlens.storage import folders
from kithlens.storage.scratch import new_scratch_path, scratch_scope

INPUT_LAYOUTS = {
    "profile_files": PROFILES,
    "friendship_files": FRIENDSHIPS,
    "access_files": ACCESS_LOG,
}

REPORT_INPUTS = {
    reports.users_by_nationality: ("profile_files",),
    reports.top_pages: ("access_files", "profile_files"),
    reports.top_pages_with_counts: ("access_files", "profile_files"),
    reports.pages_by_country: ("profile_files",),
    reports.friend_counts: ("friendship_files", "profile_files"),
    reports.repeat_visitors: ("access_files",),
    reports.unvisited_friends: ("friendship_files", "access_files"),
    reports.inactive_users: ("access_files",),
    reports.above_average_users: ("friendship_files", "profile_files"),
    reports.above_average_users_named: ("friendship_files", "profile_files"),
}

REPORTS_SAVING_COUNTS = (reports.top_pages, reports.friend_counts)


def run_all_reports(
    spark: SparkSession,
    profile_files: Paths,
    friendship_files: Paths,
    access_files: Paths,
    output_root: str,
    strict: bool = False,
) -> DataFrame:
    """Write each of the ten reports to a folder named after it, skipping those already completed.

    Each input required by a pending report is parsed once and staged for reuse. The reports then
    run concurrently. If one fails, the others run to completion before the error is raised.
    Returns ``report, line_count, char_count`` for all ten.
    """
    input_paths = {
        "profile_files": profile_files,
        "friendship_files": friendship_files,
        "access_files": access_files,
    }
    output_paths = {job: f"{output_root}/{job.__name__}" for job in REPORT_INPUTS}
    pending_jobs = [
        job
        for job, folder in output_paths.items()
        if not folders.is_finished(spark, folder)
    ]
    required_inputs = sorted(
        {name for job in pending_jobs for name in REPORT_INPUTS[job]}
    )
    with scratch_scope():
        staging_tasks = [
            partial(
                stage_lines, read_lines(spark, input_paths[name]), INPUT_LAYOUTS[name]
            )
            for name in required_inputs
        ]
        staged = dict(zip(required_inputs, run_concurrently(spark, *staging_tasks)))
        run_concurrently(
            spark,
            *(
                partial(_run, spark, job, staged, output_paths[job], strict)
                for job in pending_jobs
            ),
        )
    return union_all(
        _measure_report_size(spark, job.__name__, folder)
        for job, folder in output_paths.items()
    )


def _run(
    spark: SparkSession,
    job: Callable,
    staged: Mapping[str, DataFrame],
    folder: str,
    strict: bool,
) -> None:
    job_kwargs = {name: staged[name] for name in REPORT_INPUTS[job]}
    if job in REPORTS_SAVING_COUNTS:
        job_kwargs["counts_path"] = new_scratch_path(spark)
    folders.quarantine_unfinished(spark, folder)
    job(spark, **job_kwargs, output_path=folder, strict=strict)


def _measure_report_size(
    spark: SparkSession, report_name: str, folder: str
) -> DataFrame:
    lines_df = spark.read.schema("report_line string").parquet(
        f"{folder}/{ROWS_FOLDER}"
    )
    return lines_df.selectExpr(
        f"'{report_name}' AS report",
        "count(*) AS line_count",
        "coalesce(sum(length(report_line)), 0) AS char_count",
    )
