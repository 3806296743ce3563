"""Command-line interface. Each job's options are generated from its function signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kithlens import catalog
from kithlens.session import build_session
from kithlens.sources.deliveries import DeliveryError
from kithlens.sources.records import LAYOUTS
from kithlens.sources.rejects import RejectedLineError
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import scratch_scope
from kithlens.streaming.runner import read_line_stream, read_table_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"kithlens {args.job.__name__}")
    try:
        with scratch_scope():
            if args.save:
                with publishing(spark, args.save) as staging_path:
                    _run_job(spark, args).write.parquet(staging_path)
            else:
                _run_job(spark, args).show(truncate=60)
    except (FileExistsError, RejectedLineError, DeliveryError) as error:
        print(f"kithlens: {error}", file=sys.stderr)
        return 1
    return 0


def query(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a predefined query on a dataset folder with its default parameters."""
    return catalog.queries()[name](spark, dataset)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``query`` for the predefined queries."""
    parser = argparse.ArgumentParser(
        prog="kithlens", description="Social-network analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {"query": query, **catalog.jobs()}.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_option_kwargs(job, parameter),
                )
        if _is_streaming_job(job):
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all that have arrived"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def _is_streaming_job(job: Callable) -> bool:
    return job.__name__.startswith("stream_")


def _get_option_kwargs(job: Callable, parameter: inspect.Parameter) -> dict:
    if job is query and parameter.name == "name":
        return {
            "required": True,
            "choices": list(catalog.queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        }
    if parameter.annotation is DataFrame:
        return {"required": True, "metavar": "FOLDER"}
    if parameter.name.endswith("_files"):
        return {"required": True, "nargs": "+", "metavar": "PATH"}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is parameter.empty:
        return {"required": True, "type": value_type}
    return {
        "type": value_type,
        "default": parameter.default,
        "help": "default: %(default)r",
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.name == "spark":
            return spark
        value = getattr(args, parameter.name)
        if parameter.annotation is not DataFrame:
            return value
        if parameter.name == "access_lines":
            return read_line_stream(spark, value, args.files_per_batch)
        if _is_streaming_job(args.job) and parameter.name != "profiles":
            return read_table_stream(
                spark, value, LAYOUTS[parameter.name], args.files_per_batch
            )
        return spark.read.parquet(value).select(*LAYOUTS[parameter.name].fields)

    return args.job(
        *map(resolve_argument, inspect.signature(args.job).parameters.values())
    )
