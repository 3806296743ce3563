"""Input validation and output publishing shared by all report jobs.

A completed report folder contains the text output in ``part-*``, the same rows in typed form in
``_rows``, the rejected lines in ``_rejected``, and a ``_SUCCESS`` marker.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kithlens.operators.groups import Order
from kithlens.operators.relational import union_all
from kithlens.session import run_concurrently
from kithlens.sources.counts import matches_saved_counts, read_counts, write_counts
from kithlens.sources.layouts import Layout
from kithlens.sources.lines import Paths, read_lines
from kithlens.sources.records import select_accepted, parse_records, screen
from kithlens.sources.rejects import (
    fail_on_rejected,
    select_rejected_lines,
    write_rejected,
)
from kithlens.sources.report_text import render_report, write_report
from kithlens.sources.tally import tally
from kithlens.storage.folders import exists, mark_finished, publishing
from kithlens.storage.scratch import scratch_scope

ROWS_FOLDER = "_rows/table"

# Raw file paths, or the output of ``stage_lines`` when several reports share the parsed input.
ReportInput = Paths | DataFrame


class CountsFolder(NamedTuple):
    """Output location for a run's counts: either a staging directory or an existing folder."""

    path: str
    is_draft: bool


class ReportRun:
    """A single run of a report job. Create one with ``report_run``."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        draft: str,
        counts: CountsFolder | None,
        strict: bool,
    ):
        self._spark = spark
        self._output_path = output_path
        self._draft = draft
        self._counts = counts
        self._strict = strict
        self._rejected: list[DataFrame] = []
        self._schema = StructType()

    def parse(
        self, source: ReportInput, layout: Layout, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Return the input lines with the given fields parsed. Unparseable values are null."""
        if isinstance(source, DataFrame):
            return source
        return parse_records(read_lines(self._spark, source), layout, fields)

    def screen(
        self,
        source: ReportInput,
        layout: Layout,
        required: Sequence[str],
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Parse an input and validate its ``required`` fields. Pass the result to ``tally`` or ``rows``."""
        return screen(self.parse(source, layout, [*required, *also]), layout, required)

    def tally(
        self,
        lines: DataFrame,
        group_keys: Mapping[str, str],
        having: str = "true",
        **measures: Column,
    ) -> DataFrame:
        """Aggregate accepted lines by ``group_keys`` (``{column: field}``) and record the rejected lines."""
        totals_df, rejected_df = tally(lines, group_keys, measures, having)
        self._set_aside(rejected_df)
        return totals_df

    def rows(self, lines: DataFrame, *fields: str) -> DataFrame:
        """Select the given fields from accepted lines and record the rejected lines."""
        self._set_aside(select_rejected_lines(lines))
        return select_accepted(lines, *fields)

    def save_counts(self, counts: DataFrame) -> DataFrame:
        """Save counts as text in the run's counts folder and return the saved copy."""
        path, is_staging_dir = self._counts
        if is_staging_dir:
            write_counts(counts, path)
        elif matches_saved_counts(path, counts):
            mark_finished(self._spark, path)
        else:
            raise FileExistsError(f"{path} already exists")
        return read_counts(self._spark, path, *counts.columns)

    def write(self, df: DataFrame, report_name: str, order: Order = ()) -> None:
        """Write the report and the rejected lines."""
        rendered_df = render_report(df, report_name)
        self._schema = rendered_df.schema

        def write_rows_and_text() -> None:
            rendered_df.write.parquet(f"{self._draft}/{ROWS_FOLDER}")
            write_report(self._rows_in(self._draft), self._draft, order, mode="append")

        run_concurrently(
            self._spark,
            write_rows_and_text,
            lambda: write_rejected(union_all(self._rejected), self._draft),
        )

    def published_rows(self) -> DataFrame:
        """Read the rows of the published report."""
        return self._rows_in(self._output_path)

    def _rows_in(self, folder: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{folder}/{ROWS_FOLDER}")

    def _set_aside(self, rejected_df: DataFrame) -> None:
        if self._strict:
            fail_on_rejected(rejected_df)
        self._rejected.append(rejected_df)


@contextmanager
def report_run(
    spark: SparkSession, output_path: str, strict: bool, counts_path: str | None = None
) -> Iterator[ReportRun]:
    """Yield a ``ReportRun`` and, if the block succeeds, publish its counts followed by its report.

    A failure between the two steps leaves only the counts published. The next run reuses an existing
    counts folder if it exactly matches the recomputed counts, and fails on any other existing folder.
    """
    with scratch_scope(), ExitStack() as stack:
        staging_dir = stack.enter_context(publishing(spark, output_path))
        counts_folder = (
            CountsFolder(counts_path, is_draft=False) if counts_path else None
        )
        if counts_folder and not exists(spark, counts_folder.path):
            counts_folder = CountsFolder(
                stack.enter_context(publishing(spark, counts_folder.path)),
                is_draft=True,
            )
        yield ReportRun(spark, output_path, staging_dir, counts_folder, strict)


def read_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the typed rows of a published report, including ``report_line``."""
    return spark.read.parquet(f"{output_path}/{ROWS_FOLDER}")
