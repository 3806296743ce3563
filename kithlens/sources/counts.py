"""Read and write intermediate counts, shared between jobs as directories of ``id<TAB>count`` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_counts(counts: DataFrame, path: str, mode: str = "error") -> None:
    """Write a two-column DataFrame of ids and counts as text, preserving row order."""
    _format_count_lines(counts).write.mode(mode).text(path)


def matches_saved_counts(path: str, counts: DataFrame) -> bool:
    """Return whether ``path`` contains exactly the lines ``write_counts`` would write, ignoring order."""
    saved_df = counts.sparkSession.read.text(path, recursiveFileLookup=True)
    expected_df = _format_count_lines(counts)
    return (
        saved_df.exceptAll(expected_df).union(expected_df.exceptAll(saved_df)).isEmpty()
    )


def _format_count_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat_ws("\t", *counts.columns))


def read_counts(
    spark: SparkSession,
    path: str | list[str],
    key_col: str = "id",
    count_col: str = "n",
) -> DataFrame:
    """Read saved counts. A malformed line fails the job, because skipping it would produce incorrect totals."""
    return spark.read.csv(
        path, schema=f"{key_col} bigint, {count_col} bigint", sep="\t", mode="FAILFAST"
    )
