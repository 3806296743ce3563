"""Relational helpers shared by several analyses."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where ``column`` equals ``value``. String comparison is case- and whitespace-sensitive."""
    return df.filter(F.col(column) == value)


def count_by(df: DataFrame, column: str, key_col: str, count_col: str) -> DataFrame:
    """Count rows per non-null value of ``column``, naming the output columns ``key_col`` and ``count_col``."""
    return (
        df.filter(F.isnotnull(column)).groupBy(column).count().toDF(key_col, count_col)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def add_scalar_columns(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, as scalar subqueries."""
    return df.withColumns(
        {name: scalars_df.select(name).scalar() for name in scalars_df.columns}
    )


def except_distinct_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``, matching columns by position.

    Uses a single aggregation instead of an anti join, so both sides are deduplicated map-side and
    no sort is needed.
    """
    columns = left.columns
    combined = left.withColumn("_excluded", F.lit(False)).union(
        right.withColumn("_excluded", F.lit(True))
    )
    flagged = combined.groupBy(*columns).agg(F.max("_excluded").alias("_excluded"))
    return flagged.filter("NOT _excluded").select(*columns)
