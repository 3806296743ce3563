"""Shared test helpers for collecting and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb

from kithlens.operators.skew import MIN_ROWS_OPTION
from kithlens.sources.dataset import TABLE_NAMES

# Session options that force large-data plans on small tables: salt every hot key and disable auto-broadcast joins.
LARGE_DATA_OPTIONS = {
    MIN_ROWS_OPTION: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_multiset(df):
    """Collect a DataFrame's rows into a multiset of tuples."""
    return to_multiset(df.collect())


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to twelve significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(dataset):
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{dataset}/{name}.parquet'"
        )
    return connection


def query_duckdb(dataset, sql):
    """Run a SQL query against the dataset in DuckDB and return all rows."""
    return connect_duckdb(dataset).execute(sql).fetchall()


def read_text_lines(directory):
    """Read the lines of all part files in a directory, in file name order."""
    text = "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(directory).glob("part-*"))
    )
    return text.split("\n")[:-1]


def make_fail_once(func, on_call=1):
    """Wrap ``func`` so that call number ``on_call`` raises ``OSError``, simulating a process crash."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == on_call:
            raise OSError("stopped for the test")
        return func(*args, **kwargs)

    return wrapper
