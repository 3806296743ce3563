"""Format the ten reports as text, with one ``key<TAB>value`` line per row."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.text import as_text, format_two_decimals


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def _format_owner() -> Column:
    description = _concat_parts(as_text("name"), " from ", as_text("nationality"))
    return F.when(F.col("has_profile"), description).otherwise("")


# Maps each report name to its key column and value formatter.
LINE_FORMATS: dict[str, tuple[str, Callable[[], Column]]] = {
    "users_by_nationality": (
        "nationality",
        lambda: _concat_parts(as_text("name"), ", ", as_text("hobby")),
    ),
    "top_pages": ("page_id", _format_owner),
    "top_pages_with_counts": (
        "page_id",
        lambda: _concat_parts(
            _format_owner(), " has ", as_text("accesses"), " accesses"
        ),
    ),
    "pages_by_country": ("country_code", lambda: as_text("page_count")),
    "friend_counts": (
        "name",
        lambda: _concat_parts("has ", as_text("friend_count"), " friends"),
    ),
    "repeat_visitors": (
        "person_id",
        lambda: _concat_parts(as_text("accesses"), ", ", as_text("distinct_pages")),
    ),
    "unvisited_friends": ("person_id", lambda: as_text("friend_id")),
    "inactive_users": (
        "person_id",
        lambda: _concat_parts(
            format_two_decimals("days_since_access"), " days since last access."
        ),
    ),
    "above_average_users": (
        "person_id",
        lambda: _concat_parts(
            "is famous and happy with ", as_text("friend_count"), " friends"
        ),
    ),
    "above_average_users_named": ("name", lambda: as_text("friend_count")),
}


def render_report(df: DataFrame, report_name: str) -> DataFrame:
    """Add ``report_line`` to an analysis result and drop ``has_profile``, which is only needed for formatting."""
    key_col, format_value = LINE_FORMATS[report_name]
    return df.withColumn(
        "report_line", _concat_parts(as_text(key_col), "\t", format_value())
    ).drop("has_profile")


def write_report(
    rendered: DataFrame, path: str, order: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write ``report_line`` as text files, globally sorted by ``order`` when read in file name order."""
    sorted_df = rendered.orderBy(*order) if order else rendered
    sorted_df.select("report_line").write.mode(mode).text(path)
