"""Jobs that export results derived from the typed tables for downstream systems."""

from functools import partial

from pyspark.sql import DataFrame

from kithlens import defaults
from kithlens.analytics.degrees import in_degree
from kithlens.analytics.people import person_summary
from kithlens.operators.ranking import (
    key_sort_column,
    sort_by_key,
    add_global_row_number,
)
from kithlens.session import run_concurrently
from kithlens.sources.counts import write_counts
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import keeps_only_result, materialize
from kithlens.storage.tables import read_replaced_table, replace_table


@keeps_only_result
def write_sorted_counts(
    friendships: DataFrame, numeric_path: str, text_path: str
) -> DataFrame:
    """Write each id's friendship in-degree to two outputs, sorted by id numerically and lexicographically.

    Concatenating part files in name order yields the sorted list. Returns each count with its position in both orders.
    """
    spark = friendships.sparkSession
    with publishing(spark, numeric_path) as numeric_staging_dir, publishing(
        spark, text_path
    ) as text_staging_dir:
        counts_df = materialize(in_degree(friendships))

        def add_sort_positions() -> DataFrame:
            numeric_ranked_df = add_global_row_number(
                counts_df, [key_sort_column("page_id")], "numeric_position"
            )
            return add_global_row_number(
                numeric_ranked_df,
                [key_sort_column("page_id", as_text=True)],
                "text_position",
            )

        ranked_df, *_ = run_concurrently(
            spark,
            add_sort_positions,
            partial(
                write_counts, sort_by_key(counts_df, "page_id"), numeric_staging_dir
            ),
            partial(
                write_counts,
                sort_by_key(counts_df, "page_id", as_text=True),
                text_staging_dir,
            ),
        )
    return ranked_df


def write_person_summary(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    table_path: str,
    now: int = defaults.NOW,
    days: float = defaults.IDLE_DAYS,
) -> DataFrame:
    """Overwrite the person summary table and return its new contents."""
    replace_table(
        person_summary(profiles, friendships, access_log, now, days), table_path
    )
    return read_replaced_table(profiles.sparkSession, table_path)
