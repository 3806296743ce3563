"""Profile queries, and lookups that enrich other tables with profile attributes.

An id may have several profile rows, and no column indicates which is newer. Lookups therefore deduplicate
first, always keeping the smallest values, so that joins never fan out or depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.functions.aggregates import smallest_row
from kithlens.functions.text import normalize_label
from kithlens.operators.relational import filter_equals
from kithlens.operators.skew import HotKeys, salted_join

PROFILE_VALUES = ("name", "nationality", "country_code", "hobby")


def users_by_nationality(
    profiles: DataFrame, nationality: str = defaults.NATIONALITY
) -> DataFrame:
    """Return ``nationality, name, hobby`` for every profile row that exactly matches ``nationality``."""
    return filter_equals(profiles, "nationality", nationality).select(
        "nationality", "name", "hobby"
    )


def pages_by_country(profiles: DataFrame) -> DataFrame:
    """Return ``country_code, page_count``: the number of profile rows per country code."""
    return profiles.groupBy("country_code").agg(F.count("*").alias("page_count"))


def one_profile_per_id(profiles: DataFrame) -> DataFrame:
    """Deduplicate to each id's smallest profile row, adding its ``row_count`` and number of distinct ``versions``."""
    versions = profiles.groupBy("page_id", *PROFILE_VALUES).count()
    deduplicated = versions.groupBy("page_id").agg(
        smallest_row(*PROFILE_VALUES).alias("row"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select(
        "page_id", *(f"row.{name}" for name in PROFILE_VALUES), "row_count", "versions"
    )


def identities(
    profiles: DataFrame, key_col: str = "page_id", prefix: str = ""
) -> DataFrame:
    """Build a lookup from ``key_col`` to ``name`` and ``nationality``, both taken from the same profile row."""
    deduplicated = profiles.groupBy("page_id").agg(
        smallest_row("name", "nationality").alias("row")
    )
    return deduplicated.select("page_id", "row.name", "row.nationality").toDF(
        key_col, f"{prefix}name", f"{prefix}nationality"
    )


def names(profiles: DataFrame, key_col: str = "page_id") -> DataFrame:
    """Build a lookup from ``key_col`` to the person's smallest non-null ``name``."""
    return profiles.groupBy("page_id").agg(F.min("name")).toDF(key_col, "name")


def with_names(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``name`` (null without a profile) after ``person_id`` in a DataFrame with one row per person."""
    joined = people.join(names(profiles, "person_id"), "person_id", "left")
    return joined.select("person_id", "name", *people.drop("person_id").columns)


def countries(
    profiles: DataFrame, key_col: str = "page_id", value_col: str = "country_code"
) -> DataFrame:
    """Build a lookup from ``key_col`` to the person's smallest non-null country code."""
    return (
        profiles.groupBy("page_id").agg(F.min("country_code")).toDF(key_col, value_col)
    )


def profiles_in(profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all profile rows whose id appears in ``ids``, a single-column DataFrame."""
    return salted_join(profiles, ids.toDF("page_id").distinct(), "page_id", "left_semi")


def attach_profiles(
    df: DataFrame,
    profiles: DataFrame,
    join_key: str,
    prefix: str = "",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the name and nationality of the person in column ``join_key``; both are null if no profile matches."""
    joined = salted_join(
        df, identities(profiles, join_key, prefix), join_key, "left", hot
    )
    return joined.select(*df.columns, f"{prefix}name", f"{prefix}nationality")


def join_counts(lookup: DataFrame, counts: DataFrame) -> DataFrame:
    """Full outer join two DataFrames that are unique on ``page_id``, filling missing counts with 0."""
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0)) for name in counts.columns if name != "page_id"
    }
    return lookup.join(counts, "page_id", "full").withColumns(zero_filled_cols)


def nationality_hobby_totals(profiles: DataFrame) -> DataFrame:
    """Count profile rows and distinct people over a cube of normalized nationality and hobby. Nulls mark totals."""
    labels = (
        normalize_label("nationality").alias("nationality"),
        normalize_label("hobby").alias("hobby"),
    )
    return (
        profiles.select("page_id", *labels)
        .cube("nationality", "hobby")
        .agg(
            F.count("*").alias("page_count"),
            F.count_distinct("page_id").alias("people"),
        )
        .unionByName(_grand_total_if_empty(profiles), allowMissingColumns=True)
    )


def _grand_total_if_empty(profiles: DataFrame) -> DataFrame:
    """Return a zero grand-total row if ``profiles`` is empty, since ``cube`` omits it for empty input."""
    total = profiles.agg(F.count("*").alias("page_count")).filter("page_count = 0")
    return total.withColumn("people", F.col("page_count"))
