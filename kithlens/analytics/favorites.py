"""Favorite pages, defined as pages that a person visited more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.activity import visits
from kithlens.operators.groups import GroupScanner, apply_per_group
from kithlens.operators.set_joins import JACCARD_INDEX, overlapping_sets


def _select_page_visits(access_log: DataFrame) -> DataFrame:
    return visits(access_log, "person_id", "page_id").select("person_id", "page_id")


def favorite_pages(access_log: DataFrame) -> DataFrame:
    """Return each person's favorite pages with their rank (``place``) and ``share`` of that person's accesses."""

    def rank_favorites(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        counts = df.groupBy("person_id", "page_id").agg(F.count("*").alias("accesses"))
        favorites = scanner.total(counts, "all_accesses", F.col("accesses")).filter(
            "accesses > 1"
        )
        ranked = scanner.place(favorites, [F.desc("accesses"), "page_id"], "place")
        return ranked.selectExpr(
            "person_id",
            "page_id",
            "accesses",
            "int(place) AS place",
            "accesses / all_accesses AS share",
        )

    return apply_per_group(_select_page_visits(access_log), "person_id", rank_favorites)


def shared_favorites(access_log: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return page pairs sharing at least ``min_shared`` repeat visitors, and the Jaccard index of those visitor sets."""
    favorites = (
        _select_page_visits(access_log)
        .groupBy("page_id", "person_id")
        .count()
        .filter("count > 1")
    )
    pairs = overlapping_sets(
        favorites.selectExpr("page_id AS set_id", "person_id AS member"), min_shared
    )
    return pairs.selectExpr(
        "set_a AS page_a",
        "set_b AS page_b",
        "overlap AS shared_fans",
        f"{JACCARD_INDEX} AS similarity",
    )
