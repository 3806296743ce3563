"""Tests for joining visitor and page profiles to the access log: data movement and correctness across join strategies."""

import pytest
from pyspark.sql import functions as F

from kithlens import catalog
from kithlens.analytics import people
from kithlens.operators.sketches import approx_top_values
from kithlens.operators.skew import MIN_ROWS_OPTION
from kithlens.session import settings
from kithlens.sources.dataset import Dataset
from tests.networks import make_profiles_df, write_dataset
from tests.support import query_duckdb, to_multiset, collect_multiset
from tests.test_growth import collect_exchange_metrics

TINY_BROADCAST_THRESHOLD_OPTIONS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def assert_matches_reference_sql(spark, dataset_path):
    dataset = Dataset(spark, dataset_path)
    with settings(spark, {**TINY_BROADCAST_THRESHOLD_OPTIONS, MIN_ROWS_OPTION: "1"}):
        enriched = collect_multiset(
            people.enriched_access_log(dataset.access_log, dataset.profiles)
        )
    assert enriched == to_multiset(
        query_duckdb(dataset_path, catalog.sql_definitions()["enriched_access_log"])
    )


def test_accesses_to_popular_or_null_pages_are_shuffled_once(spark):
    log_df = spark.range(30_000).selectExpr(
        "id AS access_id", "id % 499 AS by_who", "nullif(id % 5, 0) AS what_page"
    )
    with settings(spark, TINY_BROADCAST_THRESHOLD_OPTIONS):
        exchanges = collect_exchange_metrics(
            people.enriched_access_log(
                log_df, make_profiles_df(spark, [(person, 1) for person in range(500)])
            )
        )
    assert (
        sum(exchange.rows for exchange in exchanges if not exchange.is_broadcast)
        < 33_000
    )


def test_broadcast_size_does_not_grow_with_input(spark, monkeypatch):
    monkeypatch.setattr(people, "POPULAR_PAGES", 10)
    log_df = spark.range(5000).selectExpr(
        "id AS access_id", "id % 499 AS by_who", "id % 500 AS what_page"
    )
    with settings(spark, TINY_BROADCAST_THRESHOLD_OPTIONS):
        exchanges = collect_exchange_metrics(
            people.enriched_access_log(
                log_df, make_profiles_df(spark, [(n % 500, 1) for n in range(1500)])
            )
        )
    assert max(exchange.rows for exchange in exchanges if exchange.is_broadcast) == 10


@pytest.mark.parametrize("popular_pages", [1, 2, 100])
def test_both_join_strategies_handle_nulls_duplicates_and_missing_profiles(
    spark, tmp_path, monkeypatch, popular_pages
):
    monkeypatch.setattr(people, "POPULAR_PAGES", popular_pages)
    # Synthetic profiles. The most visited page (9) has no profile; the second most visited (1) has several.
    base_profiles = [
        (1, None, "Aa"),
        (1, "Bo ", None),
        (1, "Bo ", "Zz"),
        (1, "al", "Aa"),
        (2, None, None),
        (3, "", ""),
    ]
    accesses = [
        (7, visitor, page, None, None)
        for visitor in (1, 2, 8, None)
        for page in (9, 9, 9, 1, 1, 2, 3, 8, None)
    ]
    profiles = [(*row, None, None) for row in base_profiles * 2]
    assert_matches_reference_sql(
        spark, write_dataset(tmp_path, profiles=profiles, access_log=accesses)
    )


def test_both_join_strategies_handle_edge_cases_with_salted_hot_visitors(
    spark, unruly_dataset, monkeypatch
):
    monkeypatch.setattr(people, "POPULAR_PAGES", 5)
    assert_matches_reference_sql(spark, unruly_dataset)


def test_finds_top_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 10 < 8, nullif(id % 4, 0), id) AS value"
    )
    assert collect_multiset(approx_top_values(df, F.col("value"), 3)) == to_multiset(
        [(1,), (2,), (3,)]
    )
