"""Tests that approximate queries stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from kithlens.approx import audiences, friends, queries
from tests import plain_graphs
from tests.networks import make_access_log_df
from tests.support import query_duckdb, to_multiset, collect_multiset


@pytest.fixture(params=["medium_dataset", "unruly_dataset"])
def dataset(request):
    if request.param == "unruly_dataset":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def read_friendship_pairs(dataset):
    return query_duckdb(dataset, "SELECT person_id, friend_id FROM friendships")


def test_page_audience(spark, dataset):
    sql = "SELECT what_page, count(*), count(DISTINCT by_who) FROM access_log WHERE by_who IS NOT NULL GROUP BY 1"
    exact = {
        page: (accesses, visitors)
        for page, accesses, visitors in query_duckdb(dataset, sql)
        if page is not None
    }
    rows = queries.approx_page_audience(spark, dataset).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (page, counts[0]) for page, counts in exact.items()
    )
    assert all(
        is_within_tolerance(estimate, exact[page][1], 0.05, 1)
        for page, _, estimate in rows
    )


def test_rolling_active_users(spark, dataset):
    visitors_by_day = {}
    for person, time in query_duckdb(
        dataset, "SELECT by_who, access_time FROM access_log"
    ):
        if person is not None and time is not None:
            visitors_by_day.setdefault(time // 86400, set()).add(person)
    rows = queries.approx_rolling_active_users(spark, dataset).collect()
    assert sorted(row.access_day for row in rows) == sorted(visitors_by_day)
    for day, daily_users, rolling_users in rows:
        assert is_within_tolerance(daily_users, len(visitors_by_day[day]), 0.05, 2)
        assert is_within_tolerance(
            rolling_users,
            len(set().union(*(visitors_by_day.get(day - lag, ()) for lag in range(5)))),
            0.05,
            2,
        )


def test_daily_summaries_handle_late_and_duplicate_rows(spark, tmp_path):
    for accesses in ([(1, 0, 0), (2, 0, 86400)], [(1, 0, 0), (3, 0, 5)]):
        audiences.save_daily_visitors(
            make_access_log_df(spark, accesses), str(tmp_path)
        )
    assert collect_multiset(
        audiences.approx_rolling_active_users(spark, str(tmp_path))
    ) == to_multiset([(0, 2, 2), (1, 1, 3)])


def assert_heavy_pages(estimates, exact):
    total = sum(exact.values())
    assert {
        page for page, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(exact[page] >= 0.001 * total for page in estimates)
    assert all(
        abs(estimate - exact[page]) <= 0.001 * total
        for page, estimate in estimates.items()
    )


def test_heavy_pages(spark, dataset):
    exact = dict(
        query_duckdb(
            dataset,
            "SELECT what_page, count(*) FROM access_log WHERE what_page IS NOT NULL GROUP BY 1",
        )
    )
    assert_heavy_pages(
        dict(queries.approx_heavy_pages(spark, dataset).collect()), exact
    )


@pytest.mark.parametrize(
    "heavy_rows", ["id < 2000", "id % 100 = 0"], ids=["all first", "spread thin"]
)
def test_finds_borderline_heavy_hitters_in_high_cardinality_log(spark, heavy_rows):
    log_df = spark.range(200_000, numPartitions=3).selectExpr(
        f"if({heavy_rows}, -1 - (id div 100) % 5, id) AS what_page"
    )
    estimates = dict(audiences.approx_heavy_pages(log_df).collect())
    assert len(estimates) == 5
    assert_heavy_pages(estimates, dict(log_df.groupBy("what_page").count().collect()))


def test_activity_quantiles(spark, dataset):
    sql_by_metric = {
        "out_degree": "SELECT count(*) FROM friendships WHERE person_id IS NOT NULL GROUP BY person_id",
        "in_degree": "SELECT count(*) FROM friendships WHERE friend_id IS NOT NULL GROUP BY friend_id",
        "accesses": "SELECT count(*) FROM access_log WHERE by_who IS NOT NULL GROUP BY by_who",
        "idle_seconds": """SELECT 1000000 - greatest(max(access_time), 0) FROM access_log
                           WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY by_who""",
    }
    values = {
        metric: sorted(value for (value,) in query_duckdb(dataset, sql))
        for metric, sql in sql_by_metric.items()
    }
    rows = queries.approx_activity_quantiles(spark, dataset).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (metric, p) for metric in sql_by_metric for p in (10, 25, 50, 75, 90, 99)
    )
    for metric, percentile, population, estimate in rows:
        ranks = range(
            bisect_left(values[metric], estimate) + 1,
            bisect_right(values[metric], estimate) + 1,
        )
        assert population == len(values[metric])
        assert any(
            abs(rank - percentile / 100 * population) <= 0.002 * population + 1
            for rank in ranks
        )


def test_audience_overlap(spark, dataset):
    sql = """SELECT what_page, list(DISTINCT by_who) FROM access_log WHERE what_page IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8"""
    audience = {
        page: set(visitors) - {None} for page, visitors in query_duckdb(dataset, sql)
    }
    rows = queries.approx_audience_overlap(spark, dataset).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        combinations(sorted(audience), 2)
    )
    for a, b, intersection_size, union_size in rows:
        tolerance = 0.03 * len(audience[a] | audience[b]) + 1
        assert abs(intersection_size - len(audience[a] & audience[b])) <= tolerance
        assert abs(union_size - len(audience[a] | audience[b])) <= tolerance


def test_audience_overlap_includes_top_pages_with_only_null_visitors(spark):
    log_df = make_access_log_df(spark, [(None, 1, 0), (None, 2, 0), (5, 3, 0)])
    assert collect_multiset(audiences.approx_audience_overlap(log_df)) == to_multiset(
        [(1, 2, 0, 0), (1, 3, 0, 1), (2, 3, 0, 1)]
    )


def test_friend_reach(spark, dataset):
    adjacency = plain_graphs.build_undirected_adjacency(read_friendship_pairs(dataset))
    rows = queries.approx_friend_reach(spark, dataset).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (person, len(neighbours)) for person, neighbours in adjacency.items()
    )
    reachable = {
        person: neighbours | {person} for person, neighbours in adjacency.items()
    }
    for column in ("reach_2", "reach_3"):
        reachable = {
            person: reachable[person].union(
                *(reachable[neighbour] for neighbour in adjacency[person])
            )
            for person in adjacency
        }
        pairs = [(row[column], len(reachable[row.person_id]) - 1) for row in rows]
        assert sum(is_within_tolerance(*pair, 0.15, 2) for pair in pairs) >= 0.9 * len(
            pairs
        )
        assert all(is_within_tolerance(*pair, 0.5, 5) for pair in pairs)


def test_similar_friend_lists(spark, dataset):
    adjacency = {
        person: ids
        for person, ids in plain_graphs.declared(read_friendship_pairs(dataset)).items()
        if len(ids) >= 10
    }
    pairs = (
        (a, b, len(adjacency[a] & adjacency[b]) / len(adjacency[a] | adjacency[b]))
        for a, b in combinations(sorted(adjacency), 2)
    )
    assert collect_multiset(
        queries.approx_similar_friend_lists(spark, dataset)
    ) == to_multiset(pair for pair in pairs if pair[2] >= 0.5)


def test_unvisited_friends(spark, dataset):
    visited = set(query_duckdb(dataset, "SELECT by_who, what_page FROM access_log"))
    exact = to_multiset(
        {pair for pair in read_friendship_pairs(dataset) if None not in pair} - visited
    )
    actual = collect_multiset(queries.approx_unvisited_friends(spark, dataset))
    assert actual <= exact
    assert len(exact - actual) <= math.ceil(0.01 * len(exact))


def test_finds_all_unvisited_friends_in_large_log(spark):
    log_df = spark.range(1_000_000).selectExpr(
        "id % 1000 AS by_who", "id div 1000 AS what_page"
    )
    friendships_df = spark.range(950_000, 1_050_000).selectExpr(
        "id % 1000 AS person_id", "id div 1000 AS friend_id"
    )
    min_friend_id, row_count = (
        friends.approx_unvisited_friends(friendships_df, log_df)
        .selectExpr("min(friend_id)", "count(*)")
        .first()
    )
    assert min_friend_id == 1000
    assert row_count == 50_000
