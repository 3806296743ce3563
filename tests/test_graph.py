"""Tests comparing the graph algorithms with plain Python reference implementations."""

import inspect
import random
from itertools import pairwise

import pytest

from kithlens.graph import suggestions
from kithlens.graph.cascades import page_cascades
from kithlens.graph.communities import friend_communities
from kithlens.graph.components import connected_groups, strongly_connected_groups
from kithlens.graph.cores import core_numbers
from kithlens.graph.distances import degrees_of_separation
from kithlens.graph.fame import fame_rank
from kithlens.graph.links import Adjacency
from kithlens.graph.suggestions import friend_suggestions
from kithlens.graph.triangles import clustering_coefficients
from kithlens.storage.scratch import materialize
from tests import plain_graphs
from tests.networks import make_access_log_df, make_friendships_df, make_profiles_df
from tests.support import to_multiset, collect_multiset

pytestmark = pytest.mark.slow

ISOLATED_PERSON_ID = 900


@pytest.fixture(params=[1, 2], ids=["plain", "as_if_large"])
def pairs(request, monkeypatch):
    """Return an edge-case graph. The second variant forces large-data plans and splits long adjacency lists."""
    if request.param == 2:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(Adjacency, "PART_SIZE", 6)
    return plain_graphs.make_edge_case_pairs(request.param)


@pytest.fixture
def profiles(spark):
    return make_profiles_df(spark, [(ISOLATED_PERSON_ID, 1), (ISOLATED_PERSON_ID, 2)])


@pytest.fixture
def two_way_star(spark):
    """Return a star graph of 100,000 people with reciprocal edges to person 0, giving ten billion two-hop paths."""
    return spark.range(1, 100_001).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (person_id, friend_id)"
    )


def all_person_ids(pairs):
    return plain_graphs.collect_person_ids(pairs, [ISOLATED_PERSON_ID])


def test_connected_groups(spark, pairs, profiles):
    expected = plain_graphs.connected_components(
        plain_graphs.build_undirected_adjacency(pairs), all_person_ids(pairs)
    )
    assert collect_multiset(
        connected_groups(make_friendships_df(spark, pairs), profiles)
    ) == to_multiset(expected)


def test_strongly_connected_groups(spark, pairs, profiles):
    expected = plain_graphs.connected_components(
        plain_graphs.declared(pairs), all_person_ids(pairs)
    )
    assert collect_multiset(
        strongly_connected_groups(make_friendships_df(spark, pairs), profiles)
    ) == to_multiset(expected)


def test_long_chain_is_single_component(spark, profiles):
    components_df = connected_groups(
        make_friendships_df(spark, pairwise(range(5000))), profiles
    )
    assert collect_multiset(
        components_df.groupBy("group_id", "group_size").count()
    ) == to_multiset([(0, 5000, 5000)])


def test_strongly_connected_component_includes_long_cycle_but_not_tail(spark, profiles):
    components_df = strongly_connected_groups(
        make_friendships_df(spark, [*pairwise(range(320)), (299, 0)]), profiles
    )
    assert collect_multiset(components_df.groupBy("group_size").count()) == to_multiset(
        [(300, 300), (1, 21)]
    )


def test_fame_rank_matches_pagerank_within_tolerance(spark, pairs, profiles):
    scores = dict(fame_rank(make_friendships_df(spark, pairs), profiles).collect())
    assert scores == pytest.approx(
        plain_graphs.page_ranks(pairs, all_person_ids(pairs)), rel=0.01
    )


def test_degrees_of_separation(spark, pairs, profiles):
    centre = plain_graphs.most_frequent(
        friend for _, friend in pairs if friend is not None
    )
    expected = plain_graphs.shortest_paths(pairs, all_person_ids(pairs), centre)
    assert collect_multiset(
        degrees_of_separation(make_friendships_df(spark, pairs), profiles)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("few_pairs", "expected"),
    [
        ([(1, None)], [(1, None, None)]),
        ([(None, 3), (3, 3), (1, 2)], [(1, None, None), (2, None, None), (3, 0, None)]),
    ],
    ids=["no centre", "centre without links"],
)
def test_others_are_unreachable_from_missing_or_isolated_centre(
    spark, profiles, few_pairs, expected
):
    result_df = degrees_of_separation(make_friendships_df(spark, few_pairs), profiles)
    assert collect_multiset(result_df) == to_multiset(
        [*expected, (ISOLATED_PERSON_ID, None, None)]
    )


def test_core_numbers(spark, pairs):
    assert dict(
        core_numbers(make_friendships_df(spark, pairs)).collect()
    ) == plain_graphs.core_numbers(pairs)


def make_long_chain_graph():
    """Build a small clique with a tail, cycle, detour and branch of hundreds of edges each, plus a disconnected cycle."""
    ids = random.Random(0).sample(range(1000, 9000), 3000)
    clique = [(a, b) for a in range(6) for b in range(a)]
    tail = [1, *ids[:900]]
    branch = [ids[400], *ids[900:1300]]
    cycle = [2, *ids[1300:1901], 2]
    detour = [3, *ids[1901:2500], ids[1500]]
    disconnected_cycle = [*ids[2500:], ids[2500]]
    return [
        *clique,
        *(
            pair
            for path in (tail, branch, cycle, detour, disconnected_cycle)
            for pair in pairwise(path)
        ),
    ]


def test_distances_along_long_chains(spark, profiles):
    edges = make_long_chain_graph()
    expected = plain_graphs.shortest_paths(edges, all_person_ids(edges), centre=4)
    assert collect_multiset(
        degrees_of_separation(make_friendships_df(spark, edges), profiles, centre=4)
    ) == to_multiset(expected)


def test_core_numbers_along_long_chains(spark):
    edges = make_long_chain_graph()
    assert dict(
        core_numbers(make_friendships_df(spark, edges)).collect()
    ) == plain_graphs.core_numbers(edges)


def test_friend_communities(spark, pairs):
    assert collect_multiset(
        friend_communities(make_friendships_df(spark, pairs))
    ) == to_multiset(plain_graphs.detect_communities(pairs))


@pytest.mark.parametrize(
    "hub_chains", [10**9, 500, 12], ids=["no hub", "one hub", "many hubs"]
)
def test_friend_suggestions_are_independent_of_hub_threshold(
    spark, pairs, monkeypatch, hub_chains
):
    monkeypatch.setattr(suggestions, "HUB_FRIENDS", 2)
    monkeypatch.setattr(suggestions, "HUB_CHAINS", hub_chains)
    result_df = friend_suggestions(make_friendships_df(spark, pairs), k=4)
    assert collect_multiset(result_df) == to_multiset(
        plain_graphs.suggest_friends(pairs, k=4)
    )


def test_friend_suggestions_are_not_quadratic_in_hub_degree(two_way_star):
    candidate_counts_df = (
        friend_suggestions(two_way_star, k=2).groupBy("candidate_id").count()
    )
    assert collect_multiset(candidate_counts_df) == to_multiset(
        [(1, 99_999), (2, 99_999), (3, 2)]
    )


def test_friend_suggestions_scale_linearly_with_many_hubs(spark, monkeypatch):
    def count_materialized_rows(num_people):
        pairs_df = spark.range(100, 100 + num_people).selectExpr(
            "id", "explode(sequence(0L, 19L)) AS hub"
        )
        friendships_df = pairs_df.selectExpr(
            "hub AS person_id", "id AS friend_id"
        ).union(pairs_df.filter("hash(id, hub) > 0"))
        materialized_dfs.clear()
        job = inspect.unwrap(friend_suggestions)
        assert (
            job(friendships_df, k=2).filter("person_id >= 100").count()
            == 2 * num_people
        )
        return sum(df.count() for df in materialized_dfs)

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(suggestions, "materialize", materialize_spy)
    assert count_materialized_rows(8000) < 2.1 * count_materialized_rows(4000)


def test_long_cascade_is_traced_to_origin(spark):
    friendships_df = make_friendships_df(
        spark, [(person + 1, person) for person in range(300)]
    )
    log_df = make_access_log_df(
        spark, [(person, -1, 100 * person) for person in range(301)]
    )
    cascades_df = page_cascades(
        log_df,
        friendships_df,
        friendships_df.selectExpr("friendship_id", "0L AS declared_time"),
    )
    assert collect_multiset(cascades_df) == to_multiset(
        (-1, n, 100 * n, n - 1 if n else None, 0, n, 301) for n in range(301)
    )


def test_triangle_counting_is_not_quadratic_in_hub_degree(spark, two_way_star):
    friendships_df = two_way_star.union(
        spark.createDataFrame([(1, 2), (2, 3)], two_way_star.schema)
    )
    triangles_df = (
        clustering_coefficients(friendships_df)
        .filter("triangles > 0")
        .drop("coefficient")
    )
    assert collect_multiset(triangles_df) == to_multiset(
        [(0, 100_000, 2), (1, 2, 1), (2, 3, 2), (3, 2, 1)]
    )
