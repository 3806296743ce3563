"""Scalability tests for shuffle, broadcast and materialization volume, on inputs just large enough to show growth."""

import random
from itertools import count, pairwise
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from kithlens.analytics.sessions import page_transitions, visit_sessions
from kithlens.approx.friends import approx_friend_reach
from kithlens.graph.cascades import page_cascades
from kithlens.graph.cores import core_numbers
from kithlens.graph.fame import CHECKPOINT_INTERVAL, fame_rank
from kithlens.graph.links import Adjacency
from kithlens.models.embeddings import person_embeddings
from kithlens.operators import groups
from kithlens.operators.ranking import explode_range
from kithlens.operators.skew import find_hot_keys, salted_aggregate
from kithlens.session import settings
from kithlens.storage import scratch
from tests import plain_graphs
from tests.networks import make_friendships_df, make_profiles_df
from tests.support import to_multiset, collect_multiset

pytestmark = pytest.mark.slow


class Exchange(NamedTuple):
    is_broadcast: bool
    rows: int
    size: int


def collect_exchange_metrics(df):
    """Execute a DataFrame's plan and return the row count and byte size of each shuffle and broadcast exchange."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    exchanges, stack = [], [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name, children, metrics = node.nodeName(), node.children(), node.metrics()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            num_rows, num_bytes = (
                metrics.apply(metric).value()
                for metric in ("shuffleRecordsWritten", "shuffleBytesWritten")
            )
            exchanges.append(Exchange(False, num_rows, num_bytes))
        elif name == "BroadcastExchange":
            exchanges.append(
                Exchange(
                    True,
                    *(
                        metrics.apply(metric).value()
                        for metric in ("numOutputRows", "dataSize")
                    ),
                )
            )
    return exchanges


@pytest.fixture
def moved(monkeypatch):
    """Record exchange metrics for every DataFrame written to scratch storage during a test."""

    def store_spy(df, path):
        exchanges.extend(collect_exchange_metrics(df))
        return original_store(df, path)

    exchanges, original_store = [], scratch._store
    monkeypatch.setattr(scratch, "_store", store_spy)
    return exchanges


def test_explode_range_output_is_not_broadcast_based_on_input_size(spark):
    ranks_df = explode_range(
        spark.range(100).selectExpr("id AS person_id", "2000L AS depth"),
        "depth",
        "rank",
    )
    joined_df = ranks_df.join(
        spark.range(1, 2001).selectExpr("id AS rank", "-id AS page_id"), "rank"
    )
    assert not any(
        exchange.is_broadcast for exchange in collect_exchange_metrics(joined_df)
    )
    assert joined_df.count() == 200_000


def test_salted_aggregate_matches_plain_group_by(spark, either_plan):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    aggregations = {"total": (F.sum, F.col("id") * 2), "last": (F.max, "id")}
    expected_df = df.groupBy("key").agg(F.sum(F.col("id") * 2), F.max("id"))
    assert collect_multiset(
        salted_aggregate(df, "key", aggregations, 5, find_hot_keys(df, "key"))
    ) == collect_multiset(expected_df)


def test_reach_through_hubs_is_accurate_without_shuffling_full_sketch_per_edge(
    spark, moved, either_plan
):
    rng, person_ids = random.Random(0), range(2, 8000)
    pairs = [
        (person, rng.choice(person_ids)) for person in person_ids for _ in range(6)
    ]
    pairs += [
        (person, hub)
        for hub, degree in enumerate((4000, 2500))
        for person in rng.sample(person_ids, degree)
    ]
    pairs += pairwise(range(7999, 8010))
    adjacency = plain_graphs.build_undirected_adjacency(pairs)
    rows = {
        row.person_id: row
        for row in approx_friend_reach(make_friendships_df(spark, pairs)).collect()
    }
    assert {person: row.neighbours for person, row in rows.items()} == {
        p: len(neighbours) for p, neighbours in adjacency.items()
    }
    for person in [*range(100), *range(7999, 8010)]:
        reachable = adjacency[person] | {person}
        for column in ("reach_2", "reach_3"):
            reachable = reachable.union(*(adjacency[other] for other in reachable))
            assert rows[person][column] == pytest.approx(len(reachable) - 1, rel=0.15)
    assert max(
        exchange.size for exchange in moved if not exchange.is_broadcast
    ) < 250 * sum(map(len, adjacency.values()))


@pytest.fixture
def long_log(spark, monkeypatch):
    """Return an access log of 6,000 visitors with ten accesses each, thirty times the per-task row limit."""
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 2000)
    columns = (
        "id AS access_id",
        "id div 10 AS by_who",
        "id % 9973 AS what_page",
        "id % 10 AS access_time",
    )
    return spark.range(60_000).selectExpr(*columns)


def sum_by_partition(df, column):
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return [total for _, total in by_partition.sum(column).collect()]


def test_sessionization_bounds_accesses_per_task(long_log):
    accesses_per_task = sum_by_partition(visit_sessions(long_log), "accesses")
    assert sum(accesses_per_task) == 60_000 and max(accesses_per_task) < 3000


def test_core_numbers_do_not_materialize_state_for_every_cascading_decrease(
    spark, monkeypatch
):
    def store_spy(df, path):
        state_write_flags.append("support" in df.columns)
        return original_store(df, path)

    state_write_flags = []
    original_store = scratch._store
    monkeypatch.setattr(scratch, "_store", store_spy)
    edges = [(person, person + offset) for person in range(60) for offset in (1, 2, 3)]
    assert dict(
        core_numbers(make_friendships_df(spark, edges)).collect()
    ) == plain_graphs.core_numbers(edges)
    assert sum(state_write_flags) < 16


def test_embeddings_shuffle_less_than_two_packed_vectors_per_edge(spark, moved):
    friendships_df = spark.range(200_000).selectExpr(
        "id % 10000 AS person_id", "pmod(xxhash64(id), 10000) AS friend_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            person_embeddings(friendships_df).filter("size(embedding) = 32").count()
            == 10_000
        )
    assert (
        sum(exchange.size for exchange in moved if not exchange.is_broadcast)
        < 2 * 128 * 400_000
    )


def test_page_transitions_are_bounded_per_task(long_log):
    transitions_per_task = sum_by_partition(page_transitions(long_log), "moves")
    assert sum(transitions_per_task) == 54_000 and max(transitions_per_task) < 3000


def test_fame_rank_stops_sending_messages_from_converged_vertices(spark, monkeypatch):
    def exchange_spy(graph, *args, **kwargs):
        messages_df = original_exchange(graph, *args, **kwargs)
        if next(step_counter) == CHECKPOINT_INTERVAL + 2:
            message_counts.append(messages_df.filter("NOT own").count())
        return messages_df

    message_counts = []
    step_counter = count()
    original_exchange = Adjacency.exchange
    monkeypatch.setattr(Adjacency, "exchange", exchange_spy)
    pairs = [*((follower, 0) for follower in range(2, 300)), (0, 1), (1, 0)]
    scores = dict(
        fame_rank(
            make_friendships_df(spark, pairs), make_profiles_df(spark, [(0, 1)])
        ).collect()
    )
    assert scores == pytest.approx(
        plain_graphs.page_ranks(pairs, plain_graphs.collect_person_ids(pairs, [0])),
        rel=0.01,
    )
    assert message_counts and message_counts[0] <= 2


def test_page_cascades_do_not_shuffle_unshared_pages_per_friendship(spark, moved):
    log_df = spark.range(10_000).selectExpr(
        "id div 10 AS by_who", "if(id % 10 = 0, -1, -2 - id) AS what_page", "id"
    )
    friendships_df = spark.range(20_000).selectExpr(
        "id AS friendship_id",
        "id div 20 AS person_id",
        "id div 20 - id % 20 - 1 AS friend_id",
    )
    times_df = friendships_df.selectExpr("friendship_id", "0L AS declared_time")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cascades_df = page_cascades(
            log_df.withColumnRenamed("id", "access_time"),
            friendships_df,
            times_df,
            within=5,
        )
    assert collect_multiset(cascades_df.groupBy("cascade_size").count()) == to_multiset(
        [(1, 10_000)]
    )
    assert max(exchange.rows for exchange in moved) < 40_000
