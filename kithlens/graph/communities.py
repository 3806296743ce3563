"""Community detection by label propagation over reciprocal friendships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.aggregates import best_by
from kithlens.graph.links import Adjacency, symmetrize_arcs, linked_pairs
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import RollingState, keeps_only_result, materialize

CHECKPOINT_INTERVAL = 5


@keeps_only_result
def friend_communities(friendships: DataFrame, steps: int = 10) -> DataFrame:
    """Return ``person_id, community_id, community_size`` for each person with a reciprocal friendship.

    In each synchronous step, every vertex adopts the most frequent label among itself and its neighbours,
    with ties broken by the smallest label. Votes are pre-aggregated per label to limit skew at high-degree vertices.
    """
    reciprocal_edges = materialize(
        linked_pairs(friendships).filter("forth AND back").select("id", "neighbour")
    )
    graph = Adjacency.of_arcs(symmetrize_arcs(reciprocal_edges))
    state = RollingState()
    labels = graph.lists.filter("part = 0").selectExpr("id", "id AS community_id")
    for step in range(1, steps + 1):
        votes = graph.exchange(labels).groupBy("id", "community_id").count()
        labels = votes.groupBy("id").agg(
            best_by("community_id", "count").alias("community_id")
        )
        if step % CHECKPOINT_INTERVAL == 0 or step == steps:
            labels = state.advance(labels)
    community_sizes = labels.groupBy("community_id").agg(
        F.count("*").alias("community_size")
    )
    return salted_join(labels, community_sizes, "community_id").selectExpr(
        "id AS person_id", "community_id", "community_size"
    )
