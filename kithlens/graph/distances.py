"""Single-source shortest paths over the undirected friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.degrees import in_degree
from kithlens.graph.links import Adjacency, symmetrize_arcs, declared_arcs, everyone
from kithlens.operators.ranking import top_k
from kithlens.operators.relational import union_all
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import RollingState, keeps_only_result, materialize

CHECKPOINT_INTERVAL = 4

# A BFS still running at this depth is following long paths, so switch to relaxation over shortcut edges.
LONG_SEARCH_DEPTH = 24


@keeps_only_result
def degrees_of_separation(
    friendships: DataFrame, profiles: DataFrame, centre: int | None = None
) -> DataFrame:
    """Return ``person_id, hops, via_id``: each person's distance to ``centre`` and smallest next-hop id.

    The centre defaults to the person with the highest in-degree. The search is breadth-first with no depth
    limit. Visited vertices leave the active set, so late iterations process only the few that remain.
    """
    graph = Adjacency.of_arcs(
        symmetrize_arcs(declared_arcs(friendships)), everyone(friendships, profiles)
    )
    default_centre = (
        top_k(in_degree(friendships), "friend_count", 1, "page_id")
        .select("page_id")
        .scalar()
    )
    is_centre = F.col("id") == (default_centre if centre is None else F.lit(centre))
    initial_distances = graph.lists.filter("part = 0").select(
        "id", F.when(is_centre, 0).alias("hops")
    )
    active = materialize(
        initial_distances.withColumn("via_id", F.lit(None).cast("bigint"))
    )

    visited_batches, depth = [], 0
    while not active.filter(f"hops = {depth}").isEmpty():
        if depth >= LONG_SEARCH_DEPTH:
            active = _relax_with_shortcuts(graph, active)
            break
        subgraph = graph.of(active) if depth else graph
        for _ in range(CHECKPOINT_INTERVAL):
            active = _expand_frontier(subgraph, active, depth)
            depth += 1
        checkpoint = materialize(active)
        visited_batches.append(checkpoint.filter(f"hops < {depth}"))
        active = checkpoint.filter(f"hops IS NULL OR hops = {depth}")
    return union_all([*visited_batches, active]).withColumnRenamed("id", "person_id")


def _expand_frontier(graph: Adjacency, active: DataFrame, depth: int) -> DataFrame:
    """Run one BFS step from the vertices at ``depth``."""
    already_visited = "bool_or(own AND hops IS NOT NULL)"
    return (
        graph.exchange(active, senders=f"hops = {depth}")
        .groupBy("id")
        .agg(
            F.expr("min(if(own, hops, hops + 1)) AS hops"),
            F.expr(
                f"if({already_visited}, min(if(own, via_id, null)), min(if(own, null, sender))) AS via_id"
            ),
        )
    )


def _relax_with_shortcuts(graph: Adjacency, active: DataFrame) -> DataFrame:
    """Complete the search by relaxing distances over shortcut edges until convergence."""
    self_loops = active.filter("hops IS NOT NULL").selectExpr(
        "id", "via_id", "id AS goal", "0 AS length"
    )
    shortcuts = _build_shortcuts(graph, active.filter("hops IS NULL")).union(self_loops)
    state = RollingState()
    distances = active.filter("hops IS NOT NULL")
    totals = None
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            candidate_paths = salted_join(
                shortcuts,
                distances.selectExpr("id AS goal", "hops"),
                "goal",
                hot=graph.hot,
            )
            shortest_paths = candidate_paths.groupBy("id").agg(
                F.expr("min(struct(hops + length AS hops, via_id)) AS best")
            )
            distances = shortest_paths.select("id", "best.*")
        distances = state.advance(distances)
        previous_totals = totals
        totals = distances.selectExpr("count(*)", "sum(hops)").first()
        if totals == previous_totals:
            return active.select("id").join(distances, "id", "left")


def _build_shortcuts(graph: Adjacency, unvisited: DataFrame) -> DataFrame:
    """Extend each arc through degree-2 vertices into a shortcut, returning ``id, via_id, goal, length``.

    Each iteration joins a shortcut to its continuation, doubling its length. While any path is unfinished,
    at least one shortcut completes per iteration. If none does, the rest lie on cycles and are dropped.
    """
    subgraph = graph.of(unvisited)
    degree_two_vertices = (
        subgraph.degrees().filter("degree = 2").selectExpr("id", "true AS from_passage")
    )
    shortcuts = subgraph.arcs().selectExpr(
        "id",
        "neighbour AS via_id",
        "neighbour AS goal",
        "id AS came_from",
        "1 AS length",
    )
    shortcuts = salted_join(shortcuts, degree_two_vertices, "id", "left", graph.hot)
    shortcuts = salted_join(
        shortcuts,
        degree_two_vertices.toDF("goal", "goes_on"),
        "goal",
        "left",
        graph.hot,
    )
    state, pending_count = RollingState(), None
    while True:
        shortcuts = state.advance(shortcuts)
        completed = shortcuts.filter("goes_on IS NULL")
        previous_count = pending_count
        pending_count = shortcuts.filter("goes_on").count()
        if pending_count in (0, previous_count):
            return completed.select("id", "via_id", "goal", "length")
        join_condition = F.expr("next.id = leap.goal AND next.via_id != leap.came_from")
        joined = (
            shortcuts.filter("goes_on")
            .alias("leap")
            .join(shortcuts.filter("from_passage").alias("next"), join_condition)
        )
        extended = joined.selectExpr(
            *(f"leap.{name}" for name in ("id", "via_id", "from_passage")),
            *(f"next.{name}" for name in ("goal", "came_from", "goes_on")),
            "leap.length + next.length AS length",
        )
        shortcuts = completed.unionByName(extended)
