"""K-core decomposition of the friendship graph.

Each vertex holds an upper bound, initially its degree. Repeatedly replacing it with the h-index of its
neighbours' bounds converges to the core number (Montresor, De Pellegrini and Miorandi, 2013).

Degrees are sent along every edge once to build each vertex's ``support``: for each level up to its own
bound, the number of neighbours whose bound is at least that level. After that, only decreased bounds are
sent, and the counts are updated incrementally. The adjacency lists are materialized once and never rewritten.

Near convergence few bounds change, but each decrease triggers the next, and this tail grows with the graph.
A multi-hop lookahead follows these cascades using counts alone, so the vertex state is rarely rewritten.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.components import component_labels
from kithlens.graph.links import Adjacency
from kithlens.operators.screens import apply_bloom_filter
from kithlens.operators.skew import salted_join
from kithlens.storage.scratch import RollingState, keeps_only_result, materialize

# Updates that continue for this many iterations may be following long paths, which are then lowered in one step.
STALL_THRESHOLD = 16

# Enable lookahead, up to the hop limit, once at most this fraction of the vertices changes in an iteration.
LOW_ACTIVITY_RATIO = 0.1
MAX_LOOKAHEAD_HOPS = 16


@keeps_only_result
def core_numbers(friendships: DataFrame) -> DataFrame:
    """Return ``person_id, core_number``: the largest k such that the person is in a subgraph of minimum degree k."""
    graph = Adjacency.of_links(friendships)
    state = RollingState()
    lookahead_state = RollingState()
    people = state.advance(_init_core_bounds(graph))
    low_activity_threshold = LOW_ACTIVITY_RATIO * people.count()
    lookahead_hops = 1
    for iteration in count(1):
        updates = people.filter("bound < earlier").select("id", "earlier", "bound")
        update_count = updates.count()
        if not update_count:
            return people.selectExpr("id AS person_id", "bound AS core_number")
        if update_count <= low_activity_threshold:
            lookahead_hops = min(2 * lookahead_hops, MAX_LOOKAHEAD_HOPS)
            updates = lookahead_state.advance(
                _look_ahead_bound_updates(graph, people, lookahead_hops)
            )
            people = _apply_bound_updates(people, updates)
        people = _propagate_bound_updates(graph, people, updates)
        people = state.advance(
            people
            if iteration % STALL_THRESHOLD
            else _lower_unsupported_clusters(graph, people)
        )


def _init_core_bounds(graph: Adjacency) -> DataFrame:
    """Return the initial ``id, earlier, bound, support``. Counting neighbours by degree keeps a hub's array small."""
    degrees = materialize(graph.degrees())
    degree_counts = graph.send(degrees).groupBy("id", "degree").count()
    degree_histograms = degree_counts.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(degree, count)), false) AS heard")
    )
    h_index_expr = "aggregate(heard, 0L, (h, some) -> greatest(h, least(some.degree, h + some.count)))"
    support_expr = "level -> aggregate(heard, 0L, (total, some) -> total + if(some.degree >= level, some.count, 0))"
    bounds = degree_histograms.join(degrees, "id").selectExpr(
        "id", "degree AS earlier", f"int({h_index_expr}) AS bound", "heard"
    )
    return bounds.withColumn(
        "support", F.expr(f"transform(sequence(1, bound), {support_expr})")
    ).drop("heard")


def _propagate_bound_updates(
    graph: Adjacency, people: DataFrame, updates: DataFrame
) -> DataFrame:
    """Send the decreased bounds in ``updates`` to neighbours and recompute their support and bounds."""
    sender_graph = Adjacency(apply_bloom_filter(graph.lists, "id", updates), graph.hot)
    messages = sender_graph.send(updates).groupBy("id", "earlier", "bound").count()
    neighbour_updates = messages.groupBy("id").agg(
        F.expr("collect_list(struct(earlier, bound, count)) AS falls")
    )
    lost_support_expr = "aggregate(falls, 0L, (total, fall) -> total + if(below >= fall.bound AND below < fall.earlier, fall.count, 0))"
    remaining_support_expr = f"filter(transform(support, (had, below) -> had - {lost_support_expr}), (has, below) -> has > below)"
    updated = people.join(neighbour_updates, "id", "left").withColumn(
        "support", F.expr(f"if(falls IS NULL, support, {remaining_support_expr})")
    )
    return updated.selectExpr(
        "id", "bigint(bound) AS earlier", "size(support) AS bound", "support"
    )


def _look_ahead_bound_updates(
    graph: Adjacency, people: DataFrame, hops: int
) -> DataFrame:
    """Return ``id, earlier, bound`` for pending decreases and the same-level ones they trigger within ``hops`` hops.

    A vertex must drop a level once the number of neighbours leaving that level exceeds its slack. All hops
    run in a single query plan, which shuffles the adjacency lists once and then only the loss counts.
    """
    slack = people.selectExpr(
        "id", "earlier", "bound", "element_at(support, -1) - bound AS spare"
    )
    candidates = graph.with_lists(
        slack.filter("bound < earlier OR spare < bound").hint("merge")
    )

    def expand_decreases(vertices: DataFrame, decreased: DataFrame) -> DataFrame:
        losses = (
            decreased.selectExpr("explode(neighbours) AS id", "earlier")
            .groupBy("id", "earlier")
            .count()
        )
        with_losses = vertices.join(
            losses.hint("shuffle_hash"), ["id", "earlier"], "left"
        )
        return with_losses.filter("bound < earlier OR count > spare")

    decreased = candidates.filter("bound < earlier")
    for _ in range(hops - 1):
        decreased = expand_decreases(candidates, decreased)
    return expand_decreases(slack, decreased).selectExpr(
        "id", "earlier", "int(least(bound, earlier - 1)) AS bound"
    )


def _apply_bound_updates(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the new bounds in ``updates`` to the vertex state without propagating them to neighbours."""
    joined = people.join(updates.selectExpr("id", "bound AS lower"), "id", "left")
    lowered = joined.withColumn("bound", F.coalesce("lower", "bound"))
    return lowered.selectExpr(
        "id", "earlier", "bound", "slice(support, 1, bound) AS support"
    )


@keeps_only_result
def _lower_unsupported_clusters(graph: Adjacency, people: DataFrame) -> DataFrame:
    """Lower each connected cluster of same-level, zero-slack vertices as a whole once any member has decreased."""
    people = materialize(people)
    candidates = people.filter("bound < earlier OR element_at(support, -1) = bound")
    members = candidates.selectExpr("id", "earlier AS level")
    arcs = graph.with_lists(members).selectExpr(
        "id AS neighbour", "level", "explode(neighbours) AS id"
    )
    clusters = materialize(
        component_labels(
            salted_join(arcs, members, "id", "left_semi", graph.hot, ["level"])
        )
    )
    affected_labels = (
        clusters.join(candidates.filter("bound < earlier"), "id", "left_semi")
        .select("label")
        .distinct()
    )
    joined = people.join(
        salted_join(clusters, affected_labels, "label", "left_semi"), "id", "left"
    )
    lowered = joined.withColumn(
        "bound", F.expr("bound - int(label IS NOT NULL AND bound = earlier)")
    )
    return lowered.selectExpr(
        "id", "earlier", "bound", "slice(support, 1, bound) AS support"
    )
