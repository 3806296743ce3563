"""Weakly and strongly connected components of the friendship graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.aggregates import best_by
from kithlens.graph.links import symmetrize_arcs, declared_arcs, everyone, linked_pairs
from kithlens.operators.relational import union_all
from kithlens.operators.skew import HotKeys, find_hot_ids, find_hot_keys, salted_join
from kithlens.storage.scratch import RollingState, keeps_only_result, materialize

MIN_ID = -(2**63)
POINTER_HOPS = 4
CHECKPOINT_INTERVAL = 4


@keeps_only_result
def connected_groups(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each person's weakly connected component as ``person_id, group_id, group_size``."""
    return _labels_to_groups(
        _assign_labels(
            everyone(friendships, profiles),
            component_labels(declared_arcs(friendships)),
        )
    )


@keeps_only_result
def strongly_connected_groups(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each person's strongly connected component as ``person_id, group_id, group_size``.

    The endpoints of a reciprocal edge always share a component, so those edges are contracted first.
    This is cheap and leaves a small, shallow graph in which to search for longer cycles.
    """
    edges = materialize(linked_pairs(friendships))
    reciprocal_labels = materialize(
        component_labels(edges.filter("forth AND back").select("id", "neighbour"))
    )
    one_way_arcs = edges.filter("forth != back").selectExpr(
        "if(forth, id, neighbour)", "if(forth, neighbour, id)"
    )
    contracted_arcs = _contract_arcs(
        one_way_arcs.toDF("id", "neighbour"),
        reciprocal_labels,
        find_hot_ids(edges, "id", "neighbour"),
    )
    largest_component_hash = (
        reciprocal_labels.groupBy("label")
        .count()
        .agg(F.xxhash64(best_by("label", "count")))
        .first()[0]
    )

    def permute_ids(column: str) -> Column:
        """Permute ids pseudorandomly so the largest component sorts first. The hash is bijective on 64-bit integers."""
        return (
            F.xxhash64(column)
            .bitwiseXOR(F.lit(largest_component_hash ^ MIN_ID))
            .alias(column)
        )

    scc_labels = _compute_scc_labels(
        contracted_arcs.select(permute_ids("id"), permute_ids("neighbour")).distinct()
    )
    vertex_labels = materialize(
        _assign_labels(everyone(friendships, profiles), reciprocal_labels).select(
            "id", permute_ids("label")
        )
    )
    return _labels_to_groups(
        _compose_labels(
            vertex_labels, scc_labels, find_hot_keys(vertex_labels, "label")
        )
    )


def component_labels(arcs: DataFrame) -> DataFrame:
    """Return ``id, label`` for every endpoint of ``arcs``, with one label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is merged into a nearby
    leader chosen by hash, and the graph is rebuilt on the leaders. It shrinks by a constant factor per
    iteration, so even a long path takes a logarithmic number of iterations.
    """
    state = RollingState()
    levels: list[tuple[DataFrame, int]] = []
    for iteration in count():
        edges = arcs.selectExpr(
            "least(id, neighbour) AS id", "greatest(id, neighbour) AS neighbour"
        ).distinct()
        edges = state.advance(edges)
        edge_count = edges.count()
        if levels and not edge_count:
            break
        hot_keys = find_hot_ids(edges, "id", "neighbour", row_count=edge_count)
        leaders = materialize(_find_leaders(edges, iteration, hot_keys))
        levels.append((leaders, edge_count))
        arcs = _contract_arcs(edges, leaders, hot_keys)

    labels, _ = levels.pop()
    for leaders, edge_count in reversed(levels):
        labels = _compose_labels(
            leaders, labels, find_hot_keys(leaders, "label", row_count=edge_count)
        )
    return labels


def _find_leaders(edges: DataFrame, seed: int, hot_keys: HotKeys) -> DataFrame:
    """Return ``id, label``, mapping each vertex to its leader for one contraction step.

    Each vertex points to its neighbour with the smallest hash. Following the pointers quickly reaches a
    2-cycle, which is identified by the lower-hashed of two consecutive vertices. Walks are extended at
    their start, so only a high-degree vertex can become a hot join key.
    """
    min_hash_neighbour = F.expr(
        f"min_by(neighbour, xxhash64({seed}, neighbour)) AS target"
    )
    # Filter nulls explicitly: the joins would infer this filter on only some branches, preventing shuffle reuse.
    pointers = (
        symmetrize_arcs(edges)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(min_hash_neighbour)
    )
    walks = pointers.selectExpr("id", "id AS stop", "target AS next_stop")
    for _ in range(POINTER_HOPS - 1):
        walks = salted_join(
            pointers, walks.toDF("target", "stop", "next_stop"), "target", hot=hot_keys
        ).drop("target")
    return walks.selectExpr(
        "id",
        f"if(xxhash64({seed}, stop) < xxhash64({seed}, next_stop), stop, next_stop) AS label",
    )


def _assign_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``id, label`` for all vertices, defaulting a missing label to the vertex id."""
    return vertices.join(labels, "id", "left").selectExpr(
        "id", "coalesce(label, id) AS label"
    )


def _compose_labels(
    labels: DataFrame, label_mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remap each label through ``label_mapping``, leaving unmatched labels unchanged."""
    joined = salted_join(
        labels, label_mapping.toDF("label", "onward"), "label", "left", hot_keys
    )
    return joined.selectExpr("id", "coalesce(onward, label) AS label")


def _with_endpoint_labels(
    arcs: DataFrame, labels: DataFrame, how: str, hot_keys: HotKeys
) -> DataFrame:
    joined = salted_join(arcs, labels, "id", how, hot_keys)
    return salted_join(
        joined, labels.toDF("neighbour", "neighbour_label"), "neighbour", how, hot_keys
    )


def _contract_arcs(arcs: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace arc endpoints with their labels and drop the resulting self-loops."""
    joined = _with_endpoint_labels(arcs, labels, "left", hot_keys)
    relabelled = joined.selectExpr(
        "coalesce(label, id) AS id", "coalesce(neighbour_label, neighbour) AS neighbour"
    )
    return relabelled.filter("id != neighbour")


def _labels_to_groups(labels: DataFrame) -> DataFrame:
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labels, groups, "label").selectExpr(
        "id AS person_id", "group_id", "group_size"
    )


def _compute_scc_labels(arcs: DataFrame) -> DataFrame:
    """Return ``id, label`` with one label per strongly connected component. Omitted ids are singletons.

    Each vertex computes the minimum id that reaches it and the minimum id it can reach. If the two are
    equal, that id labels its component. Otherwise, arcs whose endpoints have different minima cannot be
    on a cycle and are dropped, as are the arcs of vertices with zero in-degree or out-degree. This splits
    the graph for the next iteration, and with randomly ordered ids few iterations are needed.
    """
    state = RollingState()
    resolved_batches = [arcs.sparkSession.range(0).selectExpr("id", "id AS label")]
    arcs = state.advance(arcs)
    while arc_count := arcs.count():
        label_pair_expr = "struct(min(if(forward, label, null)) AS source, min(if(forward, null, label)) AS target) AS label"
        min_labels = (
            _propagate_min_labels(arcs, arc_count)
            .groupBy("id")
            .agg(F.expr(label_pair_expr), F.expr("bool_and(is_fed) AS is_passable"))
        )
        resolved_batches.append(
            min_labels.filter("label.source = label.target").selectExpr(
                "id", "label.source AS label"
            )
        )
        unresolved = min_labels.filter(
            "is_passable AND label.source != label.target"
        ).select("id", "label")
        joined = _with_endpoint_labels(
            arcs,
            unresolved,
            "inner",
            find_hot_ids(arcs, "id", "neighbour", row_count=arc_count),
        )
        arcs = state.advance(
            joined.filter("label = neighbour_label").select("id", "neighbour")
        )
    return union_all(resolved_batches)


def _propagate_min_labels(arcs: DataFrame, arc_count: int) -> DataFrame:
    """Propagate the minimum id forward and backward along the arcs, returning ``id, forward, label``.

    Between batches of steps, each vertex also adopts its label's label (pointer jumping), so a label
    traverses a long path in a logarithmic number of batches.
    """
    vertex_keys = ["id", "forward"]
    bidirectional_arcs = arcs.selectExpr(
        "stack(2, id, true, neighbour, neighbour, false, id) AS (id, forward, receiver)"
    )
    self_loops = (
        bidirectional_arcs.select("id")
        .distinct()
        .selectExpr("id", "explode(array(true, false))", "id")
    )
    message_arcs = materialize(bidirectional_arcs.union(self_loops))
    hot_keys = find_hot_keys(message_arcs, *vertex_keys, row_count=arc_count)
    state = RollingState()
    labels = message_arcs.filter("id = receiver").withColumnRenamed("receiver", "label")
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            messages = salted_join(
                message_arcs,
                labels.select(*vertex_keys, "label"),
                vertex_keys,
                hot=hot_keys,
            )
            messages = messages.selectExpr(
                "receiver AS id", "forward", "label", "id = receiver AS own"
            )
            labels = messages.groupBy(*vertex_keys).agg(
                F.expr("min(label) AS label"),
                F.expr("min(label) < min(if(own, label, null)) AS changed"),
                F.expr("count(*) > 1 AS is_fed"),
            )
        labels = state.advance(labels)
        if labels.filter("changed").isEmpty():
            return labels
        label_mapping = labels.selectExpr("id AS label", "forward", "label AS onward")
        hot_labels = find_hot_keys(labels, "label", "forward", row_count=arc_count)
        joined = salted_join(
            labels, label_mapping, ["label", "forward"], hot=hot_labels
        )
        labels = joined.selectExpr(*vertex_keys, "onward AS label")
