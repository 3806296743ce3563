"""Triangle counting on the friendship graph, and the metrics derived from it.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. This bounds the
out-degree at ``sqrt(2 * edges)``, even for hub vertices, and each triangle is found exactly once by
intersecting the adjacency lists of an edge's two endpoints (Schank and Wagner, 2005).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.links import symmetrize_arcs, linked_pairs
from kithlens.operators.skew import find_hot_ids, salted_join
from kithlens.session import get_shuffle_partitions
from kithlens.storage.scratch import keeps_only_result, materialize


def _links_with_adjacency_lists(
    friendships: DataFrame, **edge_filters: str
) -> DataFrame:
    """Return one row per edge from ``low`` to ``high``, with each endpoint's out-neighbours (``above``).

    ``edge_filters`` maps the names of additional adjacency lists to SQL predicates on their edges:
    ``upward`` means that ``low`` declared ``high`` as a friend, and ``downward`` the reverse. List
    columns are suffixed with ``_low`` or ``_high``.
    """
    edges = materialize(linked_pairs(friendships))
    hot_ids = find_hot_ids(edges, "id", "neighbour")
    degrees = symmetrize_arcs(edges).groupBy("id").count()
    with_degrees = salted_join(edges, degrees.toDF("id", "degree"), "id", hot=hot_ids)
    with_degrees = salted_join(
        with_degrees,
        degrees.toDF("neighbour", "neighbour_degree"),
        "neighbour",
        hot=hot_ids,
    )
    oriented_edges = with_degrees.withColumn(
        "keep", F.expr("degree <= neighbour_degree")
    ).selectExpr(
        "if(keep, id, neighbour) AS low",
        "if(keep, neighbour, id) AS high",
        "if(keep, forth, back) AS upward",
        "if(keep, back, forth) AS downward",
    )
    filters = {"above": "true", **edge_filters}
    low_lists = materialize(
        oriented_edges.repartition(get_shuffle_partitions(edges.sparkSession), "low")
        .groupBy("low")
        .agg(
            *(
                F.expr(f"collect_list(if({cond}, high, null)) AS {name}_low")
                for name, cond in filters.items()
            )
        )
    )
    high_lists = low_lists.toDF("high", *(f"{name}_high" for name in filters))
    joined = salted_join(
        low_lists.withColumn("high", F.explode("above_low")),
        high_lists,
        "high",
        "left",
        hot_ids,
    )
    return joined.withColumns(
        {f"{name}_high": F.expr(f"coalesce({name}_high, array())") for name in filters}
    )


@keeps_only_result
def clustering_coefficients(friendships: DataFrame) -> DataFrame:
    """Return ``neighbours``, ``triangles`` and the local clustering coefficient for each person with an edge."""
    vertices = (
        _links_with_adjacency_lists(friendships)
        .selectExpr("low", "high", "array_intersect(above_low, above_high) AS thirds")
        .selectExpr(
            "size(thirds) AS found", "concat(array(low, high), thirds) AS people"
        )
        .selectExpr("found", "posexplode(people) AS (corner, person_id)")
    )
    counts = vertices.groupBy("person_id").agg(
        F.expr("count_if(corner < 2) AS neighbours"),
        F.expr("sum(if(corner < 2, found, 1)) AS triangles"),
    )
    max_triangles = "double(neighbours) * (neighbours - 1) / 2"
    return counts.withColumn(
        "coefficient", F.expr(f"if(neighbours > 1, triangles / ({max_triangles}), 0D)")
    )


@keeps_only_result
def mutual_friend_counts(friendships: DataFrame) -> DataFrame:
    """For each declared friendship, return whether it is ``reciprocated`` and how many friends both people declared.

    A mutual friend forms a triangle with the pair, so a triangle counts towards each of its three
    edges whose endpoints both declared the opposite vertex.
    """
    edges = _links_with_adjacency_lists(
        friendships, declared="upward", declaring="downward"
    ).selectExpr(
        "*",
        "array_contains(declared_low, high) AS upward",
        "array_contains(declaring_low, high) AS downward",
    )
    intersections = edges.selectExpr(
        "low",
        "high",
        "upward",
        "downward",
        "size(array_intersect(declared_low, declared_high)) AS shared_above",
        "if(upward, array_intersect(above_low, declaring_high), array()) AS sharing_high",
        "if(downward, array_intersect(declaring_low, above_high), array()) AS sharing_low",
    )
    contributions = intersections.selectExpr(
        "* EXCEPT (sharing_high, sharing_low)",
        "size(sharing_high) AS through_high",
        "concat(array(high), sharing_high, sharing_low) AS uppers",
    ).selectExpr("* EXCEPT (uppers)", "posexplode(uppers) AS (at, upper)")
    edge_totals = contributions.groupBy(
        F.expr("if(at <= through_high, low, high) AS lower"), "upper"
    ).agg(
        F.expr("bool_or(at = 0 AND upward) AS upward"),
        F.expr("bool_or(at = 0 AND downward) AS downward"),
        F.expr("sum(if(at = 0, shared_above, 1)) AS mutual_friends"),
    )
    directed_edges = edge_totals.selectExpr(
        "stack(2, lower, upper, upward, upper, lower, downward) AS (person_id, friend_id, declared)",
        "upward AND downward AS reciprocated",
        "mutual_friends",
    )
    return directed_edges.filter("declared").drop("declared")
