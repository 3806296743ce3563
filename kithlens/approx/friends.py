"""Friend-list analyses whose naive implementations would compare or enumerate too many pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.analytics.contacts import unvisited_friends
from kithlens.graph.links import Adjacency, declared_arcs
from kithlens.operators.ranking import top_k
from kithlens.operators.set_joins import JACCARD_INDEX, similar_sets
from kithlens.operators.skew import salted_aggregate, salted_join
from kithlens.session import estimate_task_count
from kithlens.storage.scratch import keeps_only_result, materialize

# The maximum number of landmark sketches sent to every task, and the edges per HLL register needed to qualify.
MAX_LANDMARKS = 16
LANDMARK_LINKS_PER_REGISTER = 2

RESPONSES_PER_TASK = 2_000_000


@keeps_only_result
def approx_friend_reach(friendships: DataFrame, precision: int = 10) -> DataFrame:
    """Estimate the other people within one, two and three hops, as ``person_id, neighbours, reach_2, reach_3``.

    Each vertex holds a HyperLogLog sketch of its reachable set and extends it by one hop by merging its
    neighbours' sketches (Boldi, Rosa and Vigna, 2011). A high-degree neighbour therefore costs no more
    than any other. The standard error is ``1.04 / sqrt(2 ** precision)``.

    Full sketches are rarely sent along an edge. Most vertices reach the neighbourhood of a high-degree
    *landmark*, whose sketch is so saturated that few other vertices can raise one of its registers. They
    request only those few from their neighbours and merge the landmark sketches locally, which yields
    identical registers.
    """
    graph = Adjacency.of_links(friendships)
    members = graph.lists.selectExpr(
        "id", "explode(array_append(neighbours, id)) AS member"
    )
    neighbourhoods = materialize(
        members.groupBy("id").agg(
            F.hll_sketch_agg("member", precision).alias("sketch"),
            F.hll_sketch_agg(F.expr("if(member = id, id, null)"), precision).alias(
                "alone"
            ),
            F.expr("count_if(member != id) AS reach_1"),
        )
    )
    totals = neighbourhoods.agg(
        F.expr("nvl(sum(reach_1 + 1), 0)"),
        F.expr(f"hll_sketch_agg(bigint(null), {precision:d})"),
    )
    num_responses, empty_sketch = totals.first()
    num_tasks = estimate_task_count(
        friendships.sparkSession, num_responses, RESPONSES_PER_TASK
    )
    hot_keys = graph.swamping(num_tasks)
    landmarks = _Landmarks(neighbourhoods, precision)

    def expand_one_hop(
        vertices: DataFrame, prior_cols: list[str], output_col: str, **sketch_exprs: str
    ) -> DataFrame:
        """Merge the neighbours' sketches and add the estimate as ``output_col``, floored at the previous hop's."""
        message_exprs = [f"{sql} AS {column}" for column, sql in sketch_exprs.items()]
        passthrough_exprs = [
            f"if(own, {column}, null) AS {column}" for column in prior_cols
        ]
        messages = _build_sketch_requests(graph, vertices).selectExpr(
            "sender AS id",
            "if(own, near, 0) AS had",
            "near",
            *passthrough_exprs,
            *message_exprs,
        )
        aggregations = {
            column: (F.hll_union_agg, F.coalesce(column, F.lit(empty_sketch)))
            for column in sketch_exprs
        }
        aggregations |= {column: (F.max, column) for column in ("had", *prior_cols)} | {
            "near": (F.bit_or, "near")
        }
        estimate = F.hll_sketch_estimate(landmarks.added_to("sketch", "had")) - 1
        return salted_aggregate(
            messages, "id", aggregations, num_tasks, hot_keys
        ).withColumn(output_col, F.greatest(estimate, prior_cols[-1]))

    # The lowest set bit of ``known`` is the largest landmark that the requester reaches. 1 is the largest overall.
    delta_exprs = {
        "sketch": "if(known = 0, sketch, beyond[known & -known])",
        "beyond_first": "beyond[1]",
    }
    two_hop = materialize(
        expand_one_hop(
            landmarks.described(graph, neighbourhoods),
            ["reach_1"],
            "reach_2",
            **delta_exprs,
        )
    )
    three_hop = expand_one_hop(
        two_hop,
        ["reach_1", "reach_2"],
        "reach_3",
        sketch="if(known & 1 = 1, beyond_first, sketch)",
    )
    return three_hop.selectExpr(
        "id AS person_id", "reach_1 AS neighbours", "reach_2", "reach_3"
    )


def _build_sketch_requests(graph: Adjacency, vertices: DataFrame) -> DataFrame:
    """Return each vertex's row once per ``sender`` within one hop, with the sender's landmark bitmask as ``known``."""
    requests = graph.exchange(vertices.selectExpr("id", "near AS known"))
    return salted_join(requests, vertices.hint("merge"), "id", hot=graph.hot)


class _Landmarks:
    """The highest-degree vertices. A set of landmarks is a bitmask whose lowest bit is the largest landmark."""

    def __init__(self, neighbourhoods: DataFrame, precision: int):
        self._precision = precision
        candidates = neighbourhoods.filter(
            F.col("reach_1") >= LANDMARK_LINKS_PER_REGISTER * 2**precision
        )
        top_vertices = top_k(candidates, "reach_1", MAX_LANDMARKS, "id")
        self._rows = top_vertices.selectExpr(
            "id", "sketch", "hll_union(sketch, alone) AS unraised"
        ).collect()

    def described(self, graph: Adjacency, neighbourhoods: DataFrame) -> DataFrame:
        """Add ``near``, the bitmask of landmarks within one hop, and ``beyond``, a delta sketch per landmark.

        A delta sketch holds the neighbourhood members that would change the landmark's sketch. Landmarks
        need no delta sketches themselves, since every vertex that could request them is within one hop.
        """
        if not self._rows:
            return neighbourhoods.selectExpr(
                "*", "0 AS near", "cast(null AS map<int, binary>) AS beyond"
            )
        bit_by_id = {row.id: 1 << index for index, row in enumerate(self._rows)}
        is_landmark = F.col("id").isin(*bit_by_id)
        landmark_bit = F.coalesce(
            *(
                F.when(F.col("id") == landmark_id, bit)
                for landmark_id, bit in bit_by_id.items()
            )
        )
        changed_bits = [
            F.when(
                F.hll_union(F.lit(row.sketch), "alone") != F.lit(row.unraised),
                bit_by_id[row.id],
            )
            for row in self._rows
        ]
        delta_members = neighbourhoods.select(
            "id", F.lit(0).alias("near"), F.explode(F.array(*changed_bits)).alias("bit")
        ).dropna()
        messages = delta_members.union(
            neighbourhoods.filter(is_landmark).select("id", landmark_bit, F.lit(0))
        )
        received = graph.exchange(messages).filter(~is_landmark | (F.col("bit") == 0))
        by_landmark = (
            received.repartition("id")
            .groupBy("id", "bit")
            .agg(
                F.bit_or("near").alias("near"),
                F.hll_sketch_agg("sender", self._precision).alias("sketch"),
            )
        )
        delta_sketches = F.expr(
            "map_from_entries(collect_list(if(bit > 0, struct(bit, sketch), null))) AS beyond"
        )
        by_vertex = by_landmark.groupBy("id").agg(
            F.bit_or("near").alias("near"), delta_sketches
        )
        return materialize(
            neighbourhoods.drop("alone")
            .join(by_vertex.hint("merge"), "id", "left")
            .fillna({"near": 0})
        )

    def added_to(self, sketch_col: str, bitmask_col: str) -> Column:
        """Return the union of ``sketch_col`` and the sketches of the landmarks set in ``bitmask_col``."""
        landmark_sketches = F.array(*(F.lit(row.sketch) for row in self._rows)).cast(
            "array<binary>"
        )
        selected_sketches = F.filter(
            landmark_sketches, lambda _, index: F.bit_get(bitmask_col, index) == 1
        )
        return F.aggregate(
            selected_sketches,
            F.col(sketch_col),
            lambda acc, sketch: F.hll_union(acc, sketch),
        )


def approx_similar_friend_lists(
    friendships: DataFrame, min_similarity: float = 0.5, min_friends: int = 10
) -> DataFrame:
    """Return ``person_a, person_b, similarity`` for pairs of people with similar friend lists.

    Similarity is the Jaccard index. Candidate pairs come from rare shared friends rather than MinHash
    bands, which a high-degree friend would skew. On lists this short, that is cheaper and misses no pair.
    """
    friend_sets = declared_arcs(friendships).distinct().toDF("set_id", "member")
    pairs = similar_sets(friend_sets, min_similarity, min_friends)
    return pairs.selectExpr(
        "set_a AS person_a", "set_b AS person_b", f"{JACCARD_INDEX} AS similarity"
    )


def approx_unvisited_friends(
    friendships: DataFrame, access_log: DataFrame
) -> DataFrame:
    """Return ``person_id, friend_id`` for never-visited friends, for reminders that tolerate some omissions.

    The result is nevertheless exact. The exact query takes one shuffle of deduplicated pairs, while a Bloom
    filter large enough for the log would itself have to be shuffled, which costs more than it saves.
    """
    return unvisited_friends(friendships, access_log)
