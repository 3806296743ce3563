"""Graph representations of the friendship table. Self-loops and arcs with a null endpoint are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from kithlens.storage.scratch import materialize


def everyone(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of every person who has a profile or appears in a friendship."""
    endpoints = friendships.selectExpr("explode(array(person_id, friend_id)) AS id")
    return (
        endpoints.union(profiles.select("page_id")).filter("id IS NOT NULL").distinct()
    )


def declared_arcs(friendships: DataFrame) -> DataFrame:
    """Return a directed ``id, neighbour`` arc for each declared friendship, without deduplicating."""
    return friendships.filter("person_id != friend_id").selectExpr(
        "person_id AS id", "friend_id AS neighbour"
    )


def symmetrize_arcs(arcs: DataFrame) -> DataFrame:
    """Return each ``id, neighbour`` arc together with its reverse."""
    return arcs.selectExpr("stack(2, id, neighbour, neighbour, id) AS (id, neighbour)")


def linked_pairs(friendships: DataFrame) -> DataFrame:
    """Return one row per undirected edge, with ``id < neighbour`` and direction flags ``forth`` and ``back``."""
    return (
        declared_arcs(friendships)
        .selectExpr(
            "least(id, neighbour) AS id",
            "greatest(id, neighbour) AS neighbour",
            "id < neighbour AS forth",
        )
        .groupBy("id", "neighbour")
        .agg(F.expr("bool_or(forth) AS forth"), F.expr("bool_or(NOT forth) AS back"))
    )


class Adjacency:
    """Materialized adjacency lists for message passing between vertices.

    ``lists`` has the columns ``id, part, neighbours``. A high-degree vertex's neighbours are hashed into
    multiple parts to limit row size and spread the fan-out across tasks. Every listed vertex has a part 0.
    """

    PART_SIZE = 8192

    def __init__(self, lists: DataFrame, hot: HotKeys):
        self.lists = lists
        self.hot = hot

    @classmethod
    def of_arcs(cls, arcs: DataFrame, vertices: DataFrame | None = None) -> "Adjacency":
        """Build deduplicated lists from ``id, neighbour`` rows. ``vertices`` adds ids that may have no arcs."""
        part_counts = arcs.groupBy("id").agg(
            F.expr(f"int(ceil(count(*) / {cls.PART_SIZE})) AS parts")
        )
        high_degree_vertices = materialize(part_counts.filter("parts > 1"))
        hot = NO_HOT_KEYS
        entries = arcs.withColumn("part", F.lit(0))
        if not high_degree_vertices.isEmpty():
            hot = find_hot_keys(arcs, "id")
            entries = salted_join(arcs, high_degree_vertices, "id", "left", hot)
            entries = entries.selectExpr(
                "id", "neighbour", "coalesce(pmod(hash(neighbour), parts), 0) AS part"
            )
            entries = entries.union(high_degree_vertices.selectExpr("id", "null", "0"))
        if vertices is not None:
            entries = entries.union(vertices.selectExpr("id", "null", "0"))
        return cls(
            materialize(
                entries.groupBy("id", "part").agg(
                    F.collect_set("neighbour").alias("neighbours")
                )
            ),
            hot,
        )

    @classmethod
    def of_links(cls, friendships: DataFrame) -> "Adjacency":
        """Build the undirected graph, treating a friendship in either direction as an edge."""
        return cls.of_arcs(symmetrize_arcs(declared_arcs(friendships)))

    def degrees(self) -> DataFrame:
        """Return ``id, degree``: the number of distinct neighbours of each vertex."""
        return self.lists.groupBy("id").agg(F.expr("sum(size(neighbours)) AS degree"))

    def arcs(self) -> DataFrame:
        """Return the distinct ``id, neighbour`` arcs."""
        return self.lists.selectExpr("id", "explode(neighbours) AS neighbour")

    def swamping(self, num_partitions: int) -> HotKeys:
        """Return the hot vertices whose arcs alone would fill half a partition, given ``num_partitions`` partitions."""
        return (
            find_hot_keys(self.arcs(), "id", partitions=num_partitions)
            if self.hot
            else NO_HOT_KEYS
        )

    def of(self, vertices: DataFrame) -> "Adjacency":
        """Filter the adjacency lists to the ids in ``vertices``, which must have one row per id."""
        return Adjacency(
            salted_join(self.lists, vertices.select("id"), "id", "left_semi", self.hot),
            self.hot,
        )

    def with_lists(self, state: DataFrame) -> DataFrame:
        """Join ``state``, which should have few rows per ``id``, to the adjacency lists."""
        return salted_join(self.lists, state, "id", hot=self.hot)

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row of ``state`` to the vertex's neighbours. In the result, ``id`` is the receiver."""
        value_cols = [name for name in state.columns if name != "id"]
        return self.with_lists(state).selectExpr(
            "explode(neighbours) AS id", *value_cols
        )

    def exchange(self, state: DataFrame, senders: str = "true") -> DataFrame:
        """Send rows matching ``senders`` to neighbours, and every row to its own vertex, flagged as ``own``.

        A superstep is this call followed by an aggregation by ``id``. It reads ``state`` only once,
        so several supersteps can be chained in one query plan that shuffles the lists a single time.
        """
        value_cols = [name for name in state.columns if name != "id"]
        receivers_expr = f"concat(if(part = 0, array(id), array()), if({senders}, neighbours, array()))"
        # The previous superstep left the state partitioned by id, so broadcasting it would only add a stage.
        joined = self.with_lists(state.hint("merge"))
        messages = joined.selectExpr(
            "id AS sender", f"explode({receivers_expr}) AS receiver", *value_cols
        )
        return messages.selectExpr(
            "receiver AS id", "sender", "receiver = sender AS own", *value_cols
        )
