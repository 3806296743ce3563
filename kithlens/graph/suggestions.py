"""Friend-of-friend recommendations, ranked by how many of a person's friends declared each candidate.

Enumerating all two-hop paths is quadratic at a hub, a vertex with both high in-degree and high
out-degree. Paths through hubs are therefore not expanded per person. People who declared the same
set of hubs are grouped into a ``circle``, and candidates declared by the same set of hubs into a
``cohort``. Votes are counted once per (circle, cohort) pair, and from the top cohorts only the
smallest ids that can affect a top-k list are read. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens import defaults
from kithlens.graph.links import Adjacency, declared_arcs
from kithlens.operators.groups import Order, apply_per_group
from kithlens.operators.ranking import explode_range, top_k_per_group
from kithlens.operators.skew import HotKeys, find_hot_ids, salted_join
from kithlens.session import get_shuffle_partitions
from kithlens.storage.scratch import keeps_only_result, materialize

# Minimum out-degree and minimum number of two-hop paths through a vertex for it to count as a hub.
HUB_FRIENDS = 256
HUB_CHAINS = 5_000_000


@keeps_only_result
def friend_suggestions(friendships: DataFrame, k: int = defaults.TOP_K) -> DataFrame:
    """Return ``person_id, place, candidate_id, via_friends``: each person's top ``k`` undeclared friends of friends."""
    graph = Adjacency.of_arcs(declared_arcs(friendships))
    declared = graph.arcs().toDF("person_id", "id")
    hot = find_hot_ids(declared, "person_id", "id")
    hubs = materialize(_find_hubs(declared))
    if hubs.isEmpty():
        return _suggest_directly(declared, graph, k, hot)

    flagged_arcs = salted_join(
        declared, hubs.withColumn("is_hub", F.lit(True)), "id", "left", hot
    )
    circles = _group_people_by_hubs(flagged_arcs)
    flagged_arcs = salted_join(
        flagged_arcs, circles.select("person_id", "circle"), "person_id", "left", hot
    )
    direct_suggestions = _suggest_directly(
        flagged_arcs.filter("circle IS NULL").select("person_id", "id"), graph, k, hot
    )
    cohorts = _group_candidates_by_hubs(graph.of(hubs))
    return direct_suggestions.union(
        _suggest_via_hubs(
            flagged_arcs.filter("circle IS NOT NULL"), circles, cohorts, graph, k, hot
        )
    )


def _find_hubs(declared: DataFrame) -> DataFrame:
    endpoints = declared.selectExpr(
        "stack(2, person_id, 1D, 0D, id, 0D, 1D) AS (id, declares, is_declared)"
    )
    vertex_stats = endpoints.groupBy("id").agg(
        F.expr("sum(declares) AS friends"),
        F.expr("sum(declares) * sum(is_declared) AS chains"),
    )
    return vertex_stats.filter(
        f"friends >= {HUB_FRIENDS} AND chains >= {HUB_CHAINS}"
    ).select("id")


def _with_adjacency_lists(
    declared: DataFrame, graph: Adjacency, hot: HotKeys
) -> DataFrame:
    """Add each friend's ``neighbours``, with one row per part of their adjacency list."""
    return salted_join(declared, graph.lists.drop("part"), "id", "left", hot)


def _generate_votes(friend_lists: DataFrame, *keys: str) -> DataFrame:
    """Emit one vote per candidate on a friend's list, plus a ``veto`` row that excludes the existing friend."""
    candidates_expr = (
        "explode(concat(array(id), coalesce(neighbours, array()))) AS candidate_id"
    )
    exploded = friend_lists.selectExpr(*keys, "id", candidates_expr)
    return exploded.selectExpr(
        *keys, "candidate_id", "1 AS votes", "candidate_id = id AS veto"
    )


def _aggregate_votes(votes: DataFrame, *keys: str) -> DataFrame:
    totals = votes.groupBy(*keys, "candidate_id").agg(
        F.sum("votes").alias("via_friends"), F.max("veto").alias("veto")
    )
    return totals.filter("NOT veto AND candidate_id != person_id").drop("veto")


def _select_top_candidates(vote_counts: DataFrame, k: int) -> DataFrame:
    top_candidates = top_k_per_group(
        vote_counts, ["person_id"], "via_friends", k, "candidate_id"
    )
    return top_candidates.select("person_id", "place", "candidate_id", "via_friends")


def _suggest_directly(
    declared: DataFrame, graph: Adjacency, k: int, hot: HotKeys
) -> DataFrame:
    """Compute suggestions by repartitioning adjacency lists before exploding them, to avoid shuffling two-hop paths."""
    friend_lists = _with_adjacency_lists(declared, graph, hot)
    num_partitions = get_shuffle_partitions(declared.sparkSession)

    def suggest(lists: DataFrame, *partition_cols: str) -> DataFrame:
        return _select_top_candidates(
            _aggregate_votes(
                _generate_votes(
                    lists.repartition(num_partitions, *partition_cols), "person_id"
                ),
                "person_id",
            ),
            k,
        )

    if not hot:
        return suggest(friend_lists, "person_id")
    is_hot = hot.contains(["person_id"])
    return suggest(friend_lists.filter(~is_hot), "person_id").union(
        suggest(friend_lists.filter(is_hot), "id")
    )


def _group_people_by_hubs(flagged_arcs: DataFrame) -> DataFrame:
    """Return ``person_id, friends, hubs, circle`` for hub followers. ``circle`` is the group's smallest person id."""
    hub_followers = materialize(
        flagged_arcs.groupBy("person_id")
        .agg(
            F.count("*").alias("friends"),
            F.expr("sort_array(collect_list(if(is_hub, id, null))) AS hubs"),
        )
        .filter("size(hubs) > 0")
    )
    circle_ids = hub_followers.groupBy("hubs").agg(F.min("person_id").alias("circle"))
    return materialize(salted_join(hub_followers, circle_ids, "hubs"))


def _rank_within_groups(
    df: DataFrame, group: str, order: Order, name: str
) -> DataFrame:
    return materialize(
        apply_per_group(
            materialize(df),
            group,
            lambda subset, groups: groups.place(subset, order, name),
        )
    )


def _group_candidates_by_hubs(hub_adjacency: Adjacency) -> DataFrame:
    """Return ``candidate_id, hubs, cohort, size, seat`` for hubs' friends. ``seat`` is the rank by id in the cohort."""
    by_candidate = hub_adjacency.arcs().groupBy(
        F.col("neighbour").alias("candidate_id")
    )
    candidates = materialize(
        by_candidate.agg(F.expr("sort_array(collect_list(id)) AS hubs"))
    )
    cohort_stats = candidates.groupBy("hubs").agg(
        F.min("candidate_id").alias("cohort"), F.count("*").alias("size")
    )
    return _rank_within_groups(
        salted_join(candidates, cohort_stats, "hubs"),
        "cohort",
        ["candidate_id"],
        "seat",
    )


def _count_hub_votes(circles: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count shared hubs as ``circle, cohort, size, hub_votes, standing``. ``standing`` ranks each circle's cohorts by votes."""
    circle_hubs = circles.filter("person_id = circle").selectExpr(
        "circle", "explode(hubs) AS id"
    )
    cohort_hubs = cohorts.filter("seat = 1").selectExpr(
        "cohort", "size", "explode(hubs) AS id"
    )
    shared_hubs = salted_join(circle_hubs, cohort_hubs, "id").groupBy(
        "circle", "cohort", "size"
    )
    return _rank_within_groups(
        shared_hubs.agg(F.count("*").alias("hub_votes")),
        "circle",
        [F.desc("hub_votes"), "cohort"],
        "standing",
    )


def _shortlist_candidates(
    circles: DataFrame, cohorts: DataFrame, hub_votes: DataFrame, k: int
) -> DataFrame:
    """Return each person's top candidates by hub votes, enough to leave ``k`` after excluding them and their friends.

    The first member of each higher-ranked cohort outranks all of a lower one, which bounds the rows needed per cohort.
    """
    person_limits = circles.selectExpr(
        "person_id", "circle", f"friends + 1 + {k:d} AS depth"
    )
    votes_with_limits = salted_join(
        hub_votes,
        person_limits.groupBy("circle").agg(F.max("depth").alias("depth")),
        "circle",
    )
    cohort_limits = votes_with_limits.filter("standing <= depth").selectExpr(
        "circle", "cohort", "hub_votes", "least(size, depth + 1 - standing) AS seats"
    )
    candidates = salted_join(
        explode_range(cohort_limits, "seats", "seat"),
        cohorts.drop("hubs", "size"),
        ["cohort", "seat"],
    )
    rankings = _rank_within_groups(
        candidates.drop("cohort", "seat"),
        "circle",
        [F.desc("hub_votes"), "candidate_id"],
        "rank",
    )
    return salted_join(
        explode_range(person_limits, "depth", "rank"), rankings, ["circle", "rank"]
    )


def _suggest_via_hubs(
    flagged_arcs: DataFrame,
    circles: DataFrame,
    cohorts: DataFrame,
    graph: Adjacency,
    k: int,
    hot: HotKeys,
) -> DataFrame:
    """Compute suggestions for hub followers from their shortlist and their non-hub friends' adjacency lists."""
    hub_votes = _count_hub_votes(circles, cohorts)
    shortlist = _shortlist_candidates(circles, cohorts, hub_votes, k).selectExpr(
        "person_id", "circle", "candidate_id", "0", "false"
    )

    non_hub_lists = _with_adjacency_lists(
        flagged_arcs.filter("is_hub IS NULL").drop("is_hub"), graph, hot
    )
    friend_lists = non_hub_lists.unionByName(
        flagged_arcs.filter("is_hub").drop("is_hub"), allowMissingColumns=True
    )
    friend_lists = friend_lists.repartition(
        get_shuffle_partitions(flagged_arcs.sparkSession), "person_id", "id"
    )
    vote_counts = materialize(
        _aggregate_votes(
            _generate_votes(friend_lists, "person_id", "circle").union(shortlist),
            "person_id",
            "circle",
        )
    )
    with_cohorts = materialize(
        salted_join(
            vote_counts,
            cohorts.select("candidate_id", "cohort"),
            "candidate_id",
            "left",
        )
    )
    with_hub_votes = salted_join(with_cohorts, hub_votes, ["circle", "cohort"], "left")
    return _select_top_candidates(
        with_hub_votes.withColumn(
            "via_friends", F.expr("via_friends + coalesce(hub_votes, 0)")
        ),
        k,
    )
