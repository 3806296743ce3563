"""Test that skew-resistant operators match reference results and distribute hot keys across partitions."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from kithlens.functions.clock import period_of
from kithlens.operators.groups import apply_per_group
from kithlens.operators.periods import get_day_ranges
from kithlens.operators.ranking import (
    explode_range,
    top_k_per_group,
    add_global_row_number,
)
from kithlens.operators.screens import split_by_bloom_filter
from kithlens.operators.set_joins import overlapping_sets, similar_sets
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.session import settings
from tests.support import to_multiset, collect_multiset


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 5 and about a tenth have a null key."""
    return spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 != 0 THEN id % 400 END AS key", "id"
    )


@pytest.fixture
def separate_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_returns_only_skewed_keys(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, "key")
    assert collect_multiset(
        skewed.filter(hot_keys.contains(["key"])).select("key").distinct()
    ) == to_multiset([(5,), (None,)])


def test_find_hot_keys_ignores_keys_with_few_rows(skewed):
    assert not find_hot_keys(skewed, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(400).selectExpr("id % 200 AS key", "id AS value")
    assert collect_multiset(
        salted_join(skewed, lookup_df, "key", how)
    ) == collect_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows(
    spark, skewed, as_if_large, separate_partitions
):
    duplicates_df = skewed.select("key").repartition(64)
    lookup_df = spark.range(400).toDF("key")
    assert max_partition_size(duplicates_df.join(lookup_df, "key", "left")) > 1000
    assert (
        max_partition_size(salted_join(duplicates_df, lookup_df, "key", "left")) < 600
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(
    spark, skewed, as_if_large
):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError):
        salted_join(skewed, spark.range(9).selectExpr("int(id) AS key"), "key")


def test_group_window_functions_match_python_reference(skewed, either_plan):
    def add_window_columns(df, groups):
        order = [F.desc("id")]
        df = groups.previous(df, order, "before", F.expr("nullif(id % 4, 0)"))
        df = groups.running_sum(df, order, "so_far", F.col("id"))
        return groups.total(groups.place(df, order, "place"), "total", F.col("id"))

    ids_by_key = {}
    for key, value in sorted(skewed.collect(), key=lambda row: -row.id):
        ids_by_key.setdefault(key, []).append(value)
    expected = [
        (
            key,
            value,
            (ids[i - 1] % 4 or None) if i else None,
            running_sum,
            i + 1,
            sum(ids),
        )
        for key, ids in ids_by_key.items()
        for i, (value, running_sum) in enumerate(zip(ids, accumulate(ids)))
    ]
    assert collect_multiset(
        apply_per_group(skewed, "key", add_window_columns)
    ) == to_multiset(expected)


def test_apply_per_group_splits_hot_key_across_partitions(
    skewed, as_if_large, separate_partitions
):
    ranked_df = apply_per_group(
        skewed, "key", lambda df, groups: groups.place(df, ["id"], "place")
    )
    assert max_partition_size(ranked_df.filter("place > 0")) < 500


@pytest.mark.parametrize("k", [3, 1001])
def test_top_k_per_group_breaks_ties_by_id(spark, k):
    df = spark.range(2400).selectExpr(
        "nullif(id % 2, 0) AS key", "id", "id % 5 AS score"
    )
    ranked_ids = {
        key: sorted(range(key or 0, 2400, 2), key=lambda i: (-(i % 5), i))
        for key in (None, 1)
    }
    expected = [
        (key, i, i % 5, rank)
        for key, ids in ranked_ids.items()
        for rank, i in enumerate(ids[:k], 1)
    ]
    assert collect_multiset(
        top_k_per_group(df, ["key"], "score", k, "id")
    ) == to_multiset(expected)


def test_global_row_numbers_are_contiguous_across_partitions(
    spark, separate_partitions
):
    numbered_df = add_global_row_number(spark.range(500), [F.desc("id")], "position")
    assert collect_multiset(numbered_df) == to_multiset(
        (i, 500 - i) for i in range(500)
    )


def test_explode_range_crosses_step_boundaries(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 4), ("c", 9)], "name string, last bigint"
    )
    expected = [(name, n) for name, last in df.collect() for n in range(1, last + 1)]
    assert collect_multiset(explode_range(df, "last", "n", step=4)) == to_multiset(
        expected
    )


def test_period_of_is_exact_across_bigint_range(spark):
    times = [-(2**63), -86401, -86400, -1, 0, 86399, 86400 * 2**40 - 1, 2**63 - 1]
    days_df = spark.createDataFrame([(time,) for time in times], "time bigint").select(
        "time", period_of("time", 86400)
    )
    assert dict(days_df.collect()) == {time: time // 86400 for time in times}


def make_random_sets(seed):
    """Generate sets of widely varying sizes, with some near-duplicates and a few high-frequency members."""
    rng = random.Random(seed)
    sets = {}
    for set_id in range(-5, 55):
        members = set(rng.sample(range(10, 70), rng.choice([1, 2, 4, 6, 12, 30])))
        if sets and rng.random() < 0.4:
            members = {
                m for m in sorted(sets[rng.choice(list(sets))]) if rng.random() < 0.8
            } | {set_id + 20}
        sets[set_id] = members | {member for member in range(5) if rng.random() < 0.6}
    return sets


def brute_force_overlaps(sets):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]


def make_members_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return spark.createDataFrame(rows, "set_id bigint, member bigint")


@pytest.mark.parametrize(("min_overlap", "block"), [(1, 8), (3, 8), (4, 20), (3, 256)])
def test_overlapping_sets_matches_brute_force(spark, as_if_large, min_overlap, block):
    sets = make_random_sets(min_overlap)
    expected = [pair for pair in brute_force_overlaps(sets) if pair[2] >= min_overlap]
    assert collect_multiset(
        overlapping_sets(make_members_df(spark, sets), min_overlap, block)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("threshold", "min_size", "block"),
    [(0.5, 4, 256), (0.5, 1, 4), (0.3, 1, 8), (1.0, 1, 8)],
)
def test_similar_sets_matches_brute_force(
    spark, as_if_large, threshold, min_size, block
):
    sets = {
        **make_random_sets(block),
        100: set(range(400)),
        101: set(range(130, 530)),
        102: set(range(400)),
    }
    expected = [
        (a, b, overlap, size_a, size_b)
        for a, b, overlap, size_a, size_b in brute_force_overlaps(sets)
        if overlap / (size_a + size_b - overlap) >= threshold
        and min(size_a, size_b) >= min_size
    ]
    assert collect_multiset(
        similar_sets(make_members_df(spark, sets), threshold, min_size, block)
    ) == to_multiset(expected)


def test_overlapping_sets_avoids_all_pairs_join_on_hot_members(spark):
    """Two members appear in all 100,000 sets, so a naive self-join would produce ten billion rows for each."""
    members_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1L, -2L, id div 2)) AS member"
    )
    pairs_df = overlapping_sets(members_df, min_overlap=3)
    assert collect_multiset(
        pairs_df.groupBy(F.expr("set_b - set_a"), "overlap").count()
    ) == to_multiset([(1, 3, 50_000)])


def test_similar_sets_avoids_all_pairs_join_when_half_the_members_are_hot(spark):
    """All 100,000 sets share five of their ten members, below the threshold. Only near-duplicate pairs share more."""
    hot_members = "sequence(-5L, -1L)"
    pair_members = "sequence(twin, twin + 1)"
    unique_members = "sequence(mine, mine + 2)"
    sets_df = spark.range(100_000).selectExpr(
        "id AS set_id", "(id div 2) * 20 AS twin", "id * 10 + 5 AS mine"
    )
    members_df = sets_df.selectExpr(
        "set_id",
        f"explode(concat({hot_members}, {pair_members}, {unique_members})) AS member",
    )
    pairs_df = similar_sets(members_df, 0.5)
    assert collect_multiset(
        pairs_df.groupBy(F.expr("set_b - set_a"), "overlap").count()
    ) == to_multiset([(1, 7, 50_000)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), "id", spark.range(0, 100_000, 10)
    )
    assert unmatched_df.filter("id % 10 = 0").count() == 0
    assert (
        candidates_df.count() + unmatched_df.count() == 100_000
        and candidates_df.count() < 10_010
    )


def test_outlier_timestamps_add_few_day_ranges_and_do_not_widen_current_range(spark):
    current_df = spark.range(20_000).selectExpr("86400 * 500 + id AS time")
    outliers_df = spark.range(5000).selectExpr("xxhash64(id) >> int(id % 32)")
    ranges = get_day_ranges(current_df.union(outliers_df), "time")
    assert (500, 500) in ranges and len(ranges) < 400
    assert all(
        any(first <= time // 86400 <= last for first, last in ranges)
        for (time,) in outliers_df.collect()
    )
