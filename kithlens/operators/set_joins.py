"""Exact set similarity self-joins that avoid enumerating every pair of sets with a common member.

The input is distinct ``set_id, member`` rows, and ``spread`` is a member's frequency: the number of sets
containing it. Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): sets with enough
overlap must share one of their rarer members, so the most frequent members, which would produce a near
cross join, generate no candidates. Both return ``PAIR_COLUMNS`` with ``set_a < set_b``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.groups import GroupScanner, apply_per_group
from kithlens.operators.ranking import top_k_per_group
from kithlens.operators.skew import HotKeys, find_hot_ids, find_hot_keys, salted_join
from kithlens.session import get_shuffle_partitions
from kithlens.storage.scratch import keeps_only_result, materialize

# Approximate upper bound on the sets per member, or members per set, processed in one block.
BLOCK_SIZE = 256

PAIR_COLUMNS = ("set_a", "set_b", "overlap", "size_a", "size_b")
JACCARD_INDEX = "overlap / (size_a + size_b - overlap)"


@keeps_only_result
def overlapping_sets(
    members: DataFrame, min_overlap: int, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs of sets that share at least ``min_overlap`` members.

    Each set defers up to ``min_overlap - 1`` of its most frequent members, among those that occur in
    more than ``block`` sets. Overlaps are counted over the remaining members, and deferred members
    are then looked up only for pairs that could still reach the threshold.
    """
    if min_overlap < 1:
        raise ValueError("min_overlap must be at least 1")
    members = materialize(members)
    hot_sets = find_hot_keys(members, "set_id")
    frequent_members = materialize(
        _count_member_frequencies(members).filter(f"spread > {block}")
    )
    num_frequent = frequent_members.count()
    max_deferred = min(min_overlap - 1, num_frequent)

    sets = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(f"size >= {min_overlap}")
    )
    if max_deferred:
        sets = sets.join(
            _collect_most_frequent_members(members, frequent_members, max_deferred),
            "set_id",
            "left",
        )
    sets = materialize(sets)
    prefixes = salted_join(members, sets, "set_id", hot=hot_sets)
    if max_deferred:
        prefixes = prefixes.filter(
            "held IS NULL OR NOT array_contains(held.member, member)"
        )
    prefixes = prefixes.selectExpr("set_id", "member", "true AS leads")
    if num_frequent:
        prefixes = _add_block_counts(prefixes, block)
    else:
        prefixes = prefixes.selectExpr("*", "1 AS a_blocks", "1 AS b_blocks")

    pair_counts = (
        _self_join_by_block(prefixes)
        .filter("a.set_id < b.set_id")
        .groupBy("a.set_id", "b.set_id")
        .count()
    )
    candidates = pair_counts.toDF("set_a", "set_b", "overlap").filter(
        f"overlap >= {min_overlap - max_deferred}"
    )
    pairs = _join_set_attributes(materialize(candidates), sets)
    if max_deferred:
        pairs = _add_deferred_overlaps(pairs, members, min_overlap)
    return pairs.select(*PAIR_COLUMNS)


@keeps_only_result
def similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_size: int = 1,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs of sets with at least ``min_size`` members and a Jaccard index of at least ``min_similarity``.

    Candidates must pass a positional filter (Xiao et al., 2008) and a bitmap filter (Sandes et al.,
    2020), in which the Hamming distance of two 128-bit signatures is a lower bound on the size of the
    symmetric difference. Neither filter has false negatives, and the remaining pairs are verified exactly.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    # Relax the threshold slightly so that floating-point error never filters out a borderline pair.
    threshold = min_similarity * (1 - 1e-9)
    members = materialize(members)
    hot_sets = find_hot_keys(members, "set_id")
    bit_sql = "1L << int(xxhash64(member) & 63)"
    bitmap = [
        F.expr(f"bit_xor(if((hash(member) & 1) = {word}, {bit_sql}, 0L)) AS bits{word}")
        for word in (0, 1)
    ]
    sets = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"), *bitmap)
        .filter(f"size >= {min_size}")
    )
    enriched = salted_join(
        salted_join(members, _count_member_frequencies(members), "member"),
        sets,
        "set_id",
        hot=hot_sets,
    )

    required_overlap = F.expr("a.size + b.size") * (threshold / (1 + threshold))
    max_overlap = F.expr(
        "(a.size + b.size - bit_count(a.bits0 ^ b.bits0) - bit_count(a.bits1 ^ b.bits1)) / 2"
    )
    pair_sql = "struct(a.set_id, a.size), struct(b.set_id, b.size)"
    candidates = materialize(
        _self_join_by_block(
            _add_block_counts(
                _build_prefixes(enriched, threshold, hot_sets, members.count()), block
            )
        )
        .filter("(a.size, a.set_id) < (b.size, b.set_id)")
        .filter(F.least("a.rest", "b.rest", max_overlap) >= required_overlap)
        .selectExpr(f"least({pair_sql}) AS low", f"greatest({pair_sql}) AS high")
        .select("low.*", "high.*")
        .toDF("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )
    overlaps = _count_overlaps(
        candidates, salted_join(members, sets, "set_id", hot=hot_sets), block
    )
    return overlaps.filter(F.expr(JACCARD_INDEX) >= min_similarity).select(
        *PAIR_COLUMNS
    )


def _count_member_frequencies(members: DataFrame) -> DataFrame:
    return members.groupBy("member").agg(F.count("*").alias("spread"))


def _add_block_counts(df: DataFrame, block: int) -> DataFrame:
    """Add each member's block counts for its ``leads`` rows and for all rows. Drop members that cannot form a pair."""
    df = materialize(df)
    counts = df.groupBy("member").agg(
        F.count_if("leads").alias("leading"), F.count("*").alias("total")
    )
    block_counts = counts.filter("leading > 0 AND total > 1").selectExpr(
        "member",
        f"int(ceil(leading / {block})) AS a_blocks",
        f"int(ceil(total / {block})) AS b_blocks",
    )
    return salted_join(df, block_counts, "member")


def _self_join_by_block(df: DataFrame) -> DataFrame:
    """Self-join on ``member``, with the ``leads`` rows aliased as ``a`` and all rows as ``b``.

    Each combination of an ``a`` block and a ``b`` block gets its own join key, so the work for a
    frequent member is distributed across tasks.
    """

    def replicate_blocks(side_df: DataFrame, side: str, other_side: str) -> DataFrame:
        replicated = side_df.selectExpr(
            "*",
            f"pmod(hash(set_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        keyed = replicated.withColumn(
            "cell", F.expr("bigint(a_block) * b_blocks + b_block")
        )
        # The input is small relative to the join output, so Spark must not coalesce these partitions.
        return keyed.repartition(
            get_shuffle_partitions(side_df.sparkSession), "member", "cell"
        ).alias(side)

    return replicate_blocks(df.filter("leads"), "a", "b").join(
        replicate_blocks(df, "b", "a").hint("merge"), ["member", "cell"]
    )


def _collect_most_frequent_members(
    members: DataFrame, frequent_members: DataFrame, k: int
) -> DataFrame:
    """Return ``set_id, held``: each set's ``k`` most frequent members, as structs that sort from common to rare."""
    deferred = top_k_per_group(
        salted_join(members, frequent_members, "member"),
        ["set_id"],
        "spread",
        k,
        "member",
    )
    return deferred.groupBy("set_id").agg(
        F.expr("collect_list(struct(-spread AS rarity, member)) AS held")
    )


def _join_set_attributes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the columns of ``sets`` to both sides of each pair, with the suffixes ``_a`` and ``_b``."""
    hot_ids = find_hot_ids(pairs, "set_a", "set_b")
    for side in "ab":
        renamed = sets.toDF(
            f"set_{side}", *(f"{name}_{side}" for name in sets.columns[1:])
        )
        pairs = salted_join(pairs, renamed, f"set_{side}", hot=hot_ids)
    return pairs


def _add_deferred_overlaps(
    pairs: DataFrame, members: DataFrame, min_overlap: int
) -> DataFrame:
    """Add shared deferred members to each pair's overlap and keep the pairs that reach ``min_overlap``.

    For each pair, pick the set with the rarest deferred member. Every uncounted shared member is among
    that set's deferred members, so only those are looked up in the other set.
    """
    probe_from_a = (
        "held_b IS NULL OR coalesce(array_max(held_a) > array_max(held_b), false)"
    )
    pair_cols = ["set_a", "set_b", "size_a", "size_b", "overlap"]
    probes = materialize(
        pairs.selectExpr(
            *pair_cols,
            f"if({probe_from_a}, held_a, held_b).member AS held",
            f"if({probe_from_a}, set_b, set_a) AS set_id",
        )
        .filter(f"overlap + coalesce(array_size(held), 0) >= {min_overlap}")
        .selectExpr(*pair_cols, "set_id", "explode_outer(held) AS member")
    )
    joined = salted_join(
        probes, members.withColumn("found", F.lit(True)), ["set_id", "member"], "left"
    )
    match_counts = joined.groupBy(*pair_cols).agg(F.count("found").alias("found"))
    return match_counts.withColumn("overlap", F.expr("overlap + found")).filter(
        f"overlap >= {min_overlap}"
    )


def _build_prefixes(
    enriched: DataFrame, threshold: float, hot_sets: HotKeys, row_count: int
) -> DataFrame:
    """Return each set's prefix: the members that could be the rarest one shared with a similar set.

    ``rest`` counts the members from that position onwards. ``leads`` marks the shorter prefix that
    applies when the set is the smaller of the pair.
    """

    def select_prefix(df: DataFrame, scanner: GroupScanner) -> DataFrame:
        ranked = scanner.place(df, ["spread", "member"], "place").withColumn(
            "rest", F.expr("size - place + 1")
        )
        suffix_ratio = F.expr("rest / size")
        return ranked.filter(suffix_ratio >= threshold).withColumn(
            "leads", suffix_ratio >= 2 * threshold / (1 + threshold)
        )

    return apply_per_group(enriched, "set_id", select_prefix, hot_sets, row_count).drop(
        "spread", "place"
    )


def _count_overlaps(
    pairs: DataFrame, members_with_size: DataFrame, block: int
) -> DataFrame:
    """Compute the exact intersection size of each pair, bucket by bucket.

    Each set is hashed into a power-of-two number of buckets of up to about ``block`` members. Each
    bucket of the larger set can then share members with only one bucket of the smaller set.
    """

    def num_buckets_sql(size_sql: str) -> str:
        return f"(1 << int(greatest(ceil(log2({size_sql} / {block})), 0)))"

    by_bucket = members_with_size.groupBy(
        "set_id", F.expr(f"pmod(hash(member), {num_buckets_sql('size')}) AS part")
    )
    buckets = materialize(by_bucket.agg(F.collect_list("member").alias("members")))
    exploded = pairs.selectExpr(
        "*",
        f"explode(sequence(0, {num_buckets_sql('greatest(size_a, size_b)')} - 1)) AS part",
    )
    exploded = exploded.selectExpr(
        "*",
        f"part % {num_buckets_sql('size_a')} AS part_a",
        f"part % {num_buckets_sql('size_b')} AS part_b",
    )
    hot_keys = find_hot_keys(
        exploded.selectExpr("stack(2, set_a, part_a, set_b, part_b) AS (set_id, part)"),
        "set_id",
        "part",
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"part_{side}"]
        exploded = salted_join(
            exploded,
            buckets.toDF(*join_keys, f"members_{side}"),
            join_keys,
            hot=hot_keys,
        )
    overlap = F.expr("sum(size(array_intersect(members_a, members_b))) AS overlap")
    return exploded.groupBy("set_a", "set_b", "size_a", "size_b").agg(overlap)
