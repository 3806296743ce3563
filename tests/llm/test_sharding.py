"""Test shard assignment against scalar jump consistent hashing, and invariants when adding shards."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from kithlens.llm import queries
from kithlens.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from kithlens.session import settings
from tests.support import to_multiset, collect_multiset


def jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(shards):
    keys = [0, 1, 2**64 - 1, *map(random.Random(shards).getrandbits, [64] * 2000)]
    assert jump_hash(np.array(keys, np.uint64).view(np.int64), shards).tolist() == [
        jump_consistent_hash(key, shards) for key in keys
    ]


def test_adding_a_shard_moves_rows_evenly_and_only_to_the_new_shard(spark):
    move_counts = (
        find_moved_rows(spark.range(90_000), 8, 9, key="id")
        .groupBy("shard", "new_shard")
        .count()
        .collect()
    )
    assert sorted(row[:2] for row in move_counts) == [(shard, 8) for shard in range(8)]
    assert all(
        row["count"] == pytest.approx(90_000 / 9 / 8, rel=0.1) for row in move_counts
    )


def test_preserves_edge_case_rows(odd_documents, either_plan):
    sharded_df = assign_shards(odd_documents.selectExpr("*", "'old' AS shard"), 4)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        odd_documents
    )
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == odd_documents.select("doc_id").distinct().count()
    )
    assert_contiguous_slots(sharded_df)


def test_assignment_is_independent_of_partitioning(spark):
    expected = collect_multiset(assign_shards(spark.range(3000).toDF("doc_id"), 5))
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_multiset(
                assign_shards(spark.range(3000).toDF("doc_id").repartition(11), 5)
            )
            == expected
        )


def test_rows_with_same_key_are_written_to_same_shard(spark, odd_documents, tmp_path):
    write_shards(odd_documents, f"{tmp_path}/shards", 8, key="source")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 1
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards"))


def test_query_assigns_every_document_to_a_shard(
    spark, medium_dataset, given_documents
):
    result = queries.document_shards(spark, medium_dataset)
    texts = {doc_id: row["text"].encode() for doc_id, row in given_documents.items()}
    expected = to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert (
        collect_multiset(result.select("doc_id", "size", "text_crc32", "law"))
        == expected
    )
    assert result.filter(
        "shard BETWEEN 0 AND 7 AND grown_shard IN (shard, 8)"
    ).count() == len(given_documents)
    assert_contiguous_slots(result)
