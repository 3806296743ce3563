"""Test SimHash groups against an all-pairs comparison, and the recall guarantee of the Golay keys."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kithlens.llm import queries
from kithlens.llm.golay import build_correction_table, fuzzy_keys, compute_syndromes
from kithlens.llm.simhash import drop_near_duplicates, near_duplicates, spanning_links
from kithlens.session import settings
from tests.llm.corpora import documents, prose, create_df
from tests.support import LARGE_DATA_OPTIONS, to_multiset, collect_multiset

# With this many shuffle partitions, the join keys of a dense group are treated as hot keys.
TILED_JOIN_OPTIONS = {**LARGE_DATA_OPTIONS, "spark.sql.shuffle.partitions": "200"}


def fingerprint(text, shingle_size=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            b" ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    fingerprints = [simhash for _, simhash in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    for doc_id, simhash in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_simhash in doc_fingerprints
            if other_simhash in components[simhash]
        ]
        yield doc_id, simhash, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


def flip_random_bits(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def test_golay_code_is_perfect():
    correction_table = build_correction_table()
    assert Counter(np.bitwise_count(correction_table[:, 0]).tolist()) == {
        0: 1,
        1: 23,
        2: 253,
        3: 1771,
    }
    assert (
        compute_syndromes(correction_table[correction_table >= 0])
        == np.nonzero(correction_table >= 0)[0]
    ).all()


@pytest.mark.parametrize("base", [0, -0x5851F42D4C957F2D])
def test_every_fingerprint_within_four_bits_shares_a_key(base):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(5)
        for bits in combinations(range(64), count)
    ]
    correction_table = build_correction_table()
    base_keys, _ = fuzzy_keys(np.array([base]), correction_table)
    for neighbors in np.array_split(
        np.array(flip_masks, np.uint64).view(np.int64) ^ base, 64
    ):
        keys, values = fuzzy_keys(neighbors, correction_table)
        assert len(np.unique(values[np.isin(keys, base_keys)])) == len(neighbors)


@pytest.mark.parametrize(
    "distance, options", [(4, {}), (2, {}), (4, TILED_JOIN_OPTIONS)]
)
def test_spanning_links_yield_same_components_as_all_pairs(spark, distance, options):
    rng = random.Random(distance)
    fingerprints = [flip_random_bits(rng, 12345, rng.randint(0, 2)) for _ in range(700)]
    for _ in range(60):
        fingerprints.append(to_signed_int64(rng.getrandbits(64)))
        for _ in range(6):
            fingerprints.append(
                flip_random_bits(
                    rng,
                    fingerprints[-1],
                    rng.choice([distance, distance, distance + 1]),
                )
            )
    with settings(spark, options):
        edges = spanning_links(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), distance
        ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_dense_group_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)
    ]
    assert spanning_links(
        create_df(spark, zip(fingerprints), "fingerprint bigint")
    ).count() < 20 * len(fingerprints)


def test_matches_all_pairs_reference_on_edge_cases(spark, rows, either_plan):
    original = prose(random.Random(5), 1500)
    rows = [
        *rows,
        (900, original),
        (800, original.upper()),
        (700, f"{original} end"),
        (None, f"start {original}"),
    ]
    df = documents(spark, rows)
    result = near_duplicates(df)
    expected = list(expected_groups(rows))
    assert collect_multiset(
        result.select("doc_id", "fingerprint", "component_id", "group_size")
    ) == to_multiset(expected)
    assert expected[-1][2:] == (700, 4)

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert deduplicated_df.count() == round(sum(1 / size for *_, size in expected))
    assert collect_multiset(deduplicated_df.select("doc_id")) == collect_multiset(
        result.filter("kept").select("component_id")
    )


def test_rejects_unsupported_max_distance(no_documents):
    with pytest.raises(ValueError, match="up to a distance of 4"):
        near_duplicates(no_documents, max_distance=5)


def test_query_matches_all_pairs_reference(spark, medium_dataset, given_documents):
    groups = expected_groups(
        [(doc_id, row["text"]) for doc_id, row in given_documents.items()]
    )
    expected = to_multiset(
        (doc_id, f"{simhash % 2**64:016x}", component_id)
        for doc_id, simhash, component_id, _ in groups
    )
    result = queries.near_duplicates(spark, medium_dataset)
    assert (
        collect_multiset(result.select("doc_id", "fingerprint", "component_id"))
        == expected
    )
