"""Near-duplicate detection using connected components of SimHash fingerprints with a small Hamming distance.

Identical fingerprints are deduplicated first. The distinct ones are bucketed by Golay key and compared
within each bucket. Each task emits only a spanning forest of the edges it finds, so the row count
for a large cluster of near duplicates is linear in its size rather than quadratic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.components import component_labels
from kithlens.llm.golay import MAX_DISTANCE, build_correction_table, fuzzy_keys
from kithlens.llm.screening import text_hash, drop_duplicate_rows
from kithlens.llm.texts import text_or_empty
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.session import get_shuffle_partitions
from kithlens.storage.scratch import materialize

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Selects bits 0 and 32, so a single sum counts two hash bits at once, one in each half of a long.
TWO_LANE_MASK = 1 << 32 | 1


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint`` for every row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the text's
    shingles, including duplicates. Text is split on ASCII whitespace and only A-Z are lowercased. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    text = text_or_empty()
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, UPPER_CASE, UPPER_CASE.lower())
    )
    tokenized = documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    shingle_starts = tokenized.withColumn(
        "start",
        F.expr(f"explode(sequence(0, greatest(size(words) - {shingle_words:d}, 0)))"),
    )
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes = shingle_starts.withColumn(
        "hash",
        F.expr(f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_sql})))"),
    )
    bit_counts = hashes.groupBy("doc_id", "text_hash").agg(
        F.expr("count(*) AS shingles"),
        F.expr("count_if(start = 0) AS copies"),
        *(
            F.expr(f"sum(shiftright(hash, {bit}) & {TWO_LANE_MASK}) AS votes{bit}")
            for bit in range(32)
        ),
    )
    lanes = [f"(votes{bit} & {2**32 - 1})" for bit in range(32)] + [
        f"shiftright(votes{bit}, 32)" for bit in range(32)
    ]
    majority_sql = "(bits, votes) -> shiftleft(bits, 1) | bigint(2 * votes > shingles)"
    fingerprint_sql = (
        f"aggregate(array({', '.join(reversed(lanes))}), 0L, {majority_sql})"
    )
    return bit_counts.selectExpr(
        "doc_id",
        "text_hash",
        f"explode(array_repeat({fingerprint_sql}, int(copies))) AS fingerprint",
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, group_size, kept`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Exactly one row per component is marked ``kept``, even
    with duplicate rows or ids. ``component_id`` is null only if all ids in the component are null.
    Null and blank texts all have fingerprint 0, so they belong to the same component.
    """
    rows = materialize(
        compute_fingerprints(documents, shingle_words).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    row_count = rows.count()
    sort_key = F.expr("struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash, serial)")
    fingerprint_groups = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    edges = spanning_links(rows.select("fingerprint"), max_distance)
    labels = component_labels(edges).toDF("fingerprint", "label")
    labelled = fingerprint_groups.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    labelled = materialize(labelled)
    components = labelled.groupBy("label").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
    hot_labels = find_hot_keys(labelled, "label", row_count=row_count)
    membership = salted_join(
        labelled.select("fingerprint", "label"), components, "label", hot=hot_labels
    )
    return salted_join(
        rows,
        membership,
        "fingerprint",
        hot=find_hot_keys(rows, "fingerprint", row_count=row_count),
    ).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "winner.doc_id AS component_id",
        "group_size",
        "serial = winner.serial AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` component, preserving all columns."""
    return drop_duplicate_rows(
        documents, near_duplicates(documents, shingle_words, max_distance)
    )


def spanning_links(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return ``id, neighbour`` edges between ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. A hot key
    with too many fingerprints for one task is split into blocks, and each pair of blocks is compared
    under a separate key.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find all pairs only up to a distance of {MAX_DISTANCE}"
        )
    correction_table = build_correction_table()

    def add_golay_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = fuzzy_keys(batch["fingerprint"].to_numpy(), correction_table)
            yield pa.record_batch({"key": keys, "fingerprint": values})

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(keys, values, max_distance)
            for keys, values in _align_batches_to_keys(batches)
        )

    # Each row expands into dozens, so set the partition count explicitly instead of relying on the small input size.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    keyed = distinct_fingerprints.mapInArrow(
        add_golay_keys, "key bigint, fingerprint bigint"
    )
    if hot_keys := find_hot_keys(keyed, "key"):
        num_blocks = hot_keys.piece_count(["key"])
        block_pairs = keyed.withColumn(
            "own", F.pmod(F.xxhash64("fingerprint"), num_blocks)
        )
        block_pairs = block_pairs.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        keyed = block_pairs.selectExpr(
            "xxhash64(key, least(own, other), greatest(own, other)) AS key",
            "fingerprint",
        )
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_edges, "id bigint, neighbour bigint")
    )


def _align_batches_to_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and fingerprints from sorted batches, rebatched so that no key spans two batches."""
    keys = values = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"].to_numpy())
        values = np.append(values, batch["fingerprint"].to_numpy())
        last_key_start = np.searchsorted(keys, keys[-1])
        yield keys[:last_key_start], values[:last_key_start]
        keys = keys[last_key_start:]
        values = values[last_key_start:]
    yield keys, values


def _build_spanning_forest(
    keys: np.ndarray, values: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each key, vectorized across keys, and link each node to its component's minimum."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    remaining_in_key = np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    left, step = np.flatnonzero(remaining_in_key), 1
    while len(left):
        matches = left[
            np.bitwise_count((values[left] ^ values[left + step]).view(np.uint64))
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + step]
        )
        left = left[remaining_in_key[left] > step]
        step = step + 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"id": nodes[has_parent], "neighbour": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
