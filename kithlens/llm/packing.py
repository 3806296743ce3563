"""Bin packing of pieces into as few sequences as possible, with lower bounds on the optimum.

Pieces are hash-partitioned to a fixed target size, and each partition is packed with best-fit
decreasing. Dual feasible functions give a lower bound on each partition's sequence count; a partition
that meets it is certified optimal. Uncertified partitions release all sequences that are not full,
while certified ones release only a sequence that is at most half full. Released sequences are
repartitioned and repacked, and the new packing is kept wherever it uses fewer sequences.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.relational import union_all
from kithlens.storage.scratch import materialize

NUM_STEP_FUNCTIONS = 20
PLAN_SCHEMA = (
    "serial bigint, length bigint, sequence_id bigint, offset bigint, is_released boolean, "
    "part bigint, sequences bigint, lower_bound bigint, saved bigint"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed pieces, and ``exchange, part, pieces, sequences, lower_bound`` for each packed partition."""

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 32_768, exchanges: int = 3
) -> PackingResult:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a zero-based, contiguous ``offset`` within it.

    Repacking rounds (``exchanges``) shuffle only lengths, not payloads, and stop early once they save
    no sequences. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows are packed like any others. Raises ``ValueError`` if a length is null or
    not between 1 and ``capacity``.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("bigint")
    )
    rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    num_pieces, num_valid = rows.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity:d})"
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(
            partition.sort_by([("length", "descending"), ("serial", "ascending")]),
            capacity,
        )

    pending = rows.selectExpr(
        "serial", "length", "serial AS sequence_id", "0L AS offset"
    )
    finalized, certificates = [], []
    for exchange in range(exchanges + 1):
        num_partitions = max(math.ceil(num_pieces / partition_pieces), 1)
        partitioned = pending.withColumn(
            "part", F.pmod(F.xxhash64(F.lit(exchange), "sequence_id"), num_partitions)
        )
        plan = materialize(
            partitioned.groupBy("part").applyInArrow(repack, PLAN_SCHEMA)
        )
        partition_stats = plan.groupBy(
            F.lit(exchange).alias("exchange"), "part", "sequences", "lower_bound"
        ).count()
        certificates.append(
            partition_stats.selectExpr(
                "exchange", "part", "count AS pieces", "sequences", "lower_bound"
            )
        )
        finalized.append(plan.filter("NOT is_released").select(*pending.columns))
        pending = plan.filter("is_released").select(*pending.columns)
        if num_partitions == 1:
            break
        num_pieces, max_saved = plan.selectExpr(
            "count_if(is_released)", "max(saved)"
        ).first()
        if not num_pieces or exchange and not max_saved:
            break
    packed_pieces = rows.join(union_all([*finalized, pending]), "serial").select(
        "row.*", "sequence_id", "offset"
    )
    return PackingResult(packed_pieces, union_all(certificates))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces that have ``doc_id`` and ``ids`` into ``sequence_id, length, doc_ids, offsets, ids``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids_expr = "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        ids_expr,
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each piece to the fullest sequence it fits in.

    Returns each piece's sequence id (the index of that sequence's first piece) and its offset.
    """
    free_spaces: list[int] = []
    sequences_by_space: dict[int, list[int]] = {}
    sequence_ids, offsets = [], []
    for piece_index, length in enumerate(lengths):
        sequence_id, free_space = piece_index, capacity
        if (position := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[position]
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                del sequences_by_space[free_space], free_spaces[position]
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_space)
        if free_space - length not in sequences_by_space:
            insort(free_spaces, free_space - length)
        sequences_by_space.setdefault(free_space - length, []).append(sequence_id)
    return sequence_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual feasible function maps sizes so that any pieces that fit in one sequence still do. The mapped
    total divided by the mapped capacity is therefore a lower bound. The tightest of many is returned.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        int(np.max(-(-(mapped_sizes @ counts) // mapped_capacity)))
        for mapped_sizes, mapped_capacity in _apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def _apply_dual_feasible_functions(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield the mapped sizes and capacities for each function, with one row per parameter value."""
    yield sizes, capacity
    # Fekete and Schepers (2001): round down to a multiple of 1 / (k + 1), then rescale that step to 1 / k.
    k = np.arange(1, NUM_STEP_FUNCTIONS + 1)[:, None]
    steps, remainder = np.divmod(sizes * (k + 1), capacity)
    yield np.where(remainder == 0, sizes * k, steps * capacity), capacity * k[:, 0]
    thresholds = np.unique(
        np.minimum(sizes, capacity - sizes + 1).clip(max=max(capacity // 2, 1))
    )
    for k in (
        np.array_split(thresholds[:, None], len(thresholds) // 128 + 1)
        if len(sizes)
        else ()
    ):
        # Martello and Toth (1990): ignore sizes below k, and round sizes above capacity - k up to the capacity.
        yield np.where(sizes > capacity - k, capacity, sizes * (sizes >= k)), capacity
        # Carlier, Clautiaux and Moukrim (2007): count the pieces of size k that each size displaces.
        max_pieces = capacity // k
        mapped_large_sizes = np.where(
            2 * sizes == capacity,
            max_pieces,
            2 * (max_pieces - (capacity - sizes) // k),
        )
        yield np.where(
            2 * sizes < capacity, 2 * (sizes // k), mapped_large_sizes
        ), 2 * max_pieces[:, 0]


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack the pieces of complete sequences, sorted longest first, keeping the result if it uses fewer sequences."""
    serial, length, sequence_id, offset, part = (
        column.to_numpy() for column in partition.columns
    )
    initial_count = len(np.unique(sequence_id))
    first_piece_indices, new_offsets = best_fit(length.tolist(), capacity)
    if len(set(first_piece_indices)) < initial_count:
        sequence_id = serial[first_piece_indices]
        offset = np.array(new_offsets)
    unique_ids, sequence_index = np.unique(sequence_id, return_inverse=True)
    sequence_length = np.bincount(sequence_index, length)[sequence_index]
    bound = lower_bound(length, capacity)
    stats = {
        "sequences": len(unique_ids),
        "lower_bound": bound,
        "saved": initial_count - len(unique_ids),
    }
    return pa.table(
        {
            "serial": serial,
            "length": length,
            "sequence_id": sequence_id,
            "offset": offset,
            "is_released": (
                sequence_length < capacity
                if len(unique_ids) > bound
                else 2 * sequence_length <= capacity
            ),
            "part": part,
            **{name: np.full(len(serial), value) for name, value in stats.items()},
        }
    )
