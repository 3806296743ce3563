"""Byte-level context-tree weighting (CTW), following Willems, Shtarkov and Tjalkens (1995).

Each byte is modelled as eight binary decisions. A node is identified by a context (the previous ``d``
bytes) and the already decided bits of the current byte, and counts the zeros and ones that followed
in training. Their Krichevsky-Trofimov (KT) probability is averaged with the product over the node's
children, whose contexts are one byte longer. The root is thus a mixture of all trees up to the
maximum depth.

An n-gram is a byte with its longest context, packed into a big-endian integer. Its probability is the
mixture's prediction given the training counts. Subtrees rooted at depth 2 are weighted in parallel;
their size is bounded by the alphabet, regardless of how often a context occurs. The two levels above
them have at most 65,535 nodes and are sent to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.llm.features import FeatureExtractor
from kithlens.llm.texts import (
    byte_grams,
    concat_padded_bytes,
    get_text_indices,
    iter_byte_windows,
)

# Sentinel bytes that never occur in valid UTF-8: the first pads the context before a text, the second marks its end.
BEFORE_TEXT, END_OF_TEXT = b"\xfe", b"\xff"
SUBTREE_DEPTH = 2
MAX_DEPTH = 6


def byte_contexts(depth: int) -> FeatureExtractor:
    """Return an extractor of one n-gram per byte of the ASCII-lowercased text, plus one for the end marker."""
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes")

    def extract(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
        data, offsets = concat_padded_bytes(
            pc.ascii_lower(texts), BEFORE_TEXT * depth, END_OF_TEXT
        )
        for window in iter_byte_windows(len(data) - depth):
            is_coded = data[depth:][window] != ord(BEFORE_TEXT)
            yield get_text_indices(offsets, window)[is_coded], pa.array(
                byte_grams(data, window, depth + 1)[is_coded]
            )

    return FeatureExtractor(pa.int64(), extract)


def code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``feature, occurrences, bits`` for each n-gram in a materialized result of ``count_features``."""
    subtree_key = F.expr(f"shiftright(feature & {_ancestor_mask(SUBTREE_DEPTH)}, 8)")
    subtrees = counts.withColumn("subtree", subtree_key).groupBy("subtree")

    def compute_roots(grams: pa.Table) -> pa.Table:
        root = _build_subtree(grams, depth)[-1]
        return pa.table(
            {
                "node": root.nodes,
                "zeros": root.zeros,
                "ones": root.ones,
                "weighted": root.weighted,
            }
        )

    roots = subtrees.applyInArrow(
        compute_roots, "node bigint, zeros double, ones double, weighted double"
    )
    parent_key = F.col("node").bitwiseAND(_ancestor_mask(SUBTREE_DEPTH - 1))
    parents = roots.groupBy(parent_key).sum("zeros", "ones", "weighted").toArrow()
    top_levels = _build_weighted_levels(
        SUBTREE_DEPTH - 1, 0, *(column.to_numpy() for column in parents.columns)
    )

    def compute_code_lengths(grams: pa.Table) -> pa.Table:
        nodes, bits = _expand_bit_decisions(grams["feature"].to_numpy())
        probs = np.full(len(nodes), 0.5)
        for level in (*_build_subtree(grams, depth), *top_levels):
            probs = level.mixed(nodes, bits, probs)
        lengths = -np.log2(probs).reshape(8, -1).sum(axis=0)
        return grams.select(["feature", "occurrences"]).append_column(
            "bits", pa.array(lengths)
        )

    return subtrees.applyInArrow(
        compute_code_lengths, "feature bigint, occurrences bigint, bits double"
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one depth of the context tree.

    ``weighted`` is the log-probability of the mixture, and ``own`` is the weight of the node's own estimate in it.
    """

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    own: np.ndarray

    def mixed(
        self, leaves: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability by mixing this level's KT estimate with the next deeper level's prediction."""
        node_idx = np.searchsorted(self.nodes, leaves & _ancestor_mask(self.depth))
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        weight = self.own[node_idx]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _ancestor_mask(depth: int) -> int:
    """Return the bitmask that maps a node to its ancestor at ``depth``."""
    return 256 ** (depth + 1) - 1


def _expand_bit_decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and the outcome of each n-gram's eight binary decisions.

    A node's lowest byte holds a leading 1 followed by the bits decided so far.
    """
    bits_left = np.arange(8, 0, -1)[:, None]
    return (grams & ~0xFF | (grams & 0xFF | 0x100) >> bits_left).ravel(), (
        grams >> bits_left - 1 & 1
    ).ravel()


def _build_subtree(grams: pa.Table, depth: int) -> list[_TreeLevel]:
    nodes, bits = _expand_bit_decisions(grams["feature"].to_numpy())
    train_counts = np.tile(grams["trained"].to_numpy(), 8)
    return _build_weighted_levels(
        depth,
        SUBTREE_DEPTH,
        nodes,
        train_counts * (1 - bits),
        train_counts * bits,
        None,
    )


def _build_weighted_levels(
    max_depth: int,
    min_depth: int,
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    weighted: np.ndarray | None,
) -> list[_TreeLevel]:
    """Build tree levels bottom-up from their children's counts and mixtures. ``weighted`` is None for leaves."""
    levels = []
    for depth in range(max_depth, min_depth - 1, -1):
        nodes, parent_idx = np.unique(
            nodes & _ancestor_mask(depth), return_inverse=True
        )
        zeros = np.bincount(parent_idx, zeros)
        ones = np.bincount(parent_idx, ones)
        log_kt = _log_kt_estimate(zeros, ones)
        if weighted is None:
            weighted, own_weight = log_kt, np.ones(len(nodes))
        else:
            log_children = np.bincount(parent_idx, weighted)
            weighted = np.logaddexp(log_kt, log_children) - math.log(2)
            own_weight = np.exp(-np.logaddexp(0, log_children - log_kt))
        levels.append(_TreeLevel(depth, nodes, zeros, ones, weighted, own_weight))
    return levels


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log-probability of a sequence with the given counts."""
    gamma_args = pa.array(
        np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1.0])
    ).dictionary_encode()
    log_gamma = np.fromiter(
        map(math.lgamma, gamma_args.dictionary.to_numpy().tolist()), float
    )
    lgamma_zeros, lgamma_ones, lgamma_total = log_gamma[
        gamma_args.indices.to_numpy()
    ].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
