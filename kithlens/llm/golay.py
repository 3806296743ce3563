"""Fuzzy hash keys based on the binary Golay code, shared by 64-bit fingerprints at a small Hamming distance.

The (23, 12) code is perfect: every 23-bit word decodes to exactly one of 4,096 codewords. Decoding
a word and each of its one-bit neighbours gives at most six codeword indices, and

* two words that differ in up to two bits share one index, that of the word between them;
* two words that differ in up to one bit each produce the other's own index, so keeping only the
  indices no greater than a word's own still guarantees that they share the smaller one.

A fingerprint is split into three segments, paired cyclically. If at most four bits differ, then either
two segments differ in at most one bit each, or one is equal and the next differs in at most two. Each
case generates keys from a pair of segments. This gives about 46 keys of 24 to 34 bits per fingerprint,
with no false negatives.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CODE_BITS, PARITY_BITS, INDEX_BITS = 23, 11, 12

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word modulo the generator polynomial. Codewords have a syndrome of zero."""
    for bit in reversed(range(PARITY_BITS, CODE_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - PARITY_BITS)
    return words


def build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, lowest weight first, padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(CODE_BITS), weight)
    ]
    errors = np.array(errors)
    order = np.argsort(compute_syndromes(errors), kind="stable")
    syndromes = compute_syndromes(errors[order])
    table = np.full((1 << PARITY_BITS, 6), -1)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = errors[order]
    return table


def find_nearby_codeword_indices(
    words: np.ndarray, correction_table: np.ndarray
) -> np.ndarray:
    """Return the indices of the codewords within four bits of each word, nearest first, padded with -1."""
    errors = correction_table[compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> PARITY_BITS, -1)


def fuzzy_keys(
    fingerprints: np.ndarray, correction_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``key, fingerprint`` pairs such that fingerprints within ``MAX_DISTANCE`` bits share a key."""
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in SEGMENTS]
    within_two = [
        find_nearby_codeword_indices(segment, correction_table) for segment in segments
    ]
    within_one = [
        np.where(indices <= indices[:, :1], indices, -1) for indices in within_two
    ]
    cases = []
    for seg, next_seg in ((0, 1), (1, 2), (2, 0)):
        cases += [
            (within_one[seg], within_one[next_seg]),
            (segments[seg][:, None], within_two[next_seg]),
        ]
    keys, rows = [], []
    for case_idx, (left, right) in enumerate(cases):
        row, i, j = np.nonzero((left >= 0)[:, :, None] & (right >= 0)[:, None, :])
        keys.append(
            (case_idx << CODE_BITS | left[row, i]) << INDEX_BITS | right[row, j]
        )
        rows.append(row)
    return np.concatenate(keys), fingerprints[np.concatenate(rows)]
