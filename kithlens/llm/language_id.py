"""Language identification using rank-order n-gram profiles, following Cavnar and Trenkle (1994).

A profile ranks the most frequent n-grams of a text or a language, breaking ties by byte order. An
n-gram is one to five UTF-8 bytes, starting on a character boundary, taken from a lowercased run of
letters padded with a space on each side. A document is assigned the language whose profile has the
smallest out-of-place distance from its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.llm.texts import (
    SPACE,
    byte_grams,
    chunk_bounds,
    iter_chunks,
    normalize_to_bytes,
    get_text_indices,
    valid_utf8_text,
    run_starts,
    limit_arrow_batch_size,
    partial_sum_by_keys,
    iter_byte_windows,
)
from kithlens.operators.ranking import top_k_per_group
from kithlens.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_GRAM_LENGTH = 5
GRAM_BITS = 8 * MAX_GRAM_LENGTH
GRAM_MASK = (1 << GRAM_BITS) - 1
SPACE_UNIGRAM = SPACE << (GRAM_BITS - 8)

# Size of each text's count histogram. Higher counts are rare; they share the last bucket and are all ranked.
COUNT_BUCKETS = 16

# The n-gram arrays use up to about 100 times as much memory as their input texts.
GRAM_CHUNK_BYTES = 1 << 18

# Profiles are sent to every task. More distinct labels than this indicate that the column does not hold languages.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    grams: dict[str, np.ndarray]
    size: int


def learn_profiles(labelled_docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count the n-grams of all rows with a ``text`` and a ``lang``, and keep the top ``size`` per language."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = partial_sum_by_keys(
            map(
                _count_longest_grams_by_language, iter_chunks(batches, GRAM_CHUNK_BYTES)
            ),
            ["lang", "gram"],
        )
        return map(_count_all_grams_by_language, longest)

    rows = labelled_docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    partial_counts = rows.mapInArrow(count_grams, "lang string, gram bigint, n bigint")
    with scratch_scope(), limit_arrow_batch_size(labelled_docs.sparkSession):
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        thresholds = materialize(_compute_count_thresholds(counts, size))
        if thresholds.count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        candidates = counts.join(F.broadcast(thresholds), "lang").filter("n >= least")
        top_grams = top_k_per_group(candidates, ["lang"], "n", size, "gram")
        profile_rows = sorted(
            top_grams.groupBy("lang")
            .agg(F.expr("sort_array(collect_list(struct(place, gram))).gram"))
            .collect()
        )
    return LanguageProfiles(
        {language: np.array(grams, np.int64) for language, grams in profile_rows}, size
    )


def predict_language(
    profiles: LanguageProfiles, column: str = "text", size: int = 400
) -> Column:
    """Return ``struct(lang_pred, score)``, predicted from the ``size`` most frequent n-grams of the whole text.

    The score is 1 minus the out-of-place distance divided by its maximum possible value, so 0 means
    that no n-gram is known. Ties are broken by language name. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    labels = pa.array([*profiles.grams, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(profiles.grams))
        scores = np.zeros(len(texts))
        for rows in chunk_bounds(texts, GRAM_CHUNK_BYTES) if profiles.grams else ():
            label_idx[rows], scores[rows] = _find_nearest_language(
                texts[rows], profiles, size
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), pa.array(scores)], ["lang_pred", "score"]
        )

    return nearest_language(
        F.when(F.col(column).rlike(r"\p{L}"), valid_utf8_text(column))
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` from ``predict_language`` for every row, including duplicates."""
    return documents.select("doc_id", predict_language(profiles).alias("guess")).select(
        "doc_id", "guess.*"
    )


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Drop rows whose text has no letters or scores at most ``min_score`` for every language, keeping all columns."""
    return documents.filter(predict_language(profiles)["score"] > min_score)


def _compute_count_thresholds(counts: DataFrame, size: int) -> DataFrame:
    """Return ``lang, least``: a lower bound on the counts of each language's ``size`` most frequent n-grams.

    Counts are grouped into a few hundred log-scale buckets, taken from the highest down, to avoid
    ranking the long tail.
    """
    buckets = counts.groupBy("lang", F.floor(8 * F.log2("n")))
    buckets = buckets.agg(F.count("*").alias("grams"), F.min("n").alias("least"))
    grams_above = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("least"))
    ) - F.col("grams")
    top_buckets = buckets.withColumn("above", grams_above).filter(F.col("above") < size)
    return top_buckets.groupBy("lang").agg(F.min("least").alias("least"))


def _count_longest_grams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the longest n-gram starting at each character and return ``key, count``, sorted by key.

    Text ``i`` counts towards ``group_ids[i]``. A key packs the n-gram into its lowest ``GRAM_BITS``
    bits and the group id into the bits above.
    """
    data, offsets = normalize_to_bytes(texts, "LM")
    keys = counts = np.empty(0, np.int64)
    for window in iter_byte_windows(len(data)):
        longest = (group_ids.astype(np.int64) << GRAM_BITS)[
            get_text_indices(offsets, window)
        ]
        longest |= byte_grams(data, window, MAX_GRAM_LENGTH)
        is_letter = np.append(
            data[window.start : window.stop + 3] != SPACE, [False] * 3
        )
        first, second, third, fourth = (
            is_letter[shift : shift + len(longest)] for shift in range(4)
        )
        # Truncate each n-gram after the space that ends its word.
        longest &= _prefix_mask(
            np.uint8(2) + second + (second & third) + (second & third & fourth)
        )
        is_char_start = data[window] & 0xC0 != 0x80
        window_keys = longest[is_char_start & (first | second)]
        window_keys.sort()
        starts = run_starts(window_keys)
        keys = np.append(keys, window_keys[starts])
        counts = np.append(counts, np.diff(starts, append=len(window_keys)))
        if window.start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
    return keys, counts


def _prefix_mask(length: int | np.ndarray) -> np.int64 | np.ndarray:
    """Return the bitmask that keeps a key's group id and the first ``length`` bytes of its n-gram."""
    return np.int64(-1) << (GRAM_BITS - 8 * length)


def _count_all_grams(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive ``key, count`` for n-grams of every length from the sorted counts of the longest n-grams.

    An n-gram occurs wherever it is a prefix of a longest n-gram, and keys that share a prefix are
    adjacent in sorted order.
    """
    prefix_sums = np.cumsum(counts) - counts
    total = counts.sum()
    all_keys, all_counts = [], []
    for length in range(MAX_GRAM_LENGTH, 1, -1):
        prefixes = keys & _prefix_mask(length - 1)
        exact_length_idx = np.flatnonzero(keys != prefixes)
        all_keys.append(keys[exact_length_idx])
        all_counts.append(counts[exact_length_idx])
        starts = run_starts(prefixes)
        keys = prefixes[starts]
        prefix_sums = prefix_sums[starts]
        counts = np.diff(prefix_sums, append=total)
    is_letter = keys & GRAM_MASK != SPACE_UNIGRAM
    return np.concatenate([*all_keys, keys[is_letter]]), np.concatenate(
        [*all_counts, counts[is_letter]]
    )


def _count_longest_grams_by_language(chunk: pa.RecordBatch) -> pa.Table:
    """Return ``lang, gram, n`` for the longest n-grams in a batch of ``lang, text`` rows."""
    languages = chunk["lang"].dictionary_encode()
    keys, counts = _count_longest_grams(chunk["text"], languages.indices.to_numpy())
    return pa.table(_build_language_batch(languages.dictionary, keys, counts))


def _count_all_grams_by_language(longest: pa.RecordBatch) -> pa.RecordBatch:
    """Expand ``lang, gram, n`` counts of the longest n-grams to all lengths. Each ``lang, gram`` must be unique."""
    languages = longest["lang"].dictionary_encode()
    keys = (
        languages.indices.to_numpy().astype(np.int64) << GRAM_BITS
        | longest["gram"].to_numpy()
    )
    order = np.argsort(keys)
    return _build_language_batch(
        languages.dictionary,
        *_count_all_grams(keys[order], longest["n"].to_numpy()[order]),
    )


def _build_language_batch(
    labels: pa.Array, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"lang": labels.take(keys >> GRAM_BITS), "gram": keys & GRAM_MASK, "n": counts}
    )


def _select_candidate_grams(
    keys: np.ndarray, counts: np.ndarray, num_texts: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``key, count``, sorted by key, for the n-grams that may be among their text's ``size`` most frequent."""
    text_idx = keys >> GRAM_BITS
    histogram = np.bincount(
        np.minimum(counts, COUNT_BUCKETS - 1) * num_texts + text_idx,
        minlength=COUNT_BUCKETS * num_texts,
    )
    cumulative_grams, thresholds = np.zeros((2, num_texts), np.int64)
    # Scan from the highest count down to 1, incrementing the threshold for each count that ``size`` n-grams reach.
    for bucket_sizes in histogram.reshape(COUNT_BUCKETS, num_texts)[:0:-1]:
        cumulative_grams += bucket_sizes
        thresholds += cumulative_grams >= size
    candidate_idx = np.flatnonzero(counts >= thresholds[text_idx])
    candidate_idx = candidate_idx[np.argsort(keys[candidate_idx], kind="stable")]
    return keys[candidate_idx], counts[candidate_idx]


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram and rank of each text's ``size`` most frequent n-grams."""
    keys, counts = _count_all_grams(*_count_longest_grams(texts, np.arange(len(texts))))
    keys, counts = _select_candidate_grams(keys, counts, len(texts), size)
    text_idx = keys >> GRAM_BITS
    # Pack three sort keys into one integer: 14 bits of text index, 18 of the count's dense rank, 32 of position.
    count_ranks = np.cumsum(np.bincount(counts)[::-1] > 0)[::-1]
    positions = np.arange(len(keys))
    sort_keys = np.sort(
        (text_idx << 50 | count_ranks[counts] << 32 | positions).view(np.uint64)
    )
    ranks = positions - np.searchsorted(text_idx, np.arange(len(texts)))[text_idx]
    in_profile = ranks < size
    return (
        text_idx[in_profile],
        keys[sort_keys[in_profile].astype(np.uint32)] & GRAM_MASK,
        ranks[in_profile],
    )


def _find_nearest_language(
    texts: pa.Array, profiles: LanguageProfiles, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's nearest language (one past the last if undetermined) and its score."""
    text_idx, grams, ranks = _build_text_profiles(texts, size)
    encoded = pa.array(grams).dictionary_encode()
    unique_grams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    distances = []
    for profile in profiles.grams.values():
        # N-grams missing from the profile get a sentinel rank that incurs the maximum distance.
        lang_ranks = np.full(len(unique_grams), -profiles.size)
        _, matched_idx, matched_ranks = np.intersect1d(
            unique_grams, profile, assume_unique=True, return_indices=True
        )
        lang_ranks[matched_idx] = matched_ranks
        distances.append(
            np.bincount(
                text_idx,
                np.minimum(np.abs(lang_ranks[codes] - ranks), profiles.size),
                len(texts),
            )
        )
    max_distance = np.bincount(text_idx, minlength=len(texts)) * profiles.size
    label_idx = np.where(max_distance > 0, np.argmin(distances, axis=0), len(distances))
    return label_idx, (max_distance - np.min(distances, axis=0)) / np.maximum(
        max_distance, 1
    )
