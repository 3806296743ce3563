"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

Words are lowercased runs of letters and digits. A document overlaps a benchmark item if a window of
consecutive words matches in both, up to a few substitutions. A seed hashes only the positions marked
1 in its mask, and the masks are chosen so that at least one always skips the substituted positions.
The two tables are joined on seed, and each hit is verified by comparing the surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.llm.screening import text_hash
from kithlens.llm.texts import (
    SPACE,
    iter_chunks,
    split_words,
    normalize_to_bytes,
    valid_utf8_text,
    limit_arrow_batch_size,
)
from kithlens.operators.screens import split_by_bloom_filter
from kithlens.operators.skew import find_hot_keys, salted_join
from kithlens.storage.scratch import materialize

# Maximum size, in 64-bit words, of the Bloom filter of benchmark seeds. Tasks emit only the seeds that pass it.
MOST_FILTER_WORDS = 1 << 22
SEEDS_PER_BATCH = 1 << 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria, and the seed masks that guarantee every overlap is found.

    An item shorter than ``window`` must match in full, with at most one substitution. Items with fewer
    than ``min_words`` words are ignored, because such short phrases can occur in any text.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 7
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask steps over substitutions at {substituted}")
        if min(map(len, self.masks)) > self.min_words:
            raise ValueError(f"no mask fits an item of {self.min_words} words")

    @property
    def short_substitutions(self) -> int:
        """Maximum number of substitutions in an item shorter than the window."""
        return min(1, self.substitutions, self.min_words - 1)

    @property
    def short_masks(self) -> tuple[str, ...]:
        """Masks for short items: one for each combination of substitutions within ``min_words`` positions."""
        positions = range(self.min_words)
        combos = combinations(positions, self.short_substitutions)
        masks = (
            "".join("0" if pos in substituted else "1" for pos in positions).strip("0")
            for substituted in combos
        )
        return tuple(dict.fromkeys(masks))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig | None = None
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, first_word, end_word`` for each overlapping text and benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Word positions are
    zero-based and span all matching windows. A passage shared by several items is compared once and
    reported for each of them. Null and empty texts never match, and duplicate rows in either table
    count once.
    """
    config = config or OverlapConfig()
    items = _generate_seeds(
        benchmark.select(F.col("item_id").alias("owner"), "text"),
        config,
        with_short_masks=True,
    )
    items = items.filter(
        f"if(width < {config.window}, for_short AND width >= {config.min_words}, NOT for_short)"
    )
    items = materialize(
        items.selectExpr(
            "seed", "context AS wanted", "width", "owner AS item_id"
        ).distinct()
    )
    passages = items.drop("item_id").distinct()
    keyed_docs = documents.select(
        F.struct("doc_id", text_hash().alias("text_hash")).alias("owner"), "text"
    )
    has_short_items = not items.filter(f"width < {config.window}").isEmpty()
    with limit_arrow_batch_size(documents.sparkSession):
        hits = materialize(
            _generate_seeds(
                keyed_docs, config, has_short_items, _build_bloom_filter(items)
            ).drop("width", "for_short")
        )

    # Positions outside either text are padded with 0, and their cost disqualifies any window that includes them.
    costs_sql = f"zip_with(context, wanted, (a, b) -> if(a = 0 OR b = 0, {config.window}, int(a != b)))"
    max_cost_sql = f"if(width < {config.window}, {config.short_substitutions}, {config.substitutions})"
    is_match_sql = f"shift -> aggregate(slice(costs, shift + 1, width), 0, (total, cost) -> total + cost) <= {max_cost_sql}"
    shifts_sql = f"explode(filter(sequence(0, {config.reach}), {is_match_sql}))"
    hot_seeds = find_hot_keys(hits, "seed")
    candidates = salted_join(hits, passages, "seed", hot=hot_seeds).withColumn(
        "costs", F.expr(costs_sql)
    )
    matches = candidates.withColumn("shift", F.expr(shifts_sql)).drop(
        "context", "costs"
    )
    item_matches = salted_join(
        matches, items, "seed", hot=hot_seeds, also_on=["wanted", "width"]
    )
    window_start = F.expr(f"position + shift - {config.reach}")
    span_aggs = [
        F.min(window_start).alias("first_word"),
        F.max(window_start + F.col("width")).alias("end_word"),
    ]
    return item_matches.groupBy("owner.doc_id", "owner.text_hash", "item_id").agg(
        *span_aggs
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig | None = None
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, first_item_id`` per row, from ``benchmark_overlaps`` of its own text."""
    with_stats = _with_contamination_stats(
        documents.select("doc_id", "text"), benchmark, config
    )
    return with_stats.selectExpr(
        "row.doc_id", "n_items > 0 AS contaminated", "n_items", "first_item_id"
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig | None = None
) -> DataFrame:
    """Return the rows of ``documents`` that overlap no benchmark item, preserving all columns and duplicates."""
    return (
        _with_contamination_stats(documents, benchmark, config)
        .filter("n_items = 0")
        .select("row.*")
    )


def _with_contamination_stats(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig | None
) -> DataFrame:
    by_text = benchmark_overlaps(documents, benchmark, config).groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    stats = materialize(
        by_text.agg(
            F.count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
        )
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    candidates, clean_rows = split_by_bloom_filter(
        rows, "doc_id", stats.select("key.doc_id")
    )
    keyed_candidates = candidates.withColumn(
        "key", F.struct("doc_id", text_hash("row.text").alias("text_hash"))
    )
    with_stats = keyed_candidates.join(stats, "key", "left").drop("key")
    return with_stats.unionByName(clean_rows, allowMissingColumns=True).fillna(
        0, ["n_items"]
    )


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter with at least one 64-bit word per seed, capped at ``MOST_FILTER_WORDS``.

    A seed's high bits select one word and two bits within it.
    """
    num_words = min(1 << (8 * seeds.count()).bit_length(), MOST_FILTER_WORDS)
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (52, 58)
    )
    nonzero_words = (
        seeds.groupBy(F.expr(f"shiftright(seed, 30) & {num_words - 1}"))
        .agg(F.expr(f"bit_or({bits_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words.column(0).to_numpy()] = nonzero_words.column(
        1
    ).to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    blocks = bloom_filter.take((seeds >> 30).view(np.int64) & len(bloom_filter) - 1)
    indices = np.flatnonzero(blocks >> (seeds >> 58) & 1 != 0)
    return indices[blocks[indices] >> (seeds[indices] >> 52 & 63) & 1 != 0]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero hash for each word, and the offsets that delimit each text's hashes."""
    data, offsets = normalize_to_bytes(texts, "LMN")
    is_word_byte = data != SPACE
    words = split_words(
        data, offsets, is_word_byte, is_word_byte & ~np.roll(is_word_byte, 1)
    )
    encoded = words.values.dictionary_encode()
    hashes = (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        | 1
    )
    return hashes.take(encoded.indices.to_numpy()), words.offsets.to_numpy()


def _generate_seeds(
    texts: DataFrame,
    config: OverlapConfig,
    with_short_masks: bool,
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return ``owner, seed, position, context, width, for_short`` for each mask and word position.

    ``width`` is the window size capped at the text's length, and ``for_short`` flags seeds from short-item masks.
    """
    masks = [*config.masks, *(config.short_masks if with_short_masks else ())]
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    context_offsets = np.arange(-config.reach, config.window)

    def generate_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            word_hashes, offsets = _hash_words(chunk["text"])
            for mask_idx, mask in enumerate(masks):
                seeds = np.full(
                    max(len(word_hashes) - len(mask) + 1, 0), mask_idx, np.uint64
                )
                for shift in _mask_positions(mask):
                    seeds ^= word_hashes[shift : shift + len(seeds)]
                    seeds *= HASH_MULTIPLIER
                hits = (
                    np.arange(len(seeds))
                    if bloom_bc.value is None
                    else _probe_bloom_filter(seeds, bloom_bc.value)
                )
                hits = hits[
                    hits + len(mask) <= offsets[np.searchsorted(offsets, hits, "right")]
                ]
                for batch_start in range(0, len(hits), SEEDS_PER_BATCH):
                    batch_hits = hits[batch_start : batch_start + SEEDS_PER_BATCH]
                    text_idx = np.searchsorted(offsets, batch_hits, "right") - 1
                    start = offsets[text_idx]
                    end = offsets[text_idx + 1]
                    context_idx = batch_hits[:, None] + context_offsets
                    context = word_hashes.take(context_idx, mode="clip") * (
                        (context_idx >= start[:, None]) & (context_idx < end[:, None])
                    )
                    list_offsets = np.arange(len(batch_hits) + 1) * len(context_offsets)
                    yield pa.record_batch(
                        {
                            "owner": chunk["owner"].take(text_idx),
                            "seed": seeds[batch_hits].view(np.int64),
                            "position": batch_hits - start,
                            "context": pa.ListArray.from_arrays(
                                list_offsets, context.ravel().view(np.int64)
                            ),
                            "width": np.minimum(end - start, config.window).astype(
                                np.int32
                            ),
                            "for_short": np.full(
                                len(batch_hits), mask_idx >= len(config.masks)
                            ),
                        }
                    )

    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, seed bigint, position bigint, context array<bigint>, width int, for_short boolean"
    return texts.withColumn("text", valid_utf8_text()).mapInArrow(
        generate_seed_batches, schema
    )
