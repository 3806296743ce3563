"""Helpers for processing text as NumPy arrays within a task, in chunks that fit in the CPU cache."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kithlens.session import settings

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES
CHUNK_ROWS = 1 << 14
MAX_PENDING_SUMS = 1 << 20
SPACE = 0x20


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like ``text_or_empty``, but also replace invalid UTF-8 bytes so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for jobs run in this context. Texts are never split.

    Each task holds several copies of its batch outside the JVM heap, and with Spark's defaults a
    batch of documents is tens of megabytes.
    """
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def chunk_bounds(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``CHUNK_ROWS`` rows and about ``target_bytes`` bytes. Texts are never split."""
    weights = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes // CHUNK_ROWS
    )
    chunk_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_bytes
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(chunk_ids).tolist(), len(texts)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch at the ``chunk_bounds`` of its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_bounds(batch["text"], target_bytes)
    )


def iter_byte_windows(length: int) -> Iterator[slice]:
    """Yield consecutive slices of a byte array, to keep temporary arrays small even for very long texts."""
    step = 2 * CHUNK_BYTES
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def concat_padded_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each wrapped in ``prefix`` and ``suffix``, and return the bytes and text offsets."""
    start, end, separator = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    padded = pc.binary_join_element_wise(
        start, texts.cast(pa.large_binary()).fill_null(b""), end, separator
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def normalize_to_bytes(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad the texts, replacing characters outside the major Unicode ``categories`` with spaces."""

    def is_allowed(code_points: Iterable[int]) -> np.ndarray:
        return np.array(
            [
                unicodedata.category(chr(code_point))[0] in categories
                for code_point in code_points
            ],
            bool,
        )

    raw, offsets = concat_padded_bytes(pc.utf8_lower(texts), b" ", b" ")
    lookup_table = np.arange(256, dtype=np.uint8)
    lookup_table[:128][~is_allowed(range(128))] = SPACE
    data = lookup_table.take(raw)
    non_ascii_indices = np.flatnonzero(raw >= 0x80)
    code_points = np.frombuffer(
        raw[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.unique(code_points)
    is_excluded = np.isin(code_points, alphabet[~is_allowed(alphabet.tolist())])
    data[
        non_ascii_indices[
            np.repeat(
                is_excluded, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
            )
        ]
    ] = SPACE
    return data, offsets


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) < 5)


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    is_word_start: np.ndarray,
) -> pa.LargeListArray:
    """Return each text's words as bytes, selecting by the ``in_word`` mask and splitting at ``is_word_start``."""
    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_word_start), offsets), words
    )


def byte_grams(data: np.ndarray, window: slice, length: int) -> np.ndarray:
    """Return the n-gram of ``length`` bytes (at most 7) at each window position as a big-endian integer."""
    padded = np.concatenate(
        [data[window.start : window.stop + 7], np.full(8, SPACE, np.uint8)]
    )
    uint64_view = np.ndarray(window.stop - window.start, ">u8", padded, strides=(1,))
    return (uint64_view >> np.uint64(64 - 8 * length)).view(np.int64)


def get_text_indices(offsets: np.ndarray, window: slice) -> np.ndarray:
    """Return the index of the text that each window position belongs to."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets.clip(window.start, window.stop))
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def partial_sum_by_keys(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by ``keys`` before a shuffle, flushing partial sums whenever the buffer fills up."""

    def merge(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts)
        value_columns = [name for name in table.column_names if name not in keys]
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in value_columns]
        )
        return sums.rename_columns(
            {f"{name}_sum": name for name in value_columns}
        ).select(table.column_names)

    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) > MAX_PENDING_SUMS:
            pending = [merge(pending)]
            if len(pending[0]) > MAX_PENDING_SUMS * 3 // 4:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge(pending).to_batches()
