"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from kithlens.llm.texts import (
    chunk_bounds,
    split_words,
    concat_padded_bytes,
    is_white_space,
    valid_utf8_text,
)

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1 << 20
WORDS_PER_CALL = 256

# Trades speed against memory: each lookup rehashes the cached words and uses several times the size of its chunks.
CHUNKS_PER_LOOKUP = 4

# Per-word encoding is used only if it produces the same ids as whole-text encoding for this text.
PROBE_TEXT = "A probe's  words,\n\n\tspaced (oddly)... and THEN: café-au-lait; e.g. x=1+22, we'll see?! "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a ``tokenizers`` file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into ``doc_id, piece, start, length, ids``, with ids packed as little-endian uint32.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Documents
    longer than ``max_length`` are split into pieces of that length plus a remainder. Special-token
    strings are encoded as ordinary text. Duplicate rows produce duplicate pieces. The tokenizer file
    is read once and broadcast, so executors do not need a local copy.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (
            _CachedWordEncoder(tokenizer_json.value)
            if use_word_cache
            else _TextEncoder(tokenizer_json.value)
        )
        for batch in batches:
            chunk_slices = list(chunk_bounds(batch["text"]))
            for rows, (ids, end_offsets) in zip(
                chunk_slices,
                encoder.encode([batch["text"][rows] for rows in chunk_slices]),
            ):
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, end_offsets, max_length, end_id
                )

    use_word_cache = _supports_per_word_encoding(tokenizer_json.value)
    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id_type}, piece int, start bigint, length bigint, ids binary"
    return documents.select("doc_id", valid_utf8_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


class _TextEncoder:
    """Encodes each chunk of texts into a flat array of token ids and the end offset of each text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids_of(self, texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.cumsum(
            [len(ids) for ids in id_lists], dtype=int
        )

    def encode(self, chunks: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (self.ids_of(texts.to_pylist()) for texts in chunks)


class _CachedWordEncoder(_TextEncoder):
    """Produces the same ids several times faster by encoding each distinct word once and caching the result.

    Words are split on whitespace, and between an ASCII letter and following ASCII punctuation.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Use space as a separator token so that many words can be encoded in one call and split afterwards.
        self.tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self.separator = self.tokenizer.token_to_id(" ")
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = (
            pa.array([], pa.large_binary()),
            np.empty(0, ID_TYPE),
            np.zeros(1, int),
        )

    def _learn(self, words: pa.Array) -> None:
        new_words = words[len(self.words) :].cast(pa.large_string())
        for rows in chunk_bounds(new_words, 1 << 22):
            ids, _ = self.ids_of(
                " ".join(batch) + " "
                for batch in batched(new_words[rows].to_numpy(False), WORDS_PER_CALL)
            )
            separator_indices = np.flatnonzero(ids == self.separator)
            self.bounds = np.append(
                self.bounds,
                len(self.ids) + separator_indices - np.arange(len(separator_indices)),
            )
            self.ids = np.append(self.ids, np.delete(ids, separator_indices))
        self.words = words

    def encode(self, chunks: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk_group in batched(chunks, CHUNKS_PER_LOOKUP):
            yield from self._look_up(chunk_group)
            # Arrow's memory pool retains freed memory, making it unavailable to NumPy and the tokenizer.
            pa.default_memory_pool().release_unused()

    def _look_up(
        self, chunks: Iterable[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(self.words) > REMEMBERED_WORDS or len(self.ids) > 8 * REMEMBERED_WORDS:
            self._forget()
        word_splits = [_pretokenize(texts) for texts in chunks]
        encoded = pa.concat_arrays(
            [self.words, *(words.values for words in word_splits)]
        ).dictionary_encode()
        start, word_splits = len(self.words), [
            words.offsets.to_numpy() for words in word_splits
        ]
        self._learn(encoded.dictionary)
        ids_by_word = pa.LargeListArray.from_arrays(self.bounds, self.ids)
        for offsets in word_splits:
            id_lists = ids_by_word.take(encoded.indices[start : start + offsets[-1]])
            start += offsets[-1]
            yield id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[offsets[1:]]


def _pretokenize(texts: pa.Array) -> pa.LargeListArray:
    data, offsets = concat_padded_bytes(texts, b" ", b"")
    in_word = ~is_white_space(data)
    is_word_start = in_word & ~np.roll(in_word, 1)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letters = np.flatnonzero(in_word & ~is_letter & np.roll(is_letter, 1))
    is_word_start[after_letters] = np.isin(
        data[after_letters], list(string.punctuation.encode())
    )
    return split_words(data, offsets, in_word, is_word_start)


def _supports_per_word_encoding(tokenizer_json: str) -> bool:
    text_ids, word_ids = (
        next(cls(tokenizer_json).encode([pa.array([PROBE_TEXT])]))[0]
        for cls in (_TextEncoder, _CachedWordEncoder)
    )
    return np.array_equal(text_ids, word_ids)


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(end_offsets, prepend=0) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = np.append(0, np.cumsum(piece_lengths)) * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.insert(ids, end_offsets, end_id)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_lengths), buffers
            ).cast(pa.binary()),
        }
    )
