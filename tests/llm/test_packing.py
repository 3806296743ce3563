"""Test token chunking against direct tokenizer output, and sequence packing against exhaustive search."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithlens.llm import queries, tokenization
from kithlens.llm.packing import assemble_sequences, best_fit, lower_bound, pack
from kithlens.llm.tokenization import token_pieces, resolve_tokenizer_path
from kithlens.session import settings as session_settings
from tests.llm.corpora import documents, create_df
from tests.support import to_multiset, collect_multiset


def expected_chunks(rows, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    length, *rest = lengths
    candidates = {
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_sequence_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == loads[sequence_id] and offset + length <= capacity
        loads[sequence_id] += length
    return len(loads)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization_on_edge_cases(odd_documents, rows, name):
    assert collect_multiset(
        token_pieces(odd_documents, resolve_tokenizer_path(name), 100, 1)
    ) == to_multiset(expected_chunks(rows, name, 100))


def test_word_caching_and_eviction_preserve_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 500)
    rng = random.Random(8)
    fragments = [*"aAsTJ'.,<|=1 \n\t\x1c\x85\xa0 ̸́̌Σİ😀", "'re", "'LL", "  "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
        for doc_id in range(2000)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_multiset(
            token_pieces(
                documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER), 16, 1
            )
        )
    assert actual == to_multiset(expected_chunks(rows, queries.TOKENIZER, 16))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=7)
        )
    )
)
def test_optimum_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    sequence_ids, _ = best_fit(sorted(lengths, reverse=True), capacity)
    assert (
        lower_bound(np.array(lengths, int), capacity)
        <= min_sequence_count(lengths, capacity)
        <= len(set(sequence_ids))
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 10, 10), ([34] * 10, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_best_fit_selects_fullest_sequence_with_enough_capacity():
    assert best_fit([7, 5, 4, 1], 10) == ([0, 1, 1, 1], [0, 0, 5, 9])


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(9)
    chunks_df = create_df(
        spark, [(rng.randint(15, 60),) for _ in range(3000)], "length int"
    )
    baseline, with_exchanges = (
        pack(chunks_df, 100, partition_pieces=60, exchanges=exchanges)
        for exchanges in (0, 3)
    )
    certificates = baseline.certificates.collect()
    assert {row.sequences - row.lower_bound for row in certificates} >= {0, 1}
    assert all(
        row.sequences >= row.lower_bound
        for row in with_exchanges.certificates.collect()
    )
    assert validate_and_count_sequences(baseline.pieces, 100) == sum(
        row.sequences for row in certificates
    )
    assert validate_and_count_sequences(
        with_exchanges.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    assert collect_multiset(with_exchanges.pieces.select("length")) == collect_multiset(
        chunks_df
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(create_df(spark, [(5,), (length,)], "length int"), 10)


def test_chunks_round_trip_through_assembled_sequences(odd_documents):
    chunks_df = token_pieces(
        odd_documents, resolve_tokenizer_path(queries.TOKENIZER), 512, 1
    )
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(pack(chunks_df, 512).pieces).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert to_multiset(actual) == collect_multiset(chunks_df.select("doc_id", "ids"))


def test_query_packs_every_token_into_the_fewest_sequences(
    spark, medium_dataset, given_documents
):
    result = queries.packed_documents(spark, medium_dataset)
    texts = [(doc_id, row["text"]) for doc_id, row in given_documents.items()]
    chunks = list(expected_chunks(texts, queries.TOKENIZER, 4096))
    assert collect_multiset(result.drop("sequence_id", "offset")) == to_multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in chunks
    )
    assert validate_and_count_sequences(result, 4096) == lower_bound(
        np.array([chunk[3] for chunk in chunks]), 4096
    )
