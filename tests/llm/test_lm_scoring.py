"""Test the context tree and unigram language models against pure-Python reference implementations."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.features import HEAD_ROWS
from kithlens.llm.lm_scoring import context_tree_scores, unigram_scores
from tests.llm.corpora import documents, prose


def extract_bit_contexts(text, depth):
    """Yield ``(bit prefix, context, next bit)`` for every bit of a text, with the most recent context byte first."""
    data = b"\xfe" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], bits[i]) for i in range(8)
        )


def weighted(events):
    """Return the exact context tree weighting (CTW) probability of a sequence of ``(context, bit)`` events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    child_bytes = {context[0] for context, _ in events}
    child_probabilities = (
        weighted([(context[1:], bit) for context, bit in events if context[0] == byte])
        for byte in child_bytes
    )
    return (kt_estimate + math.prod(child_probabilities)) / 2


def reference_context_tree_score(text, training_texts, depth):
    training_events = [
        event
        for training_text in training_texts
        for event in extract_bit_contexts(training_text, depth)
    ]
    score = 0.0
    for bit_prefix, context, bit in extract_bit_contexts(text, depth):
        events = [event[1:] for event in training_events if event[0] == bit_prefix]
        score += math.log10(weighted([*events, (context, bit)]) / weighted(events))
    return score


def reference_unigram_scores(rows, is_training_doc):
    tokenized_docs = [
        (row[0], [*(row[1] or "").encode().lower().split(), None]) for row in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[:-1]), row[-1]))
        for rows in (map(tuple, actual), expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


@pytest.mark.parametrize("depth, head_rows", [(2, HEAD_ROWS), (4, 10), (6, 0)])
def test_context_tree_matches_the_exact_mixture(spark, depth, head_rows):
    training_texts = ["Abracadabra abra", "cadabra é", "cadabra é", "", "aaaaaaa"]
    rows = list(enumerate([*training_texts, "ABRACAD", "zebra ß", None]))
    result = context_tree_scores(
        documents(spark, rows), F.col("doc_id") < 5, depth=depth, head_rows=head_rows
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()) + 1,
            reference_context_tree_score(text, training_texts, depth),
        )
        for doc_id, text in rows
    ]
    assert_same_scores(result.select("doc_id", "n_bytes", "score").collect(), expected)


def test_untrained_model_scores_eight_bits_per_byte_on_edge_cases(odd_documents, rows):
    result = context_tree_scores(odd_documents, F.lit(None).cast("boolean"))
    expected = [
        (doc_id, len((text or "").encode()) + 1, 8.0) for doc_id, text, _ in rows
    ]
    assert_same_scores(
        result.select("doc_id", "n_bytes", "bits_per_byte").collect(), expected
    )


def test_score_scales_linearly_for_long_repeated_text(spark):
    passage = prose(random.Random(4), 1000) + " "
    df = documents(spark, [(repeats, passage * repeats) for repeats in (1, 2, 900)])
    scores = dict(
        context_tree_scores(df, F.col("doc_id") == 1)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[900] == pytest.approx(
        scores[1] + 899 * (scores[2] - scores[1]), rel=1e-9
    )


def test_training_language_has_fewer_bits_per_byte_than_unseen_language(spark):
    rng = random.Random(6)
    df = documents(
        spark, enumerate([prose(rng, 5000), prose(rng, 200), prose(rng, 200, "bb")])
    )
    bits_per_byte = dict(
        context_tree_scores(df, F.col("doc_id") == 0)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte[1] < 2 < 6 < bits_per_byte[2]


@pytest.mark.parametrize("head_rows", [HEAD_ROWS, 50])
def test_unigram_scores_match_reference_on_edge_cases(odd_documents, rows, head_rows):
    result = unigram_scores(
        odd_documents, F.expr("pmod(doc_id, 3) != 1"), head_rows=head_rows
    )
    assert_same_scores(
        result.collect(),
        reference_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 1
        ),
    )


def test_query_scores_every_document(spark, medium_dataset, given_documents):
    def is_training_doc(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 7 != 2

    result = queries.document_likelihoods(spark, medium_dataset).collect()
    expected = reference_unigram_scores(
        [(doc_id, row["text"]) for doc_id, row in given_documents.items()],
        is_training_doc,
    )
    assert_same_scores([(row.doc_id, *row[2:6]) for row in result], expected)
    assert all(row.held_out != is_training_doc(row.doc_id) for row in result)
    held_out = [row for row in result if row.held_out]
    assert -sum(row.score for row in held_out) / math.log10(2) < 2.5 * sum(
        row.n_bytes for row in held_out
    )
