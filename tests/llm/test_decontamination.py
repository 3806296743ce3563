"""Test benchmark overlap detection against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import regex

from kithlens.llm import decontamination, queries
from kithlens.llm.decontamination import (
    OverlapConfig,
    benchmark_overlaps,
    flag_contamination,
    decontaminate,
)
from tests.llm.corpora import documents, prose, create_df
from tests.support import to_multiset, collect_multiset

BENCHMARK_WORDS = [f"item{number}" for number in range(13)]


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def split_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_match_span(doc_words, item_words):
    """Return the start of the first matching window and the end of the last, or None if none match."""
    width, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 1)
    starts = [
        doc_start
        for doc_start in range(len(doc_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
        if sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + width],
                item_words[item_start : item_start + width],
            )
        )
        <= max_mismatches
    ]
    return (min(starts), max(starts) + width) if starts and width >= 7 else None


def replace_words_at(positions):
    return " ".join(
        "changed" if i in positions else word for i, word in enumerate(BENCHMARK_WORDS)
    )


def test_tolerates_up_to_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    df = documents(
        spark,
        [
            (doc_id, replace_words_at(positions))
            for doc_id, positions in enumerate(substitutions)
        ],
    )
    result = flag_contamination(df, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))]))
    assert collect_multiset(result.select("doc_id", "contaminated")) == to_multiset(
        (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(substitutions)
    )


def test_short_items_tolerate_at_most_one_substitution(spark):
    # The benchmark items and their modified copies are synthetic.
    items = {
        length: [f"item{length}word{i}" for i in range(length)]
        for length in range(7, 13)
    }
    substitutions = [
        (length, positions)
        for length in items
        for count in range(3)
        for positions in combinations(range(length), count)
    ]
    texts = [
        ["changed" if i in positions else word for i, word in enumerate(items[length])]
        for length, positions in substitutions
    ]
    df = documents(spark, enumerate(map(" ".join, texts)))
    result = benchmark_overlaps(
        df,
        benchmark(spark, [(length, " ".join(item)) for length, item in items.items()]),
    )
    expected = to_multiset(
        (doc_id, length, 0, length)
        for doc_id, (length, positions) in enumerate(substitutions)
        if len(positions) <= 1
    )
    assert collect_multiset(result.drop("text_hash")) == expected


@pytest.mark.parametrize("filter_words", [decontamination.MOST_FILTER_WORDS, 1])
def test_matches_brute_force_window_comparison(
    spark, either_plan, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_WORDS", filter_words)
    rng = random.Random(2)
    items = [prose(rng, length).split() for length in (3, 6, 7, 9, 12, 13, 14, 25, 40)]
    texts = []
    for item in items * 25:
        start = rng.choice([0, 0, rng.randrange(len(item))])
        passage = [
            prose(rng, 1) if rng.random() < 0.12 else word
            for word in item[start : start + rng.randint(9, 40)]
        ]
        texts.append(
            prose(rng, rng.choice([0, 1, 9])).split()
            + passage
            + prose(rng, rng.choice([0, 1, 9])).split()
        )
    pairs = (
        (d, i, find_match_span(text, item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    )
    expected = to_multiset(
        (doc_id, item_id, *span) for doc_id, item_id, span in pairs if span
    )
    df = documents(spark, enumerate(map(" ".join, texts)))
    result = benchmark_overlaps(df, benchmark(spark, enumerate(map(" ".join, items))))
    assert len(expected) > 40 and collect_multiset(result.drop("text_hash")) == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark, rows):
    plain_text = " ".join(BENCHMARK_WORDS)
    formatted_text = "“" + ",\n".join(BENCHMARK_WORDS).upper() + "”"
    contaminated_rows = [
        (0, formatted_text),
        (0, formatted_text),
        (None, plain_text),
        (500, f"{rows[-1][1]} {plain_text}"),
    ]
    partial_rows = [
        (501, " ".join(BENCHMARK_WORDS[:7])),
        (502, " ".join(BENCHMARK_WORDS[7:])),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (7, plain_text),
            (7, plain_text),
            (5, plain_text),
            (None, None),
            (8, ""),
            (9, "Word"),
        ],
    )
    df = documents(spark, [*rows, *contaminated_rows, *partial_rows])
    expected = [(row[0], False, 0, None) for row in (*rows, *partial_rows)] + [
        (row[0], True, 2, 5) for row in contaminated_rows
    ]
    assert collect_multiset(flag_contamination(df, benchmark_df)) == to_multiset(
        expected
    )
    assert collect_multiset(decontaminate(df, benchmark_df)) == collect_multiset(
        documents(spark, [*rows, *partial_rows])
    )
    assert decontaminate(df, benchmark_df.limit(0)).count() == df.count()


def test_shared_passage_matches_every_item_containing_it(spark, either_plan):
    # Synthetic items: two are identical, and the third shares only their middle passage.
    shared_words = [f"shared{i}" for i in range(40)]
    first_text, other_text = (
        " ".join([boundary_word, *shared_words, boundary_word])
        for boundary_word in ("first", "other")
    )
    benchmark_df = benchmark(
        spark, [(1, first_text), (2, first_text), (2, first_text), (3, other_text)]
    )
    df = documents(spark, [(0, " ".join(shared_words[12:27]))])
    assert collect_multiset(
        benchmark_overlaps(df, benchmark_df).drop("text_hash")
    ) == to_multiset((0, item_id, 0, 15) for item_id in (1, 2, 3))
    assert collect_multiset(flag_contamination(df, benchmark_df)) == to_multiset(
        [(0, True, 3, 1)]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask steps over"):
        OverlapConfig(masks=("1111111",))


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_dataset, given_documents
):
    items = pq.read_table(f"{medium_dataset}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(split_words(item)) for item in items]
    texts = {
        doc_id: " ".join(split_words(row["text"]))
        for doc_id, row in given_documents.items()
    }
    expected = to_multiset(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_multiset(
            queries.contaminated_documents(spark, medium_dataset).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
