"""Test language identification against pure-Python n-gram profiles and on held-out documents."""

import random
import string
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex

from kithlens.llm import language_id, queries
from kithlens.llm.language_id import (
    identify_languages,
    keep_known_languages,
    learn_profiles,
)
from tests.llm.corpora import documents, prose
from tests.support import to_multiset, collect_multiset


def profile(texts, size):
    lowercased = ("".join(char.lower()[0] for char in text or "") for text in texts)
    counts = Counter()
    for word, frequency in Counter(
        word for text in lowercased for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ).items():
        padded = f" {word} ".encode()
        starts = [i for i, byte in enumerate(padded) if not 0x80 <= byte < 0xC0]
        for gram in (
            padded[start : start + n]
            for n in range(1, 6)
            for start in starts
            if start + n <= len(padded)
        ):
            counts[gram] += frequency
    del counts[b" "]
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


def as_bytes(gram):
    return int(gram).to_bytes(language_id.MAX_GRAM_LENGTH).rstrip(b"\0")


def find_nearest_language(text, ranks_by_language):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    text_profile = profile([text], 400)
    distance, language = min(
        (
            sum(
                abs(ranks[gram] - rank) if gram in ranks else 1000
                for rank, gram in enumerate(text_profile)
            ),
            language,
        )
        for language, ranks in ranks_by_language.items()
    )
    return language, (1000 * len(text_profile) - distance) / (1000 * len(text_profile))


@pytest.fixture(scope="module")
def profiles(odd_documents):
    return learn_profiles(odd_documents)


def test_matches_reference_rank_order_profiles(odd_documents, rows, profiles):
    ranks_by_language = {
        language: {
            gram: rank
            for rank, gram in enumerate(
                profile([text for _, text, label in rows if label == language], 1000)
            )
        }
        for language in ("aa", "bb", "cc")
    }
    expected = to_multiset(
        (doc_id, *find_nearest_language(text, ranks_by_language))
        for doc_id, text, _ in rows
    )
    assert collect_multiset(identify_languages(odd_documents, profiles)) == expected


@pytest.mark.parametrize("size", [1, 7, 400])
def test_ranks_match_reference_for_short_words_ties_and_high_counts(size):
    rng = random.Random(2)
    # Synthetic text fragments in several scripts.
    texts = [
        "".join(rng.choices("abcé日𐐀\u0301  .\x00", k=length))
        for length in (*range(40), 300, 5000)
    ]
    texts += [None, "", "12 34", "a", "a" * 100, "ab " * 15 + "cd " * 16 + "ef " * 17]
    actual = [[] for _ in texts]
    for text_index, gram, rank in zip(
        *language_id._build_text_profiles(pa.array(texts), size)
    ):
        actual[text_index].append((rank, as_bytes(gram)))
    assert actual == [list(enumerate(profile([text], size))) for text in texts]


def test_learned_profiles_are_complete_when_task_emits_counts_in_multiple_batches(
    spark,
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(f"{string.ascii_lowercase}é    ", k=100_000))
        for _ in range(3)
    ]
    texts += [texts[0], None, "", "1 2"]
    learned_profiles = learn_profiles(
        documents(
            spark, [(1, text, "aa") for text in texts] + [(2, "unlabelled", None)]
        )
    )
    assert {
        language: list(map(as_bytes, grams))
        for language, grams in learned_profiles.grams.items()
    } == {"aa": profile(texts, 1000)}


def test_text_profiling_does_not_materialize_all_ngram_occurrences():
    rng = random.Random(4)
    texts = pa.array([prose(rng, 500) for _ in range(50)])
    language_id._build_text_profiles(texts[:1], 400)
    tracemalloc.start()
    try:
        language_id._build_text_profiles(texts, 400)
        assert tracemalloc.get_traced_memory()[1] < 50 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_long_text_is_not_truncated(spark, profiles):
    rng = random.Random(1)
    mixed_language_df = documents(
        spark, [(1, f"{prose(rng, 2000, 'aa')} {prose(rng, 30_000, 'cc')}")]
    )
    assert identify_languages(mixed_language_df, profiles).first().lang_pred == "cc"


def test_breaks_ties_by_language_name(spark):
    same_text_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert collect_multiset(
        identify_languages(same_text_df, learn_profiles(same_text_df))
    ) == to_multiset([(1, "mm", 1.0), (2, "mm", 1.0)])


def test_rejects_texts_without_letters_or_in_an_unknown_script(spark, profiles):
    df = documents(
        spark,
        [
            (1, "thing erst"),
            (2, None),
            (3, "123 456"),
            (4, "ελληνικό κείμενο"),
            (5, "日本語"),
        ],
    )
    assert collect_multiset(keep_known_languages(df, profiles)) == collect_multiset(
        df.filter("doc_id = 1")
    )


def test_language_is_undetermined_without_training_labels(
    spark, no_documents, profiles
):
    unlabelled_df = documents(spark, [(1, "some words")])
    assert collect_multiset(
        identify_languages(unlabelled_df, learn_profiles(unlabelled_df))
    ) == to_multiset([(1, "und", 0.0)])
    assert identify_languages(no_documents, profiles).count() == 0


def test_predicts_language_of_held_out_documents(
    spark, medium_dataset, given_documents
):
    result = queries.document_languages(spark, medium_dataset).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in result
    )
    is_correct = [
        row.lang_pred == given_documents[row.doc_id]["lang"]
        for row in result
        if row.held_out
    ]
    assert len(result) == len(given_documents) and sum(is_correct) >= 0.99 * len(
        is_correct
    )
