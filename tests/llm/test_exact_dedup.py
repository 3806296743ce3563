"""Test exact deduplication against the reference SQL, including hash collisions."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kithlens.operators import screens
from tests.llm.corpora import documents
from tests.support import to_multiset, collect_multiset

# An MD5 collision pair published by Marc Stevens in 2024.
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]


def expected_duplicates(df):
    connection = duckdb.connect()
    connection.register("documents", df.select("doc_id", "text").toArrow())
    return to_multiset(connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall())


def actual_duplicates(df):
    return collect_multiset(
        exact_duplicates(df, "largest", {"text_sha256": F.sha2("text", 256)})
    )


def test_query_matches_reference_sql(spark, medium_dataset):
    expected = expected_duplicates(queries.read_table(spark, medium_dataset))
    assert collect_multiset(queries.exact_duplicates(spark, medium_dataset)) == expected


def test_edge_cases_match_reference_sql(odd_documents, either_plan):
    assert actual_duplicates(odd_documents) == expected_duplicates(odd_documents)


def test_distinguishes_texts_with_colliding_hashes(spark, either_plan):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    df = documents(
        spark,
        [
            *enumerate(
                [
                    *MD5_COLLISION_TEXTS,
                    *MD5_COLLISION_TEXTS,
                    MD5_COLLISION_TEXTS[0],
                    "other",
                    "other",
                ]
            ),
            (4, MD5_COLLISION_TEXTS[0]),
        ],
    )
    assert actual_duplicates(df) == expected_duplicates(df)


@pytest.mark.parametrize("filter_words", [screens.FILTER_WORDS, 1])
def test_keeps_one_intact_row_per_text_even_with_saturated_filter(
    odd_documents, rows, monkeypatch, filter_words
):
    monkeypatch.setattr(screens, "FILTER_WORDS", filter_words)
    min_id_by_text = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        min_id_by_text.setdefault(text or "", doc_id)
    deduplicated_df = drop_exact_duplicates(odd_documents)
    assert collect_multiset(deduplicated_df) <= collect_multiset(odd_documents)
    assert collect_multiset(
        deduplicated_df.selectExpr("coalesce(text, '')", "doc_id")
    ) == to_multiset(min_id_by_text.items())
