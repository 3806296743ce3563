"""Test pipeline stages individually and end to end, and the built-in queries on edge-case and empty tables."""

import random

import pytest

import corpus_pipeline
from kithlens.llm import queries
from kithlens.session import run_concurrently
from tests.llm.corpora import documents, prose, create_df
from tests.support import to_multiset, collect_multiset

pytestmark = pytest.mark.slow

ONE_ROW_PER_DOCUMENT = [
    queries.document_languages,
    queries.document_secrets,
    queries.document_licenses,
    queries.near_duplicates,
    queries.exact_duplicates,
    queries.contaminated_documents,
    queries.archived_pages,
    queries.document_shards,
    queries.document_likelihoods,
]
BENCHMARK_TEXT = prose(random.Random(11), 30)


def write_document_dataset(spark, dataset_dir, df):
    df.write.parquet(f"{dataset_dir}/documents.parquet")
    df.selectExpr("doc_id AS page_id", "lang AS url", "text AS html").write.parquet(
        f"{dataset_dir}/pages.parquet"
    )
    create_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{dataset_dir}/benchmark.parquet")
    return str(dataset_dir)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    rng = random.Random(10)
    clean_rows = [
        (doc_id, prose(rng, 2000, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 3)
    ]
    dropped_by_stage = [
        [(20, None, "aa"), (21, "1 2 3", "aa"), (22, "ελληνικό κείμενο", None)],
        [(30, clean_rows[0][1], "aa"), clean_rows[1]],
        [(40, f"{clean_rows[3][1]} more", "aa")],
        [(50, f"{prose(rng, 100)} {BENCHMARK_TEXT} {prose(rng, 100)}", "aa")],
    ]
    df = documents(spark, sum(dropped_by_stage, clean_rows))
    dataset_dir = write_document_dataset(spark, tmp_path, df)
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage(spark, df, dataset_dir).write.parquet(f"{tmp_path}/{stage_number}")
        df = spark.read.parquet(f"{tmp_path}/{stage_number}")
        assert collect_multiset(df) == collect_multiset(
            documents(spark, sum(dropped_by_stage[stage_number:], clean_rows))
        )
    packed_df = corpus_pipeline.run(spark, dataset_dir)
    assert collect_multiset(
        packed_df.filter("piece = 0").select("doc_id")
    ) == to_multiset((row[0],) for row in clean_rows)


def test_each_stage_handles_edge_cases_in_isolation(
    spark, odd_documents, rows, tmp_path
):
    dataset_dir = write_document_dataset(spark, tmp_path, odd_documents)
    *filtered_dfs, packed_df = (
        stage(spark, odd_documents, dataset_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == odd_documents.columns for df in filtered_dfs)
    assert [len(rows) - df.count() for df in filtered_dfs] == [5, 6, 7, 0]
    assert packed_df.filter("piece = 0").count() == len(rows)


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_queries_return_one_row_per_input_row(request, spark, tmp_path, table):
    table = request.getfixturevalue(table)
    dataset_dir = write_document_dataset(spark, tmp_path, table)
    jobs = [
        lambda query=query: to_multiset(
            row[:1] for row in query(spark, dataset_dir).collect()
        )
        for query in ONE_ROW_PER_DOCUMENT
    ]
    assert run_concurrently(spark, *jobs) == [
        collect_multiset(table.select("doc_id"))
    ] * len(jobs)


def test_empty_input_produces_no_sequences(spark, no_documents, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_document_dataset(spark, tmp_path, no_documents)
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0
