"""Shared corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def given_documents(medium_dataset):
    """Return the medium dataset's document rows, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_dataset}/documents.parquet").to_pylist()
    }
