"""Corpus fixtures: a sample dataset and synthetic edge-case documents."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
