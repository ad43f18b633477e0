"""Shared fixtures for the training-data operator tests."""

import pytest

from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark, sample_tables):
    """Return the rows of the smallest sample corpus, sorted by id."""
    return sorted(spark.read.parquet(f"{sample_tables}/documents.parquet").collect())
