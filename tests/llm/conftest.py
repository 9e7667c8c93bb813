"""Shared fixtures for the training-data tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return table(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return table(spark, [])
