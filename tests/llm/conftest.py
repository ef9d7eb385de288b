"""Fixtures for the edge-case inputs that every operator must handle."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents


@pytest.fixture
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    """Run a test with both broadcast joins (small tables) and salted joins (large tables)."""
    if request.param == "salted":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
