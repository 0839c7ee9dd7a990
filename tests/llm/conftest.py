"""Fixtures of the text tests: the shared session and a way to make small tables."""

import pytest


@pytest.fixture
def texts(spark):
    """Rows made up for a test, as (doc_id, text)."""
    return lambda rows: spark.createDataFrame(list(rows), "doc_id bigint, text string")
