"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "row",
    "digest",
    "document",
    "line",
    "lines",
    "count",
    "shard",
    "unit",
    "language",
    "_salt",
)


@pytest.fixture
def documents(table):
    """Return a factory for multi-partition document DataFrames, with extra columns to expose name collisions."""

    def build_documents(texts, ids=None):
        df = table("doc_id BIGINT, text STRING", zip(ids or range(len(texts)), texts))
        return df.repartition(3, "doc_id").withColumns(
            {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return build_documents
