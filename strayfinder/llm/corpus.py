"""Helpers for loading corpus tables and locating tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from strayfinder.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def vocabulary_path(name: str) -> str:
    """Resolve a vocabulary file path relative to ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
