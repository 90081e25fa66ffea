"""Tests that reports with a SQL equivalent match its output exactly on the sample tables."""

import duckdb
import pytest

from strayfinder.llm import jobs, jobs_sql
from strayfinder.llm.corpus import SCHEMAS
from strayfinder.sources.tables import table_path
from tests.comparing import assert_rows, collect_rows, sample_data_dir


@pytest.mark.parametrize(
    "name",
    [
        "common_line_removal",
        "web_archive_round_trip",
        "embedding_near_duplicates",
        "shingle_jaccard_join",
    ],
)
def test_report_matches_reference_sql(spark, name):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    result_df = getattr(jobs, name)(spark, data_dir)
    assert result_df.columns == expected.column_names and expected.num_rows > 0
    assert_rows(result_df, collect_rows(expected))
