"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from strayfinder.sources.tables import SCHEMAS, table_path


def sample_data_dir(size: str) -> str:
    """Return the directory of the sample dataset of the given size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Float tolerance is 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for index, (row, other) in enumerate(zip(actual_rows, expected_rows)):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"row {index}: {row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame's schema and rows match the DuckDB query result, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema = result_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema, True).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
