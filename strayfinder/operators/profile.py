"""Data profiling for tables of any width. Null, NaN and infinite values count as missing; empty strings do not."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, stack, when
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
)

from strayfinder.functions.columns import get_type_category, numeric_columns, quoted
from strayfinder.functions.numbers import round_half_even
from strayfinder.operators.binning import Bins
from strayfinder.operators.cleaning import (
    compute_completeness,
    count_non_null_in_row,
    nullify_non_finite,
)
from strayfinder.operators.measures import column_moments, readings
from strayfinder.operators.quantiles import (
    PrecomputedCounts,
    column_quantiles,
    magnitude_bucket_sql,
)
from strayfinder.operators.sketches import approx_distinct, column_hash_sql
from strayfinder.sources.scratch import create_literal_df, localize, materialize

# Sentinel position of the virtual column that holds each row's missing value count.
_GAPS = -1

# Aggregations over ``value_counts``, valid for a whole column or any subset of its values.
_COLUMN_STATS_SQL = {
    "total_rows": "sum(row_count)",
    "non_missing": "sum(if(is_missing, 0, row_count))",
    "distinct_values": "count_if(NOT is_missing)",
}


class Tally(NamedTuple):
    """Counts from a single table scan, reusable across profiling functions to avoid recomputation.

    ``counts`` holds the materialized ``value_counts``, and ``buckets`` their materialized totals by magnitude bucket.
    ``totals`` (per-column totals) and ``gaps`` (row counts by number of missing columns) are held in memory.
    """

    counts: DataFrame
    buckets: DataFrame
    totals: DataFrame
    gaps: DataFrame

    @classmethod
    def take(cls, frame: DataFrame) -> "Tally":
        """Compute value counts for every column and missing value counts for every row."""
        counts = materialize(value_counts(frame, with_gaps=True))
        is_sentinel = col("column_position") == _GAPS
        missing_count = (
            when(is_sentinel, col("whole_value")).cast("int").alias("num_cols_missing")
        )
        buckets_df = materialize(
            counts.groupBy(
                "column_position",
                missing_count,
                expr(magnitude_bucket_sql("number_value")).alias("bucket"),
            ).agg(
                *_column_stats_exprs(),
                F.min("number_value").alias("_low"),
                F.max("number_value").alias("_high"),
            )
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in _COLUMN_STATS_SQL),
            F.min("least_count").alias("least_count"),
        ]
        totals_df = localize(
            buckets_df.groupBy("column_position", "num_cols_missing").agg(*agg_exprs)
        )
        missing_counts_df = totals_df.filter(is_sentinel).selectExpr(
            "num_cols_missing", "total_rows AS num_rows"
        )
        return cls(
            counts.filter(~is_sentinel),
            buckets_df.filter(~is_sentinel),
            totals_df.filter(~is_sentinel),
            missing_counts_df,
        )

    def numbers(self, positions: Sequence[int]) -> PrecomputedCounts:
        """Return the counts needed to compute quantiles for the numeric columns at ``positions``."""
        position_expr = (
            array_position(lit(list(positions)), col("column_position")) - 1
        ).alias("_position")
        values_df = readings(
            self.counts, ["number_value"], keep=["column_position", "row_count"]
        )
        values_df = values_df.select(
            position_expr, "reading", col("row_count").alias("_copies")
        )
        buckets_df = self.buckets.select(
            position_expr, col("non_missing").alias("_inside"), "_low", "_high"
        )
        return PrecomputedCounts(
            values_df.filter("_position >= 0"),
            buckets_df.filter("_position >= 0 AND _inside > 0"),
        )


def describe(
    frame: DataFrame, columns: Sequence[str] | None = None, tally: Tally | None = None
) -> DataFrame:
    """Return one row per numeric column with its count, mean, sample stddev, min, max and exact quartiles."""
    columns = (
        numeric_columns(frame) if columns is None else list(dict.fromkeys(columns))
    )
    rows = []
    if columns:
        precomputed_counts = (
            tally.numbers([frame.columns.index(name) for name in columns])
            if tally
            else None
        )
        quartiles = column_quantiles(
            frame, columns, (0.25, 0.5, 0.75), counted=precomputed_counts
        )
        for name, stats in column_moments(frame, columns).items():
            rows.append(
                (
                    name,
                    stats.n,
                    stats.mean,
                    stats.std,
                    stats.low,
                    *quartiles[name],
                    stats.high,
                )
            )
    schema = (
        "column_name STRING, n BIGINT, mean DOUBLE, std DOUBLE, min_value DOUBLE, q1 DOUBLE, median DOUBLE, "
        "q3 DOUBLE, max_value DOUBLE"
    )
    return create_literal_df(frame.sparkSession, rows, schema)


def column_summary(
    frame: DataFrame, counts: DataFrame | None = None, tally: Tally | None = None
) -> DataFrame:
    """Return each column's position, data type, total row count, and exact non-missing and distinct counts.

    Pass the table's precomputed ``value_counts`` or ``Tally`` to avoid another scan.
    """
    totals_df = (
        tally.totals
        if tally
        else _aggregate_column_stats(value_counts(frame) if counts is None else counts)
    )
    summary_df = (
        _build_column_metadata(frame)
        .join(totals_df, "column_position", "left")
        .fillna(0)
    )
    return summary_df.select(
        "column_name",
        "column_position",
        "data_type",
        "total_rows",
        "non_missing",
        "distinct_values",
    )


def column_profile(
    frame: DataFrame, counts: DataFrame | None = None, tally: Tally | None = None
) -> DataFrame:
    """Return each column's ``kind``, missing and distinct counts, plus ``describe`` statistics if it is numeric."""
    type_category = get(
        lit([get_type_category(field.dataType) for field in frame.schema]),
        "column_position",
    ).alias("kind")
    missing_count = expr("total_rows - non_missing AS missing_values")
    summary_df = column_summary(frame, counts, tally).select(
        "column_name", type_category, "total_rows", missing_count, "distinct_values"
    )
    return summary_df.join(
        describe(frame, tally=tally).drop("n"), "column_name", "left"
    )


def approx_cardinality(frame: DataFrame) -> DataFrame:
    """Return each column's exact ``non_missing`` and estimated ``approx_distinct``, shuffling only small sketches."""
    stack_args = ", ".join(
        f"{position}, {column_hash_sql(name)}"
        for position, name in enumerate(frame.columns)
    )
    hashes_df = nullify_non_finite(frame).selectExpr(
        f"stack({len(frame.columns)}, {stack_args}) AS (column_position, value)"
    )
    estimates_df = (
        hashes_df.filter("value IS NOT NULL")
        .groupBy("column_position")
        .agg(
            F.count("*").alias("non_missing"),
            approx_distinct("value").alias("approx_distinct"),
        )
    )
    summary_df = (
        _build_column_metadata(frame)
        .join(estimates_df, "column_position", "left")
        .fillna(0)
    )
    return summary_df.select("column_name", "non_missing", "approx_distinct")


def overview(
    frame: DataFrame,
    list_up_to: int = 10,
    bin_below: int = 150,
    bins: int = 10,
    counts: DataFrame | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Summarize each column's distribution according to its cardinality.

    ``kind`` is ``values`` for a column with at most ``list_up_to`` distinct values: one row per value in ascending
    order, with missing last. It is ``bins`` for a numeric column with fewer than ``bin_below``: one row per
    right-closed bin, with its upper edge. Any other column gets one row of kind ``none``. Pass the table's
    materialized ``value_counts`` or ``Tally`` to avoid another scan.
    """
    if counts is None:
        counts = tally.counts if tally else materialize(value_counts(frame))
    totals = (tally.totals if tally else _aggregate_column_stats(counts)).collect()
    cardinalities = {row.column_position: row.distinct_values for row in totals}
    # Collect only low-cardinality columns, so the data on the driver is bounded by the number of columns.
    low_cardinality_positions = [
        position
        for position, count in cardinalities.items()
        if count <= list_up_to or count < bin_below
    ]
    # All their values meet this minimum count. Filtering on it lets Parquet skip pages of other columns' rare values.
    min_count = min(
        (
            row.least_count
            for row in totals
            if row.column_position in low_cardinality_positions
        ),
        default=0,
    )
    values_by_position = defaultdict(list)
    for row in counts.filter(
        col("column_position").isin(low_cardinality_positions)
        & (col("row_count") >= min_count)
    ).collect():
        values_by_position[row.column_position].append(row)

    rows, numeric_cols = [], numeric_columns(frame)
    for position, cardinality in sorted(cardinalities.items()):
        name = frame.columns[position]
        if cardinality <= list_up_to:
            kind, buckets = "values", _value_buckets(values_by_position[position])
        elif cardinality < bin_below and name in numeric_cols:
            kind, buckets = "bins", _bin_buckets(values_by_position[position], bins)
        else:
            kind, buckets = "none", [(0, None, None, None)]
        rows += [
            (name, bucket, cardinality, kind, *fields) for bucket, *fields in buckets
        ]
    schema = (
        "column_name STRING, bucket INT, distinct_values BIGINT, kind STRING, number_value DOUBLE, "
        "text_value STRING, row_count BIGINT"
    )
    return create_literal_df(frame.sparkSession, rows, schema)


def missing_per_column(frame: DataFrame) -> DataFrame:
    """Return the missing count, percentage and rank of each incomplete column, highest first. Ties share a rank."""
    total_rows, non_missing, _ = compute_completeness(frame)
    missing_counts = sorted(
        (
            (name, total_rows - count)
            for name, count in non_missing.items()
            if count < total_rows
        ),
        key=lambda x: -x[1],
    )
    sorted_counts = [count for _, count in missing_counts]
    rows = [
        (
            name,
            count,
            round(100 * count / total_rows * 10) / 10,
            sorted_counts.index(count) + 1,
        )
        for name, count in missing_counts
    ]
    schema = "column_name STRING, missing_values BIGINT, percent_missing DOUBLE, worst_rank INT"
    return create_literal_df(frame.sparkSession, rows, schema)


def missing_per_row(frame: DataFrame, tally: Tally | None = None) -> DataFrame:
    """Count rows by their number of missing columns, also reporting that number as a percentage of all columns."""
    missing_counts_df = (
        tally.gaps
        if tally
        else nullify_non_finite(frame)
        .groupBy(_missing_count_per_row(frame))
        .agg(F.count("*").alias("num_rows"))
    )
    percent = round_half_even(col("num_cols_missing") / len(frame.columns) * 100, 2)
    return missing_counts_df.select(
        "num_cols_missing", percent.alias("percent_cols_missing"), "num_rows"
    )


def value_counts(frame: DataFrame, with_gaps: bool = False) -> DataFrame:
    """Compute the ``row_count`` of each distinct value in every column with a single aggregation.

    ``with_gaps`` also counts rows by their number of missing columns, reported as ``whole_value`` at position -1.
    """
    value_cols = ("number_value", "whole_value", "text_value")
    stack_rows = [
        (lit(position), *map(expr, _value_casts_sql(field)))
        for position, field in enumerate(frame.schema)
    ]
    if with_gaps:
        stack_rows.append(
            (
                lit(_GAPS),
                lit(None),
                _missing_count_per_row(frame).cast("long"),
                lit(None),
            )
        )
    stack_expr = stack(lit(len(stack_rows)), *chain.from_iterable(stack_rows)).alias(
        "column_position", *value_cols
    )
    grouped = (
        nullify_non_finite(frame)
        .select(stack_expr)
        .groupBy("column_position", *value_cols)
    )
    is_missing = expr("number_value IS NULL AND text_value IS NULL")
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "is_missing", is_missing
    )


def _missing_count_per_row(frame: DataFrame) -> Column:
    return (len(frame.columns) - count_non_null_in_row(frame.columns)).alias(
        "num_cols_missing"
    )


def _column_stats_exprs() -> list[Column]:
    return [
        *(expr(agg_sql).alias(name) for name, agg_sql in _COLUMN_STATS_SQL.items()),
        F.min("row_count").alias("least_count"),
    ]


def _aggregate_column_stats(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_position").agg(*_column_stats_exprs())


def _value_buckets(values: Sequence[Row]) -> list[tuple]:
    """Return (bucket number, numeric value, string value, row count) for each value in ascending order."""
    sorted_values = sorted(
        values,
        key=lambda row: (
            row.is_missing,
            row.number_value,
            row.whole_value,
            row.text_value,
        ),
    )
    return [
        (bucket, row.number_value, row.text_value, row.row_count)
        for bucket, row in enumerate(sorted_values, start=1)
    ]


def _bin_buckets(values: Sequence[Row], num_bins: int) -> list[tuple]:
    """Like ``_value_buckets``, but for right-closed bins identified by their upper edge."""
    non_missing = [
        (row.number_value, row.row_count) for row in values if not row.is_missing
    ]
    bins = Bins(min(non_missing)[0], max(non_missing)[0], num_bins, right_closed=True)
    bin_counts = Counter()
    for value, row_count in non_missing:
        bin_counts[bins.first_edge_reaching(value)] += row_count
    return [
        (bucket, bins.edge(bucket), None, bin_counts[bucket])
        for bucket in range(1, num_bins + 1)
    ]


def _build_column_metadata(frame: DataFrame) -> DataFrame:
    rows = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(frame.dtypes)
    ]
    return create_literal_df(
        frame.sparkSession,
        rows,
        "column_position INT, column_name STRING, data_type STRING",
    )


def _value_casts_sql(field: StructField) -> tuple[str, str, str]:
    """Build SQL casts to double, bigint and string. The last two preserve precision that a double would lose."""
    name = quoted(field.name)
    data_type = field.dataType
    is_numeric = isinstance(data_type, NumericType)
    string_sql = (
        f"hex({name})" if isinstance(data_type, BinaryType) else f"string({name})"
    )
    return (
        f"double({name if is_numeric else 'NULL'})",
        f"bigint({name if isinstance(data_type, IntegralType) else 'NULL'})",
        (
            string_sql
            if not is_numeric or isinstance(data_type, DecimalType)
            else "string(NULL)"
        ),
    )
