"""Drop, filter and repair data. Null, NaN and infinities are treated as missing; empty strings are not."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, date_sub, expr, lit, max_by
from pyspark.sql.types import DoubleType, FloatType

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.functions.numbers import finite_sql
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize


class Range(NamedTuple):
    """The valid range of a column. A bound of None leaves that side unbounded."""

    above: float | None = None
    at_least: float | None = None
    below: float | None = None
    at_most: float | None = None


class CompletenessStats(NamedTuple):
    """A table's row count, its non-missing count per column, and the columns that contain NaN or infinities."""

    rows: int
    filled: dict[str, int]
    non_finite: list[str]


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null, by default in every floating-point column."""
    columns = _floating_columns(df) if columns is None else columns
    return df.withColumns({name: expr(finite_sql(quoted(name))) for name in columns})


def compute_completeness(df: DataFrame) -> CompletenessStats:
    """Count the non-missing values of all columns in one pass."""
    float_cols = _floating_columns(df)
    count_exprs = [f"count({quoted(name)})" for name in df.columns]
    count_exprs += [f"count({finite_sql(quoted(name))})" for name in float_cols]
    row_count, *counts = df.selectExpr("count(*)", *count_exprs).collect()[0]
    non_null_counts = dict(zip(df.columns, counts))
    finite_counts = dict(zip(float_cols, counts[len(df.columns) :]))
    return CompletenessStats(
        row_count,
        non_null_counts | finite_counts,
        [name for name in float_cols if finite_counts[name] < non_null_counts[name]],
    )


def count_non_null_in_row(columns: Sequence[str]) -> Column:
    """Return the number of non-null values in each row across ``columns``."""

    def build_sum_sql(names: Sequence[str]) -> str:
        if len(names) <= 8:
            return (
                " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names) or "0"
            )
        return f"({build_sum_sql(names[: len(names) // 2])}) + ({build_sum_sql(names[len(names) // 2 :])})"

    return expr(build_sum_sql(list(columns)))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown name is an error."""
    require_columns(df, columns)
    return df.drop(*columns)


def filter_by_ranges(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Keep the rows whose values lie within their column's range. Missing values fail every bound check."""
    require_columns(df, ranges)
    conditions = [
        f"{finite_sql(quoted(name))} {comparison} {bound}"
        for name, bounds in ranges.items()
        for comparison, bound in zip((">", ">=", "<", "<="), bounds)
        if bound is not None
    ]
    return df.filter(" AND ".join(conditions) or "true")


def drop_sparse(
    df: DataFrame,
    min_column_fill_rate: float = 0.65,
    min_row_fill_rate: float = 0.85,
    exempt: Sequence[str] = (),
) -> DataFrame:
    """Drop columns with too few non-missing values, then rows with too few in the remaining columns.

    The fill rates are converted to counts, rounded half to even. ``exempt`` columns, such as a row key,
    are kept and not counted. Any remaining missing values are returned as null.
    """
    row_count, non_missing_counts, non_finite_cols = compute_completeness(
        df.drop(*exempt)
    )
    retained_cols = [
        name
        for name, count in non_missing_counts.items()
        if count >= round(min_column_fill_rate * row_count)
    ]
    pruned_df = nullify_non_finite(df, non_finite_cols).drop(
        *[name for name in non_missing_counts if name not in retained_cols]
    )
    return pruned_df.dropna(
        thresh=round(min_row_fill_rate * len(retained_cols)),
        subset=list(map(quoted, retained_cols)),
    )


def drop_rows_with_rare_nulls(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Drop rows with a missing value in any column whose missing rate is strictly below ``threshold``."""
    row_count, non_missing_counts, non_finite_cols = compute_completeness(df)
    rare_null_cols = [
        name
        for name, count in non_missing_counts.items()
        if count < row_count and (row_count - count) / row_count < threshold
    ]
    return nullify_non_finite(df, non_finite_cols).dropna(
        subset=list(map(quoted, rare_null_cols))
    )


def with_previous_day_value(
    df: DataFrame,
    faults_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    version: str,
) -> DataFrame:
    """Add ``is_reported`` and ``previous_value`` for imputing readings that are known to be faulty.

    A row is reported if ``faults_df`` contains its keys and date. Its ``previous_value`` is ``value_col`` on the previous
    calendar day, from the row with the greatest ``version``; null if that day is missing or also reported.
    """
    grain = [*keys, date_col]
    reports_df = faults_df.select(*grain).dropna().distinct()
    valid_prior_days_df = reports_df.withColumn(date_col, date_sub(date_col, 1)).join(
        reports_df, grain, "left_anti"
    )
    prior_readings_df = lookup_join(
        df.select(*grain, value_col, version), valid_prior_days_df, grain, "left_semi"
    )
    prior_values_df = prior_readings_df.groupBy(
        *keys, date_add(date_col, 1).alias(date_col)
    ).agg(max_by(value_col, version).alias("previous_value"))
    repairs_df = materialize(
        reports_df.join(prior_values_df, grain, "left").withColumn(
            "is_reported", lit(True)
        )
    )
    return lookup_join(df, repairs_df, grain).fillna(False, ["is_reported"])


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
