"""Equal-width binning for histograms, binned value counts and pair plots."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strayfinder.functions.columns import quoted, text_columns, text_literal
from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.measures import column_moments
from strayfinder.sources.scratch import create_literal_df

# A value within this fraction of the range from an edge counts as on it, so rounding error cannot change its bin.
EDGE_TOLERANCE = 1e-9


class Bins(NamedTuple):
    """``count`` bins of equal width from ``low`` to ``high``, numbered from 1. Both ends are always included."""

    low: float
    high: float
    count: int
    right_closed: bool

    def edge(self, bin_number: int) -> float:
        """Return the upper edge of a bin; bin number 0 gives the lower edge of the first bin."""
        return self.low + bin_number * (self.high - self.low) / self.count

    def first_edge_reaching(self, value: float) -> int:
        """Return the number of the first bin whose upper edge is at least ``value``, within tolerance."""
        tolerance = EDGE_TOLERANCE * (self.high - self.low)
        return 1 + sum(
            value > self.edge(bin_number) + tolerance
            for bin_number in range(1, self.count)
        )

    def number_sql(self, value: str) -> str:
        """Return SQL for the bin number of a value. If the range has zero width, all values go in the first bin."""
        if self.low == self.high:
            return f"CASE WHEN {value} IS NOT NULL THEN 1 END"
        fraction = (
            f"({value} - {double_sql(self.low)}) / {double_sql(self.high - self.low)}"
        )
        if self.right_closed:
            bin_number = f"ceil(({fraction} - {EDGE_TOLERANCE}D) * {self.count})"
        else:
            bin_number = f"floor(({fraction} + {EDGE_TOLERANCE}D) * {self.count}) + 1"
        return f"CASE WHEN {value} IS NOT NULL THEN int(greatest(1, least({self.count}, {bin_number}))) END"


def compute_binned_counts(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's values in right-closed bins, as pandas' ``value_counts(bins=...)`` does.

    The first bin's lower edge is reported 0.1% of the range below the minimum. A column with fewer than two
    distinct values produces no rows. Output columns: ``column_name``, ``bin``, ``lo``, ``hi``, ``row_count``.
    """
    moments = column_moments(df, columns)
    bins_by_column = {
        name: Bins(stats.low, stats.high, bins, True)
        for name, stats in moments.items()
        if stats.varies
    }
    lower_edge = expr(f"if(bin = 1, lo - 0.001D * {bins} * (hi - lo), lo)")
    return _count_in_bins(df, bins_by_column).withColumn("lo", lower_edge)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count numeric columns in left-closed bins, as NumPy's ``histogram`` does, and string columns by value.

    A constant column's range is widened by 0.5 on each side, and an empty column produces no rows. The schema matches
    ``compute_binned_counts``; string columns add ``category``, which they populate instead of the bin.
    """
    string_cols = [name for name in columns if name in text_columns(df)]
    numeric_cols = [name for name in columns if name not in string_cols]
    bins_by_column = {
        name: (
            Bins(stats.low, stats.high, bins, False)
            if stats.varies
            else Bins(stats.low - 0.5, stats.high + 0.5, bins, False)
        )
        for name, stats in (
            column_moments(df, numeric_cols) if numeric_cols else {}
        ).items()
        if stats.n
    }
    counts_df = _count_in_bins(df, bins_by_column)
    return (
        counts_df.unionByName(
            category_counts(df, string_cols), allowMissingColumns=True
        )
        if string_cols
        else counts_df
    )


def category_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and non-null ``category``. Defaults to all string columns."""
    columns = text_columns(df) if columns is None else columns
    stack_args = [f"{text_literal(name)}, {quoted(name)}" for name in columns] or [
        "'', string(NULL)"
    ]
    unpivoted_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, category)"
    ).dropna()
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("row_count")
    )


def pair_grid(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Count the rows per grid cell and group, for every pair of columns. Empty cells are omitted.

    Output columns: ``x_column``, ``y_column``, ``x_cell``, ``y_cell``, the ``group_cols`` and ``row_count``.
    """
    if len(columns) < 2:
        raise ValueError("name at least two columns")
    bin_exprs = [
        f"{Bins(stats.low, stats.high, bins, False).number_sql(finite_double_sql(name))} AS _cell{i}"
        for i, (name, stats) in enumerate(column_moments(df, columns).items())
    ]
    stack_args = [
        f"{text_literal(x)}, {text_literal(y)}, _cell{i}, _cell{j}"
        for (i, x), (j, y) in combinations(enumerate(columns), 2)
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (x_column, y_column, x_cell, y_cell)"
    binned_df = df.selectExpr(*map(quoted, group_cols), *bin_exprs).selectExpr(
        stack_expr, *map(quoted, group_cols)
    )
    non_null_df = binned_df.where("x_cell IS NOT NULL AND y_cell IS NOT NULL")
    return non_null_df.groupBy(*map(quoted, binned_df.columns)).agg(
        F.count("*").alias("row_count")
    )


def _count_in_bins(df: DataFrame, bins_by_column: Mapping[str, Bins]) -> DataFrame:
    edges = [
        (name, bin_number, bins.edge(bin_number - 1), bins.edge(bin_number))
        for name, bins in bins_by_column.items()
        for bin_number in range(1, bins.count + 1)
    ]
    all_bins_df = create_literal_df(
        df.sparkSession, edges, "column_name STRING, bin INT, lo DOUBLE, hi DOUBLE"
    )
    if not bins_by_column:
        return all_bins_df.selectExpr("*", "0L AS row_count")
    stack_args = ", ".join(
        f"{text_literal(name)}, {bins.number_sql(finite_double_sql(name))}"
        for name, bins in bins_by_column.items()
    )
    binned_df = df.selectExpr(
        f"stack({len(bins_by_column)}, {stack_args}) AS (column_name, bin)"
    )
    counts_df = binned_df.groupBy("column_name", "bin").agg(
        F.count("*").alias("row_count")
    )
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").fillna(
        0, ["row_count"]
    )
