"""Exact, linearly interpolated quantiles of columns and groups of any size.

Spark's ``percentile`` buffers all of a group's values in one task, so it is only used for groups known to be small.
All other cases use iterative histogram refinement. An initial log-scale histogram locates the narrow value range
(*bracket*) containing each target rank. Each subsequent histogram subdivides only those brackets, until each holds
a single distinct value. The table is scanned twice, and only counts are shuffled.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from strayfinder.functions.columns import quoted
from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.measures import readings
from strayfinder.sources.scratch import localize, materialize

# Maximum group size that a single task may hold in memory.
SMALL_GROUP_ROWS = 100_000

# Number of slices a bracket is split into on each refinement pass.
SLICES = 65_536

_BUCKETS_PER_DOUBLING = 64


class PrecomputedCounts(NamedTuple):
    """Materialized counts that replace both table scans. ``_position`` is the index in the requested column list.

    ``values`` holds each ``reading`` and its frequency (``_copies``). ``buckets`` is the initial histogram: the
    count (``_inside``), min (``_low``) and max (``_high``) of the values in each ``magnitude_bucket_sql`` bucket.
    """

    values: DataFrame
    buckets: DataFrame


def magnitude_bucket_sql(value: str) -> str:
    """Build SQL that assigns a value to its bucket in the initial log-scale histogram."""
    # The smallest positive double is 2 ** -1074, so the offset keeps the log positive. Zero gets its own null bucket.
    return (
        f"sign({value}) * floor((log2(abs({value})) + 1100) * {_BUCKETS_PER_DOUBLING})"
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    num_slices: int = SLICES,
    counted: PrecomputedCounts | None = None,
) -> dict[str, list[float | None]]:
    """Compute the quantiles of each column's non-missing values. All are None for a column with no such values."""
    values_df, buckets_df = counted or (readings(df, columns), None)
    quantiles_df = _histogram_quantiles(
        values_df, ["_position"], probabilities, num_slices, localize, buckets_df
    )
    quantiles_by_position = dict(quantiles_df.collect())
    return {
        name: quantiles_by_position.get(position, [None] * len(probabilities))
        for position, name in enumerate(columns)
    }


def group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group, with an array of quantiles for each of ``columns``, or null if it has no values."""
    values_df = df.selectExpr(
        *map(quoted, group_cols),
        *[f"{finite_double_sql(name)} AS {quoted(name)}" for name in columns],
    )
    probabilities_sql = ", ".join(map(double_sql, probabilities))
    percentile_exprs = [
        expr(f"percentile({quoted(name)}, array({probabilities_sql}))").alias(name)
        for name in columns
    ]

    sizes_df = values_df.groupBy(*group_cols).agg(count("*").alias("_rows"))
    large_groups_df = materialize(
        sizes_df.filter(col("_rows") > small_group_rows).select(*group_cols)
    )
    if large_groups_df.isEmpty():
        return values_df.groupBy(*group_cols).agg(*percentile_exprs)

    small_quantiles_df = (
        lookup_join(
            values_df, large_groups_df, group_cols, "left_anti", null_matches=True
        )
        .groupBy(*group_cols)
        .agg(*percentile_exprs)
    )
    large_values_df = readings(
        lookup_join(
            values_df, large_groups_df, group_cols, "left_semi", null_matches=True
        ),
        columns,
        group_cols,
    )
    pivot_exprs = [
        expr(f"max(if(_position = {i}, quantiles, NULL))").alias(name)
        for i, name in enumerate(columns)
    ]
    large_quantiles_df = _histogram_quantiles(
        large_values_df, [*group_cols, "_position"], probabilities, SLICES, materialize
    )
    return small_quantiles_df.unionByName(
        large_quantiles_df.groupBy(*group_cols).agg(*pivot_exprs)
    )


def _histogram_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    num_slices: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
    buckets_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``quantiles`` of ``reading`` per key. ``materialize_fn`` materializes the brackets between passes.

    A bracket spans ``_low`` to ``_high``. Of its key's ``_total`` values, ``_inside`` fall within it and ``_below``
    are smaller. If ``buckets_df`` is given, it and ``values_df`` must follow the ``PrecomputedCounts`` schemas.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("probabilities must lie from 0 to 1")
    target_ranks = [
        f"({double_sql(probability)} * (_total - 1))" for probability in probabilities
    ]
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= _below AND floor({rank}) < _below + _inside)"
        for rank in target_ranks
    )

    def build_histogram(
        df: DataFrame, group_cols: Sequence[str], bucket_sql: str
    ) -> DataFrame:
        return df.groupBy(*group_cols, expr(bucket_sql).alias("_bucket")).agg(
            F.sum("_copies").alias("_inside"),
            F.min("reading").alias("_low"),
            F.max("reading").alias("_high"),
        )

    def add_cumulative_count(
        counts_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        return counts_df.withColumn(
            "_through",
            F.sum("_inside").over(Window.partitionBy(*group_cols).orderBy("_low")),
        )

    def select_target_brackets(counts_df: DataFrame, below_sql: str) -> DataFrame:
        columns = [
            *map(quoted, keys),
            "_total",
            f"{below_sql} AS _below",
            "_inside",
            "_low",
            "_high",
        ]
        return counts_df.selectExpr(*columns).filter(contains_target_rank)

    def join_unresolved_brackets(df: DataFrame, brackets_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, brackets_df.filter("_low < _high"), keys, "inner", null_matches=True
        )
        return joined_df.filter("reading BETWEEN _low AND _high")

    def refine_brackets(df: DataFrame, brackets_df: DataFrame) -> DataFrame:
        bucket_sql = f"if(_inside <= {num_slices}, reading, floor((reading - _low) / (_high - _low) * {num_slices}))"
        group_cols = [*keys, "_total", "_below"]
        counts_df = add_cumulative_count(
            build_histogram(
                join_unresolved_brackets(df, brackets_df), group_cols, bucket_sql
            ),
            group_cols,
        )
        return select_target_brackets(
            counts_df, "_below + _through - _inside"
        ).unionByName(brackets_df.filter("_low = _high"))

    if buckets_df is None:
        values_df = values_df.withColumn("_copies", lit(1))
        buckets_df = build_histogram(values_df, keys, magnitude_bucket_sql("reading"))
    initial_counts_df = add_cumulative_count(buckets_df, keys).withColumn(
        "_total", F.sum("_inside").over(Window.partitionBy(*keys))
    )
    brackets_df = materialize_fn(
        select_target_brackets(initial_counts_df, "_through - _inside")
    )

    while not brackets_df.filter(f"_low < _high AND _inside > {num_slices}").isEmpty():
        candidates = join_unresolved_brackets(values_df, brackets_df).groupBy(
            *keys, "reading"
        )
        values_df = materialize(candidates.agg(F.sum("_copies").alias("_copies")))
        brackets_df = materialize_fn(refine_brackets(values_df, brackets_df))

    quantiles_expr = expr(f"array({', '.join(map(_interpolation_sql, target_ranks))})")
    return (
        refine_brackets(values_df, brackets_df)
        .groupBy(*keys, "_total")
        .agg(quantiles_expr.alias("quantiles"))
        .drop("_total")
    )


def _interpolation_sql(position: str) -> str:
    """Build aggregate SQL that interpolates the value at a fractional rank from single-value brackets."""
    lower = f"max(CASE WHEN _below <= floor({position}) THEN _low END)"
    upper = f"max(CASE WHEN _below <= ceil({position}) THEN _low END)"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
