"""Exact distinct counts over multiple columns, optimized for mostly small groups.

For multiple ``count_distinct`` aggregates, Spark expands each row once per column, then shuffles the deduplicated rows
by value and again by group. A small group is cheaper to shuffle once, as one row with a ``collect_set`` per column.
``count_distinct`` is still used for large groups, whose sets are too big for one task, and for tables with so many
duplicates that it buffers fewer rows than ``collect_set`` would have to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    rand,
    size,
    when,
    xxhash64,
)

from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

# Approximate maximum group size, in rows, for the collect_set strategy.
SET_ROWS = 20_000

# Sample 1 in _GROUP_STEP groups in full to measure duplication, and 1 in _ROW_STEP other rows to estimate group sizes.
_GROUP_STEP, _ROW_STEP = 100, 1000


def distinct_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with any ``extra_aggs`` and the counts of distinct non-null values.

    ``columns`` maps each output name to a string, date or integer column. ``df`` is first sampled to choose the
    aggregation strategy. All rows are then counted, so the sample never affects the result.
    """
    set_aggs = [
        size(collect_set(column)).cast("long").alias(name)
        for name, column in columns.items()
    ]
    distinct_aggs = [
        count_distinct(column).alias(name) for name, column in columns.items()
    ]

    is_fully_sampled = xxhash64(*group_cols) % _GROUP_STEP == 0
    is_large = col("_rows") > SET_ROWS
    weight = when(is_fully_sampled, 1).otherwise(_ROW_STEP)
    sample_df = materialize(
        df.filter(rand(0) * weight < 1)
        .groupBy(*group_cols)
        .agg(F.sum(weight).alias("_rows"), *distinct_aggs)
    )
    rows_saved = when(
        is_fully_sampled & ~is_large, col("_rows") - sum(map(col, columns)) - 1
    ).otherwise(0)
    mostly_duplicates, has_large_groups = sample_df.agg(
        F.sum(rows_saved) > 0, bool_or(is_large)
    ).collect()[0]
    if mostly_duplicates:
        return df.groupBy(*group_cols).agg(*extra_aggs, *distinct_aggs)
    if not has_large_groups:
        return df.groupBy(*group_cols).agg(*extra_aggs, *set_aggs)

    large_keys_df = materialize(sample_df.filter(is_large).select(*group_cols))
    small_groups_df = (
        lookup_join(df, large_keys_df, group_cols, "left_anti", null_matches=True)
        .groupBy(*group_cols)
        .agg(*extra_aggs, *set_aggs)
    )
    large_groups_df = (
        lookup_join(df, large_keys_df, group_cols, "left_semi", null_matches=True)
        .groupBy(*group_cols)
        .agg(*extra_aggs, *distinct_aggs)
    )
    return small_groups_df.unionByName(large_groups_df)
