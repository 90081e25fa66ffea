"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    isnull,
    pmod,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType

from strayfinder.functions.columns import quoted
from strayfinder.sources.scratch import localize
from strayfinder.sources.sizes import is_broadcastable

# Fraction of rows sampled to detect hot keys. It only affects partitioning, never the join result.
SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``lookup_df`` that has few rows per key.

    Uses a regular join if either side is under the session's broadcast threshold, and ``salted_join`` otherwise.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Set ``null_matches`` for null-safe equality.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(fact_df):
        return _join(fact_df, lookup_df, join_keys, how, null_matches)
    return salted_join(fact_df, lookup_df, join_keys, how, null_matches, skew_of)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup_join``, but shuffle both sides and salt the hot keys that would overload a task.

    Each hot key gets salt buckets in proportion to its row count, and only hot keys' lookup rows are replicated.
    Detecting hot keys takes an extra scan of ``fact_df``. If that is expensive, such as after an upstream join,
    pass a cheaper DataFrame with a similar key distribution as ``skew_of``.
    """
    hot_keys_df = broadcast(
        _find_hot_keys(fact_df if skew_of is None else skew_of, join_keys)
    )
    if hot_keys_df.isEmpty():
        return _join(fact_df, lookup_df.hint("merge"), join_keys, how, null_matches)

    # The salt is independent of row order, so it is stable across task retries. The partition ID spreads duplicates.
    hash_cols = [
        quoted(field.name)
        for field in fact_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = when(isnull("_ways"), 0).otherwise(
        pmod(F.hash(spark_partition_id(), *hash_cols), "_ways")
    )
    salted_df = (
        _join(fact_df, hot_keys_df, join_keys, "left", True)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    all_salts = expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
    replicated_df = (
        _join(lookup_df, hot_keys_df, join_keys, "left", True)
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return _join(
        salted_df, replicated_df.hint("merge"), [*join_keys, "_salt"], how, null_matches
    ).drop("_salt")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the latest ``time_col`` for each key. Keeps all ties and drops null keys and times."""
    latest_df = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup_join(df, latest_df, [*keys, time_col], "left_semi")


def _find_hot_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Find keys with over half the rows of an average shuffle partition, giving at most two keys per partition."""
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = (
        fact_df.select(*join_keys)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .agg(count("*").alias("_rows"))
    )
    skew_ratio = col("_rows") * num_partitions / counts_df.agg(F.sum("_rows")).scalar()
    hot_keys_df = counts_df.filter(
        (skew_ratio > 0.5) & (col("_rows") >= _MIN_SAMPLED_ROWS)
    )
    return localize(
        hot_keys_df.select(*join_keys, ceil(skew_ratio * 8).cast("int").alias("_ways"))
    )


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_matches: bool,
) -> DataFrame:
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    key_aliases = {key: f"_right_{position}" for position, key in enumerate(join_keys)}
    operator = "<=>" if null_matches else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())
