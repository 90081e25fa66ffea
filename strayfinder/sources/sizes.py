"""DataFrame size estimation and size-based broadcast and repartitioning heuristics."""

import math

from pyspark.sql import DataFrame

# Approximate scan size that justifies the overhead of launching a task.
_BYTES_PER_TASK = 4 * 1024 * 1024

# Sorting this many narrow rows takes a few dozen MB of memory per task.
SORTED_ROWS_PER_TASK = 250_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but inflated after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_for_compute(
    df: DataFrame, key: str, effort: int, as_large_as: DataFrame | None = None
) -> DataFrame:
    """Repartition a small DataFrame to increase parallelism for work that costs ``effort`` times a plain scan.

    If the optimizer cannot estimate the size, pass a stored table of similar size as ``as_large_as``.
    """
    reference_df = df if as_large_as is None else as_large_as
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        parallelism,
        math.ceil(estimate_size_bytes(reference_df) * effort / _BYTES_PER_TASK),
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and is_broadcastable(reference_df)
        else df
    )


def repartition_for_sort(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition a DataFrame to limit per-task sort memory, given ``rows`` as an upper bound on its row count.

    Spark sizes tasks by compressed bytes and caps their number at ``spark.sql.shuffle.partitions``.
    """
    num_partitions = math.ceil(rows / SORTED_ROWS_PER_TASK)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        key,
    )
