"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from strayfinder.llm.arrays import lengths_to_offsets, is_run_start
from strayfinder.session import add_library_to_worker_path

# Target slice size in bytes or list elements. An oversized value is never split; it ends its slice.
DEFAULT_SLICE_SIZE = 2_500_000


def slices(values: pa.Array, target_size: int = DEFAULT_SLICE_SIZE) -> Iterator[slice]:
    """Split a string, binary or list array into row slices of about ``target_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(is_run_start(starts // target_size)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of a column in an Arrow UDF. It must return one value per input row."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch, slice_size):
                yield func(batch[row_slice])
            pa.default_memory_pool().release_unused()

    add_library_to_worker_path(SparkSession.active())
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF wherever its result is used.
    return arrow_udf(run, result_type).asNondeterministic()(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must ensure that group sizes are bounded.

    The partition count is fixed so that Spark does not coalesce small but compute-heavy partitions.
    """
    add_library_to_worker_path(df.sparkSession)
    repartitioned = df.repartition(shuffle_partitions(df), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
