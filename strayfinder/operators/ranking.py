"""Distributed row numbering for groups that may be too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from strayfinder.sources.scratch import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``order_cols``.

    Rows are range-partitioned, numbered per partition, then offset by the group's row count in preceding partitions.
    """
    partition_cols = [*group_cols, "_range"]
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, (cumulative_count - col("count")).alias("_start"))
    )
    row_number = (
        col("_start")
        + F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        - 1
    )
    return partitioned_df.join(offsets_df, partition_cols).select(
        *df.columns, row_number.alias(output_col)
    )
