"""Fixed-size sketches for approximate distinct counts and frequencies."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull, lit

from strayfinder.functions.columns import quoted
from strayfinder.sources.versions import read_table, write_table

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def column_hash_sql(column: str) -> str:
    """Return SQL for a null-preserving 64-bit hash of a column, giving all data types a common representation."""
    return f"CASE WHEN {quoted(column)} IS NOT NULL THEN xxhash64({quoted(column)}) END"


def approx_distinct(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values, capped at the non-null count."""
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg({column_hash_sql(column)}, {_REGISTER_BITS}))"
    return expr(f"least({estimate_sql}, count({quoted(column)}))")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of at most depth x width counters.

    Counts are never underestimated. The probability of overestimating by more than ``error`` times the total
    count is at most ``failure_probability``.
    """

    counters: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        error: float = 1e-4,
        failure_probability: float = 1e-3,
    ) -> "CountMinSketch":
        """Build a sketch of a column's non-null values. Each task shuffles at most one partial count per counter."""
        width = math.ceil(math.e / error)
        depth = math.ceil(-math.log(failure_probability))
        buckets_df = df.filter(isnotnull(column)).select(
            _explode_hash_buckets(column, depth, width)
        )
        counters_df = buckets_df.groupBy("level", "slot").agg(count("*").alias("hits"))
        return cls(counters_df.withColumns({"depth": lit(depth), "width": lit(width)}))

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> "CountMinSketch":
        """Load a sketch written by ``save``."""
        return cls(read_table(spark, table_path))

    def save(self, table_path: str) -> "CountMinSketch":
        """Write the counters and return a sketch backed by the saved table."""
        return CountMinSketch(write_table(self.counters, table_path))

    def estimate(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``approx_count`` and the sketch's exact ``total`` count. The rows of ``df`` must be distinct."""
        metadata_exprs = (
            "coalesce(max(depth), 1)",
            "coalesce(max(width), 1)",
            "coalesce(sum(if(level = 0, hits, 0)), 0)",
        )
        depth, width, total = self.counters.selectExpr(*metadata_exprs).collect()[0]
        bucket_counts_df = df.select(
            "*", _explode_hash_buckets(column, depth, width)
        ).join(self.counters, ["level", "slot"], "left")
        estimates_df = bucket_counts_df.groupBy(*df.columns).agg(
            expr("min(coalesce(hits, 0)) AS approx_count")
        )
        return estimates_df.withColumn("total", lit(total).cast("bigint"))


def _explode_hash_buckets(column: str, depth: int, width: int) -> Column:
    buckets_sql = ", ".join(
        f"pmod(xxhash64({level}, xxhash64({quoted(column)})), {width})"
        for level in range(depth)
    )
    return expr(f"posexplode(array({buckets_sql})) AS (level, slot)")
