"""Unpivot and summarize numeric columns as doubles, treating NaN and infinite values as missing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.functions.numbers import is_finite_sql


class Moments(NamedTuple):
    """Count, mean, sample standard deviation, min and max of a numeric column. Undefined statistics are None."""

    n: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        """Whether the column has at least two distinct values."""
        return self.low != self.high

    @property
    def population_std(self) -> float:
        """The population standard deviation (divisor n)."""
        return self.std * ((self.n - 1) / self.n) ** 0.5 if self.varies else 0.0


def readings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``keep``, ``_position`` (index in ``columns``) and ``reading``.

    Exploding a single array and then filtering keeps the generated code small, regardless of the column count.
    """
    require_columns(df, columns)
    if not columns:
        raise ValueError("name at least one numeric column")
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    exploded_df = df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (_position, reading)"
    )
    return exploded_df.filter(is_finite_sql("reading"))


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the ``Moments`` of each given column in a single pass."""
    stats_expr = expr(
        "struct(count(*), avg(reading), stddev_samp(reading), min(reading), max(reading))"
    )
    stats_by_position = dict(
        readings(df, columns).groupBy("_position").agg(stats_expr).collect()
    )
    empty_stats = (0, None, None, None, None)
    return {
        name: _correct_rounding_error(Moments(*stats_by_position.get(i, empty_stats)))
        for i, name in enumerate(columns)
    }


def _correct_rounding_error(moments: Moments) -> Moments:
    if moments.varies:
        return moments
    return moments._replace(mean=moments.low, std=0.0 if moments.n > 1 else None)
