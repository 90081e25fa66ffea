"""Min-max and standard scaling with reusable fitted parameters, persistence and inverse transforms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.measures import Moments, column_moments
from strayfinder.sources.scratch import create_literal_df
from strayfinder.sources.versions import read_table, write_table

MIN_MAX = "min_max"
STANDARD = "standard"


class ScaleParams(NamedTuple):
    """Parameters for ``(value - center) / divisor``. ``center`` is None if there were no values to fit on."""

    center: float | None
    divisor: float

    def sql(self, value: str) -> str:
        """Return a SQL expression that scales ``value``."""
        return f"({value} - {double_sql(self.center)}) / {double_sql(self.divisor)}"


@dataclass(frozen=True)
class Scaler:
    """A fitted per-column scaler. Values are not clipped, and constant columns use a divisor of 1."""

    scales: Mapping[str, ScaleParams]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], kind: str = MIN_MAX
    ) -> "Scaler":
        """Fit on the non-missing values of each column. Pass only training rows to avoid data leakage."""
        return cls.from_moments(column_moments(df, columns), kind)

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments], kind: str) -> "Scaler":
        """Build a scaler from min and range (``min_max``) or mean and population standard deviation (``standard``)."""
        if kind == MIN_MAX:
            return cls(
                {
                    name: ScaleParams(m.low, m.high - m.low if m.varies else 1.0)
                    for name, m in moments.items()
                }
            )
        if kind == STANDARD:
            return cls(
                {
                    name: ScaleParams(m.mean, m.population_std or 1.0)
                    for name, m in moments.items()
                }
            )
        raise ValueError(f"kind must be {MIN_MAX!r} or {STANDARD!r}")

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        rows = sorted(read_table(spark, table_path).collect())
        return cls(
            {row.column_name: ScaleParams(row.center, row.divisor) for row in rows}
        )

    def save(self, spark: SparkSession, table_path: str) -> None:
        """Write one row of scaling parameters per column."""
        rows = [
            (position, name, *params)
            for position, (name, params) in enumerate(self.scales.items())
        ]
        schema = "position INT, column_name STRING, center DOUBLE, divisor DOUBLE"
        write_table(create_literal_df(spark, rows, schema).coalesce(1), table_path)

    def names(self, pattern: str) -> list[str]:
        """Return the output column names for a ``pattern`` such as ``"scaled_{}"``."""
        return [pattern.format(name) for name in self.scales]

    def transform(self, df: DataFrame, pattern: str = "{}") -> DataFrame:
        """Scale each fitted column, naming the output with ``pattern``. The default overwrites the input column."""
        scaled_cols = {
            pattern.format(name): expr(params.sql(finite_double_sql(name)))
            for name, params in self.scales.items()
        }
        return df.withColumns(scaled_cols)

    def invert(self, df: DataFrame, pattern: str = "{}") -> DataFrame:
        """Restore columns overwritten by ``transform`` to their original units, naming the output with ``pattern``."""
        restored_cols = {
            pattern.format(name): expr(
                f"{finite_double_sql(name)} * {double_sql(divisor)} + {double_sql(center)}"
            )
            for name, (center, divisor) in self.scales.items()
        }
        return df.withColumns(restored_cols)
