"""Z-score outlier detection, with statistics for checking its normality assumption."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from strayfinder.functions.columns import quoted, text_literal
from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.fences import TOLERANCE
from strayfinder.operators.measures import Moments, column_moments


def with_zscores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``z_score_<column>``: the distance from the mean in sample standard deviations.

    The z-score is null for missing values and for columns with fewer than two distinct values.
    """
    moments = column_moments(df, columns)
    return df.withColumns(
        {f"z_score_{name}": expr(_zscore_sql(name, moments)) for name in columns}
    )


def sigma_outliers(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Return one row per value strictly more than ``sigmas`` standard deviations from its column's mean.

    Output columns: ``keep_cols``, ``column_name``, ``reading`` and ``z_score``.
    """
    moments = column_moments(df, columns)
    stack_args = ", ".join(
        f"{text_literal(name)}, {finite_double_sql(name)}, {_zscore_sql(name, moments)}"
        for name in columns
    )
    stack_expr = (
        f"stack({len(columns)}, {stack_args}) AS (column_name, reading, z_score)"
    )
    candidates_df = df.filter(
        " OR ".join(
            f"abs({_zscore_sql(name, moments)}) > {double_sql(sigmas)}"
            for name in columns
        )
    )
    return candidates_df.selectExpr(*map(quoted, keep_cols), stack_expr).filter(
        F.abs("z_score") > sigmas + TOLERANCE
    )


def normality_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``skewness``, ``excess_kurtosis``, ``within_2_sigma`` and ``within_3_sigma`` per column.

    For a normal distribution, the last four are 0, 0, 0.954 and 0.997. Moments are computed from z-scores
    for numerical stability when values are large relative to their spread.
    """
    moments = column_moments(df, columns)
    zscores_df = df.selectExpr(
        *[f"{_zscore_sql(name, moments)} AS z{i}" for i, name in enumerate(columns)]
    )
    stats_exprs = [
        f"struct({text_literal(name)} AS column_name, {moments[name].n}L AS n, "
        f"skewness(z{i}) AS skewness, kurtosis(z{i}) AS excess_kurtosis, "
        f"avg(int(abs(z{i}) <= {2 + TOLERANCE}D)) AS within_2_sigma, "
        f"avg(int(abs(z{i}) <= {3 + TOLERANCE}D)) AS within_3_sigma)"
        for i, name in enumerate(columns)
    ]
    return zscores_df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def _zscore_sql(column: str, moments: Mapping[str, Moments]) -> str:
    stats = moments[column]
    return f"try_divide({finite_double_sql(column)} - {double_sql(stats.mean)}, {double_sql(stats.std)})"
