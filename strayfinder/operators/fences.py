"""Outlier detection with Tukey's fences: values more than a multiple of the IQR below Q1 or above Q3."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strayfinder.functions.columns import quoted, require_columns, text_literal
from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.measures import readings
from strayfinder.operators.quantiles import column_quantiles, group_quantiles
from strayfinder.sources.scratch import create_literal_df, materialize

MILD_MULTIPLIER = 1.5
EXTREME_MULTIPLIER = 3.0
QUARTILES = (0.25, 0.75)

# Values within this tolerance of a bound are treated as equal to it, so rounding error cannot change the result.
TOLERANCE = 1e-9

_SCHEMA = "column_name STRING, multiplier DOUBLE, q1 DOUBLE, q3 DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"


class Fence(NamedTuple):
    """Quartiles and outlier bounds for one column and multiplier. They are None if the column has no values."""

    column_name: str
    multiplier: float
    q1: float | None
    q3: float | None
    lower_bound: float | None
    upper_bound: float | None

    @classmethod
    def around(
        cls, column_name: str, multiplier: float, q1: float | None, q3: float | None
    ) -> "Fence":
        """Build a fence with bounds ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
        if q1 is None:
            return cls(column_name, float(multiplier), None, None, None, None)
        margin = multiplier * (q3 - q1)
        return cls(column_name, float(multiplier), q1, q3, q1 - margin, q3 + margin)


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    multipliers: Sequence[float] = (MILD_MULTIPLIER,),
) -> list[Fence]:
    """Compute a fence for each column and multiplier using exact quartiles."""
    quartiles = column_quantiles(df, columns, QUARTILES)
    return [
        Fence.around(name, multiplier, *quartiles[name])
        for name in columns
        for multiplier in multipliers
    ]


def fit_approx_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = MILD_MULTIPLIER,
    rank_error: float = 0.0002,
) -> list[Fence]:
    """Compute fences in one pass, using approximate quartiles with a relative rank error of at most ``rank_error``."""
    require_columns(df, columns)
    accuracy = round(1 / rank_error)
    quartile_exprs = [
        f"percentile_approx({finite_double_sql(name)}, array{QUARTILES}, {accuracy})"
        for name in columns
    ]
    quartiles = df.selectExpr(*quartile_exprs).collect()[0]
    return [
        Fence.around(name, multiplier, *(q1_q3 or (None, None)))
        for name, q1_q3 in zip(columns, quartiles)
    ]


def fences_to_table(spark: SparkSession, fences: Sequence[Fence]) -> DataFrame:
    """Convert fences to a DataFrame for storage."""
    return create_literal_df(spark, fences, _SCHEMA)


def fences_from_table(fences_df: DataFrame) -> list[Fence]:
    """Collect the fences from a DataFrame created by ``fences_to_table``."""
    return [Fence(*row) for row in fences_df.select(*Fence._fields).collect()]


def find_outliers(
    df: DataFrame, fences: Sequence[Fence], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value and fence it falls strictly outside. Requires no shuffle and supports streaming.

    Output columns: ``keep``, ``column_name``, ``multiplier``, ``reading``, ``lower_bound``, ``upper_bound``, ``side``.
    """
    checks = [
        (
            fence.column_name,
            fence.multiplier,
            double_sql(fence.lower_bound),
            double_sql(fence.upper_bound),
        )
        for fence in fences
    ]
    return _find_violations(df, checks, keep)


def count_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return the fence table with each column's non-missing count ``n``, ``low_outliers`` and ``high_outliers``."""
    lower = f"array({', '.join(double_sql(fence.lower_bound) for fence in fences)})[_position]"
    upper = f"array({', '.join(double_sql(fence.upper_bound) for fence in fences)})[_position]"
    counts_expr = expr(
        f"struct(count(*), count_if(reading < {lower}), count_if(reading > {upper}))"
    )
    counts = dict(
        readings(df, [fence.column_name for fence in fences])
        .groupBy("_position")
        .agg(counts_expr)
        .collect()
    )
    rows = [
        (*fence, *counts.get(position, (0, 0, 0)))
        for position, fence in enumerate(fences)
    ]
    return create_literal_df(
        df.sparkSession,
        rows,
        f"{_SCHEMA}, n BIGINT, low_outliers BIGINT, high_outliers BIGINT",
    )


def fit_group_fences(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    multiplier: float = MILD_MULTIPLIER,
) -> DataFrame:
    """Return one row per group, with ``<column>_lower`` and ``<column>_upper`` computed from its exact quartiles."""
    bound_exprs = []
    for name in columns:
        q1 = f"{quoted(name)}[0]"
        q3 = f"{quoted(name)}[1]"
        margin = f"{double_sql(multiplier)} * ({q3} - {q1})"
        bound_exprs += [
            f"{q1} - {margin} AS {quoted(name + '_lower')}",
            f"{q3} + {margin} AS {quoted(name + '_upper')}",
        ]
    return group_quantiles(df, group_cols, columns, QUARTILES).selectExpr(
        *map(quoted, group_cols), *bound_exprs
    )


def find_group_outliers(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    keep: Sequence[str],
    multiplier: float = MILD_MULTIPLIER,
) -> DataFrame:
    """Like ``find_outliers``, but check each value against the fences of its own group."""
    bounds_df = materialize(fit_group_fences(df, group_cols, columns, multiplier))
    projected_df = df.select(
        *map(quoted, dict.fromkeys([*keep, *group_cols, *columns]))
    )
    checks = [
        (name, multiplier, quoted(name + "_lower"), quoted(name + "_upper"))
        for name in columns
    ]
    return _find_violations(
        lookup_join(projected_df, bounds_df, group_cols, "inner", null_matches=True),
        checks,
        keep,
    )


def remove_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float, inclusive: bool = False
) -> DataFrame:
    """Filter out outliers one column at a time, fitting each fence on the remaining rows.

    Also drops rows with a missing value and, unless ``inclusive`` is set, rows with a value equal to a bound.
    """
    require_columns(df, columns)
    operator, margin = (
        ("<=", double_sql(-TOLERANCE)) if inclusive else ("<", double_sql(TOLERANCE))
    )
    for name in columns:
        [fence] = fit_fences(df, [name], [multiplier])
        value = quoted(name)
        lower = double_sql(fence.lower_bound)
        upper = double_sql(fence.upper_bound)
        df = df.filter(
            f"{lower} + {margin} {operator} {value} AND {value} {operator} {upper} - {margin}"
        )
    return df


def _find_violations(
    df: DataFrame, checks: Sequence[tuple[str, float, str, str]], keep: Sequence[str]
) -> DataFrame:
    """Return one row per bounds violation. Each check is (column, multiplier, lower bound SQL, upper bound SQL)."""
    # Filter on simple comparisons first so that predicate pushdown can skip entire row groups.
    predicates = [
        f"{quoted(name)} < {lower} OR {quoted(name)} > {upper}"
        for name, _, lower, upper in checks
    ]
    candidates_df = df.filter(" OR ".join(predicates))
    stack_args = ", ".join(
        f"{text_literal(name)}, {double_sql(multiplier)}, {finite_double_sql(name)}, {lower}, {upper}"
        for name, multiplier, lower, upper in checks
    )
    stack_expr = f"stack({len(checks)}, {stack_args}) AS (column_name, multiplier, reading, lower_bound, upper_bound)"
    return (
        candidates_df.selectExpr(*map(quoted, keep), stack_expr)
        .filter(
            f"greatest(lower_bound - reading, reading - upper_bound) > {TOLERANCE}D"
        )
        .withColumn("side", expr("if(reading < lower_bound, 'low', 'high')"))
    )
