"""Safe arithmetic expressions. Undefined results are null instead of failing the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when

from strayfinder.functions.columns import quoted

BYTES_PER_MB = 1024 * 1024


def double_sql(value: float | None) -> str:
    """Build a SQL double literal that round-trips ``value`` exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite_sql(expression: str) -> str:
    """Build a SQL predicate that a float is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs({expression}) < double('Infinity')"


def finite_sql(expression: str) -> str:
    """Build SQL that replaces NaN and infinite values of a floating-point expression with null."""
    return f"CASE WHEN {is_finite_sql(expression)} THEN {expression} END"


def finite_double_sql(col_name: str) -> str:
    """Build SQL that casts a numeric column to double and replaces non-finite values with null."""
    return finite_sql(f"double({quoted(col_name)})")


def finite_double(col_name: str) -> Column:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return expr(finite_double_sql(col_name))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled double half to even, matching NumPy.

    ``bround`` rounds the decimal representation instead, so it gives 1.02 for 1.015 where this gives 1.01.
    """
    factor = 10.0**decimals
    return rint(value * factor) / factor


def unit_price(value: Column, size: Column) -> Column:
    """Return ``value`` per unit of ``size``, rounded to two decimal places."""
    return round_half_even(try_divide(value, size), 2)


def percent_rate(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return round_half_even(try_divide(part, total) * 100, 2)


def bytes_to_mb(size_bytes: Column) -> Column:
    """Convert bytes to binary megabytes (MiB)."""
    return size_bytes / float(BYTES_PER_MB)


def cut(
    value: Column, edges: Sequence[float | None], include_lowest: bool = False
) -> Column:
    """Return the 1-based bin index of ``value``, using right-closed bins between consecutive ``edges``.

    Out-of-range values map to null, as does the first edge unless ``include_lowest`` is set.
    """
    lowest = lit(edges[0])
    binned = when(
        value < lowest if include_lowest else value <= lowest, lit(None).cast("int")
    )
    for bin_index, edge in enumerate(edges[1:], start=1):
        binned = binned.when(value <= lit(edge), bin_index)
    return binned


def map_codes(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, falling back to the code as a string."""
    return coalesce(
        *[when(code == key, label) for key, label in labels.items()],
        code.cast("string"),
    )
