"""Helpers for quoting, validating and selecting DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles dots, spaces and backticks."""
    if "${" in name:
        raise ValueError(
            f"rename the column {name}: Spark SQL would expand part of its name as a variable"
        )
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def not_null(*names: str) -> str:
    """Build a SQL predicate that all named columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any of ``names`` that are missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"the table has no column {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        field.name for field in df.schema if get_type_category(field.dataType) == "text"
    ]


def get_type_category(data_type: DataType) -> str:
    """Classify a data type as ``number``, ``text``, ``time`` (including dates) or ``other``."""
    categories = {
        "number": NumericType,
        "text": StringType,
        "time": (DateType, TimestampType, TimestampNTZType),
    }
    return next(
        (
            category
            for category, types in categories.items()
            if isinstance(data_type, types)
        ),
        "other",
    )
