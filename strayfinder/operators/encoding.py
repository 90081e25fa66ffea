"""One-hot encoding with a shared vocabulary, so that all splits and later batches have the same schema."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, concat_ws, expr, when

from strayfinder.functions.columns import quoted, require_columns, text_literal
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.ranking import with_row_number
from strayfinder.sources.scratch import materialize
from strayfinder.sources.versions import read_table, write_table

# Spark is slow to plan and write very wide tables, so indicators are split into groups of this many columns.
GROUP_WIDTH = 500

_NAME_LENGTH = 60


class Indicator(NamedTuple):
    """A 0/1 indicator column, ``name``, that is 1 when ``column`` equals ``value``."""

    column: str
    value: str | int
    name: str


def with_indicators(
    df: DataFrame, columns: Sequence[str], indicators: Sequence[Indicator]
) -> DataFrame:
    """Drop the categorical ``columns`` and append the indicators. Null and unknown values encode as all zeros."""
    require_columns(df, columns)
    indicator_exprs = [
        f"int({quoted(column)} <=> {text_literal(value) if isinstance(value, str) else value}) AS {quoted(name)}"
        for column, value, name in indicators
    ]
    return df.selectExpr(
        *[quoted(name) for name in df.columns if name not in columns], *indicator_exprs
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """A one-hot encoder for categorical ``columns`` of any cardinality.

    ``vocabulary`` has one row per category: its 0-based ``position``, source ``column``, ``value`` as a string,
    and ``indicator`` column name.
    """

    columns: Sequence[str]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        leave_out: Mapping[str, object] | None = None,
    ) -> "OneHotEncoder":
        """Fit one indicator per distinct non-null value, excluding each column's reference category in ``leave_out``.

        Unlike column names, values can be very long or differ only in case or whitespace. Indicator names therefore
        combine the column and value in lower-case, sanitized, truncated form, with ``__<position>`` added on collision.
        """
        require_columns(df, columns)
        excluded = {
            name: text_literal(str(value)) for name, value in (leave_out or {}).items()
        }
        stack_args = ", ".join(
            f"{order}, {text_literal(name)}, nullif(string({quoted(name)}), {excluded.get(name, 'NULL')})"
            for order, name in enumerate(columns)
        )
        categories_df = (
            df.selectExpr(
                f"stack({len(columns)}, {stack_args}) AS (order, column, value)"
            )
            .dropna()
            .distinct()
        )
        base_name = expr(
            f"left(regexp_replace(lower(concat(column, '_', value)), '[^a-z0-9]+', '_'), {_NAME_LENGTH})"
        )
        categories_df = categories_df.withColumn("stem", base_name)
        indexed_df = lookup_join(
            with_row_number(categories_df, [], ["order", "value"], "n"),
            categories_df.groupBy("stem").count(),
            ["stem"],
        )
        is_unique = (col("count") == 1) & ~col("stem").isin(
            [name.lower() for name in df.columns]
        )
        name = (
            when(is_unique, col("stem"))
            .otherwise(concat_ws("__", "stem", "n"))
            .alias("indicator")
        )
        return cls(
            list(columns),
            materialize(
                indexed_df.select(col("n").alias("position"), "column", "value", name)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "OneHotEncoder":
        """Load an encoder written by ``save``."""
        vocabulary_df = read_table(spark, table)
        return cls(vocabulary_df.schema["column"].metadata["all"], vocabulary_df)

    def save(self, table: str) -> None:
        """Save the vocabulary. The metadata of ``column`` lists all columns, since some may have no categories."""
        write_table(
            self.vocabulary.withMetadata("column", {"all": list(self.columns)}), table
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Replace each categorical value with a ``position`` and ``label`` struct, or null if not in the vocabulary."""
        require_columns(df, self.columns)
        indexed_df = strings_df = df.withColumns(
            {name: col(quoted(name)).cast("string") for name in self.columns}
        )
        category = expr(
            "struct(position, concat(column, '_', value) AS label) AS _level"
        )
        for name in self.columns:
            lookup_df = self.vocabulary.filter(col("column") == name).select(
                col("value").alias(name), category
            )
            indexed_df = (
                lookup_join(indexed_df, lookup_df, [name], skew_of=strings_df)
                .withColumn(name, col("_level"))
                .drop("_level")
            )
        return indexed_df

    def hot_labels(self) -> Column:
        """Return the labels of the active indicators, such as ``fips_6037``, for a row of ``look_up`` output."""
        return array_compact(array(*[f"{quoted(name)}.label" for name in self.columns]))

    def indicator_groups(
        self, indexed_df: DataFrame, width: int = GROUP_WIDTH
    ) -> Iterator[DataFrame]:
        """One-hot encode the output of ``look_up``, yielding one DataFrame per group of up to ``width`` indicators."""
        positions_df = indexed_df.withColumns(
            {name: col(f"{quoted(name)}.position") for name in self.columns}
        )
        for group in range(max(1, math.ceil(self.vocabulary.count() / width))):
            group_df = self.vocabulary.filter(
                col("position").between(group * width, (group + 1) * width - 1)
            )
            indicators = [
                Indicator(row.column, row.position, row.indicator)
                for row in sorted(group_df.collect())
            ]
            yield with_indicators(positions_df, self.columns, indicators)
