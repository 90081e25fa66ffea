"""Frequency-based detection of rare values and rare value pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from strayfinder.operators.joins import lookup_join
from strayfinder.sources.files import join_path
from strayfinder.sources.scratch import materialize
from strayfinder.sources.versions import (
    list_committed_versions,
    read_table,
    write_table,
)

RARE_VALUE_THRESHOLD = 0.01
RARE_EVENT_THRESHOLD = 0.2


def frequency_table(
    df: DataFrame, column: str, denominator: str = "values"
) -> DataFrame:
    """Return the ``count`` and ``proba`` of each distinct value, treating null as a separate value.

    With ``denominator="values"``, counts are divided by the non-null count, so the probabilities sum to more
    than 1 if there are nulls. With ``denominator="rows"``, they are divided by the total row count.
    """
    return with_probability(df.groupBy(column).count(), column, denominator=denominator)


def with_probability(
    counts_df: DataFrame,
    column: str,
    count_col: str = "count",
    denominator: str = "values",
) -> DataFrame:
    """Add ``proba`` to a table with one count per value; see ``frequency_table``."""
    if denominator not in ("values", "rows"):
        raise ValueError("denominator must be 'values' or 'rows'")
    included_count = (
        when(isnotnull(column), col(count_col))
        if denominator == "values"
        else col(count_col)
    )
    return counts_df.withColumn(
        "proba", try_divide(count_col, counts_df.agg(F.sum(included_count)).scalar())
    )


def with_group_total(
    counts_df: DataFrame,
    source_df: DataFrame,
    group_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``count_col`` in ``source_df`` for each ``group_col`` value.

    Aggregating first and joining back avoids sending all rows of a skewed key to a single task.
    """
    return lookup_join(
        counts_df,
        source_df.groupBy(group_col).agg(F.sum(count_col).alias(output_col)),
        [group_col],
        "inner",
        skew_of=source_df,
    )


def top_and_bottom_values(
    counts_df: DataFrame, column: str, count_col: str, top: int, bottom: int
) -> DataFrame:
    """Return the ``top`` most frequent and ``bottom`` least frequent values, with ``list_name`` and ``place``.

    The top list is ordered by count descending, then by value. The bottom list uses the reverse order.
    ``place`` is the 1-based rank within each list.
    """

    def rank_values(
        list_name: str, limit: int, sort_order: Sequence[Column], ascending: bool
    ) -> DataFrame:
        entry = struct((-col(count_col)).alias("_rank"), column, count_col)
        ranked_df = (
            counts_df.orderBy(*sort_order)
            .limit(limit)
            .agg(sort_array(collect_list(entry), ascending).alias("list"))
        )
        return ranked_df.select(posexplode("list")).select(
            lit(list_name).alias("list_name"),
            expr("pos + 1 AS place"),
            f"col.{column}",
            f"col.{count_col}",
        )

    top_df = rank_values("top", top, [desc(count_col), asc(column)], True)
    return top_df.unionByName(
        rank_values("bottom", bottom, [asc(count_col), desc(column)], False)
    )


def pair_counts(
    events_df: DataFrame, given: str, outcome: str, value_col: str
) -> DataFrame:
    """Count events (``count``) and non-null ``value_col`` values (``filled``) per pair, including null keys."""
    return events_df.groupBy(given, outcome).agg(
        count("*").alias("count"), count(value_col).alias("filled")
    )


def conditional_probability_table(
    pairs_df: DataFrame, given: str, outcome: str
) -> DataFrame:
    """Compute the marginal, joint and conditional probabilities of each non-null pair from ``pair_counts``.

    For ``ip`` and ``status``, the columns are ``proba_ip``, ``proba_ip_status``, ``proba_status_given_ip`` and
    ``ip_status_count``. Events with a null in either column are included in the denominators.
    """
    total_count = pairs_df.agg(F.sum("count")).scalar()
    return with_group_total(
        pairs_df.dropna(subset=[given, outcome]), pairs_df, given, "count", "_given"
    ).select(
        given,
        outcome,
        (col("_given") / total_count).alias(f"proba_{given}"),
        (col("count") / total_count).alias(f"proba_{given}_{outcome}"),
        (col("count") / col("_given")).alias(f"proba_{outcome}_given_{given}"),
        col("filled").alias(f"{given}_{outcome}_count"),
    )


def score_values(
    events_df: DataFrame,
    frequencies_df: DataFrame,
    column: str,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_proba`` from a frequency table using a null-safe join. Unseen values score 0."""
    score_col = f"{column}_proba"
    lookup_df = frequencies_df.select(column, col("proba").alias(score_col))
    return lookup_join(
        events_df, lookup_df, [column], null_matches=True, skew_of=skew_of
    ).fillna(0, [score_col])


@dataclass(frozen=True)
class RarityBaseline:
    """Probability tables for a baseline period: marginal ``P(given)`` and conditional ``P(outcome | given)``."""

    given: str
    outcome: str
    marginal: DataFrame
    conditional: DataFrame

    @classmethod
    def fit(
        cls, events_df: DataFrame, given: str, outcome: str, value_col: str
    ) -> "RarityBaseline":
        """Fit both tables in a single pass over the baseline events."""
        return cls.from_pair_counts(
            materialize(pair_counts(events_df, given, outcome, value_col)),
            given,
            outcome,
        )

    @classmethod
    def from_pair_counts(
        cls, pairs_df: DataFrame, given: str, outcome: str
    ) -> "RarityBaseline":
        """Build a baseline from the output of ``pair_counts``."""
        marginal_df = with_probability(
            pairs_df.groupBy(given).agg(F.sum("count").alias("count")), given
        )
        return cls(
            given,
            outcome,
            marginal_df,
            conditional_probability_table(pairs_df, given, outcome),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RarityBaseline":
        """Load a baseline from a directory written by ``save``."""
        conditional_df = read_table(spark, join_path(path, "conditional"))
        return cls(
            *conditional_df.columns[:2],
            read_table(spark, join_path(path, "marginal")),
            conditional_df,
        )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a ``save`` to this directory has completed."""
        return bool(list_committed_versions(spark, join_path(path, "conditional")))

    def save(self, path: str) -> "RarityBaseline":
        """Write both tables and return a baseline backed by the saved tables."""
        marginal_df = write_table(self.marginal, join_path(path, "marginal"))
        conditional_df = write_table(self.conditional, join_path(path, "conditional"))
        return RarityBaseline(self.given, self.outcome, marginal_df, conditional_df)

    def score(self, events_df: DataFrame) -> DataFrame:
        """Add the marginal probability, conditional probability and pair count, using 0 for unseen values or pairs."""
        join_keys = [self.given, self.outcome]
        score_cols = [self._conditional_score, f"{self.given}_{self.outcome}_count"]
        joined_df = lookup_join(
            events_df, self.conditional.select(*join_keys, *score_cols), join_keys
        ).fillna(0, score_cols)
        scored_df = score_values(
            joined_df, self.marginal, self.given, skew_of=events_df
        )
        return scored_df.select(*events_df.columns, f"{self.given}_proba", *score_cols)

    def is_rare(
        self,
        marginal_threshold: float = RARE_EVENT_THRESHOLD,
        conditional_threshold: float = RARE_EVENT_THRESHOLD,
    ) -> Column:
        """Return a predicate matching scored events strictly below both thresholds."""
        return (col(f"{self.given}_proba") < marginal_threshold) & (
            col(self._conditional_score) < conditional_threshold
        )

    @property
    def _conditional_score(self) -> str:
        return f"proba_{self.outcome}_given_{self.given}"
