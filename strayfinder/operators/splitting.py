"""Train/validation/test splitting. Splits are assigned in a column, so one pass can process all three."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftright, when, xxhash64

from strayfinder.functions.columns import quoted, require_columns

SPLITS = ("train", "validate", "test")
SEED = 713

# Hash prefix bits resolved per pass, which limits each pass to collecting a few thousand counts.
_BITS_PER_PASS = 11


def split_sizes(
    row_count: int, test_fraction: float = 0.2, validation_fraction: float = 0.3
) -> dict[str, int]:
    """Compute split sizes: test as a fraction of all rows, validation as a fraction of the rest, both rounded up."""
    test_size = math.ceil(Fraction(str(test_fraction)) * row_count)
    validation_size = math.ceil(
        Fraction(str(validation_fraction)) * (row_count - test_size)
    )
    return {
        "train": row_count - test_size - validation_size,
        "validate": validation_size,
        "test": test_size,
    }


def random_split(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.3,
    bits_per_pass: int = _BITS_PER_PASS,
) -> tuple[DataFrame, dict[str, int]]:
    """Add a random ``split`` column matching ``split_sizes`` exactly, and return the DataFrame and the sizes.

    Rows are ranked by a seeded hash of their unique ``key``, so the result is independent of row order and
    partitioning. The two cutoff hashes are found from prefix counts, without sorting or shuffling the input rows.
    """
    require_columns(df, [key])
    if not (0 <= test_fraction <= 1 and 0 <= validation_fraction <= 1):
        raise ValueError("shares must lie from 0 to 1")
    key_hash = xxhash64(lit(seed), quoted(key))
    hashes_df = df.select(key_hash.alias("hash"))
    shift = 64 - bits_per_pass
    counts = _prefix_counts(hashes_df, shift)
    sizes = split_sizes(
        sum(count for _, count in counts), test_fraction, validation_fraction
    )

    end_offsets = {"test": sizes["test"], "validate": sizes["test"] + sizes["validate"]}
    cutoff_ranks = {name: end - 1 for name, end in end_offsets.items() if sizes[name]}
    cutoff_hashes = _find_hashes_at_ranks(
        hashes_df, list(cutoff_ranks.values()), counts, shift, bits_per_pass
    )
    holdout_exprs = [
        when(key_hash <= cutoff, name)
        for name, cutoff in zip(cutoff_ranks, cutoff_hashes)
    ]
    return df.withColumn("split", coalesce(*holdout_exprs, lit("train"))), sizes


def time_split(date_col: Column, validation_start: str, test_start: str) -> Column:
    """Assign rows chronologically to train, validate and test. Rows with a null date go to test."""
    return (
        when(date_col < validation_start, "train")
        .when(date_col < test_start, "validate")
        .otherwise("test")
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def split_features_and_target(
    df: DataFrame, key: str, features: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Return separate feature and target DataFrames. Both keep ``key`` and ``split`` so they stay aligned."""
    require_columns(df, [key, "split", *features, target])
    if target in features:
        raise ValueError(f"the target {target} cannot also be a feature")
    return df.select(*map(quoted, [key, "split", *features])), df.select(
        *map(quoted, [key, "split", target])
    )


def _prefix_counts(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, hashes_df.groupBy(shiftright("hash", shift)).count().collect())
    )


def _find_hashes_at_ranks(
    hashes_df: DataFrame,
    ranks: Sequence[int],
    counts: Sequence[tuple[int, int]],
    shift: int,
    bits_per_pass: int,
) -> list[int]:
    """Find the hashes at zero-based ``ranks`` by radix selection, starting from the prefix ``counts`` at ``shift``."""
    rank_buckets = [_find_prefix_for_rank(counts, rank) for rank in ranks]
    while rank_buckets and shift:
        can_collect = all(size <= 2**bits_per_pass for _, _, size in rank_buckets)
        next_shift = 0 if can_collect else max(shift - bits_per_pass, 0)
        candidates_df = hashes_df.filter(
            shiftright("hash", shift).isin([prefix for prefix, _, _ in rank_buckets])
        )
        counts = _prefix_counts(candidates_df, next_shift)
        rank_buckets = [
            _find_prefix_for_rank(
                [
                    entry
                    for entry in counts
                    if entry[0] >> (shift - next_shift) == prefix
                ],
                rank,
            )
            for prefix, rank, _ in rank_buckets
        ]
        shift = next_shift
    return [prefix for prefix, _, _ in rank_buckets]


def _find_prefix_for_rank(
    counts: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the prefix containing ``rank``, the rank within that prefix, and the prefix's count."""
    cumulative_counts = list(accumulate(count for _, count in counts))
    index = bisect_right(cumulative_counts, rank)
    prefix, count = counts[index]
    return prefix, rank - (cumulative_counts[index] - count), count
