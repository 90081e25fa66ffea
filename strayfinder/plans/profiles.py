"""Jobs for profiling, cleaning and splitting tables.

Each job works on any Parquet table, given by its name in the data directory or by its path.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.operators import profile
from strayfinder.operators.binning import category_counts
from strayfinder.operators.cleaning import (
    drop_columns,
    drop_rows_with_rare_nulls,
    drop_sparse,
    count_non_null_in_row,
)
from strayfinder.operators.fences import EXTREME_MULTIPLIER, remove_outliers
from strayfinder.operators.scaling import STANDARD, Scaler
from strayfinder.operators.splitting import (
    SEED,
    SPLITS,
    random_split,
    filter_train_rows,
)
from strayfinder.sources.output import JobOutput
from strayfinder.sources.tables import load, table_name


def table_profile_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("grocery_customers", "lineitem", "events"),
    list_up_to: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile the columns of several tables: type, missing and distinct counts, and numeric summary statistics.

    Writes ``<table>/overview``, with the value counts or bins of each column, and ``<table>/missing_by_row``.
    """
    output = JobOutput(spark, output_dir)

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        tally = profile.Tally.take(df)
        output.write(f"{name}/overview", profile.overview(df, list_up_to, tally=tally))
        output.write(f"{name}/missing_by_row", profile.missing_per_row(df, tally))
        return profile.column_profile(df, tally=tally)

    return _union_table_reports(spark, data_dir, tables, profile_table)


def text_column_histograms(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("stand_days", "page_views"),
) -> DataFrame:
    """Return value counts for every string column, regardless of cardinality."""
    return _union_table_reports(
        spark, data_dir, tables, lambda _, df: category_counts(df)
    )


def describe_numeric_columns(
    spark: SparkSession, data_dir: str, table: str = "parcels"
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return profile.describe(load(spark, data_dir, table))


def column_info(
    spark: SparkSession, data_dir: str, table: str = "page_views"
) -> DataFrame:
    """List each column's position, data type, non-null count and distinct count."""
    return profile.column_summary(load(spark, data_dir, table))


def column_overview(
    spark: SparkSession, data_dir: str, table: str = "parcels", list_up_to: int = 10
) -> DataFrame:
    """Summarize each column by cardinality: value counts if low, binned counts if moderate, else the distinct count."""
    return profile.overview(load(spark, data_dir, table), list_up_to)


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, table: str = "parcels"
) -> DataFrame:
    """Estimate the number of distinct values of every column, as a cheap first profile."""
    return profile.approx_cardinality(load(spark, data_dir, table))


def missing_by_column(
    spark: SparkSession,
    data_dir: str,
    table: str = "parcels",
    output_dir: str | None = None,
) -> DataFrame:
    """Rank the columns with missing values by descending missing count, and report their number under ``columns``."""
    df = load(spark, data_dir, table)
    missing_df = profile.missing_per_column(df)
    JobOutput(spark, output_dir).report(
        "columns", {"all": len(df.columns), "incomplete": missing_df.count()}
    )
    return missing_df


def missing_by_row(
    spark: SparkSession, data_dir: str, table: str = "parcels"
) -> DataFrame:
    """Count rows grouped by their number of missing values."""
    return profile.missing_per_row(load(spark, data_dir, table))


def drop_sparse_columns_and_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "parcels",
    key: str = "parcelid",
    column_share: float = 0.65,
    row_share: float = 0.85,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop sparse columns, then sparse rows, and write the result as ``thinned``.

    Returns each remaining row's key and non-null count, with the names of the remaining columns.
    """
    cleaned_df = drop_sparse(load(spark, data_dir, table), column_share, row_share)
    written_df = JobOutput(spark, output_dir).write("thinned", cleaned_df)
    kept_columns = lit(",".join(sorted(written_df.columns))).alias("kept_columns")
    return written_df.select(
        key,
        count_non_null_in_row(written_df.columns).alias("filled_columns"),
        kept_columns,
    )


def iqr_sequential_removal(
    spark: SparkSession,
    data_dir: str,
    table: str = "parcels",
    key: str = "parcelid",
    columns: Sequence[str] = ("calculatedfinishedsquarefeet", "taxamount"),
    multiplier: float = EXTREME_MULTIPLIER,
) -> DataFrame:
    """Remove IQR outliers in the order of ``columns``, computing each column's quartiles on the remaining rows."""
    return remove_outliers(load(spark, data_dir, table), columns, multiplier).select(
        key, *columns
    )


def train_validate_test_split(
    spark: SparkSession,
    data_dir: str,
    table: str = "parcels",
    key: str = "parcelid",
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Create a reproducible random split with exact sizes: 56% train, 24% validate and 20% test.

    Writes ``splits`` with all columns, partitioned by split, and reports the ``split_sizes``.
    """
    output = JobOutput(spark, output_dir)
    split_df, sizes = random_split(load(spark, data_dir, table), key, seed)
    output.report("split_sizes", sizes)
    return output.write("splits", split_df, partition_by=["split"]).select(key, "split")


def custom_table_preparation(
    spark: SparkSession,
    data_dir: str,
    table: str = "grocery_customers",
    key: str = "customer_id",
    drop: Sequence[str] = ("channel", "frozen"),
    scale: Sequence[str] = ("fresh", "milk", "grocery"),
    kind: str = STANDARD,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop the given columns and rows with rare nulls, split, and scale in place with a scaler fitted on train.

    ``kind`` is ``min_max`` or ``standard``. An unknown column raises an error. Writes ``train``, ``validate``,
    ``test`` and the ``scaler``, which can invert the scaling.
    """
    output = JobOutput(spark, output_dir)
    pruned_df = drop_columns(load(spark, data_dir, table), drop)
    require_columns(pruned_df, [key, *scale])
    split_df, _ = random_split(drop_rows_with_rare_nulls(pruned_df), key, seed)
    scaler = (
        Scaler.fit(filter_train_rows(split_df), scale, kind) if scale else Scaler({})
    )
    scaler.save(spark, output.path("scaler"))
    scaled_dfs = [
        output.write(split, scaler.transform(split_df).filter(col("split") == split))
        for split in SPLITS
    ]
    columns = map(quoted, dict.fromkeys([key, "split", *pruned_df.columns]))
    return reduce(DataFrame.union, scaled_dfs).select(
        *columns, lit(",".join(sorted(pruned_df.columns))).alias("kept_columns")
    )


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    report: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``report`` on each table and union the results, with ``table_name`` as the first column."""
    tables_by_name = {table_name(table): table for table in tables}
    if not tables_by_name or len(tables_by_name) < len(tables):
        raise ValueError("give at least one table, and no two with the same name")
    report_dfs = [
        report(name, load(spark, data_dir, table)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables_by_name.items()
    ]
    return reduce(DataFrame.union, report_dfs)
