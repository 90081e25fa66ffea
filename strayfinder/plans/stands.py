"""Jobs for detecting, explaining and repairing outliers in daily drink stand readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    isnull,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
)

from strayfinder.functions.columns import not_null, numeric_columns
from strayfinder.functions.numbers import finite_double
from strayfinder.functions.times import month_name
from strayfinder.operators.binning import histograms
from strayfinder.operators.cleaning import (
    drop_rows_with_rare_nulls,
    with_previous_day_value,
)
from strayfinder.operators.density.grid import DbscanParams
from strayfinder.operators.density.novelty import DensityBaseline
from strayfinder.operators.fences import (
    EXTREME_MULTIPLIER,
    MILD_MULTIPLIER,
    TOLERANCE,
    find_outliers,
    fences_to_table,
    fit_fences,
    find_group_outliers,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.measures import column_moments
from strayfinder.operators.quantiles import group_quantiles
from strayfinder.operators.scaling import MIN_MAX, STANDARD, Scaler
from strayfinder.operators.sigma import normality_stats, sigma_outliers, with_zscores
from strayfinder.operators.splitting import time_split, filter_train_rows
from strayfinder.sources.output import JobOutput
from strayfinder.sources.tables import load

# Measures that are approximately normally distributed, so the sigma rule applies.
NORMAL_MEASURES = ("temperature", "rainfall", "flyers")

# Models are trained on dates before HELD_OUT_FROM; dates from TEST_FROM onward form the test set.
HELD_OUT_FROM = "2017-08-01"
TEST_FROM = "2017-11-01"

# Maps each repairable measure to the column that holds its original value.
_OLD_VALUES = {"temperature": "old_temperature", "flyers": "old_flyers"}


def get_measure_columns(days_df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ids."""
    return [name for name in numeric_columns(days_df) if not name.endswith("_id")]


def stand_iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = (MILD_MULTIPLIER, EXTREME_MULTIPLIER),
    output_dir: str | None = None,
) -> DataFrame:
    """Return every reading outside its measure's IQR fences, and write all fences to the ``fences`` table."""
    days_df = load(spark, data_dir, "stand_days")
    fences = fit_fences(days_df, get_measure_columns(days_df), multipliers)
    JobOutput(spark, output_dir).write("fences", fences_to_table(spark, fences))
    return find_outliers(days_df, fences, ["row_id", "sale_date"]).select(
        "row_id",
        "column_name",
        "multiplier",
        "sale_date",
        month_name(col("sale_date")).alias("month_name"),
        "reading",
        "lower_bound",
        "upper_bound",
        "side",
    )


def stand_monthly_outliers(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (*NORMAL_MEASURES, "cups_sold"),
    multiplier: float = MILD_MULTIPLIER,
) -> DataFrame:
    """Find IQR outliers within each stand and month, which table-wide fences can miss."""
    group_keys = ["stand_id", "month_start"]
    days_df = load(spark, data_dir, "stand_days").filter(
        not_null("stand_id", "sale_date")
    )
    with_month_df = days_df.withColumn("month_start", trunc("sale_date", "month"))
    outliers_df = find_group_outliers(
        with_month_df, group_keys, measures, ["row_id", *group_keys], multiplier
    )
    return outliers_df.select(
        "row_id", "column_name", *group_keys, "reading", "lower_bound", "upper_bound"
    )


def stand_sigma_outliers(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = NORMAL_MEASURES
) -> DataFrame:
    """Return the readings more than two standard deviations from their mean, and flag those beyond three."""
    outliers_df = sigma_outliers(
        load(spark, data_dir, "stand_days"), measures, ["row_id", "sale_date"], sigmas=2
    )
    beyond_3_sigma = (F.abs("z_score") > 3 + TOLERANCE).alias("beyond_3_sigma")
    return outliers_df.select(
        "row_id", "column_name", "sale_date", "reading", "z_score", beyond_3_sigma
    )


def zscore_columns(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = NORMAL_MEASURES
) -> DataFrame:
    """Compute each row's z-score for the given measures."""
    scored_df = with_zscores(load(spark, data_dir, "stand_days"), measures)
    return scored_df.select("row_id", *[f"z_score_{name}" for name in measures])


def normality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normality statistics for each measure, to decide where the sigma rule applies."""
    days_df = load(spark, data_dir, "stand_days")
    return normality_stats(days_df, get_measure_columns(days_df))


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram for each measure and the row count for each month of the year."""
    days_df = load(spark, data_dir, "stand_days")
    by_month = days_df.filter(not_null("sale_date")).groupBy(
        month("sale_date").alias("bin")
    )
    month_counts_df = by_month.agg(
        month_name(F.min("sale_date")).alias("category"), count("*").alias("row_count")
    )
    histograms_df = histograms(days_df, get_measure_columns(days_df), bins).unionByName(
        month_counts_df.withColumn("column_name", lit("month")),
        allowMissingColumns=True,
    )
    return histograms_df.select(
        "column_name", "bin", "lo", "hi", "category", "row_count"
    )


def drop_rare_null_rows(
    spark: SparkSession, data_dir: str, below: float = 0.01
) -> DataFrame:
    """Drop rows that have a null in any column whose null rate is less than ``below``."""
    return drop_rows_with_rare_nulls(load(spark, data_dir, "stand_days"), below)


def stand_monthly_quartiles(
    spark: SparkSession, data_dir: str, column: str = "temperature"
) -> DataFrame:
    """Compute a measure's min, max and exact quartiles for each month of the year, across all stands."""
    days_df = (
        load(spark, data_dir, "stand_days")
        .filter(not_null("sale_date"))
        .withColumn("month", month("sale_date"))
    )
    quantiles_df = group_quantiles(
        days_df, ["month"], [column], (0, 0.25, 0.5, 0.75, 1)
    )
    stat_names = ("min_value", "q1", "median", "q3", "max_value")
    return quantiles_df.select(
        "month",
        *[col(column)[index].alias(name) for index, name in enumerate(stat_names)],
    )


def stand_fault_context(
    spark: SparkSession, data_dir: str, days_around: int = 3
) -> DataFrame:
    """List each reported fault with its stand's temperatures on the surrounding days, for review before repair."""
    faults_df = load(spark, data_dir, "stand_faults").dropna().distinct()
    offsets = explode(sequence(lit(-days_around), lit(days_around)))
    context_dates_df = faults_df.withColumn("days_from_fault", offsets)
    context_dates_df = context_dates_df.withColumn(
        "sale_date", date_add("fault_date", "days_from_fault")
    )
    context_df = lookup_join(
        load(spark, data_dir, "stand_days"),
        context_dates_df,
        ["stand_id", "sale_date"],
        "inner",
    )
    return context_df.select(
        "stand_id",
        "fault_date",
        "days_from_fault",
        "row_id",
        "sale_date",
        finite_double("temperature").alias("temperature"),
    )


def stand_readings_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make negative flyer counts positive, and replace temperatures reported as faulty with the previous day's value.

    Writes the full table as ``repaired_days``, and each change with its old and new value as ``repairs``.
    """
    repaired_df = _load_repaired_days(spark, data_dir)
    unpivot_expr = (
        "stack(2, 'temperature', temperature_repaired, old_temperature, temperature, "
        "'flyers', flyers_repaired, double(old_flyers), double(flyers)) "
        "AS (column_name, repaired, old_value, new_value)"
    )
    changes_df = (
        repaired_df.selectExpr("row_id", "stand_id", "sale_date", unpivot_expr)
        .filter("repaired")
        .drop("repaired")
    )

    output = JobOutput(spark, output_dir)
    output.write("repairs", changes_df)
    written_df = output.write("repaired_days", repaired_df.drop(*_OLD_VALUES.values()))
    flag_columns = ["temperature_repaired", "flyers_repaired"]
    return written_df.select(
        "row_id", "stand_id", "sale_date", "temperature", "flyers", *flag_columns
    )


def stand_repair_audit(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = EXTREME_MULTIPLIER,
    output_dir: str | None = None,
) -> DataFrame:
    """List the readings that are outliers before or after repair, using fences fitted on the original data for both.

    The ``outcome`` is ``remains``, ``introduced``, ``blanked`` or ``resolved``. Writes ``repaired_days``.
    """
    days_df = load(spark, data_dir, "stand_days")
    repaired_df = _load_repaired_days(spark, data_dir)
    JobOutput(spark, output_dir).write(
        "repaired_days", repaired_df.drop(*_OLD_VALUES.values())
    )
    reading_structs = [
        struct(
            lit(fence.column_name).alias("column_name"),
            finite_double(_OLD_VALUES.get(fence.column_name, fence.column_name)).alias(
                "reading_before"
            ),
            finite_double(fence.column_name).alias("reading_after"),
            lit(fence.lower_bound).cast("double").alias("lower_bound"),
            lit(fence.upper_bound).cast("double").alias("upper_bound"),
        )
        for fence in fit_fences(days_df, get_measure_columns(days_df), [multiplier])
    ]
    is_outlier_before, is_outlier_after = (
        ~col(name).between(
            col("lower_bound") - TOLERANCE, col("upper_bound") + TOLERANCE
        )
        for name in ("reading_before", "reading_after")
    )
    outcome = (
        when(is_outlier_before & is_outlier_after, "remains")
        .when(is_outlier_after, "introduced")
        .when(isnull("reading_after"), "blanked")
        .otherwise("resolved")
    )
    outliers_df = repaired_df.select(
        "row_id", "stand_id", "sale_date", inline(array(*reading_structs))
    ).filter(is_outlier_before | is_outlier_after)
    return outliers_df.select(
        *dict.fromkeys(["row_id", "column_name", *outliers_df.columns]),
        outcome.alias("outcome"),
    )


def scale_append_columns(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = NORMAL_MEASURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit min-max and standard scalers on the train split only, and append the scaled columns to all rows.

    Writes ``scaled_days``, saves the parameters as ``min_max_scaler`` and ``standard_scaler``, and reports the
    ``new_columns``.
    """
    output = JobOutput(spark, output_dir)
    days_df = load(spark, data_dir, "stand_days")
    days_df = days_df.withColumn(
        "split", time_split(col("sale_date"), HELD_OUT_FROM, TEST_FROM)
    )
    moments = column_moments(filter_train_rows(days_df), measures)
    new_columns = []
    for kind in (MIN_MAX, STANDARD):
        scaler = Scaler.from_moments(moments, kind)
        name_pattern = "{}_" + kind
        scaler.save(spark, output.path(f"{kind}_scaler"))
        days_df = scaler.transform(days_df, name_pattern)
        new_columns += scaler.names(name_pattern)
    output.report("new_columns", {"names": new_columns})
    return output.write("scaled_days", days_df).select("row_id", "split", *new_columns)


def density_novelty_scoring(
    spark: SparkSession,
    data_dir: str,
    score_from: str = HELD_OUT_FROM,
    eps: float = 0.1,
    min_samples: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a density ``baseline`` on historical readings, and flag later readings outside its dense regions."""
    days_df = load(spark, data_dir, "stand_days")
    baseline_path = JobOutput(spark, output_dir).path("baseline")
    train_df = days_df.filter(col("sale_date") < score_from)
    scoring_df = days_df.filter(col("sale_date") >= score_from)
    DensityBaseline.fit(train_df, NORMAL_MEASURES, DbscanParams(eps, min_samples)).save(
        baseline_path
    )
    return (
        DensityBaseline.load(spark, baseline_path)
        .score(scoring_df)
        .select("row_id", "stand_id", "sale_date", "is_novel")
    )


def _load_repaired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repair ``stand_days``, adding the original value and a repair flag for each repairable measure."""
    days_df = load(spark, data_dir, "stand_days")
    faults_df = load(spark, data_dir, "stand_faults").withColumnRenamed(
        "fault_date", "sale_date"
    )
    flagged_df = with_previous_day_value(
        days_df, faults_df, ["stand_id"], "sale_date", "temperature", version="row_id"
    )
    repaired_df = flagged_df.withColumns(
        {
            "old_temperature": col("temperature"),
            "old_flyers": col("flyers"),
            "temperature": when(
                col("is_reported"), finite_double("previous_value")
            ).otherwise(finite_double("temperature")),
            "flyers": F.abs(col("flyers").cast("bigint")),
            "temperature_repaired": col("is_reported"),
            "flyers_repaired": expr("coalesce(flyers < 0, false)"),
        }
    )
    return repaired_df.drop("is_reported", "previous_value")
