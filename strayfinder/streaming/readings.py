"""Streaming alerts for readings outside outlier fences fitted on historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from strayfinder.operators.fences import (
    EXTREME_MULTIPLIER,
    find_outliers,
    fences_to_table,
    fences_from_table,
    fit_fences,
)
from strayfinder.sources.files import join_path
from strayfinder.sources.versions import read_table, write_table
from strayfinder.streaming.runner import start

MONITORED_MEASURES = ("temperature", "rainfall", "flyers", "cups_sold")

_ALERT_SCHEMA = (
    "row_id BIGINT, column_name STRING, stand_id BIGINT, sale_date DATE, reading DOUBLE, lower_bound DOUBLE, "
    "upper_bound DOUBLE"
)


def fit_and_save_fences(
    history_df: DataFrame,
    fences_dir: str,
    measures: Sequence[str] = MONITORED_MEASURES,
    multiplier: float = EXTREME_MULTIPLIER,
) -> None:
    """Fit outlier fences for each measure on historical readings and save them."""
    write_table(
        fences_to_table(
            history_df.sparkSession, fit_fences(history_df, measures, [multiplier])
        ),
        fences_dir,
    )


def alert_on_readings(
    readings_df: DataFrame,
    fences_dir: str,
    since: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append readings dated on or after ``since`` to ``alerts`` if they fall outside the saved fences.

    The query is stateless and needs no shuffle, so Spark's built-in file sink provides exactly-once output.
    """
    fences = fences_from_table(read_table(readings_df.sparkSession, fences_dir))
    alerts_df = find_outliers(
        readings_df.filter(col("sale_date") >= since),
        fences,
        ["row_id", "stand_id", "sale_date"],
    )
    writer = alerts_df.writeStream.format("parquet").option(
        "path", join_path(output_dir, "alerts")
    )
    return start(writer, output_dir, every)


def read_reading_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by ``alert_on_readings``."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(join_path(output_dir, "alerts"))
