"""End-to-end streaming jobs that read files from an input directory and maintain an output table.

Each job processes all available files in ``input_dir``, at most ``files_per_batch`` per micro-batch, and returns its
table. If ``every`` sets a trigger interval, such as ``"1 minute"``, it keeps running instead. When restarted with the
same ``output_dir``, it resumes from its checkpoint and rejects settings incompatible with the existing output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strayfinder.operators.rarity import RarityBaseline
from strayfinder.plans.access import BASELINE_PERIOD, fit_baseline, load_log_events
from strayfinder.plans.stands import HELD_OUT_FROM
from strayfinder.plans.traffic import SEARCH_WEIGHT, SPAN
from strayfinder.sources.files import join_path
from strayfinder.sources.journal import record_or_validate_settings
from strayfinder.sources.tables import load
from strayfinder.sources.versions import list_committed_versions
from strayfinder.streaming import access, page_views, readings
from strayfinder.streaming.runner import read_parquet_stream


def stream_access_log_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest access log lines into the event table exactly once, quarantining malformed lines."""
    lines = read_parquet_stream(spark, input_dir, "access_log", files_per_batch)
    access.ingest_lines(lines, output_dir, every).awaitTermination()
    return access.read_ingested_events(spark, output_dir)


def stream_ip_frequencies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each IP's request count and first-seen and last-seen timestamps as log lines arrive."""
    lines = read_parquet_stream(spark, input_dir, "access_log", files_per_batch)
    access.track_ip_frequencies(lines, output_dir, every).awaitTermination()
    return access.ip_frequencies(spark, output_dir)


def stream_rare_event_alerts(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    period: Sequence[str] = BASELINE_PERIOD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on rare requests as they arrive. The first run fits the baseline on the log in ``data_dir``."""
    baseline_dir = join_path(output_dir, "baseline")
    record_or_validate_settings(spark, baseline_dir, period=period)
    if not RarityBaseline.is_stored(spark, baseline_dir):
        fit_baseline(load_log_events(spark, data_dir), period).save(baseline_dir)
    lines = read_parquet_stream(spark, input_dir, "access_log", files_per_batch)
    access.alert_on_rare_events(
        lines, baseline_dir, period[1], output_dir, every=every
    ).awaitTermination()
    return access.read_rare_event_alerts(spark, output_dir)


def stream_daily_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the site's daily page, user and IP counts as page views arrive, including late data."""
    views_df = read_parquet_stream(spark, input_dir, "page_views", files_per_batch)
    page_views.track_daily_activity(views_df, output_dir, every).awaitTermination()
    return page_views.read_daily_activity(spark, output_dir)


def stream_user_spikes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the table of per-user daily activity spikes as page views arrive, including late data."""
    views_df = read_parquet_stream(spark, input_dir, "page_views", files_per_batch)
    page_views.track_user_spikes(
        views_df, output_dir, span, weight, every
    ).awaitTermination()
    return page_views.read_user_spikes(spark, output_dir)


def stream_reading_alerts(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    since: str = HELD_OUT_FROM,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on extreme readings as they arrive. The first run fits outlier fences on the history in ``data_dir``."""
    fences_dir = join_path(output_dir, "fences")
    record_or_validate_settings(spark, fences_dir, since=since)
    if not list_committed_versions(spark, fences_dir):
        readings.fit_and_save_fences(
            load(spark, data_dir, "stand_days").filter(col("sale_date") < since),
            fences_dir,
        )
    readings_df = read_parquet_stream(spark, input_dir, "stand_days", files_per_batch)
    readings.alert_on_readings(
        readings_df, fences_dir, since, output_dir, every
    ).awaitTermination()
    return readings.read_reading_alerts(spark, output_dir)
