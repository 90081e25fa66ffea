"""Helpers for streaming queries that can restart at any point without losing or duplicating rows.

Spark checkpoints the files in each micro-batch and replays an uncommitted batch with its original batch ID. Jobs derive
an idempotency key for every write from that ID, so a replay skips committed writes and completes the rest.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from strayfinder.sources.files import join_path
from strayfinder.sources.scratch import scratch_scope
from strayfinder.sources.tables import SCHEMAS


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named input table's declared schema."""
    return _create_stream_reader(spark, SCHEMAS[table_name], files_per_batch).parquet(
        str(input_dir)
    )


def read_text_stream(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a directory. ``line_id`` is always null."""
    lines = _create_stream_reader(spark, "line STRING", files_per_batch).text(
        str(log_dir)
    )
    return lines.selectExpr("bigint(NULL) AS line_id", "line")


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored alongside its tables in ``output_dir``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", join_path(output_dir, "checkpoint")
    ).start()


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, batch_key)`` per batch, then deletes its scratch files."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.foreachBatch(run_batch)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
