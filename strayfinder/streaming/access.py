"""Streaming queries over web server access logs. Late-arriving data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.times import period_end
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.rarity import (
    RARE_EVENT_THRESHOLD,
    RarityBaseline,
    with_probability,
)
from strayfinder.sources.files import join_path
from strayfinder.sources.journal import record_or_validate_settings
from strayfinder.sources.keyed_table import KeyedTable
from strayfinder.sources.logs import (
    ACCESS_EVENT_SCHEMA,
    accepted,
    clean_access_events,
    parse_access_lines,
    rejected,
)
from strayfinder.sources.scratch import materialize
from strayfinder.sources.versions import append_idempotent, read_append_only_table
from strayfinder.streaming.runner import foreach_batch_writer, start

_ALERT_SCHEMA = "line_id BIGINT, ts TIMESTAMP_NTZ, ip STRING, status INT, ip_proba DOUBLE, proba_status_given_ip DOUBLE"
_FREQUENCY_SCHEMA = (
    "ip STRING, ip_count BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
)


def ingest_lines(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Parse incoming lines and append each exactly once to either ``events`` or ``quarantine``."""

    def append_batch(batch_df: DataFrame, batch_key: str) -> None:
        parsed_df = parse_access_lines(batch_df)
        append_idempotent(
            rejected(parsed_df), join_path(output_dir, "quarantine"), batch_key
        )
        append_idempotent(
            clean_access_events(parsed_df, "line_id"),
            join_path(output_dir, "events"),
            batch_key,
        )

    return start(foreach_batch_writer(lines, append_batch), output_dir, every)


def read_ingested_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the events written by ``ingest_lines``."""
    return read_append_only_table(
        spark, join_path(output_dir, "events"), f"line_id BIGINT, {ACCESS_EVENT_SCHEMA}"
    )


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the malformed lines quarantined by ``ingest_lines``."""
    return read_append_only_table(
        spark,
        join_path(output_dir, "quarantine"),
        "line_id BIGINT, line STRING, reason STRING",
    )


def alert_on_rare_events(
    lines: DataFrame,
    baseline_dir: str,
    baseline_end: str,
    output_dir: str,
    ip_threshold: float = RARE_EVENT_THRESHOLD,
    status_threshold: float = RARE_EVENT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Score events after ``baseline_end`` against a saved baseline and append the rare ones to ``alerts``."""
    record_or_validate_settings(
        lines.sparkSession,
        output_dir,
        after=baseline_end,
        ip_below=ip_threshold,
        status_below=status_threshold,
    )
    baseline = RarityBaseline.load(lines.sparkSession, baseline_dir)
    events_df = accepted(parse_access_lines(lines)).filter(
        col("ts") > period_end(baseline_end)
    )

    def append_batch(batch_df: DataFrame, batch_key: str) -> None:
        alerts_df = (
            baseline.score(batch_df)
            .filter(baseline.is_rare(ip_threshold, status_threshold))
            .drop("ip_status_count")
        )
        append_idempotent(alerts_df, join_path(output_dir, "alerts"), batch_key)

    return start(
        foreach_batch_writer(
            events_df.select("line_id", "ts", "ip", "status"), append_batch
        ),
        output_dir,
        every,
    )


def read_rare_event_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by ``alert_on_rare_events``."""
    return read_append_only_table(spark, join_path(output_dir, "alerts"), _ALERT_SCHEMA)


def track_ip_frequencies(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each IP's request count and first-seen and last-seen timestamps, upserting the rows that change."""

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        table = _open_ip_frequency_table(batch_df.sparkSession, output_dir)
        agg_exprs = [
            count("*").alias("lines"),
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
        ]
        increments_df = materialize(batch_df.groupBy("ip").agg(*agg_exprs))
        totals_df = lookup_join(
            increments_df, table.read(near=increments_df), ["ip"], null_matches=True
        ).selectExpr(
            "ip",
            "coalesce(ip_count, 0) + lines AS ip_count",
            "least(first_seen, earliest) AS first_seen",
            "greatest(last_seen, latest) AS last_seen",
        )
        table.merge(totals_df, batch_key)

    return start(
        foreach_batch_writer(
            accepted(parse_access_lines(lines)).select("ip", "ts"), upsert_batch
        ),
        output_dir,
        every,
    )


def ip_frequencies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``track_ip_frequencies`` table. ``ip_proba`` changes with every line, so it is computed on read."""
    counts_df = _open_ip_frequency_table(spark, output_dir).read()
    return with_probability(counts_df, "ip", "ip_count").withColumnRenamed(
        "proba", "ip_proba"
    )


def _open_ip_frequency_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        join_path(output_dir, "ip_frequencies"),
        _FREQUENCY_SCHEMA,
        ["ip"],
        partition_by="ip",
    )
