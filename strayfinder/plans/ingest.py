"""Ingest raw log files into typed tables. Malformed lines are quarantined and never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from strayfinder.plans.traffic import (
    SEARCH_WEIGHT,
    SPAN,
    count_daily_pages,
    user_spikes,
)
from strayfinder.sources.logs import (
    clean_access_events,
    clean_page_views,
    parse_access_lines,
    parse_page_view_lines,
    read_lines,
    rejected,
)
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load

_PARSERS = {"access_log": parse_access_lines, "page_view_lines": parse_page_view_lines}


def ingest_access_log(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load web server log files into the tables ``events`` (sorted by timestamp) and ``quarantine``."""
    output = JobOutput(spark, output_dir)
    # Materialize to parse only once. Raw text is kept only for rejected lines, and position breaks timestamp ties.
    extra_columns = {
        "line": expr("if(reason IS NULL, NULL, line)"),
        "position": monotonically_increasing_id(),
    }
    parsed = materialize(
        parse_access_lines(read_lines(spark, log_dir)).withColumns(extra_columns)
    )
    output.write("quarantine", rejected(parsed))
    return output.write(
        "events",
        clean_access_events(parsed, "position")
        .orderBy("ts", "position")
        .drop("position"),
    )


def ingest_page_view_log(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load headerless page-view log files into the tables ``page_views`` and ``quarantine``."""
    output = JobOutput(spark, output_dir)
    return output.write("page_views", _load_validated_views(spark, log_dir, output))


def spikes_from_log_files(
    spark: SparkSession,
    log_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the tables ``user_spikes`` and ``quarantine`` from raw page-view log files in one run."""
    output = JobOutput(spark, output_dir)
    daily_counts = count_daily_pages(
        _load_validated_views(spark, log_dir, output), "user_id"
    )
    return output.write("user_spikes", user_spikes(daily_counts, span, weight))


def malformed_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines from both raw logs that fail validation, with the rejection reason.

    Writes the ``malformed_lines`` table and reports accepted and rejected ``line_counts`` for each log.
    """
    output = JobOutput(spark, output_dir)
    logs = {name: load(spark, data_dir, name) for name in _PARSERS}
    rejected_access, rejected_views = (
        rejected(parse(logs[name])).select(lit(name).alias("log_name"), "*")
        for name, parse in _PARSERS.items()
    )
    stored = output.write(
        "malformed_lines", rejected_access.unionByName(rejected_views)
    )
    rejected_counts = dict.fromkeys(logs, 0) | dict(
        stored.groupBy("log_name").count().collect()
    )
    line_counts = {
        name: {"accepted": logs[name].count() - num_rejected, "rejected": num_rejected}
        for name, num_rejected in rejected_counts.items()
    }
    output.report("line_counts", line_counts)
    return stored


def _load_validated_views(
    spark: SparkSession, log_dir: str, output: JobOutput
) -> DataFrame:
    parsed = parse_page_view_lines(read_lines(spark, log_dir))
    output.write("quarantine", rejected(parsed))
    return clean_page_views(parsed)
