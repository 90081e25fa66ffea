"""Anomaly detection for web server access logs: rare IPs, rare status codes per IP, and oversized responses.

*Events* are the union of valid log records and *probes*, hand-written synthetic requests used to test the
detectors. A *baseline* is a time period assumed to contain normal traffic; every event is scored against it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from strayfinder.functions.columns import not_null
from strayfinder.functions.numbers import bytes_to_mb
from strayfinder.functions.requests import normalize_request
from strayfinder.functions.times import (
    in_period,
    parse_log_timestamp,
    period_end,
    period_start,
)
from strayfinder.operators.fences import EXTREME_MULTIPLIER, find_group_outliers
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.profile import describe
from strayfinder.operators.rarity import (
    RARE_EVENT_THRESHOLD,
    RARE_VALUE_THRESHOLD,
    RarityBaseline,
    frequency_table,
    score_values,
    with_probability,
)
from strayfinder.sources.logs import accepted, parse_access_lines
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import localize, materialize
from strayfinder.sources.sizes import repartition_for_compute
from strayfinder.sources.tables import load

# Inclusive start and end timestamps (UTC) of the period known to contain normal traffic.
BASELINE_PERIOD = ("2019-04-16 19:34:42", "2019-04-17 12:55:14")

_FIELDS = (
    "ts",
    "ip",
    "request_method",
    "status",
    "size_bytes",
    "destination",
    "request_agent",
)


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid log records, with ``origin`` set to 'log' and the line number as ``event_id``."""
    lines_df = repartition_for_compute(
        load(spark, data_dir, "access_log"), "line_id", effort=10
    )
    return accepted(parse_access_lines(lines_df)).selectExpr(
        "'log' AS origin", "line_id AS event_id", *_FIELDS
    )


def load_probe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load probe events, with ``origin`` set to 'probe' and the same columns as ``load_log_events``."""
    probes_df = load(spark, data_dir, "access_probes").withColumn(
        "ts", parse_log_timestamp("time_text")
    )
    return probes_df.selectExpr("'probe' AS origin", "probe_id AS event_id", *_FIELDS)


def load_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of log events and probe events."""
    return load_log_events(spark, data_dir).unionByName(
        load_probe_events(spark, data_dir)
    )


def fit_baseline(
    events_df: DataFrame, period: Sequence[str] = BASELINE_PERIOD
) -> RarityBaseline:
    """Estimate P(ip) and P(status | ip) from the events within ``period``."""
    return RarityBaseline.fit(
        events_df.filter(in_period(col("ts"), *period)),
        "ip",
        "status",
        "request_method",
    )


def access_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of status and response size."""
    events_df = load_all_events(spark, data_dir)
    return describe(
        materialize(
            events_df.select("status", bytes_to_mb(col("size_bytes")).alias("size_mb"))
        )
    )


def access_log_rare_ips(
    spark: SparkSession,
    data_dir: str,
    below: float = RARE_VALUE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the IPs whose share of all requests is strictly less than ``below``.

    Writes the full frequency table to ``ip_frequencies``, sorted by descending request count.
    """
    frequencies_df = frequency_table(load_all_events(spark, data_dir), "ip").toDF(
        "ip", "ip_count", "ip_proba"
    )
    saved_df = JobOutput(spark, output_dir).write(
        "ip_frequencies", frequencies_df.orderBy(desc("ip_count"), "ip")
    )
    return saved_df.filter(col("ip_proba") < below)


def access_log_request_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and probability of each normalized request type."""
    requests_df = load_all_events(spark, data_dir).select(
        normalize_request(col("request_method")).alias("request_method")
    )
    return frequency_table(requests_df, "request_method").toDF(
        "request_method", "count_request_method", "proba_request_method"
    )


def baseline_share(
    spark: SparkSession, data_dir: str, period: Sequence[str] = BASELINE_PERIOD
) -> DataFrame:
    """Report the share of events in the baseline period, to check coverage before relying on its probabilities."""
    event_time = col("ts")
    counts_df = load_all_events(spark, data_dir).agg(
        F.count("*").alias("total_events"),
        count_if(in_period(event_time, *period)).alias("baseline_events"),
        count_if(event_time < period_start(period[0])).alias("earlier_events"),
        count_if(event_time > period_end(period[1])).alias("later_events"),
    )
    return counts_df.withColumn(
        "baseline_share", try_divide("baseline_events", "total_events")
    )


def baseline_ip_scores(
    spark: SparkSession, data_dir: str, period: Sequence[str] = BASELINE_PERIOD
) -> DataFrame:
    """Score each event by the baseline probability of its IP; IPs absent from the baseline score 0."""
    events_df = materialize(
        load_all_events(spark, data_dir).select("origin", "event_id", "ts", "ip")
    )
    frequencies_df = frequency_table(
        events_df.filter(in_period(col("ts"), *period)), "ip"
    )
    return score_values(events_df, materialize(frequencies_df), "ip")


def newest_scored_events(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    period: Sequence[str] = BASELINE_PERIOD,
) -> DataFrame:
    """Return the latest ``count`` events with their IP scores, as a spot check of recent traffic."""
    events_df = load_all_events(spark, data_dir).select(
        "origin", "event_id", "ts", "ip"
    )
    sort_order = [desc("ts"), col("origin"), desc("event_id")]
    latest_df = localize(events_df.orderBy(*sort_order).limit(count))
    # Other IPs only contribute to the total, so group them under a sentinel that cannot collide with the latest IPs.
    latest_ips = [row.ip for row in latest_df.collect() if row.ip is not None]
    ip_or_sentinel = when(
        ~col("ip").isin(latest_ips), "other than " + "".join(latest_ips)
    ).otherwise(col("ip"))
    baseline_df = events_df.filter(in_period(col("ts"), *period)).select(
        when(isnotnull("ip"), ip_or_sentinel).alias("ip")
    )
    frequencies_df = with_probability(localize(baseline_df.groupBy("ip").count()), "ip")
    return score_values(latest_df, frequencies_df, "ip").orderBy(*sort_order)


def status_given_ip_model(
    spark: SparkSession,
    data_dir: str,
    period: Sequence[str] = BASELINE_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the baseline, save it under ``baseline`` for later scoring, and return its P(status | ip) table."""
    baseline = fit_baseline(load_log_events(spark, data_dir), period)
    return baseline.save(JobOutput(spark, output_dir).path("baseline")).conditional


def access_log_rare_events(
    spark: SparkSession,
    data_dir: str,
    period: Sequence[str] = BASELINE_PERIOD,
    ip_below: float = RARE_EVENT_THRESHOLD,
    status_below: float = RARE_EVENT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the events that have both a rare IP and a rare status code for that IP.

    Writes both probability tables under ``baseline`` and all scored events to ``scored_events``.
    """
    output = JobOutput(spark, output_dir)
    events_df = materialize(load_all_events(spark, data_dir))
    baseline = fit_baseline(events_df, period).save(output.path("baseline"))
    scored_df = output.write("scored_events", baseline.score(events_df))
    return scored_df.filter(baseline.is_rare(ip_below, status_below)).select(
        "origin",
        "event_id",
        "ts",
        "ip",
        "status",
        "ip_proba",
        "proba_status_given_ip",
        "ip_status_count",
    )


def rarity_score_grid(
    spark: SparkSession, data_dir: str, period: Sequence[str] = BASELINE_PERIOD
) -> DataFrame:
    """Build a 20 x 20 histogram of events by IP score and status score, for tuning alert thresholds.

    Scores depend only on IP and status, so they are computed once per distinct pair rather than per event.
    """
    baseline_count = count_if(in_period(col("ts"), *period))
    ip_status_pairs = load_all_events(spark, data_dir).groupBy("ip", "status")
    ip_status_pairs = materialize(
        ip_status_pairs.agg(F.count("*").alias("events"), baseline_count.alias("count"))
    )
    baseline_pairs_df = ip_status_pairs.filter("count > 0").selectExpr(
        "ip", "status", "count", "count AS filled"
    )
    scored_df = RarityBaseline.from_pair_counts(
        baseline_pairs_df, "ip", "status"
    ).score(ip_status_pairs)
    return scored_df.groupBy(
        expr("int(least(floor(ip_proba * 20), 19)) AS ip_cell"),
        expr("int(least(floor(proba_status_given_ip * 20), 19)) AS status_cell"),
    ).agg(F.sum("events").alias("event_count"), count_distinct("ip").alias("ips"))


def response_size_outliers(
    spark: SparkSession, data_dir: str, multiplier: float = EXTREME_MULTIPLIER
) -> DataFrame:
    """Find the responses whose size exceeds the upper outlier bound for their request type."""
    return _find_oversized_responses(
        materialize(_select_response_sizes(load_all_events(spark, data_dir))),
        multiplier,
    )


def probe_detection_report(
    spark: SparkSession, data_dir: str, period: Sequence[str] = BASELINE_PERIOD
) -> DataFrame:
    """Report which detectors flag each probe."""
    events_df = materialize(
        _select_response_sizes(load_all_events(spark, data_dir), "ts", "ip", "status")
    )
    probes_df = load_probe_events(spark, data_dir)
    baseline = fit_baseline(events_df, period)
    overall_proba_df = frequency_table(events_df, "ip").select(
        "ip", col("proba").alias("overall_proba")
    )

    comparable_df = lookup_join(
        events_df,
        _select_response_sizes(probes_df).select("request_method"),
        ["request_method"],
        "left_semi",
    )
    oversized_df = (
        _find_oversized_responses(comparable_df, EXTREME_MULTIPLIER)
        .filter("origin = 'probe'")
        .select("event_id", "upper_bound")
    )

    scored_df = lookup_join(baseline.score(probes_df), overall_proba_df, ["ip"]).join(
        oversized_df, "event_id", "left"
    )
    flags_df = scored_df.select(
        col("event_id").alias("probe_id"),
        "ip",
        coalesce(col("overall_proba") < RARE_VALUE_THRESHOLD, lit(False)).alias(
            "rare_ip"
        ),
        (col("ip_proba") == 0).alias("unseen_ip"),
        baseline.is_rare().alias("rare_event"),
        isnotnull("upper_bound").alias("oversized"),
    )
    return flags_df.withColumn(
        "caught", expr("rare_ip OR unseen_ip OR rare_event OR oversized")
    )


def _select_response_sizes(events_df: DataFrame, *keep: str) -> DataFrame:
    """Select the event key, the ``keep`` columns, the normalized request and the response size in megabytes."""
    return events_df.select(
        "origin",
        "event_id",
        *keep,
        normalize_request(col("request_method")).alias("request_method"),
        bytes_to_mb(col("size_bytes")).alias("size_mb"),
    )


def _find_oversized_responses(sizes: DataFrame, multiplier: float) -> DataFrame:
    passthrough_cols = ["origin", "event_id", "request_method"]
    non_null_df = sizes.filter(not_null("request_method", "size_mb"))
    outliers_df = find_group_outliers(
        non_null_df, ["request_method"], ["size_mb"], passthrough_cols, multiplier
    )
    return outliers_df.filter("side = 'high'").select(
        *passthrough_cols, col("reading").alias("size_mb"), "upper_bound"
    )
