"""Spike detection on daily page views, site-wide, per user and per client IP.

A spike is a day whose count lies above its exponentially weighted Bollinger band. Dips are not reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from strayfinder.functions.columns import not_null
from strayfinder.operators.bands import (
    BAND_COLUMNS,
    band_spikes,
    bollinger_bands,
    daily_counts,
    fill_missing_days,
    with_weighted_means,
)
from strayfinder.operators.distinct import distinct_counts
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load

SPAN = 30
# Scanning every user or IP needs a wider band than checking a single series, to limit false positives.
SEARCH_WEIGHT = 3.5
CHECK_WEIGHT = 3.0


def count_daily_pages(views: DataFrame, *keys: str) -> DataFrame:
    """Count the ``pages`` requested per key and observed ``view_date``."""
    return daily_counts(views, keys, "view_date", "endpoint", "pages")


def aggregate_user_days(views: DataFrame) -> DataFrame:
    """Count requested ``pages`` and distinct ``endpoints`` and ``ips`` per user and observed day."""
    grain = ["user_id", "view_date"]
    distinct_columns = {"endpoints": "endpoint", "ips": "source_ip"}
    return distinct_counts(
        views.filter(not_null(*grain)),
        grain,
        distinct_columns,
        count("endpoint").alias("pages"),
    )


def user_spikes(
    daily_pages: DataFrame, span: float = SPAN, weight: float = SEARCH_WEIGHT
) -> DataFrame:
    """Detect spikes in a DataFrame of ``pages`` per user and day."""
    return band_spikes(daily_pages, ["user_id"], "view_date", "pages", span, weight)


def user_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the days on which each user exceeds their own upper band and write them to the ``user_spikes`` table."""
    spikes = user_spikes(
        count_daily_pages(load(spark, data_dir, "page_views"), "user_id"), span, weight
    )
    return JobOutput(spark, output_dir).write("user_spikes", spikes)


def single_user_spikes(
    spark: SparkSession,
    data_dir: str,
    user_id: int = 341,
    span: float = SPAN,
    weight: float = CHECK_WEIGHT,
) -> DataFrame:
    """Detect spikes for a single user. Predicate pushdown skips other users' row groups."""
    views = load(spark, data_dir, "page_views").filter(col("user_id") == user_id)
    return user_spikes(count_daily_pages(views, "user_id"), span, weight)


def user_bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
) -> DataFrame:
    """Return each user's gap-filled daily counts with Bollinger bands, for charts and custom thresholds."""
    daily_pages = count_daily_pages(load(spark, data_dir, "page_views"), "user_id")
    return bollinger_bands(daily_pages, ["user_id"], "view_date", "pages", span, weight)


def user_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page counts from each user's first to last active day, filling missing days with 0."""
    return fill_missing_days(
        count_daily_pages(load(spark, data_dir, "page_views"), "user_id"),
        ["user_id"],
        "view_date",
    )


def site_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide daily page counts over the observed date range, filling missing days with 0."""
    return fill_missing_days(
        count_daily_pages(load(spark, data_dir, "page_views")), [], "view_date"
    )


def site_bollinger_bands(
    spark: SparkSession, data_dir: str, span: float = SPAN, weight: float = CHECK_WEIGHT
) -> DataFrame:
    """Return gap-filled site-wide daily counts with Bollinger bands."""
    return bollinger_bands(
        count_daily_pages(load(spark, data_dir, "page_views")),
        [],
        "view_date",
        "pages",
        span,
        weight,
    )


def site_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = CHECK_WEIGHT,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect site-wide spikes and write the bands for all days to the ``site_bands`` table."""
    bands = site_bollinger_bands(spark, data_dir, span, weight)
    return (
        JobOutput(spark, output_dir)
        .write("site_bands", bands)
        .filter("pct_b > 1")
        .drop("stdev")
    )


def site_moving_averages(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (7, 14, 30, 90)
) -> DataFrame:
    """Return gap-filled site-wide daily counts with one exponential moving average column per span."""
    return with_weighted_means(
        site_daily_pages(spark, data_dir), [], "view_date", "pages", spans
    )


def ip_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
) -> DataFrame:
    """Detect spikes per client IP, including the IP's distinct user count on each spike day."""
    grain = ["source_ip", "view_date"]
    views = load(spark, data_dir, "page_views").filter(not_null(*grain))
    daily_stats = views.groupBy(*grain).agg(
        count("endpoint").alias("pages"), count_distinct("user_id").alias("users")
    )
    spikes = band_spikes(daily_stats, ["source_ip"], "view_date", "pages", span, weight)
    return spikes.select(*grain, "pages", *BAND_COLUMNS, "users")


def spike_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user spikes by size, to distinguish users returning after inactivity from bulk downloads."""
    spikes = user_spikes(
        count_daily_pages(load(spark, data_dir, "page_views"), "user_id")
    )
    return spikes.groupBy("pages").agg(
        count("*").alias("spikes"), count_distinct("user_id").alias("users")
    )


def spike_drilldown_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the full view history of the users with the largest spike, with their spike days annotated.

    All spikes for those users are written to the ``suspect_spikes`` table.
    """
    views = load(spark, data_dir, "page_views")
    spikes = materialize(user_spikes(count_daily_pages(views, "user_id")))
    top_users = spikes.filter(
        col("pages") == spikes.agg(F.max("pages")).scalar()
    ).select("user_id")
    suspect_spikes = JobOutput(spark, output_dir).write(
        "suspect_spikes", spikes.join(top_users, "user_id", "left_semi")
    )

    spike_counts = suspect_spikes.groupBy("user_id").agg(
        count("*").alias("user_spikes")
    )
    spike_days = suspect_spikes.select(
        "user_id", "view_date", col("pages").alias("spike_pages")
    )
    history = lookup_join(views, spike_counts, ["user_id"], "inner")
    annotated_views = lookup_join(
        history, spike_days, ["user_id", "view_date"], skew_of=views
    )
    return annotated_views.select(*views.columns, "spike_pages", "user_spikes")


def scraping_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user spike, count that day's distinct endpoints and IPs, and how many were new to the user.

    Distinct values are computed only for spike days, and first-seen dates only for those values.
    """
    grain = ["user_id", "view_date"]
    value_keys = ["user_id", "is_endpoint", "value"]
    views = load(spark, data_dir, "page_views").filter(not_null(*grain))
    spikes = materialize(
        user_spikes(count_daily_pages(views, "user_id")).select(*grain, "pages")
    )
    unpivoted = views.selectExpr(
        *grain, "stack(2, true, endpoint, false, source_ip) AS (is_endpoint, value)"
    ).dropna()
    spike_values = materialize(
        lookup_join(unpivoted, spikes, grain, "inner").distinct()
    )
    history = lookup_join(
        unpivoted, spike_values.select(*value_keys).distinct(), value_keys, "left_semi"
    )
    first_seen_dates = history.groupBy(*value_keys).agg(
        F.min("view_date").alias("debut")
    )
    return (
        spike_values.join(first_seen_dates, value_keys)
        .groupBy(*grain, "pages")
        .agg(
            expr("count_if(is_endpoint) AS endpoints"),
            expr("count_if(is_endpoint AND debut = view_date) AS new_endpoints"),
            expr("count_if(NOT is_endpoint) AS ips"),
            expr("count_if(NOT is_endpoint AND debut = view_date) AS new_ips"),
        )
    )
