"""Page view aggregations by user, endpoint and IP, and detection of anomalous days, endpoints and IPs."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from strayfinder.functions.columns import not_null
from strayfinder.operators.density.clusters import dbscan, label_counts
from strayfinder.operators.density.cores import find_noise_rows
from strayfinder.operators.density.grid import DbscanParams, Space
from strayfinder.operators.rarity import (
    RARE_EVENT_THRESHOLD,
    RARE_VALUE_THRESHOLD,
    top_and_bottom_values,
    frequency_table,
    with_group_total,
)
from strayfinder.operators.sketches import CountMinSketch, approx_distinct
from strayfinder.plans.traffic import aggregate_user_days
from strayfinder.sources.logs import clean_page_views, parse_page_view_lines
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views and exact distinct user and IP counts for each observed day."""
    return _group_by_day(load(spark, data_dir, "page_views")).agg(
        count("endpoint").alias("pages_accessed"),
        count_distinct("user_id").alias("users"),
        count_distinct("source_ip").alias("ips"),
    )


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``daily_activity`` with approximate distinct counts, so each task shuffles only per-day sketches."""
    return _group_by_day(load(spark, data_dir, "page_views")).agg(
        count("endpoint").alias("pages_accessed"),
        approx_distinct("user_id").alias("approx_users"),
        approx_distinct("source_ip").alias("approx_ips"),
    )


def anomalous_days(
    spark: SparkSession,
    data_dir: str,
    eps: float = 0.1,
    min_samples: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster days by activity with DBSCAN; label -1 marks outliers.

    Writes the ``labelled_days`` and ``days_per_label`` tables.
    """
    daily_df = materialize(daily_activity(spark, data_dir))
    feature_space = Space.unit_cube(daily_df, ["pages_accessed", "users", "ips"])
    labelled_df = dbscan(
        daily_df, "view_date", feature_space, DbscanParams(eps, min_samples)
    )
    output = JobOutput(spark, output_dir)
    saved_df = output.write(
        "labelled_days", labelled_df.select(*daily_df.columns, "label")
    )
    output.write("days_per_label", label_counts(saved_df, "days"))
    return saved_df


def user_day_density_outliers(
    spark: SparkSession, data_dir: str, eps: float = 0.1, min_samples: int = 20
) -> DataFrame:
    """Find user-days that are density outliers by their request, endpoint and IP counts."""
    return find_user_day_outliers(
        materialize(aggregate_user_days(load(spark, data_dir, "page_views"))),
        DbscanParams(eps, min_samples),
    )


def find_user_day_outliers(
    user_days_df: DataFrame, params: DbscanParams = DbscanParams()
) -> DataFrame:
    """Return the DBSCAN noise rows in the materialized output of ``aggregate_user_days``."""
    return find_noise_rows(
        user_days_df,
        Space.unit_cube(user_days_df, ["pages", "endpoints", "ips"]),
        params,
    )


def endpoint_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view count and share of all requests for each endpoint, including null."""
    return frequency_table(
        load(spark, data_dir, "page_views"), "endpoint", "rows"
    ).toDF("endpoint", "views", "share")


def endpoint_top_and_bottom(
    spark: SparkSession, data_dir: str, top: int = 5, bottom: int = 10
) -> DataFrame:
    """Return the most and least viewed endpoints."""
    views_df = load(spark, data_dir, "page_views").filter(not_null("endpoint"))
    return top_and_bottom_values(
        views_df.groupBy("endpoint").agg(count("*").alias("views")),
        "endpoint",
        "views",
        top,
        bottom,
    )


def views_by_day_and_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and non-null endpoint, user and cohort values per day and source IP."""
    group_cols = ["view_date", "source_ip"]
    non_null_counts = [
        count(name).alias(f"{name}_count")
        for name in ("endpoint", "user_id", "cohort_id")
    ]
    views_df = load(spark, data_dir, "page_views").filter(not_null(*group_cols))
    return views_df.groupBy(*group_cols).agg(
        count("*").alias("requests"), *non_null_counts
    )


def ip_and_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct users per IP and distinct IPs per user, to identify shared IPs and multi-IP accounts."""
    pairs_df = (
        load(spark, data_dir, "page_views").groupBy("source_ip", "user_id").count()
    )
    unpivoted_df = pairs_df.selectExpr(
        "stack(2, 'ip', source_ip, 'user', string(user_id)) AS (entity_kind, entity)",
        "if(source_ip IS NULL OR user_id IS NULL, 0, count) AS requests",
    )
    return (
        unpivoted_df.filter("entity IS NOT NULL")
        .groupBy("entity_kind", "entity")
        .agg(
            F.sum("requests").alias("requests"),
            expr("count_if(requests > 0) AS counterparts"),
        )
    )


def unusual_ip_for_user(
    spark: SparkSession,
    data_dir: str,
    user_below: float = RARE_EVENT_THRESHOLD,
    site_below: float = RARE_VALUE_THRESHOLD,
) -> DataFrame:
    """Find accounts accessed from an IP that is rare both for that account and site-wide."""
    return find_rare_user_ip_pairs(
        load(spark, data_dir, "page_views"), user_below, site_below
    )


def find_rare_user_ip_pairs(
    views_df: DataFrame,
    user_below: float = RARE_EVENT_THRESHOLD,
    site_below: float = RARE_VALUE_THRESHOLD,
) -> DataFrame:
    """Return user-IP pairs where the IP's shares of user and site-wide views are strictly below the thresholds."""
    pairs_df = materialize(
        views_df.groupBy("user_id", "source_ip").agg(
            count("*").alias("views"),
            F.min("view_date").alias("first_view"),
            F.max("view_date").alias("last_view"),
        )
    )
    total_views_with_ip = (
        pairs_df.filter("source_ip IS NOT NULL").agg(F.sum("views")).scalar()
    )
    with_user_totals_df = with_group_total(
        pairs_df.filter(not_null("user_id", "source_ip")),
        pairs_df,
        "user_id",
        "views",
        "user_views",
    )
    scored_df = with_group_total(
        with_user_totals_df, pairs_df, "source_ip", "views", "ip_views"
    ).select(
        "user_id",
        "source_ip",
        "views",
        expr("views / user_views AS proba_ip_given_user"),
        (col("ip_views") / total_views_with_ip).alias("ip_proba"),
        "first_view",
        "last_view",
    )
    return scored_df.filter(
        (col("proba_ip_given_user") < user_below) & (col("ip_proba") < site_below)
    )


def rare_endpoints_per_cohort(
    spark: SparkSession, data_dir: str, below: float = RARE_VALUE_THRESHOLD
) -> DataFrame:
    """Return each cohort's rarely viewed endpoints, with their site-wide view counts and probabilities."""
    views_df = load(spark, data_dir, "page_views").filter(not_null("endpoint"))
    pairs_df = materialize(
        views_df.groupBy("cohort_id", "endpoint").agg(count("*").alias("views"))
    )
    rare_df = (
        with_group_total(
            pairs_df.filter(not_null("cohort_id")),
            pairs_df,
            "cohort_id",
            "views",
            "cohort_views",
        )
        .selectExpr(
            "cohort_id", "endpoint", "views", "views / cohort_views AS proba_in_cohort"
        )
        .filter(col("proba_in_cohort") < below)
    )
    site_proba = col("site_views") / pairs_df.agg(F.sum("views")).scalar()
    return with_group_total(
        rare_df, pairs_df, "endpoint", "views", "site_views"
    ).withColumn("site_proba", site_proba)


def approx_ip_rarity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the IPs in new log lines against a count-min sketch of historical views, saved as ``ip_sketch``.

    An IP's frequency may be slightly overestimated, but is never underestimated.
    """
    history_df = load(spark, data_dir, "page_views")
    sketch = CountMinSketch.fit(history_df, "source_ip").save(
        JobOutput(spark, output_dir).path("ip_sketch")
    )
    new_views_df = clean_page_views(
        parse_page_view_lines(load(spark, data_dir, "page_view_lines"))
    )
    ip_counts_df = (
        new_views_df.filter(not_null("source_ip"))
        .groupBy("source_ip")
        .agg(count("*").alias("new_lines"))
    )
    return sketch.estimate(ip_counts_df, "source_ip").selectExpr(
        "source_ip",
        "new_lines",
        "total AS history_rows",
        "approx_count",
        "coalesce(try_divide(approx_count, total), 0) AS approx_proba",
    )


def _group_by_day(views_df: DataFrame) -> GroupedData:
    return views_df.filter(not_null("view_date")).groupBy("view_date")
