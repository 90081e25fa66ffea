"""Combine four anomaly detectors into a ranked watchlist of accounts to investigate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from strayfinder.operators.joins import lookup_join
from strayfinder.plans.activity import find_user_day_outliers, find_rare_user_ip_pairs
from strayfinder.plans.cohorts import summarize_post_course_views
from strayfinder.plans.traffic import aggregate_user_days, user_spikes
from strayfinder.sources.logs import clean_page_views, parse_page_view_lines, rejected
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load

SIGNALS = ("spikes", "late_views", "unusual_ips", "odd_days")


def user_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank users by how many detectors flag them across stored views and new log lines, then by largest spike.

    Each detector's findings are written to a table named after its signal column. Malformed lines go to ``quarantine``.
    """
    output = JobOutput(spark, output_dir)
    parsed = parse_page_view_lines(load(spark, data_dir, "page_view_lines"))
    output.write("quarantine", rejected(parsed))
    new_views = materialize(clean_page_views(parsed))
    views = (
        load(spark, data_dir, "page_views").select(*new_views.columns).union(new_views)
    )
    user_days = materialize(aggregate_user_days(views))
    daily_pages = user_days.select("user_id", "view_date", "pages")

    peak_expr = "struct(pages, -unix_date(view_date) AS earliness, view_date) AS peak"
    post_course_summary = summarize_post_course_views(
        daily_pages, views, load(spark, data_dir, "cohorts")
    )
    findings = [
        output.write("spikes", user_spikes(daily_pages)).selectExpr(
            "user_id", "1L AS spikes", peak_expr
        ),
        output.write("late_views", post_course_summary).select("user_id", "late_views"),
        output.write("unusual_ips", find_rare_user_ip_pairs(views)).selectExpr(
            "user_id", "1L AS unusual_ips"
        ),
        output.write("odd_days", find_user_day_outliers(user_days)).selectExpr(
            "user_id", "1L AS odd_days"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    ).fillna(0, SIGNALS)
    users = combined.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in SIGNALS], F.max("peak").alias("peak")
    )
    signal_count = sum((col(name) > 0).cast("int") for name in SIGNALS).alias("signals")
    peak_columns = [
        col("peak.pages").alias("peak_pages"),
        col("peak.view_date").alias("peak_date"),
    ]
    return _with_watch_rank(
        materialize(
            users.select(
                "user_id", SIGNALS[0], *peak_columns, *SIGNALS[1:], signal_count
            )
        )
    )


def _with_watch_rank(users: DataFrame) -> DataFrame:
    """Add ``watch_rank``, sorting only the few distinct ranking keys to avoid a global sort of all users."""
    rank_keys = ["signals", "peak_pages"]
    running_count = F.sum("count").over(Window.orderBy(*map(desc, rank_keys)))
    ranks = (
        users.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (running_count - col("count") + 1).alias("watch_rank"))
    )
    return lookup_join(users, ranks, rank_keys, null_matches=True)
