"""Streaming queries over page views.

A page view updates the results for its event date however late it arrives, so there is no watermark or state eviction.
This unbounded state is stored in tables rather than executor memory, and each micro-batch is pre-aggregated to counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from strayfinder.plans.incremental import SpikeTable
from strayfinder.plans.traffic import SEARCH_WEIGHT, SPAN
from strayfinder.sources.files import join_path
from strayfinder.sources.journal import record_or_validate_settings
from strayfinder.sources.keyed_table import KeyedTable
from strayfinder.sources.scratch import localize, materialize
from strayfinder.streaming.runner import foreach_batch_writer, start

_DAILY_VISITOR_KEY = ["view_date", "kind", "visitor"]
_DAILY_VISITOR_SCHEMA = "view_date DATE, kind STRING, visitor STRING"


def track_user_spikes(
    views_df: DataFrame,
    output_dir: str,
    span: float = SPAN,
    weight: float = SEARCH_WEIGHT,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``user_spikes`` to match a batch run over all page views received so far."""

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        SpikeTable(batch_df.sparkSession, output_dir, span, weight).apply(
            batch_df, batch_key
        )

    record_or_validate_settings(
        views_df.sparkSession, output_dir, span=span, weight=weight
    )
    return start(
        foreach_batch_writer(
            views_df.select("user_id", "view_date", "endpoint"), process_batch
        ),
        output_dir,
        every,
    )


def read_user_spikes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_user_spikes``."""
    return SpikeTable(spark, output_dir).table.read().drop("found_by")


def track_daily_activity(
    views_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily page-view counts and exact distinct counts of users and IPs."""

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        _upsert_daily_activity(batch_df, output_dir, batch_key)

    dated_df = views_df.dropna(subset="view_date").select(
        "view_date", "endpoint", "user_id", "source_ip"
    )
    return start(foreach_batch_writer(dated_df, process_batch), output_dir, every)


def read_daily_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by ``track_daily_activity``."""
    return _open_daily_activity_table(spark, output_dir).read()


def _open_daily_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "view_date DATE, pages_accessed BIGINT, users BIGINT, ips BIGINT"
    return KeyedTable(
        spark,
        join_path(output_dir, "daily_activity"),
        schema,
        ["view_date"],
        partition_by="view_date",
    )


def _upsert_daily_activity(
    views_df: DataFrame, output_dir: str, batch_key: str
) -> None:
    """Increment each date's totals with the batch's page views and any users and IPs not yet seen on that date."""
    spark = views_df.sparkSession
    activity_table = _open_daily_activity_table(spark, output_dir)
    visitor_table = KeyedTable(
        spark,
        join_path(output_dir, "sightings"),
        _DAILY_VISITOR_SCHEMA,
        _DAILY_VISITOR_KEY,
        partition_by="view_date",
    )

    unpivot_expr = (
        "stack(3, 'page', '', int(endpoint IS NOT NULL), 'user', string(user_id), 0, 'ip', source_ip, 0) "
        "AS (kind, visitor, pages)"
    )
    grouped_by_visitor = (
        views_df.selectExpr("view_date", unpivot_expr)
        .filter("visitor IS NOT NULL")
        .groupBy(*_DAILY_VISITOR_KEY)
    )
    existing_visitors_df = _read_matching_days(visitor_table, views_df)
    new_activity_df = materialize(
        grouped_by_visitor.agg(F.sum("pages").alias("pages")).join(
            existing_visitors_df, _DAILY_VISITOR_KEY, "left_anti"
        )
    )

    increments_df = new_activity_df.groupBy("view_date").agg(
        F.sum("pages").alias("new_pages"),
        expr("count_if(kind = 'user') AS new_users"),
        expr("count_if(kind = 'ip') AS new_ips"),
    )
    totals_df = increments_df.join(
        activity_table.read(near=new_activity_df), "view_date", "left"
    ).selectExpr(
        "view_date",
        "coalesce(pages_accessed, 0) + new_pages AS pages_accessed",
        "coalesce(users, 0) + new_users AS users",
        "coalesce(ips, 0) + new_ips AS ips",
    )
    # Merge the totals first: until the visitors are committed too, a replay identifies the same visitors as new.
    activity_table.merge(totals_df, batch_key)
    visitor_table.merge(new_activity_df.filter("kind != 'page'"), batch_key)


def _read_matching_days(table: KeyedTable, views_df: DataFrame) -> DataFrame:
    """Read the table's rows for the dates in ``views_df``, filtering on literals to enable predicate pushdown."""
    dates_df = localize(views_df.select("view_date").distinct())
    date_literals = [
        f"date_from_unix_date({epoch_day})"
        for [epoch_day] in dates_df.selectExpr("unix_date(view_date)").collect()
    ]
    return table.read(near=dates_df).filter(
        f"view_date IN ({', '.join(date_literals) or 'NULL'})"
    )
