"""Update tables incrementally, one delivery (input batch) at a time, without rereading historical raw data.

Deliveries are identified by name. Applying one is idempotent, and retrying an interrupted delivery completes it.
By default, jobs derive the name from the delivery's content. Reusing a name with different rows is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from strayfinder.operators.bands import BAND_COLUMNS
from strayfinder.operators.cleaning import nullify_non_finite
from strayfinder.operators.joins import lookup_join
from strayfinder.plans.traffic import (
    SEARCH_WEIGHT,
    SPAN,
    count_daily_pages,
    user_spikes,
)
from strayfinder.sources.deliveries import resolve_delivery_name
from strayfinder.sources.files import join_path
from strayfinder.sources.journal import record_or_validate_settings
from strayfinder.sources.keyed_table import KeyedTable
from strayfinder.sources.logs import clean_page_views, parse_page_view_lines, rejected
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.sizes import repartition_for_sort
from strayfinder.sources.tables import SCHEMAS, load
from strayfinder.sources.versions import append_idempotent

HISTORY = "_history"

_USER_DAY = ["user_id", "view_date"]


class DailyCounts:
    """Daily page counts per user, with the last ``delivery`` that updated each count and its previous value."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "user_id BIGINT, view_date DATE, pages BIGINT, previous_pages BIGINT, delivery STRING"
        self.table = KeyedTable(
            spark,
            join_path(folder, "daily_counts"),
            schema,
            _USER_DAY,
            partition_by="user_id",
        )

    def apply(self, views: DataFrame, delivery: str) -> None:
        """Add page views to the daily counts, including late-arriving views of any age."""
        if self.table.has_merged(delivery):
            return
        new_counts = materialize(count_daily_pages(views, "user_id"))
        existing_counts = self.table.read(near=new_counts).select(
            *_USER_DAY, col("pages").alias("previous_pages")
        )
        # Force a sort-merge join: stored counts compress so well that Spark would otherwise broadcast millions of rows.
        merged = new_counts.join(existing_counts.hint("merge"), _USER_DAY, "left")
        updated_columns = {
            "pages": expr("pages + coalesce(previous_pages, 0)"),
            "delivery": lit(delivery),
        }
        self.table.merge(merged.withColumns(updated_columns), delivery)


class SpikeTable:
    """Per-user spikes and their underlying daily counts. ``found_by`` is the delivery that detected each spike.

    Users without new views are not recomputed, so ``span`` and ``weight`` must match the folder's first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        span: float = SPAN,
        weight: float = SEARCH_WEIGHT,
    ):
        schema = (
            "user_id BIGINT, view_date DATE, pages BIGINT, midband DOUBLE, ub DOUBLE, lb DOUBLE, pct_b DOUBLE, "
            "found_by STRING"
        )
        self.counts = DailyCounts(spark, folder)
        self.table = KeyedTable(
            spark,
            join_path(folder, "user_spikes"),
            schema,
            _USER_DAY,
            partition_by="user_id",
        )
        self.folder = folder
        self.span = span
        self.weight = weight

    def apply(self, views: DataFrame, delivery: str) -> None:
        """Add page views and recompute bands for the affected users only.

        A late-arriving view changes all of that user's subsequent bands, so spikes may be inserted, updated or deleted.
        """
        record_or_validate_settings(
            self.table.spark, self.folder, span=self.span, weight=self.weight
        )
        if self.table.has_merged(delivery):
            return
        self.counts.apply(views, delivery)
        affected_users = materialize(
            self.counts.table.changed_keys(delivery).select("user_id").distinct()
        )
        counts = self.counts.table.read(near=affected_users).select(*_USER_DAY, "pages")
        series = _filter_by_users(
            repartition_for_sort(
                counts, "user_id", self.counts.table.stored_rows(near=affected_users)
            ),
            affected_users,
        )
        values = struct("pages", *BAND_COLUMNS)
        existing_spikes = _filter_by_users(
            self.table.read(near=affected_users), affected_users
        )
        changes = (
            user_spikes(series, self.span, self.weight)
            .join(
                existing_spikes.select(*_USER_DAY, "found_by", values.alias("stored")),
                _USER_DAY,
                "full",
            )
            .filter(~values.eqNullSafe(col("stored")))
            .fillna(delivery, ["found_by"])
        )
        self.table.merge(changes, delivery, delete_where=isnull("pages"))


class LatestSales:
    """The sales on each parcel's latest transaction date, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        path = join_path(folder, "latest_sales")
        self.table = KeyedTable(
            spark, path, SCHEMAS["parcel_transactions"], ["transaction_id"], "parcelid"
        )

    def apply(self, bookings: DataFrame, delivery: str) -> None:
        """Merge sales by parcel: newer sales replace existing ones, same-day sales are added and older ones ignored."""
        if self.table.has_merged(delivery):
            return
        incoming_sales = (
            nullify_non_finite(bookings)
            .dropna(subset=["parcelid", "transactiondate"])
            .select(*self.table.columns)
        )
        affected_parcels = incoming_sales.select("parcelid").distinct()
        existing_sales = lookup_join(
            self.table.read(near=incoming_sales),
            affected_parcels,
            ["parcelid"],
            "left_semi",
        )
        candidates = materialize(
            incoming_sales.selectExpr("*", "false AS is_stored").unionByName(
                existing_sales.selectExpr("*", "true AS is_stored")
            )
        )
        latest_dates = candidates.groupBy("parcelid").agg(
            F.max("transactiondate").alias("newest")
        )
        changes = lookup_join(candidates, latest_dates, ["parcelid"]).filter(
            "is_stored = (transactiondate < newest)"
        )
        self.table.merge(changes, delivery, delete_where=col("is_stored"))


def merge_new_lines_into_counts(
    spark: SparkSession,
    data_dir: str,
    delivery: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new raw log lines into ``daily_counts``, backfilling from ``page_views`` on the first run.

    ``previous_pages`` holds the count before this delivery, or null for rows the delivery inserted.
    """
    output = JobOutput(spark, output_dir)
    counts = DailyCounts(spark, output.folder)
    delivery = _apply_pending_deliveries(counts, spark, data_dir, delivery, output)
    previous_pages = when(col("delivery") == delivery, col("previous_pages")).otherwise(
        col("pages")
    )
    return counts.table.read().select(
        *_USER_DAY, "pages", previous_pages.alias("previous_pages")
    )


def user_spikes_refresh(
    spark: SparkSession,
    data_dir: str,
    delivery: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh ``user_spikes`` from new raw log lines, backfilling from ``page_views`` on the first run.

    ``is_new`` marks spikes first detected by this delivery.
    """
    output = JobOutput(spark, output_dir)
    spikes = SpikeTable(spark, output.folder)
    delivery = _apply_pending_deliveries(spikes, spark, data_dir, delivery, output)
    return (
        spikes.table.read()
        .withColumn("is_new", col("found_by") == delivery)
        .drop("found_by")
    )


def merge_bookings(
    spark: SparkSession, bookings_dir: str, output_dir: str, delivery: str | None = None
) -> DataFrame:
    """Merge one delivery of parcel sales from Parquet files into the ``latest_sales`` table."""
    bookings = spark.read.schema(SCHEMAS["parcel_transactions"]).parquet(
        str(bookings_dir)
    )
    latest_sales = LatestSales(spark, output_dir)
    latest_sales.apply(bookings, resolve_delivery_name(bookings, output_dir, delivery))
    return latest_sales.table.read()


def _filter_by_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Filter rows to the given users. Avoids a broadcast join because a delivery may affect every user."""
    return rows.join(users.hint("merge"), "user_id", "left_semi")


def _apply_pending_deliveries(
    target: DailyCounts | SpikeTable,
    spark: SparkSession,
    data_dir: str,
    name: str | None,
    output: JobOutput,
) -> str:
    """Idempotently apply the historical page views, then the new log lines. Return the new lines' delivery name."""
    lines = load(spark, data_dir, "page_view_lines")
    delivery = resolve_delivery_name(lines, output.folder, name)
    if not target.table.has_merged(HISTORY):
        target.apply(load(spark, data_dir, "page_views"), HISTORY)
    parsed = parse_page_view_lines(lines)
    append_idempotent(rejected(parsed), output.path("quarantine"), delivery)
    target.apply(clean_page_views(parsed), delivery)
    return delivery
