"""Cohort analysis of page views: user memberships, program labels and activity after a course ends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from strayfinder.functions.columns import not_null
from strayfinder.operators.bands import fill_missing_days
from strayfinder.operators.joins import lookup_join
from strayfinder.plans.traffic import count_daily_pages, user_spikes
from strayfinder.sources.tables import load

# Available programs. Each program's lesson endpoints start with "<program>/".
PROGRAMS = ("web", "data")
STAFF = "staff"

GRACE_DAYS = 90


def lesson_view_aggregates() -> list[Column]:
    """Return a ``<program>_views`` aggregate for each program that counts its lesson requests."""
    return [
        count_if(col("endpoint").startswith(f"{name}/")).alias(f"{name}_views")
        for name in PROGRAMS
    ]


def is_staff() -> Column:
    """Return an aggregate expression that is true if any of a user's cohorts is a staff cohort."""
    return bool_or(col("program_name").eqNullSafe(STAFF))


def get_cohort_memberships(
    views: DataFrame, cohorts: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate views by user and cohort and join the cohort columns. ``is_listed`` marks matches in ``cohorts``."""
    grouped = views.filter(not_null("user_id")).groupBy("user_id", "cohort_id")
    cohort_lookup = cohorts.withColumn("is_listed", lit(True))
    return lookup_join(
        grouped.agg(count("*").alias("views"), *aggregates),
        cohort_lookup,
        ["cohort_id"],
    )


def get_course_end_dates(views: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each student's latest cohort end date as ``course_end``, excluding staff."""
    by_user = get_cohort_memberships(views, cohorts).groupBy("user_id")
    end_dates = by_user.agg(
        F.max("end_date").alias("course_end"), is_staff().alias("is_staff")
    )
    return end_dates.filter("course_end IS NOT NULL AND NOT is_staff").drop("is_staff")


def post_cohort_access(
    spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Find former students who viewed course pages more than ``grace_days`` after their course ended."""
    views = load(spark, data_dir, "page_views")
    return summarize_post_course_views(
        count_daily_pages(views, "user_id"),
        views,
        load(spark, data_dir, "cohorts"),
        grace_days,
    )


def summarize_post_course_views(
    daily_counts: DataFrame,
    views: DataFrame,
    cohorts: DataFrame,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Summarize each student's page views that occurred more than ``grace_days`` after their course ended."""
    student_days = _join_course_end(daily_counts, views, cohorts)
    return (
        student_days.filter((col("days_after_end") > grace_days) & (col("pages") > 0))
        .groupBy("user_id", "course_end")
        .agg(
            F.sum("pages").alias("late_views"),
            count("*").alias("late_days"),
            F.max("view_date").alias("last_view"),
            F.max("days_after_end").alias("days_after_end"),
        )
    )


def post_cohort_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes that occurred after a student's course ended. Bands are computed from their full history."""
    views = load(spark, data_dir, "page_views")
    spikes = _join_course_end(
        user_spikes(count_daily_pages(views, "user_id")),
        views,
        load(spark, data_dir, "cohorts"),
    )
    post_course_spikes = spikes.filter("days_after_end > 0")
    return post_course_spikes.select(
        "user_id", "view_date", "course_end", "days_after_end", "pages", "pct_b"
    )


def user_program_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user with the programs whose lessons they viewed, their latest program, and a staff flag."""
    memberships = get_cohort_memberships(
        load(spark, data_dir, "page_views"),
        load(spark, data_dir, "cohorts"),
        *lesson_view_aggregates(),
    )
    course = when(
        col("program_name").isin(*PROGRAMS),
        struct("start_date", "cohort_id", "program_name"),
    )
    users = memberships.groupBy("user_id").agg(
        F.sum("web_views").alias("web_views"),
        F.sum("data_views").alias("data_views"),
        F.max(course)["program_name"].alias("program_name"),
        is_staff().alias("is_staff"),
    )
    has_web = col("web_views") > 0
    has_data = col("data_views") > 0
    label = (
        when(has_web & has_data, "both")
        .when(has_web, "web")
        .when(has_data, "data")
        .otherwise("neither")
    )
    return users.select(
        "user_id",
        "web_views",
        "data_views",
        label.alias("programs_read"),
        "program_name",
        "is_staff",
    )


def cohort_daily_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily page views and active users per cohort, flagging days within the course dates."""
    grain = ["cohort_id", "view_date"]
    views = load(spark, data_dir, "page_views").filter(not_null(*grain))
    counts = views.groupBy(*grain).agg(
        count("endpoint").alias("pages"), count_distinct("user_id").alias("users")
    )
    cohorts = load(spark, data_dir, "cohorts")
    cohort_days = fill_missing_days(counts, ["cohort_id"], "view_date").join(
        cohorts, "cohort_id", "left"
    )
    in_course = "if(start_date IS NULL OR end_date IS NULL, NULL, view_date BETWEEN start_date AND end_date)"
    return cohort_days.select(
        *grain, "cohort_name", "pages", "users", expr(in_course).alias("in_course")
    )


def _join_course_end(
    user_days: DataFrame, views: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Filter daily rows to students and add ``course_end`` and ``days_after_end``."""
    student_days = user_days.join(get_course_end_dates(views, cohorts), "user_id")
    return student_days.withColumn(
        "days_after_end", datediff("view_date", "course_end")
    )
