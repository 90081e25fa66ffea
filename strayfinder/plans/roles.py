"""Classify users as staff or students from their browsing behaviour.

Students view one program for the months of their course. Staff are active for years and across programs.
A logistic regression is trained on users with a known cohort and applied to the rest. It cannot identify a
former student who joined the staff but still browses like any other former student.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    unix_date,
    when,
    xxhash64,
)

from strayfinder.functions.columns import not_null
from strayfinder.functions.numbers import double_sql
from strayfinder.plans.cohorts import (
    is_staff,
    lesson_view_aggregates,
    get_cohort_memberships,
)
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import load

# Model features, as SQL expressions over the per-user aggregates in ``build_browsing_features``.
FEATURES = {
    "years_present": "coalesce(datediff(last_day, first_day), 0) / 365.25D",
    "years_spread": "coalesce(day_deviation, 0) / 365.25D",
    "log_active_days": "log1p(active_days)",
    "log_views_per_day": "log1p(views / greatest(active_days, 1))",
    "second_program_share": "least(web_views, data_views) / (web_views + data_views + 1)",
    "mixed_day_share": "mixed_days / (active_days + 1)",
    "log_late_days": "log1p(late_days)",
    "late_day_share": "late_days / (active_days + 1)",
}

# Course length in days, counted from a user's first view. Later days count as post-course activity.
COURSE_DAYS = 183
FOLDS = 5

_NEWTON_STEPS = 30


def build_browsing_features(views_df: DataFrame) -> DataFrame:
    """Compute one row of ``FEATURES`` per user. Cohort ids are not used."""
    by_user_day = views_df.where(not_null("user_id")).groupBy("user_id", "view_date")
    user_stats_df = (
        by_user_day.agg(count("*").alias("views"), *lesson_view_aggregates())
        .withColumn(
            "age",
            datediff(
                "view_date", F.min("view_date").over(Window.partitionBy("user_id"))
            ),
        )
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("views", "web_views", "data_views")],
            count("view_date").alias("active_days"),
            count_if(col("age") > COURSE_DAYS).alias("late_days"),
            F.min("view_date").alias("first_day"),
            F.max("view_date").alias("last_day"),
            stddev_pop(unix_date("view_date")).alias("day_deviation"),
            expr(
                "count_if(view_date IS NOT NULL AND web_views > 0 AND data_views > 0) AS mixed_days"
            ),
        )
    )
    return user_stats_df.selectExpr(
        "user_id", *[f"{sql} AS {name}" for name, sql in FEATURES.items()]
    )


def fit_staff_probability(features: np.ndarray, staff: np.ndarray) -> Column:
    """Fit a logistic regression of ``staff`` labels on ``FEATURES`` and return the probability as a column expression.

    An L2 penalty of 1 keeps the weights finite when the classes are perfectly separable. Unless both classes are
    present, no model is fitted and every user gets the observed fraction of staff.
    """
    if staff.all() or not staff.any():
        return lit(float(staff.any()))
    means = features.mean(axis=0)
    stddevs = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1)
    design_matrix = np.column_stack(
        [np.ones(len(features)), (features - means) / stddevs]
    )
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (staff - probabilities) - weights
        )
    coefficients = weights[1:] / stddevs
    terms = " + ".join(
        f"{name} * {double_sql(coefficient)}"
        for name, coefficient in zip(FEATURES, coefficients)
    )
    return expr(
        f"1 / (1 + exp(-({terms} + {double_sql(weights[0] - coefficients @ means)})))"
    )


def staff_role_inference(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = 200_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the predicted role, staff probability and features of each user whose views have no listed cohort.

    The regression is fitted on at most ``max_examples`` labelled users, sampled by hash. Staff are the minority
    class, so the threshold maximizes F1 over all labelled users instead of being fixed at 0.5. Both steps are
    evaluated with five-fold cross-validation, and the held-out metrics are reported as ``cross_validated``.
    """
    views_df = load(spark, data_dir, "page_views")
    memberships_df = get_cohort_memberships(
        views_df, load(spark, data_dir, "cohorts")
    ).where("is_listed")
    roles_df = memberships_df.groupBy("user_id").agg(is_staff().alias("is_staff"))
    users_df = materialize(
        build_browsing_features(views_df).join(roles_df, "user_id", "left")
    )
    labelled_df = users_df.where("is_staff IS NOT NULL").withColumn(
        "fold", pmod(F.hash("user_id"), lit(FOLDS))
    )

    # Model n holds out fold n. The last model's index matches no fold, so it is trained on all folds.
    sample_pdf = (
        labelled_df.orderBy(xxhash64("user_id"))
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    train_pdfs = [
        sample_pdf[sample_pdf["fold"] != model_index]
        for model_index in range(FOLDS + 1)
    ]
    probabilities = [
        fit_staff_probability(
            pdf[list(FEATURES)].to_numpy(), pdf["is_staff"].to_numpy()
        )
        for pdf in train_pdfs
    ]
    percent_scores = [floor(probability * 100) for probability in probabilities]
    scored_df = labelled_df.select(
        "fold", "is_staff", posexplode(array(*percent_scores)).alias("model", "percent")
    )
    grouped = scored_df.groupBy(
        "model", expr("model = fold AS left_out"), "is_staff", "percent"
    )
    score_counts = grouped.agg(count("*").alias("users")).collect()
    train_counts = [row for row in score_counts if not row.left_out]
    thresholds = [
        _select_best_threshold(
            [row for row in train_counts if row.model == model_index]
        )
        for model_index in range(FOLDS + 1)
    ]
    metrics = _compute_classification_metrics(
        [row for row in score_counts if row.left_out], thresholds
    )
    JobOutput(spark, output_dir).report(
        "cross_validated", {"cut_off": thresholds[-1] / 100, **metrics}
    )

    role = when(percent_scores[-1] >= thresholds[-1], "staff").otherwise("student")
    unlabelled_df = users_df.where("is_staff IS NULL")
    return unlabelled_df.select(
        "user_id",
        role.alias("inferred_role"),
        probabilities[-1].alias("staff_probability"),
        *FEATURES,
    )


def _select_best_threshold(score_counts: Sequence[Row]) -> int:
    return max(
        range(1, 100),
        key=lambda threshold: (
            _compute_classification_metrics(score_counts, [threshold] * (FOLDS + 1))[
                "f1"
            ]
            or 0,
            -abs(threshold - 50),
        ),
    )


def _compute_classification_metrics(
    score_counts: Sequence[Row], thresholds: Sequence[int]
) -> dict:
    """Compute precision, recall and F1, predicting staff at or above each model's threshold (in percent)."""

    def safe_divide(numerator: int, denominator: int) -> float | None:
        return numerator / denominator if denominator else None

    predicted_staff_rows = [
        row for row in score_counts if row.percent >= thresholds[row.model]
    ]
    actual_positives = sum(row.users for row in score_counts if row.is_staff)
    predicted_positives = sum(row.users for row in predicted_staff_rows)
    true_positives = sum(row.users for row in predicted_staff_rows if row.is_staff)
    return {
        "users": sum(row.users for row in score_counts),
        "staff": actual_positives,
        "precision": safe_divide(true_positives, predicted_positives),
        "recall": safe_divide(true_positives, actual_positives),
        "f1": safe_divide(2 * true_positives, actual_positives + predicted_positives),
    }
