"""Tests for staff/student classification quality on holdout users whose cohort is masked."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from strayfinder.plans.cohorts_sql import USER_PROGRAM_LABELS
from strayfinder.plans.roles import staff_role_inference
from strayfinder.sources.tables import table_path
from tests.comparing import collect_rows, run_sql, sample_data_dir
from tests.tables import write_tables

_KNOWN_USERS_SQL = """
SELECT count(DISTINCT user_id), count(DISTINCT user_id) FILTER (program_name = 'staff')
FROM page_views JOIN cohorts USING (cohort_id)"""


@pytest.fixture(scope="module")
def trial(spark, tmp_path_factory):
    """Mask the cohorts of a third of the labelled users and infer their roles."""
    source_dir = sample_data_dir("sf0.1")
    tmp_dir = tmp_path_factory.mktemp("roles")
    write_tables(tmp_dir, {})
    holdout_sql = f"""
        SELECT user_id, is_staff, program_name IS NOT NULL AS has_studied FROM ({USER_PROGRAM_LABELS})
        WHERE (is_staff OR has_studied) AND user_id % 3 = 0"""
    holdout = collect_rows(run_sql(holdout_sql, source_dir))
    holdout_users = [user for user, _, _ in holdout]
    views = pq.read_table(table_path(source_dir, "page_views"))
    masked = pc.if_else(
        pc.is_in(views["user_id"], pa.array(holdout_users)), None, views["cohort_id"]
    )
    pq.write_table(
        views.drop_columns("cohort_id").append_column("cohort_id", masked),
        table_path(tmp_dir, "page_views"),
    )
    pq.write_table(
        pq.read_table(table_path(source_dir, "cohorts")), table_path(tmp_dir, "cohorts")
    )

    roles = dict(
        collect_rows(
            staff_role_inference(spark, tmp_dir, output_dir=tmp_dir).select(
                "user_id", "inferred_role"
            )
        )
    )
    [report_path] = (tmp_dir / "reports").glob("cross_validated-*.json")
    return SimpleNamespace(
        staff={user for user, is_staff, _ in holdout if is_staff},
        only_ever_staff={
            user
            for user, is_staff, has_studied in holdout
            if is_staff and not has_studied
        },
        taken_for_staff={user for user in holdout_users if roles[user] == "staff"},
        known=collect_rows(run_sql(_KNOWN_USERS_SQL, tmp_dir))[0],
        report=json.loads(report_path.read_text()),
    )


def test_staff_precision_meets_threshold(trial):
    assert len(trial.staff & trial.taken_for_staff) >= 0.7 * len(trial.taken_for_staff)


def test_cross_validation_evaluates_each_labelled_user_once(trial):
    assert (trial.report["users"], trial.report["staff"]) == trial.known
    assert trial.report["precision"] >= 0.9 and trial.report["f1"] >= 0.7


def test_staff_recall_excluding_former_students_meets_threshold(trial):
    assert len(trial.only_ever_staff & trial.taken_for_staff) >= 0.7 * len(
        trial.only_ever_staff
    )


@pytest.mark.xfail(
    reason="former students on the staff mostly browse as they did before",
    raises=AssertionError,
)
def test_overall_staff_recall_meets_threshold(trial):
    assert len(trial.staff & trial.taken_for_staff) >= 0.7 * len(trial.staff)
