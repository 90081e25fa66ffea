"""Every job with a reference SQL query returns exactly the same rows as that query on edge-case data."""

import importlib
import pkgutil

import pytest

from strayfinder import plans
from strayfinder.cli import get_all_jobs
from strayfinder.sources.versions import read_table
from tests.comparing import assert_matches_sql, run_sql

JOBS = get_all_jobs()
SQL_DEFINITIONS = {
    name.lower(): sql
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}

# Output tables written by each job, mapped to a required column and a query with the expected number of rows.
STORED_OUTPUTS = {
    "user_traffic_spikes": {
        "user_spikes": ("pct_b", SQL_DEFINITIONS["user_traffic_spikes"])
    },
    "site_traffic_spikes": {
        "site_bands": ("stdev", SQL_DEFINITIONS["site_daily_pages"])
    },
    "spike_drilldown_views": {
        "suspect_spikes": (
            "pct_b",
            f"SELECT DISTINCT user_id, view_date FROM ({SQL_DEFINITIONS['spike_drilldown_views']}) WHERE spike_pages > 0",
        )
    },
    "anomalous_days": {
        "days_per_label": (
            "days",
            f"SELECT DISTINCT label FROM ({SQL_DEFINITIONS['anomalous_days']})",
        )
    },
    "access_log_rare_ips": {
        "ip_frequencies": (
            "ip_count",
            f"SELECT DISTINCT ip FROM ({SQL_DEFINITIONS['baseline_ip_scores']})",
        )
    },
    "access_log_rare_events": {
        "scored_events": ("request_agent", SQL_DEFINITIONS["baseline_ip_scores"]),
        "baseline/conditional": (
            "proba_status_given_ip",
            SQL_DEFINITIONS["status_given_ip_model"],
        ),
    },
    "stand_iqr_outliers": {"fences": ("upper_bound", "FROM range(10)")},
    "stand_readings_repair": {"repaired_days": ("remark", "FROM stand_days")},
    "scale_append_columns": {
        "scaled_days": ("temperature", "FROM stand_days"),
        "standard_scaler": ("divisor", "FROM range(3)"),
    },
    "grocery_density_clusters": {
        "labelled_customers": ("channel", "FROM grocery_customers")
    },
    "grocery_dbscan_sweep": {
        "sweep_labels": ("scaled_frozen", "FROM grocery_customers, range(3)")
    },
    "parcel_wrangle_clean": {
        "clean_homes": ("taxamount", SQL_DEFINITIONS["parcel_wrangle_clean"])
    },
    "feature_target_tables": {
        f"{name}_{split}": (
            column,
            f"FROM ({SQL_DEFINITIONS['feature_target_tables']}) WHERE split = '{split}'",
        )
        for name, column in (("features", "latitude"), ("target", "abs_logerror"))
        for split in ("train", "validate", "test")
    },
    "one_hot_encode": {
        "encoded_sales": ("fips_6037", SQL_DEFINITIONS["one_hot_encode"])
    },
    "drop_sparse_columns_and_rows": {
        "thinned": ("latitude", SQL_DEFINITIONS["drop_sparse_columns_and_rows"])
    },
}


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_reference_sql(spark, awkward_dir, tmp_path, capsys, written, name):
    result = JOBS[name](
        spark,
        awkward_dir,
        **({"output_dir": tmp_path} if name in STORED_OUTPUTS else {}),
    )
    assert assert_matches_sql(result, SQL_DEFINITIONS[name], awkward_dir) > 0

    for table, (column, reference_sql) in STORED_OUTPUTS.get(name, {}).items():
        stored = read_table(spark, tmp_path / table)
        assert (
            column in stored.columns
            and stored.count() == run_sql(reference_sql, awkward_dir).num_rows
        )

    for df in [*written, result]:
        df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
