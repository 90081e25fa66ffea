"""Tests for raw log ingestion and rarity scoring. All log lines are synthetic."""

import datetime as dt
import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from strayfinder.operators.rarity import (
    RarityBaseline,
    top_and_bottom_values,
    frequency_table,
)
from strayfinder.operators.sketches import CountMinSketch
from strayfinder.plans import activity, ingest
from strayfinder.plans.activity_sql import DAILY_ACTIVITY, NEW_LINES_PER_IP
from strayfinder.plans.ingest_sql import REJECTED_LINES
from strayfinder.plans.shared_sql import NEW_VIEWS, user_spikes
from strayfinder.sources.versions import read_table
from tests import tables
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql


def write_log(log_dir, lines):
    log_dir.mkdir()
    for i in range(2):
        (log_dir / f"part{i}.log").write_text(
            "".join(line + "\n" for line in lines[i::2]), encoding="utf-8"
        )
    return log_dir


def test_access_log_lines_are_parsed_or_quarantined(spark, tmp_path):
    line = tables.make_access_line(
        request="GET /a?page=2&page=3 HTTP/1.1",
        size=2**20,
        time="17/Apr/2019:01:00:00 +0200",
    )
    valid_lines = [line, line, *tables.VALID_EDGE_CASE_ACCESS_LINES]
    log_dir = write_log(tmp_path / "logs", valid_lines + tables.MALFORMED_ACCESS_LINES)
    ingest.ingest_access_log(spark, log_dir, tmp_path / "out")
    events = ingest.ingest_access_log(spark, log_dir, tmp_path / "out")

    rows = collect_rows(events)
    assert len(rows) == len(valid_lines)
    cleaned = (
        "192.0.2.1",
        dt.datetime(2019, 4, 16, 23),
        "GET /a&page=3 HTTP/1.1",
        200,
        1.0,
        None,
        "demo agent/1.0",
    )
    assert rows.count(cleaned) == 2
    assert (
        None,
        dt.datetime(2019, 4, 17, 4, 11, 50),
        None,
        None,
        None,
        None,
        None,
    ) in rows
    assert_rows(
        read_table(spark, tmp_path / "out/quarantine").select("line"),
        zip(tables.MALFORMED_ACCESS_LINES),
    )
    timestamps = [
        ts
        for path in sorted(events.inputFiles())
        for ts in pq.read_table(path)["ts"].to_pylist()
    ]
    assert timestamps == sorted(timestamps)


def test_page_view_lines_are_parsed_or_quarantined(spark, tmp_path):
    log_dir = write_log(
        tmp_path / "logs", tables.EDGE_CASE_VIEW_LINES + tables.MALFORMED_VIEW_LINES
    )
    assert_rows(
        ingest.ingest_page_view_log(spark, log_dir, tmp_path / "out"),
        [
            (dt.date(2021, 7, 5), None, None, None, None),
            (dt.date(2021, 7, 5), '"web/a', 7, None, "::1"),
            (dt.date(2020, 2, 29), "web/é", 999_999_999_999_999_999, 1, "192.0.2.1"),
        ],
    )
    assert_rows(
        read_table(spark, tmp_path / "out/quarantine").select("line"),
        zip(tables.MALFORMED_VIEW_LINES),
    )


def test_detects_spikes_from_raw_log_files(spark, awkward_dir, tmp_path):
    log_dir = write_log(
        tmp_path / "logs",
        [row["line"] for row in tables.read_rows(awkward_dir, "page_view_lines")],
    )
    expected = user_spikes(f"(WITH {NEW_VIEWS} FROM new_views)", weight=2)
    assert (
        assert_matches_sql(
            ingest.spikes_from_log_files(spark, log_dir, weight=2),
            expected,
            awkward_dir,
        )
        > 0
    )


def test_rejected_lines_are_listed_and_counted(spark, awkward_dir, tmp_path):
    rejected = ingest.malformed_log_lines(spark, awkward_dir, tmp_path)
    assert_matches_sql(rejected.drop("reason"), REJECTED_LINES, awkward_dir)
    assert all(row.reason for row in rejected.collect())

    [report_path] = (tmp_path / "reports").glob("line_counts-*.json")
    for name, counts in json.loads(report_path.read_text()).items():
        assert counts["rejected"] == rejected.filter(rejected.log_name == name).count()
        assert counts["accepted"] + counts["rejected"] == len(
            tables.read_rows(awkward_dir, name)
        )


def test_frequency_table_counts_nulls_but_excludes_them_from_default_denominator(table):
    df = table("x STRING", zip(["a", "a", "b", None]))
    assert_rows(
        frequency_table(df, "x"), [("a", 2, 2 / 3), ("b", 1, 1 / 3), (None, 1, 1 / 3)]
    )
    assert_rows(
        frequency_table(df, "x", "rows"),
        [("a", 2, 0.5), ("b", 1, 0.25), (None, 1, 0.25)],
    )
    assert_rows(frequency_table(df.filter("x IS NULL"), "x"), [(None, 1, None)])


def test_top_and_bottom_values_overlap_on_small_input_and_break_ties_by_value(table):
    ranked = top_and_bottom_values(
        table("x STRING, n BIGINT", [("b", 1), ("c", 5), ("a", 1)]),
        "x",
        "n",
        top=2,
        bottom=10,
    )
    expected = [
        ("top", 1, "c"),
        ("top", 2, "a"),
        ("bottom", 1, "b"),
        ("bottom", 2, "a"),
        ("bottom", 3, "c"),
    ]
    assert_rows(ranked.drop("n"), expected)


def test_saved_baseline_scores_unseen_values_and_pairs_as_zero(spark, table, tmp_path):
    schema = "ip STRING, status INT, request STRING"
    history = [
        ("a", 200, "r"),
        ("a", 200, "r"),
        ("a", 200, None),
        ("a", 301, "r"),
        ("a", None, "r"),
        (None, 200, "r"),
    ]
    RarityBaseline.fit(table(schema, history), "ip", "status", "request").save(tmp_path)
    baseline = RarityBaseline.load(spark, tmp_path)
    expected = [
        ("a", 200, 1.0, 0.6, 2, False),
        ("a", 500, 1.0, 0.0, 0, False),
        ("a", None, 1.0, 0.0, 0, False),
        (None, 200, 0.2, 0.0, 0, False),
        ("z", 200, 0.0, 0.0, 0, True),
    ]
    scored = baseline.score(
        table("ip STRING, status INT", [row[:2] for row in expected])
    )
    assert_rows(scored.withColumn("is_rare", baseline.is_rare()), expected)


def test_sketch_with_collisions_never_underestimates_and_has_bounded_size(
    spark, table, tmp_path
):
    values = np.random.default_rng(11).zipf(1.2, 30_000).astype(str).tolist()
    CountMinSketch.fit(table("x STRING", zip([*values, None])), "x", error=0.01).save(
        tmp_path
    )
    sketch = CountMinSketch.load(spark, tmp_path)
    exact_counts = Counter(values)
    estimates = collect_rows(
        sketch.estimate(table("x STRING", zip([*exact_counts, "unseen"])), "x")
    )
    errors = np.array(
        [estimate - exact_counts[value] for value, estimate, _ in estimates]
    )
    assert sketch.counters.count() <= 7 * 272 < len(exact_counts)
    assert errors.min() >= 0 and (errors <= 0.01 * len(values)).mean() >= 0.999
    assert {total for _, _, total in estimates} == {len(values)}


def test_approx_ip_counts_are_within_error_bound(spark, awkward_dir):
    exact_counts = Counter(
        row["source_ip"] for row in tables.read_rows(awkward_dir, "page_views")
    )
    del exact_counts[None]
    new_lines = run_sql(NEW_LINES_PER_IP, awkward_dir)
    scores = collect_rows(activity.approx_ip_rarity_scores(spark, awkward_dir))
    assert_rows([row[:2] for row in scores], collect_rows(new_lines))
    for ip, _, total_rows, estimate, proba in scores:
        assert total_rows == exact_counts.total() and proba == estimate / total_rows
        assert 0 <= estimate - exact_counts[ip] <= 1e-4 * total_rows


def test_approx_daily_activity_is_close_to_exact_counts(spark, awkward_dir):
    exact = {
        row[0]: row[1:] for row in collect_rows(run_sql(DAILY_ACTIVITY, awkward_dir))
    }
    estimated = {
        row[0]: row[1:]
        for row in collect_rows(activity.approx_daily_activity(spark, awkward_dir))
    }
    assert estimated.keys() == exact.keys()
    for day, (pages, *distinct_counts) in exact.items():
        assert estimated[day][0] == pages
        np.testing.assert_allclose(estimated[day][1:], distinct_counts, rtol=0.05)
