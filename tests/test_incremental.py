"""Merges and streams match the batch result, however their input is split, replayed or interrupted."""

import datetime as dt
import math
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strayfinder.operators.fences import find_outliers, fit_fences
from strayfinder.plans.activity_sql import DAILY_ACTIVITY
from strayfinder.plans.incremental import (
    SpikeTable,
    merge_bookings,
    merge_new_lines_into_counts,
    user_spikes_refresh,
)
from strayfinder.plans.traffic_sql import USER_TRAFFIC_SPIKES
from strayfinder.sources import sizes
from strayfinder.sources.tables import SCHEMAS, load, table_path
from strayfinder.streaming import access, jobs, readings
from strayfinder.streaming.access_sql import IP_FREQUENCIES, RARE_EVENT_ALERTS
from strayfinder.streaming.runner import read_text_stream
from tests.comparing import assert_matches_sql, assert_rows
from tests.faults import uncommit_last_batch, undo_last_commit
from tests.tables import (
    MALFORMED_ACCESS_LINES,
    VALID_EDGE_CASE_ACCESS_LINES,
    build_arrow_table,
)

DAYS = [dt.date(2021, 1, 1) + dt.timedelta(offset) for offset in range(100)]


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path):
    """Stream a table in two halves, simulating a crash in the first that leaves the given tables uncommitted."""

    def run(name, job, uncommitted=()):
        rows = pq.read_table(table_path(awkward_dir, name))
        source = tmp_path / "inbox"
        output = tmp_path / "output"
        source.mkdir()
        pq.write_table(rows[: len(rows) // 2], source / "first.parquet")
        job(spark, input_dir=source, output_dir=output)
        uncommit_last_batch(output)
        for table in uncommitted:
            undo_last_commit(output / table)
        pq.write_table(rows[len(rows) // 2 :], source / "second.parquet")
        return job(spark, input_dir=source, output_dir=output)

    return run


def capture_query_plans(dfs, capsys):
    for df in dfs:
        df.explain()
    return capsys.readouterr().out


def test_late_views_retract_spike_without_affecting_other_users(spark, table, tmp_path):
    def make_views(user, day, count):
        return [(user, DAYS[day], "page")] * count

    schema = "user_id BIGINT, view_date DATE, endpoint STRING"
    spikes = SpikeTable(spark, tmp_path)
    spikes.apply(
        table(
            schema,
            make_views(1, 0, 1)
            + make_views(1, 90, 10)
            + make_views(2, 0, 1)
            + make_views(2, 90, 10),
        ),
        "first",
    )
    actual = spikes.table.read().select("user_id", "view_date", "pages", "found_by")
    assert_rows(actual, [(1, DAYS[90], 10, "first"), (2, DAYS[90], 10, "first")])
    for _ in range(2):
        spikes.apply(table(schema, make_views(1, 80, 50)), "late")
    actual = spikes.table.read().select(*actual.columns)
    assert_rows(actual, [(1, DAYS[80], 50, "late"), (2, DAYS[90], 10, "first")])


def test_interrupted_merge_resumes_without_historical_views(spark, data_dir, tmp_path):
    existing_views = [(DAYS[0], None, "a", 1), (DAYS[1], None, None, 1)]
    # Synthetic log lines: a duplicate on an existing day, a new day, a view without a user, and a malformed line.
    lines = [
        "2021-01-01  a 1  ",
        "2021-01-01  a 1  ",
        "2021-01-03  a 1  ",
        "2021-01-03  a   ",
        "broken",
    ]
    input_dir = data_dir(
        page_views=existing_views, page_view_lines=list(enumerate(lines))
    )
    merge_new_lines_into_counts(spark, input_dir, output_dir=tmp_path)
    undo_last_commit(tmp_path / "daily_counts")
    Path(table_path(input_dir, "page_views")).unlink()
    for _ in range(2):
        merged = merge_new_lines_into_counts(spark, input_dir, output_dir=tmp_path)
        assert_rows(
            merged, [(1, DAYS[0], 3, 1), (1, DAYS[1], 0, 0), (1, DAYS[2], 1, None)]
        )


def test_deduplicates_unnamed_deliveries_by_content_and_rejects_conflicting_name_reuse(
    spark, data_dir, tmp_path
):
    def merge(day_offsets, **kwargs):
        # Synthetic log lines, one for each of the given days.
        lines = [
            (line_id, f"{DAYS[offset]}  a 1  ")
            for line_id, offset in enumerate(day_offsets)
        ]
        input_dir = data_dir(
            page_views=[(DAYS[0], None, "a", 1)], page_view_lines=lines
        )
        return merge_new_lines_into_counts(
            spark, input_dir, output_dir=tmp_path, **kwargs
        ).select("view_date", "pages")

    merge([0, 1])
    assert_rows(merge([1, 2]), [(DAYS[0], 2), (DAYS[1], 2), (DAYS[2], 1)])
    assert_rows(merge([0, 1]), [(DAYS[0], 2), (DAYS[1], 2), (DAYS[2], 1)])
    merge([3], delivery="monday")
    with pytest.raises(ValueError, match="monday was begun with"):
        merge([4], delivery="monday")


def test_single_user_delivery_reads_small_fraction_of_stored_rows(
    spark, table, tmp_path, written
):
    spikes = SpikeTable(spark, tmp_path)
    history = spark.range(20_000).selectExpr(
        "id % 1000 user_id", "date_from_unix_date(id div 1000) view_date"
    )
    spikes.apply(history.selectExpr("*", "'page' AS endpoint"), "all")
    written.clear()
    spikes.apply(
        table(
            "user_id BIGINT, view_date DATE, endpoint STRING", [(7, DAYS[0], "page")]
        ),
        "one",
    )
    scanned_files = {
        uri for df in written for uri in df.inputFiles() if "/daily_counts/" in uri
    }
    assert 20 < spark.read.parquet(*scanned_files).count() < 2_000


def test_count_merge_does_not_broadcast_stored_rows_or_updates(
    spark, data_dir, written, capsys
):
    # Synthetic log lines: one on an existing day and one on a new day.
    lines = [(0, f"{DAYS[0]}  a 1  "), (1, f"{DAYS[1]}  a 1  ")]
    merged = merge_new_lines_into_counts(
        spark, data_dir(page_views=[(DAYS[0], None, "a", 1)], page_view_lines=lines)
    )
    assert "BroadcastExchange" not in capture_query_plans([*written, merged], capsys)
    assert_rows(merged, [(1, DAYS[0], 2, 1), (1, DAYS[1], 1, None)])


def test_spike_refresh_does_not_broadcast_counts_or_users(
    spark, data_dir, written, capsys
):
    # Synthetic log lines: a burst after a long period of inactivity.
    lines = [(line_id, f"{DAYS[90]}  a 1  ") for line_id in range(10)]
    spikes = user_spikes_refresh(
        spark, data_dir(page_views=[(DAYS[0], None, "a", 1)], page_view_lines=lines)
    )
    assert "BroadcastExchange" not in capture_query_plans([*written, spikes], capsys)
    assert_rows(
        spikes.select("user_id", "view_date", "pages", "is_new"),
        [(1, DAYS[90], 10, True)],
    )


def test_band_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, written, capsys
):
    monkeypatch.setattr(sizes, "SORTED_ROWS_PER_TASK", 10)
    spikes = SpikeTable(spark, tmp_path)
    for day, count, partitions in ((DAYS[0], 100, 10), (DAYS[90], 1_000, 20)):
        views = spark.range(count).selectExpr(
            "id % 100 AS user_id", f"DATE'{day}' AS view_date", "'page' AS endpoint"
        )
        spikes.apply(views, str(day))
        assert re.search(
            rf"hashpartitioning\(user_id#\d+L, {partitions}\)",
            capture_query_plans(written[-1:], capsys),
        )
    assert_rows(
        spikes.table.read().select("user_id", "view_date"),
        [(user, DAYS[90]) for user in range(100)],
    )


def test_resuming_with_different_settings_raises(spark, table, awkward_dir, tmp_path):
    jobs.stream_user_spikes(spark, tmp_path, tmp_path / "_spikes", span=20)
    with pytest.raises(ValueError, match="cannot be continued"):
        jobs.stream_user_spikes(spark, tmp_path, tmp_path / "_spikes", span=21)
    with pytest.raises(ValueError, match="cannot be continued"):
        SpikeTable(spark, tmp_path / "_spikes", span=20, weight=2).apply(
            table(SCHEMAS["page_views"], []), "next"
        )
    jobs.stream_rare_event_alerts(
        spark, awkward_dir, tmp_path, tmp_path / "_alerts", ("2019-04-16", "2019-04-17")
    )
    with pytest.raises(ValueError, match="cannot be continued"):
        jobs.stream_rare_event_alerts(
            spark,
            awkward_dir,
            tmp_path,
            tmp_path / "_alerts",
            ("2019-04-17", "2019-04-17"),
        )


@pytest.mark.parametrize("order", ["abc", "cbac"])
def test_latest_sales_are_independent_of_delivery_order(spark, tmp_path, order):
    deliveries = {
        "a": [
            (1, 10, 0.1, DAYS[1]),
            (2, 20, 0.2, DAYS[5]),
            (3, None, 0.3, DAYS[9]),
            (4, 10, 0.4, None),
        ],
        "b": [(5, 10, math.nan, DAYS[2]), (6, 20, 0.6, DAYS[4])],
        "c": [(7, 20, 0.2, DAYS[5])],
    }
    for name, rows in deliveries.items():
        pq.write_table(build_arrow_table("parcel_transactions", rows), tmp_path / name)
    for i, name in enumerate(order):
        latest = merge_bookings(spark, tmp_path / name, tmp_path, f"delivery-{i}")
    assert_rows(
        latest, [(5, 10, None, DAYS[2]), (2, 20, 0.2, DAYS[5]), (7, 20, 0.2, DAYS[5])]
    )


def test_streaming_spikes_match_batch_result(awkward_dir, interrupted):
    spikes = interrupted(
        "page_views", jobs.stream_user_spikes, uncommitted=["user_spikes"]
    )
    assert_matches_sql(spikes, USER_TRAFFIC_SPIKES, awkward_dir)


@pytest.mark.parametrize("unfinished", [[], ["sightings"]])
def test_streaming_daily_activity_counts_each_visitor_once(
    awkward_dir, interrupted, unfinished
):
    assert_matches_sql(
        interrupted("page_views", jobs.stream_daily_activity, unfinished),
        DAILY_ACTIVITY,
        awkward_dir,
    )


def test_streaming_ip_counts_are_idempotent_on_replay(awkward_dir, interrupted):
    assert_matches_sql(
        interrupted("access_log", jobs.stream_ip_frequencies),
        IP_FREQUENCIES,
        awkward_dir,
    )


def test_streaming_rare_events_match_batch_scores(awkward_dir, interrupted, tmp_path):
    alerts = interrupted(
        "access_log", partial(jobs.stream_rare_event_alerts, data_dir=awkward_dir)
    )
    assert assert_matches_sql(alerts, RARE_EVENT_ALERTS, awkward_dir) > 0
    assert len(list(tmp_path.glob("output/baseline/conditional/v*"))) == 1


def test_streaming_reading_alerts_are_emitted_exactly_once(
    spark, awkward_dir, interrupted
):
    days = load(spark, awkward_dir, "stand_days")
    cutoff = "2017-08-01"
    history = days.filter(days.sale_date < cutoff)
    new_days = days.filter(days.sale_date >= cutoff)
    alerts = interrupted(
        "stand_days", partial(jobs.stream_reading_alerts, data_dir=awkward_dir)
    )
    fences = fit_fences(history, readings.MONITORED_MEASURES, [3])
    expected = find_outliers(new_days, fences, ["row_id", "stand_id", "sale_date"])
    assert_rows(alerts, expected.select(*alerts.columns))
    assert not alerts.isEmpty()


def test_stream_recovers_from_crash_between_quarantine_and_event_commits(
    spark, awkward_dir, interrupted, tmp_path
):
    events = interrupted(
        "access_log", jobs.stream_access_log_ingest, uncommitted=["events"]
    )
    stored = events.select("line_id").union(
        access.read_quarantined_lines(spark, tmp_path / "output").select("line_id")
    )
    assert_rows(stored, load(spark, awkward_dir, "access_log").select("line_id"))


def test_streaming_text_lines_are_stored_exactly_once(spark, tmp_path):
    source = tmp_path / "inbox"
    output = tmp_path / "output"
    source.mkdir()
    lines = VALID_EDGE_CASE_ACCESS_LINES + MALFORMED_ACCESS_LINES
    for i in range(2):
        (source / f"{i}.log").write_text(
            "".join(line + "\n" for line in lines[i::2]), encoding="utf-8"
        )
        access.ingest_lines(read_text_stream(spark, source), output).awaitTermination()
        uncommit_last_batch(output)
    assert access.read_ingested_events(spark, output).count() == len(
        VALID_EDGE_CASE_ACCESS_LINES
    )
    assert_rows(
        access.read_quarantined_lines(spark, output).select("line"),
        zip(MALFORMED_ACCESS_LINES),
    )
