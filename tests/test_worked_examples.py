"""Test jobs on small synthetic inputs with hand-computed results, covering each rule's boundary conditions."""

import datetime as dt
import math

import pandas as pd
import pytest

from strayfinder.plans import (
    access,
    activity,
    cohorts,
    groceries,
    homes,
    stands,
    traffic,
    watchlist,
)
from strayfinder.sources.versions import read_table
from tests.comparing import assert_rows
from tests.tables import make_access_line


def day(offset):
    return dt.date(2021, 1, 1) + dt.timedelta(offset)


def views(count, user_id, day_offset, endpoint="page", cohort=None, ip=None):
    return [
        (
            None if day_offset is None else day(day_offset),
            None,
            endpoint,
            user_id,
            cohort,
            ip,
        )
    ] * count


COHORTS = [
    (1, "early", "web", day(0), day(10)),
    (2, "late", "data", day(5), day(100)),
    (3, "team", "staff", day(0), None),
    (4, "twin", "web", day(5), day(20)),
]


def test_scraping_evidence_counts_first_seen_endpoints_and_ips_per_user(
    spark, data_dir
):
    rows = (
        views(1, 1, 0, "a", ip="home")
        + views(1, 1, None, "b", ip="cafe")
        + views(1, 2, 0, "B", ip="cafe")
    )
    rows += (
        views(7, 1, 90, "a", ip="home") + views(2, 1, 90, "b") + views(1, 1, 90, "B")
    )
    rows += views(1, 1, 90, None, ip="cafe") + views(1, 1, 91, "b", ip="later")
    assert_rows(
        traffic.scraping_evidence(spark, data_dir(page_views=rows)),
        [(1, day(90), 10, 3, 2, 2, 1)],
    )


def test_drilldown_does_not_duplicate_rows_when_largest_spikes_tie(spark, data_dir):
    rows = views(1, 1, 0) + views(3, 1, 90) + views(3, 1, 300) + views(1, 1, None)
    rows += (
        views(1, 2, 0)
        + views(3, 2, 90)
        + views(1, 2, 90, None)
        + views(1, 3, 0)
        + views(2, 3, 90)
    )
    result_df = traffic.spike_drilldown_views(spark, data_dir(page_views=rows))
    expected = [(1, day(0), None, 2), (1, None, None, 2), (2, day(0), None, 1)]
    expected += [(1, day(90), 3, 2), (1, day(300), 3, 2)] * 3 + [(2, day(90), 3, 1)] * 4
    assert_rows(
        result_df.select("user_id", "view_date", "spike_pages", "user_spikes"), expected
    )


def test_post_cohort_access_excludes_view_exactly_90_days_after_end_date(
    spark, data_dir
):
    rows = (
        views(1, 1, 100, cohort=1)
        + views(2, 1, 101)
        + views(1, 1, 105)
        + views(1, 1, 200, None)
    )
    rows += (
        views(1, 2, 100, cohort=1)
        + views(1, 3, 0, cohort=2)
        + views(1, 3, 190, cohort=1)
    )
    rows += (
        views(1, 4, 0, cohort=3)
        + views(1, 4, 500, cohort=1)
        + views(1, 5, 500, cohort=99)
    )
    result_df = cohorts.post_cohort_access(
        spark, data_dir(page_views=rows, cohorts=COHORTS)
    )
    assert_rows(result_df, [(1, day(10), 3, 2, day(105), 95)])


def test_post_cohort_spikes_exclude_cohort_end_date(spark, data_dir):
    rows = (
        views(1, 1, 0, cohort=2)
        + views(9, 1, 100)
        + views(1, 2, 0, cohort=1)
        + views(9, 2, 101, cohort=2)
    )
    rows += views(1, 3, 0, cohort=3) + views(9, 3, 101, cohort=1)
    ewm = pd.Series([1] + [0] * 100 + [9]).ewm(span=30)
    percent_b = 0.5 + (9 - ewm.mean().iloc[-1]) / (7 * ewm.std().iloc[-1])
    result_df = cohorts.post_cohort_spikes(
        spark, data_dir(page_views=rows, cohorts=COHORTS)
    )
    assert_rows(result_df, [(2, day(101), day(100), 1, 9, float(percent_b))])


def test_program_labels_use_latest_cohort_and_exact_prefix_match(spark, data_dir):
    rows = views(2, 1, 0, "web/a", 1) + views(1, 1, None, "data/a", 2)
    rows += (
        views(1, 2, 0, "data/a", 2)
        + views(1, 2, 0, "Web/a", 4)
        + views(1, 2, 0, "webinars", 3)
    )
    rows += views(1, 3, 0, " web/a", 99) + views(1, None, 0, "web/a", 1)
    result_df = cohorts.user_program_labels(
        spark, data_dir(page_views=rows, cohorts=COHORTS)
    )
    expected = [
        (1, 2, 1, "both", "data", False),
        (2, 0, 1, "data", "web", True),
        (3, 0, 0, "neither", None, False),
    ]
    assert_rows(result_df, expected)


def test_cohort_daily_pages_fills_date_gaps_and_treats_end_date_as_inclusive(
    spark, data_dir
):
    rows = (
        views(2, 1, 9, cohort=1)
        + views(1, 2, 9, None, 1)
        + views(1, None, 11, cohort=1)
    )
    rows += (
        views(1, 1, 0, cohort=3)
        + views(1, 1, 0, cohort=99)
        + views(1, 1, 0)
        + views(1, 1, None, cohort=2)
    )
    expected = [
        (1, day(9), "early", 2, 2, True),
        (1, day(10), "early", 0, 0, True),
        (1, day(11), "early", 1, 0, False),
    ]
    expected += [(3, day(0), "team", 1, 1, None), (99, day(0), None, 1, 1, None)]
    assert_rows(
        cohorts.cohort_daily_pages(spark, data_dir(page_views=rows, cohorts=COHORTS)),
        expected,
    )


def test_ip_exactly_at_either_threshold_is_not_unusual(spark, data_dir):
    rows = (
        views(1, 1, 0, ip="a fifth")
        + views(4, 1, 0)
        + views(1, 2, 3, ip="a sixth")
        + views(5, 2, 0)
    )
    rows += (
        views(1, 3, 0, ip="a hundredth")
        + views(9, 3, 0)
        + views(1, None, 0, ip="a hundredth")
    )
    rows += views(196, 4, 0, ip="campus")
    result_df = activity.unusual_ip_for_user(spark, data_dir(page_views=rows))
    assert_rows(result_df, [(2, "a sixth", 1, 1 / 6, 1 / 200, day(3), day(3))])


def test_endpoint_with_exactly_one_percent_of_cohort_views_is_not_rare(spark, data_dir):
    rows = views(99, 1, 0, cohort=1) + views(1, 1, 0, "", 1) + views(5, 1, 0, None, 1)
    rows += (
        views(100, 2, 0, cohort=99) + views(1, None, None, "", 99) + views(2, 3, 0, "")
    )
    result_df = activity.rare_endpoints_per_cohort(spark, data_dir(page_views=rows))
    assert_rows(result_df, [(99, "", 1, 1 / 101, 4, 4 / 203)])


def test_activity_counts_only_rows_with_both_user_and_ip(spark, data_dir):
    rows = (
        views(2, 1, 0, ip="a")
        + views(1, 2, None, None, ip="a")
        + views(1, 1, 0, ip="A")
    )
    rows += views(3, None, 0, ip="b") + views(1, 3, 0)
    expected = [("ip", "a", 3, 2), ("ip", "A", 1, 1), ("ip", "b", 0, 0)]
    expected += [("user", "1", 3, 2), ("user", "2", 1, 1), ("user", "3", 0, 0)]
    assert_rows(
        activity.ip_and_user_activity(spark, data_dir(page_views=rows)), expected
    )


def test_watchlist_ranks_by_signal_count_then_largest_spike(spark, data_dir, tmp_path):
    rows = (
        views(1, 1, 0, cohort=1)
        + views(1, 1, 101)
        + views(1, 2, 0)
        + views(3, 2, 90)
        + views(3, 2, 300)
    )
    rows += (
        views(1, 3, 0)
        + views(3, 3, 90)
        + views(1, 4, 200, cohort=1)
        + views(1, 5, 0, ip="rare")
        + views(8, 5, 0)
    )
    for user_id in range(10, 130):
        rows += views(
            1 + user_id % 3, user_id, 0, ip="campus" if user_id < 70 else None
        )
    lines = [(1, f"{day(101)} 09:00:00 page 1  "), (2, "a made-up broken line")]
    input_dir = data_dir(page_views=rows, page_view_lines=lines, cohorts=COHORTS)
    expected = [
        (1, 1, 2, day(101), 2, 0, 0, 2, 1),
        (5, 0, None, None, 0, 1, 1, 2, 2),
        (2, 2, 3, day(90), 0, 0, 0, 1, 3),
        (3, 1, 3, day(90), 0, 0, 0, 1, 3),
        (4, 0, None, None, 1, 0, 0, 1, 5),
    ]
    assert_rows(
        watchlist.user_watchlist(spark, input_dir, output_dir=tmp_path), expected
    )
    row_counts = [
        read_table(spark, tmp_path / name).count()
        for name in (*watchlist.SIGNALS, "quarantine")
    ]
    assert row_counts == [4, 2, 1, 1, 1]


LATER_TIMESTAMP = "[17/Apr/2019:23:00:00 +0000]"


def test_baseline_window_bounds_are_inclusive_across_time_zones(spark, data_dir):
    timestamps = [
        "16/Apr/2019:19:34:41 +0000",
        "16/Apr/2019:21:34:42 +0200",
        "17/Apr/2019:12:55:14 +0000",
    ]
    lines = [
        *(make_access_line(time=ts) for ts in timestamps),
        make_access_line(time="17/Apr/2019:07:55:15 -0500"),
        "broken",
    ]
    input_dir = data_dir(
        access_log=list(enumerate(lines)),
        access_probes=[(1, "p", LATER_TIMESTAMP), (2, "p", "soon")],
    )
    assert_rows(access.baseline_share(spark, input_dir), [(6, 2, 1, 2, 2 / 6)])


def test_boundary_score_falls_in_upper_bin_and_latest_events_keep_scores(
    spark, data_dir
):
    lines = (
        [make_access_line("a", status=404)]
        + [make_access_line("a")] * 4
        + [make_access_line("b")] * 20
        + [make_access_line("-")]
    )
    input_dir = data_dir(
        access_log=list(enumerate(lines)),
        access_probes=[
            (1, "new", LATER_TIMESTAMP),
            (2, "a", LATER_TIMESTAMP, None, 500),
        ],
    )
    expected = [
        (4, 4, 1, 1),
        (4, 16, 4, 1),
        (16, 19, 20, 1),
        (0, 0, 2, 1),
        (4, 0, 1, 1),
    ]
    assert_rows(access.rarity_score_grid(spark, input_dir), expected)
    latest_df = access.newest_scored_events(spark, input_dir, count=3).select(
        "event_id", "ip", "ip_proba"
    )
    assert list(map(tuple, latest_df.collect())) == [
        (2, "a", 0.2),
        (1, "new", 0.0),
        (25, None, 0.04),
    ]


def test_probes_are_flagged_by_expected_detectors(spark, data_dir):
    lines = [make_access_line("big")] * 177 + [make_access_line("small")] * 18
    probes = [
        (1, "big", LATER_TIMESTAMP, "GET /a HTTP/1.1", 500, 1024),
        (2, "big", LATER_TIMESTAMP, "GET /a?page=7 HTTP/1.1", 200, 1025),
        (3, "small", LATER_TIMESTAMP, None, 500, None),
        (4, "twice", LATER_TIMESTAMP, None, None, None),
        (5, "twice", LATER_TIMESTAMP, "GET /b", 200, 10**9),
    ]
    result_df = access.probe_detection_report(
        spark, data_dir(access_log=list(enumerate(lines)), access_probes=probes)
    )
    flags_by_probe = {
        1: [],
        2: ["oversized"],
        3: ["rare_event"],
        4: ["unseen_ip", "rare_event"],
        5: ["unseen_ip", "rare_event"],
    }
    detectors = ("rare_ip", "unseen_ip", "rare_event", "oversized")
    expected = [
        (probe_id, *(name in flags for name in detectors), bool(flags))
        for probe_id, flags in flags_by_probe.items()
    ]
    assert_rows(result_df.drop("ip"), expected)


def test_detectors_vote_independently_and_value_on_iqr_fence_is_not_outlier(
    spark, data_dir
):
    # For `fresh`, Q1 = 10 and Q3 = 20, so the upper IQR fence is 35. The neighborhood radius is 99 (10% of the range).
    fresh = [10.0] * 30 + [20.0] * 30 + [35.0, 36.0, 200.0, 1000.0]
    rows = [(i, None, amount, 1.0, 1.0) for i, amount in enumerate(fresh)] + [
        (64, None, math.nan, 9.0, 1.0)
    ]
    expected = [
        (61, True, False, False, 1),
        (62, True, False, True, 2),
        (63, True, True, True, 3),
    ]
    result_df = groceries.detector_agreement(spark, data_dir(grocery_customers=rows))
    assert_rows(result_df, [*expected, (64, True, True, False, 2)])


def test_repair_audit_classifies_all_four_outcomes(spark, data_dir, tmp_path):
    temperatures = {1: 999.0, 3: 999.0, 5: 999.0, 6: 999.0, 8: math.inf}
    rows = [
        (n, 1, day(n), temperatures.get(n, 60.0), None, -30 if n == 9 else 30)
        for n in range(40)
    ]
    input_dir = data_dir(
        stand_days=rows, stand_faults=[(1, day(n)) for n in (1, 4, 5, 8)]
    )
    result_df = stands.stand_repair_audit(spark, input_dir, output_dir=tmp_path)
    expected = [
        (1, "temperature", 1, day(1), 999.0, 60.0, 60.0, 60.0, "resolved"),
        (3, "temperature", 1, day(3), 999.0, 999.0, 60.0, 60.0, "remains"),
        (4, "temperature", 1, day(4), 60.0, 999.0, 60.0, 60.0, "introduced"),
        (5, "temperature", 1, day(5), 999.0, None, 60.0, 60.0, "blanked"),
        (6, "temperature", 1, day(6), 999.0, 999.0, 60.0, 60.0, "remains"),
        (9, "flyers", 1, day(9), -30.0, 30.0, 30.0, 30.0, "resolved"),
    ]
    assert_rows(result_df, expected)
    assert read_table(spark, tmp_path / "repaired_days").count() == 40


LOOKUP_CODES = [
    ("propertylandusetype", 1, "Townhouse"),
    ("propertylandusetype", 2, "townhouse"),
    ("airconditioningtype", 1, "Fan"),
]


def home(parcel_id, **overrides):
    parcel = {
        "parcelid": parcel_id,
        "latitude": 1.0,
        "longitude": 2.0,
        "fips": 6037,
        "propertylandusetypeid": 1,
    }
    building = {
        "bathroomcnt": 2.0,
        "bedroomcnt": 3,
        "calculatedfinishedsquarefeet": 800.0,
        "yearbuilt": 1990,
    }
    return (
        parcel
        | building
        | {"taxvaluedollarcnt": 100_100.0, "taxamount": 1_001.0}
        | overrides
    )


def test_snapshot_keeps_tied_sales_and_drops_parcel_resold_in_2018(
    spark, data_dir, tmp_path
):
    parcels = [
        home(1, airconditioningtypeid=1),
        home(2),
        home(3, latitude=math.nan),
        home(4, propertylandusetypeid=9),
    ]
    dates = [
        "2017-12-31",
        "2017-12-31",
        "2017-03-01",
        None,
        "2017-06-01",
        "2018-01-01",
        "2017-06-01",
        "2017-01-01",
    ]
    indexed_sales = enumerate(zip([1, 1, 1, 1, 2, 2, 3, 4, 99], [*dates, "2017-06-01"]))
    sales = [
        (i, parcel_id, 0.5, date and dt.date.fromisoformat(date))
        for i, (parcel_id, date) in indexed_sales
    ]
    input_dir = data_dir(
        parcels=parcels, parcel_transactions=sales, parcel_codes=LOOKUP_CODES
    )
    snapshot_df = homes.parcel_snapshot_extract(
        spark, input_dir, cache_dir=tmp_path / "cache"
    )
    descriptions_df = snapshot_df.select(
        "transaction_id", "parcelid", "propertylandusedesc", "airconditioningdesc"
    )
    assert_rows(
        descriptions_df,
        [(0, 1, "Townhouse", "Fan"), (1, 1, "Townhouse", "Fan"), (7, 4, None, None)],
    )
    assert len(snapshot_df.columns) == 47


def test_cleaning_respects_inclusive_bounds_and_validates_drop_columns(spark, data_dir):
    parcels = [
        home(0, yearbuilt=1900),
        home(1, yearbuilt=1978, bathroomcnt=6.0, bedroomcnt=7, fips=6111, unitcnt=1),
        home(2, yearbuilt=2000, fips=42),
        home(3, yearbuilt=2001, fips=6059, calculatedfinishedsquarefeet=0.0),
        *(home(4, bathroomcnt=6.5), home(5, bedroomcnt=0), home(6, taxamount=15_015.0)),
        *(home(7, unitcnt=2), home(8, propertylandusetypeid=2)),
    ]
    sales = [(i, i, -0.25, dt.date(2017, 5, 1)) for i in range(9)]
    input_dir = data_dir(
        parcels=parcels, parcel_transactions=sales, parcel_codes=LOOKUP_CODES
    )
    # 100,100 / 800 = 125.125, which rounds to 125.12 under half-even rounding.
    expected = [
        (0, 117, None, 1.0, 125.12, "LA", 0.25),
        (1, 39, 1, 1.0, 125.12, "Ventura", 0.25),
        (2, 17, 2, 1.0, 125.12, "42", 0.25),
        (3, 16, 3, 1.0, None, "Orange", 0.25),
    ]
    derived_cols = [
        "parcelid",
        "age",
        "yearbuilt_bin",
        "tax_rate",
        "ppsqft",
        "county",
        "abs_logerror",
    ]
    assert_rows(
        homes.parcel_wrangle_clean(spark, input_dir).select(*derived_cols), expected
    )
    pruned_df = homes.parcel_wrangle_clean(
        spark, input_dir, drop=["county", "latitude"]
    )
    assert not {"county", "latitude"} & {
        *pruned_df.columns,
        *pruned_df.first().kept_columns.split(","),
    }
    with pytest.raises(ValueError, match="no column garden"):
        homes.parcel_wrangle_clean(spark, input_dir, drop=["garden"])
