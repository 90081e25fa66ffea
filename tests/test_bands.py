"""Tests for exponential moving averages and Bollinger bands against pandas and exact rational arithmetic."""

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from strayfinder.operators.bands import (
    band_spikes,
    bollinger_bands,
    daily_counts,
    fill_missing_days,
    with_weighted_means,
)
from strayfinder.plans import traffic
from strayfinder.sources.versions import read_table
from tests.comparing import assert_rows, collect_rows

START_DATE = dt.date(1990, 1, 1)


@pytest.fixture
def daily(table):
    """Return a factory that builds daily counts from named series, omitting zeros except on the first and last day."""

    def build(**series):
        rows = [
            (name, START_DATE + dt.timedelta(day), int(value))
            for name, values in series.items()
            for day, value in enumerate(values)
            if value or day in (0, len(values) - 1)
        ]
        return table("key STRING, day DATE, n BIGINT", rows)

    return build


def compute_pandas_bands(name, values, span, num_stddevs):
    series = pd.Series(values, dtype=float)
    mean = series.ewm(span=span).mean()
    stddev = series.ewm(span=span).std()
    bands = zip(
        values, mean, stddev, mean + num_stddevs * stddev, mean - num_stddevs * stddev
    )
    return [
        (
            name,
            START_DATE + dt.timedelta(day),
            int(value),
            *[None if math.isnan(stat) else stat for stat in stats],
        )
        for day, (value, *stats) in enumerate(bands)
    ]


def test_missing_days_are_zero_filled_within_date_range_per_key(table):
    days = [START_DATE + dt.timedelta(offset) for offset in range(5)]
    events = [("a", days[0], "x")] * 2 + [("a", days[3], "x")] * 6
    events += [("b", days[4], None), (None, days[0], "x"), ("a", None, "x")]
    counts_df = daily_counts(
        table("key STRING, day DATE, page STRING", events), ["key"], "day", "page", "n"
    )
    assert_rows(
        fill_missing_days(counts_df, ["key"], "day"),
        [*zip("aaaab", days, [2, 0, 0, 6, 0])],
    )


@pytest.mark.parametrize("span", [1.5, 7, 30])
def test_bands_match_pandas_across_block_boundaries_and_long_gaps(daily, span):
    rng = np.random.default_rng(1)
    series = {
        "busy": rng.poisson(20, 12_000),
        "sporadic": rng.poisson(40, 3_000) * (rng.random(3_000) < 0.05),
        "returning": [3, 8, *[0] * 11_000, 5, 1],
        "short": [2, 0, 0, 6],
        "single": [4],
    }
    expected = [
        row
        for name, values in series.items()
        for row in compute_pandas_bands(name, values, span, 2)
    ]
    assert_rows(
        bollinger_bands(daily(**series), ["key"], "day", "n", span, 2).drop("pct_b"),
        expected,
    )


def test_small_stddev_of_large_values_is_numerically_stable(daily):
    values = [10**12 + 4, *[10**12] * 700]
    weights = [Fraction(29, 31) ** age for age in reversed(range(len(values)))]
    total_weight = sum(weights)
    mean = sum(weight * value for weight, value in zip(weights, values)) / total_weight
    sum_of_squares = (
        weights[0] * (values[0] - mean) ** 2
        + (total_weight - weights[0]) * (values[-1] - mean) ** 2
    )
    stddev = math.sqrt(
        sum_of_squares
        / total_weight
        / (1 - sum(weight**2 for weight in weights) / total_weight**2)
    )

    last_row = (
        bollinger_bands(daily(a=values), ["key"], "day", "n", 30, 3.5)
        .orderBy("day", ascending=False)
        .first()
    )
    assert last_row.stdev == pytest.approx(stddev, rel=1e-9, abs=0)
    assert last_row.pct_b == pytest.approx(
        0.5 + float(values[-1] - mean) / (7 * stddev), abs=1e-15
    )


def test_pct_b_is_null_only_while_series_is_constant(daily):
    series_df = daily(flat=[7, 7, 7, 8], idle=[0, 0, 0], faded=[1, *[0] * 2_000])
    bands_df = bollinger_bands(series_df, ["key"], "day", "n", 2, 1)
    null_pct_b_df = bands_df.where("pct_b IS NULL").select("key", "stdev")
    constant_prefix_rows = [
        (name, stddev) for name in ("flat", "idle") for stddev in (None, 0.0, 0.0)
    ]
    assert_rows(null_pct_b_df, [*constant_prefix_rows, ("faded", None)])


def test_spike_requires_enough_history_to_exceed_widened_band(daily):
    series_df = daily(
        day32=[*[1] * 31, 1_000], day33=[*[1] * 32, 1_000], dip=[*[1_000] * 60, 0]
    )
    assert [
        row[0]
        for row in collect_rows(band_spikes(series_df, ["key"], "day", "n", 30, 3.5))
    ] == ["day33"]


def test_adds_one_ema_column_per_span(daily):
    values = np.random.default_rng(2).integers(1, 50, 600)
    means = (
        with_weighted_means(daily(a=values), [], "day", "n", [2, 90])
        .orderBy("day")
        .toArrow()
    )
    for span in (2, 90):
        np.testing.assert_allclose(
            means[f"ema_{span}"], pd.Series(values).ewm(span=span).mean(), rtol=1e-12
        )


def test_warns_on_unreachable_threshold_and_rejects_invalid_span(daily):
    with pytest.warns(UserWarning, match="limit is 1.60"):
        band_spikes(daily(a=[1]), ["key"], "day", "n", 7, 2)
    with pytest.raises(ValueError, match="span"):
        bollinger_bands(daily(a=[1]), ["key"], "day", "n", 1, 2)


def test_rerun_overwrites_spike_table(spark, awkward_dir, tmp_path):
    lenient_df = traffic.user_traffic_spikes(
        spark, awkward_dir, weight=2, output_dir=tmp_path
    )
    strict_df = traffic.user_traffic_spikes(spark, awkward_dir, output_dir=tmp_path)
    assert lenient_df.count() > strict_df.count()
    assert_rows(read_table(spark, tmp_path / "user_spikes"), strict_df)


def test_single_user_spikes_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, capsys
):
    spikes_df = traffic.single_user_spikes(spark, awkward_dir, user_id=-5)
    spikes_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(user_id,-5)" in plan
    assert "ReadSchema: struct<view_date:date,endpoint:string,user_id:bigint>" in plan
    assert spikes_df.isEmpty()
