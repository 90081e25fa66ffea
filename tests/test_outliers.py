"""Tests for exact quantiles, IQR fences and z-scores."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayfinder.operators.fences import (
    find_outliers,
    fit_fences,
    find_group_outliers,
    remove_outliers,
)
from strayfinder.operators.quantiles import column_quantiles, group_quantiles
from strayfinder.operators.sigma import normality_stats, sigma_outliers, with_zscores
from strayfinder.sources.scratch import create_literal_df
from tests.comparing import assert_rows, collect_rows

PROBABILITIES = (0, 0.25, 0.5, 0.75, 0.999, 1)


@pytest.fixture
def readings(table):
    """Return a DataFrame with a column x (IQR fences at -3 and 13), a constant column and an all-null column."""
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 13.0, 30.0, None, math.nan, math.inf]
    return table(
        "x DOUBLE, constant DOUBLE, empty DOUBLE",
        [(value, 0.1, None) for value in values],
    )


@pytest.mark.parametrize("slices", [32, 16_384])
def test_column_quantiles_match_numpy_across_distributions(table, slices):
    rng, size = np.random.default_rng(3), 3_001
    columns = {
        "normal": rng.normal(0, 1, size),
        "narrow": 6e13 + rng.integers(0, 10_000, size),
        "hot": np.where(rng.random(size) < 0.4, 1.0, 1 + rng.normal(0, 1e-9, size)),
        "wide": rng.choice([-1, 0, 1], size) * 10.0 ** rng.uniform(-320, 300, size),
    }
    df = table(", ".join(f"{name} DOUBLE" for name in columns), zip(*columns.values()))
    actual = column_quantiles(df, list(columns), PROBABILITIES, slices)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-15
        )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=40,
    )
)
def test_column_quantiles_match_numpy_for_arbitrary_values(spark, values):
    actual = column_quantiles(
        create_literal_df(spark, zip(values), "x DOUBLE"), ["x"], PROBABILITIES
    )["x"]
    np.testing.assert_allclose(
        actual, np.quantile(values, PROBABILITIES), rtol=1e-12, atol=1e-300
    )


@pytest.mark.parametrize("small_group_rows", [50, 100_000])
def test_group_quantiles_match_numpy_for_small_and_large_groups(
    table, small_group_rows
):
    rng = np.random.default_rng(4)
    sizes = {"hot": 2_000, None: 500, "few": 6, "one": 1}
    groups = {name: rng.lognormal(0, 1, size) for name, size in sizes.items()}
    df = table(
        "g STRING, x DOUBLE, y DOUBLE",
        [(name, x, None) for name, values in groups.items() for x in values],
    )
    actual = collect_rows(
        group_quantiles(df, ["g"], ["x", "y"], PROBABILITIES, small_group_rows)
    )
    assert len(actual) == len(groups)
    for name, x_quantiles, y_quantiles in actual:
        np.testing.assert_allclose(
            x_quantiles, np.quantile(groups[name], PROBABILITIES), rtol=1e-12
        )
        assert y_quantiles is None


def test_only_values_strictly_outside_fences_are_flagged(readings):
    fences = fit_fences(readings, readings.columns, [1.5, 10])
    assert_rows(
        find_outliers(readings, fences, []), [("x", 1.5, 30.0, -3.0, 13.0, "high")]
    )


def test_group_outliers_use_per_group_fences(table):
    rows = [("low", float(x)) for x in (1, 2, 3, 4, 100)] + [
        (None, float(x)) for x in (1, 97, 98, 99, 100)
    ]
    outliers = find_group_outliers(
        table("g STRING, x DOUBLE", rows), ["g"], ["x"], ["g"]
    )
    assert_rows(
        outliers.select("g", "reading", "side"),
        [("low", 100.0, "high"), (None, 1.0, "low")],
    )


def test_remove_outliers_also_drops_missing_and_boundary_values(readings):
    assert_rows(
        remove_outliers(readings, ["x"], 1.5).select("x"), zip(map(float, range(1, 8)))
    )
    assert (
        remove_outliers(readings, ["x", "constant"], 1.5, inclusive=True).count() == 8
    )
    assert remove_outliers(readings, ["constant"], 1.5).isEmpty()


def test_zscores_use_sample_stddev_and_skip_constant_columns(readings):
    [(name, value, score)] = collect_rows(
        sigma_outliers(readings, readings.columns, [], sigmas=2)
    )
    assert (name, value, round(score, 6)) == ("x", 30.0, 2.455107)
    assert sigma_outliers(readings, readings.columns, [], sigmas=3).isEmpty()
    scored = with_zscores(readings, ["constant", "empty"])
    assert set(collect_rows(scored.select("z_score_constant", "z_score_empty"))) == {
        (None, None)
    }


def test_normality_stats_match_normal_distribution_and_are_shift_invariant(table):
    samples = np.random.default_rng(5).normal(0, 1, 20_000).round(3)
    df = table(
        "bell DOUBLE, shifted DOUBLE, constant DOUBLE",
        [(x, x + 1e6, 3.0) for x in samples],
    )
    stats = {row[0]: row[1:] for row in collect_rows(normality_stats(df, df.columns))}
    assert stats["bell"] == pytest.approx((20_000, 0, 0, 0.954, 0.997), abs=0.06)
    assert stats["shifted"] == pytest.approx(stats["bell"], abs=1e-9)
    assert stats["constant"] == (20_000, None, None, None, None)
