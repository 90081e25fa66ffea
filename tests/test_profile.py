"""Tests for profiling, binning and cleaning."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from strayfinder.operators import profile
from strayfinder.operators.binning import compute_binned_counts, histograms, pair_grid
from strayfinder.operators.cleaning import (
    Range,
    drop_columns,
    drop_rows_with_rare_nulls,
    drop_sparse,
    filter_by_ranges,
)
from strayfinder.operators.scaling import Scaler
from strayfinder.plans import profiles, stands
from strayfinder.sources.versions import read_table
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def oddities(table):
    """Edge cases: integers beyond double precision, signed zeros, Unicode variants and column names needing quotes."""
    strings = [
        "",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        None,
    ]
    rows = zip(
        [2**60, 2**60 + 1, None, 1],
        [0.0, -0.0, math.nan, math.inf],
        strings,
        [None] * 4,
    )
    return table("`big.id` BIGINT, `a b` DOUBLE, value STRING, empty INT", rows)


def test_distinct_values_are_compared_exactly(oddities):
    expected = [("big.id", 3, 3), ("a b", 2, 1), ("value", 3, 3), ("empty", 0, 0)]
    assert_rows(
        profile.column_summary(oddities).select(
            "column_name", "non_missing", "distinct_values"
        ),
        expected,
    )
    assert_rows(profile.approx_cardinality(oddities), expected)


def test_describe_handles_constant_and_empty_columns(oddities):
    stats = profile.describe(oddities).where("column_name != 'big.id'")
    assert_rows(stats, [("a b", 2, *[0.0] * 7), ("empty", 0, *[None] * 7)])


def test_overview_reports_values_bins_or_only_cardinality(table):
    rows = [(None if n == 0 else n % 2, n % 11, n, str(n % 11)) for n in range(150)]
    actual = profile.overview(table("few INT, some INT, many INT, text STRING", rows))
    assert_rows(
        actual.where("kind != 'bins'"),
        [
            ("few", 1, 2, "values", 0.0, None, 74),
            ("few", 2, 2, "values", 1.0, None, 75),
            ("few", 3, 2, "values", None, None, 1),
            ("many", 0, 150, "none", None, None, None),
            ("text", 0, 11, "none", None, None, None),
        ],
    )
    binned = actual.where("kind = 'bins'").select("number_value", "row_count")
    assert_rows(binned, zip(map(float, range(1, 11)), [28, *[14] * 5, *[13] * 4]))


def test_approx_cardinality_is_within_five_percent(spark, awkward_dir):
    [(_, non_missing, estimate)] = collect_rows(
        profile.approx_cardinality(spark.range(300_000))
    )
    assert 0.95 * non_missing <= estimate <= non_missing == 300_000
    exact = profiles.column_info(spark, awkward_dir, "parcels").select(
        "column_name", "non_missing", "distinct_values"
    )
    estimated = profiles.approx_column_cardinality(spark, awkward_dir)
    for actual, expected in zip(
        sorted(collect_rows(estimated)), sorted(collect_rows(exact)), strict=True
    ):
        assert actual == (*expected[:2], pytest.approx(expected[2], rel=0.05))


def test_bins_match_pandas_and_numpy_at_bin_edges(table):
    values = [0.0, 10.0, 10.0, 15.0, 20.0, 90.0, 100.0]
    df = table(
        "x DOUBLE, constant INT, empty DOUBLE", [(x, 4, None) for x in [*values, None]]
    )
    right_closed = sorted(collect_rows(compute_binned_counts(df, df.columns)))
    assert [row[-1] for row in right_closed] == pd.Series(values).value_counts(
        bins=10, sort=False
    ).tolist()
    assert right_closed[0][:4] == ("x", 1, pytest.approx(-0.1), 10.0)

    expected = []
    for name, column in (("x", values), ("constant", [4] * 8)):
        counts, edges = np.histogram(column)
        expected += zip(
            [name] * 10,
            range(1, 11),
            edges.tolist(),
            edges[1:].tolist(),
            counts.tolist(),
        )
    assert_rows(histograms(df, df.columns), expected)
    cells = pair_grid(df, df.columns).select("x_cell", "y_cell", "row_count")
    assert_rows(cells, [(1, 1, 1), (2, 1, 3), (3, 1, 1), (10, 1, 2)])


def test_sparse_thresholds_round_half_to_even(table):
    rows = [(n, 1.0 if n < 6 else math.nan, 1 if n < 5 else None) for n in range(10)]
    assert_rows(
        drop_sparse(table("id INT, six DOUBLE, five INT", rows)),
        [(n, 1.0) for n in range(6)],
    )


def test_exactly_one_percent_missing_is_not_rare(table):
    rows = [(n, None if n == 0 else 1, None if n in (1, 2) else 1) for n in range(200)]
    assert_rows(
        drop_rows_with_rare_nulls(table("id INT, a INT, b INT", rows)), rows[1:]
    )


def test_range_filters_respect_inclusive_and_exclusive_bounds(table):
    df = table("x DOUBLE", zip([0.0, 3.0, 6.0, None, math.nan]))
    assert_rows(filter_by_ranges(df, {"x": Range(above=0, at_most=6)}), zip([3.0, 6.0]))
    assert_rows(
        filter_by_ranges(df, {"x": Range(at_least=0, below=6)}), zip([0.0, 3.0])
    )
    assert_rows(filter_by_ranges(df, {"x": Range(above=3)}), zip([6.0]))


def test_dropping_unknown_column_raises(oddities):
    assert drop_columns(oddities, ["big.id", "empty"]).columns == ["a b", "value"]
    with pytest.raises(ValueError, match="typo"):
        drop_columns(oddities, ["typo"])


def test_repairs_impute_only_from_valid_previous_day_and_are_recorded(
    spark, data_dir, tmp_path
):
    dates = [dt.date(2017, 2, day) for day in range(1, 7)]
    readings = [
        (1, 1, dates[0], 40.0, 0.5, -(2**31)),
        (9, 1, dates[0], 50.0, 0.5, None),
        (2, 1, dates[1], 212.0, 0.5, 3),
        (3, 1, dates[2], 213.0, 0.5, 3),
        (4, 1, dates[4], 214.0, 0.5, 3),
        (5, None, dates[1], math.nan, 0.5, 3),
    ]
    faults = [
        (1, dates[1]),
        (1, dates[1]),
        (1, dates[2]),
        (1, dates[4]),
        (1, dates[5]),
        (None, dates[1]),
        (1, None),
    ]
    repaired = stands.stand_readings_repair(
        spark, data_dir(stand_days=readings, stand_faults=faults), tmp_path
    )
    assert_rows(
        repaired.select("row_id", "temperature", "flyers"),
        [
            (1, 40.0, 2**31),
            (9, 50.0, None),
            (2, 50.0, 3),
            (3, None, 3),
            (4, None, 3),
            (5, None, 3),
        ],
    )
    assert_rows(
        read_table(spark, tmp_path / "repairs").select(
            "row_id", "old_value", "new_value"
        ),
        [
            (1, -(2.0**31), 2.0**31),
            (2, 212.0, 50.0),
            (3, 213.0, None),
            (4, 214.0, None),
        ],
    )


def test_profiles_arbitrary_parquet_tables_by_path(spark, table, tmp_path):
    schema = "n DOUBLE, `a.b` STRING, day DATE, tags ARRAY<BIGINT>"
    day = dt.date(2021, 1, 1)
    rows = [
        (0.0, "", day, [1]),
        (-0.0, "NULL", day, [1]),
        (6.0, "", None, []),
        (math.nan, None, None, None),
    ]
    paths = [str(tmp_path / "own.parquet"), str(tmp_path / "empty")]
    table(schema, rows).write.parquet(paths[0])
    table("n INT", []).write.parquet(paths[1])
    expected = [
        ("own", "n", "number", 4, 1, 2, 2.0, math.sqrt(12), 0.0, 0.0, 0.0, 3.0, 6.0)
    ]
    counts = [
        ("own", "a.b", "text", 4, 1, 2),
        ("own", "day", "time", 4, 2, 1),
        ("own", "tags", "other", 4, 1, 2),
    ]
    expected += [
        (*row, *[None] * 7) for row in [*counts, ("empty", "n", "number", 0, 0, 0)]
    ]
    assert_rows(
        profiles.table_profile_report(
            spark, "unused", paths, output_dir=tmp_path / "out"
        ),
        expected,
    )
    assert_rows(
        read_table(spark, tmp_path / "out/own/missing_by_row"),
        [(0, 0.0, 2), (1, 25.0, 1), (4, 100.0, 1)],
    )
    assert read_table(spark, tmp_path / "out/own/overview").count() == 3 + 3 + 2 + 3
    categories = profiles.text_column_histograms(spark, "unused", paths)
    assert_rows(categories, [("own", "a.b", "", 2), ("own", "a.b", "NULL", 1)])


def test_profile_report_scans_table_only_for_counts_and_moments(
    spark, table, tmp_path, monkeypatch
):
    df = table("n INT, word STRING", [(n, "ab"[n % 2]) for n in range(300)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        profiles, "load", lambda *_: df.mapInArrow(count_rows_read, df.schema)
    )
    report = profiles.table_profile_report(
        spark, "unused", ["own"], output_dir=tmp_path
    )
    assert_rows(
        report.select("column_name", "distinct_values", "median"),
        [("n", 300, 149.5), ("word", 2, None)],
    )
    assert rows_read.value == 2 * 300


def test_profiles_from_precomputed_counts_match_profiles_from_raw_rows(table):
    numbers = [
        0.0,
        -0.0,
        math.nan,
        -math.inf,
        None,
        -2.5,
        1000.25,
        1000.5,
        1001.0,
        1001.0,
        1e300,
    ]
    strings = ["rare", *["", None, "a"] * 70]
    rows = [
        (text, 2**60 + n, numbers[n % 11], None, n * n if n % 7 else None)
        for n, text in enumerate(strings)
    ]
    schema = "row_count STRING, `big.id` BIGINT, reading DOUBLE, empty INT, num_cols_missing INT"
    df = table(schema, [*rows, *rows[5:40], [None] * 5]).coalesce(1)
    tally = profile.Tally.take(df)
    for profile_fn in (
        profile.column_profile,
        profile.overview,
        profile.missing_per_row,
    ):
        actual = profile_fn(df, tally=tally)
        expected = profile_fn(df)
        assert actual.dtypes == expected.dtypes
        assert sorted(map(repr, collect_rows(actual))) == sorted(
            map(repr, collect_rows(expected))
        )


def test_histograms_count_text_by_category(table):
    df = table("x INT, word STRING", [(0, "a"), (4, "a"), (4, "A"), (None, None)])
    expected = [
        ("x", 1, 1, None),
        ("x", 2, 2, None),
        ("word", None, 2, "a"),
        ("word", None, 1, "A"),
    ]
    assert_rows(histograms(df, ["word", "x"], bins=2).drop("lo", "hi"), expected)


def test_custom_table_preparation_applies_and_validates_options(
    spark, data_dir, tmp_path
):
    rows = [
        (n, None, n, math.inf if n < 2 else 5, None if n == 7 else n * n, None, 0.5)
        for n in range(200)
    ]
    input_dir = data_dir(grocery_customers=rows)
    prepared = (
        profiles.custom_table_preparation(spark, input_dir, output_dir=tmp_path)
        .toArrow()
        .to_pandas()
    )
    train_ids = prepared[prepared.split == "train"].customer_id
    assert list(prepared) == [
        "customer_id",
        "split",
        "fresh",
        "milk",
        "grocery",
        "delicassen",
        "kept_columns",
    ]
    assert set(prepared.customer_id) == set(range(200)) - {7} and len(train_ids) == 111
    np.testing.assert_allclose(
        prepared.fresh,
        (prepared.customer_id - train_ids.mean()) / train_ids.std(ddof=0),
    )
    assert (
        prepared.milk.isna().sum() == 2
        and set(prepared.milk.dropna()) == {0}
        and set(prepared.delicassen) == {0.5}
    )
    assert set(prepared.kept_columns) == {"customer_id,delicassen,fresh,grocery,milk"}
    restored = Scaler.load(spark, tmp_path / "scaler").invert(
        read_table(spark, tmp_path / "test")
    )
    assert restored.where("abs(fresh - customer_id) < 1e-9").count() == 40
    for options in ({"drop": ["wine"]}, {"scale": ["wine"]}):
        with pytest.raises(ValueError, match="no column wine"):
            profiles.custom_table_preparation(spark, input_dir, **options)
