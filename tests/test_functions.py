"""Tests for column expression helpers."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit

from strayfinder.functions.columns import (
    numeric_columns,
    quoted,
    require_columns,
    text_literal,
)
from strayfinder.functions.numbers import (
    bytes_to_mb,
    cut,
    double_sql,
    map_codes,
    finite_double,
    percent_rate,
    round_half_even,
    unit_price,
)
from strayfinder.functions.requests import normalize_request
from strayfinder.functions.times import (
    in_period,
    parse_iso_date,
    parse_log_timestamp,
    month_name,
)
from tests.comparing import collect_rows


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression for each given value of column ``x``."""
    return lambda data_type, values, expression: [
        row[0]
        for row in collect_rows(
            table(f"x {data_type}", [(value,) for value in values]).select(expression)
        )
    ]


def test_sql_literals_and_identifiers_round_trip_or_are_rejected(spark):
    texts = ["it's", "back\\slash", "line\nbreak", "${env:HOME}", "\\u0041 %_", ""]
    numbers = [0.1, -1e-320, 1.7976931348623157e308, None]
    column_name = "a.b `c` $"
    actual_df = (
        spark.range(1)
        .toDF(column_name)
        .selectExpr(
            quoted(column_name), *map(text_literal, texts), *map(double_sql, numbers)
        )
    )
    assert list(actual_df.collect()[0]) == [0, *texts, *numbers]
    with pytest.raises(ValueError, match="variable"):
        quoted("${env:HOME}")


def test_selects_numeric_columns_and_validates_required_columns(table):
    df = table("id BIGINT, note STRING, price DOUBLE, day DATE", [])
    assert numeric_columns(df, exclude=["id"]) == ["price"]
    with pytest.raises(ValueError, match="cost, size"):
        require_columns(df, ["id", "cost", "size"])


def test_finite_double_converts_nan_and_infinity_to_null(evaluate):
    assert evaluate(
        "DOUBLE", [1.5, math.nan, math.inf, -math.inf, None], finite_double("x")
    ) == [1.5, None, None, None, None]


def test_rounding_is_half_even_on_the_scaled_double(evaluate):
    assert evaluate("DOUBLE", [1.015, 0.125, 0.375], round_half_even(col("x"), 2)) == [
        1.01,
        0.12,
        0.38,
    ]


def test_ratios_are_null_for_a_zero_divisor(evaluate):
    assert evaluate("DOUBLE", [8.0, 0.0, None], unit_price(lit(1.0), col("x"))) == [
        0.12,
        None,
        None,
    ]
    assert evaluate("DOUBLE", [3.0, 0.0], percent_rate(lit(1.0), col("x"))) == [
        33.33,
        None,
    ]
    assert evaluate("BIGINT", [2**19, 2**40], bytes_to_mb(col("x"))) == [0.5, 2.0**20]


def test_cut_excludes_lowest_bin_edge_by_default(evaluate):
    years = [1899, 1900, 1978, 1979, 2000, 2010, 2011, None]
    bin_edges = [1900, 1978, 2000, 2010]
    assert evaluate("INT", years, cut(col("x"), bin_edges)) == [
        None,
        None,
        1,
        2,
        2,
        3,
        None,
        None,
    ]
    assert evaluate("INT", years, cut(col("x"), bin_edges, include_lowest=True))[
        :2
    ] == [None, 1]


def test_unknown_codes_pass_through(evaluate):
    assert evaluate("INT", [6037, 9999, None], map_codes(col("x"), {6037: "LA"})) == [
        "LA",
        "9999",
        None,
    ]


def test_requests_are_normalized_in_single_pass(evaluate):
    requests = [
        '"GET /a?page=2 HTTP/1.1"',
        "GET /a?pa?page=1ge=2 HTTP/2",
        "get /a?Page=2&page=3?page=last",
        None,
    ]
    expected = ["GET /a ", "GET /a?page=2 HTTP/2", *requests[2:]]
    assert evaluate("STRING", requests, normalize_request(col("x"))) == expected
    assert evaluate("STRING", requests[:1], normalize_request(col("x"), trim=True)) == [
        "GET /a"
    ]


def test_log_timestamps_are_parsed_to_utc_even_in_dst_gap(evaluate):
    texts = [
        "[10/Mar/2019:02:30:00+0000]",
        "[01/Jan/2020:01:00:00 +0230]",
        "[31/Apr/2019:00:00:00 +0000]",
        "noon",
    ]
    assert evaluate("STRING", texts, parse_log_timestamp("x")) == [
        dt.datetime(2019, 3, 10, 2, 30),
        dt.datetime(2019, 12, 31, 22, 30),
        None,
        None,
    ]


def test_parses_iso_dates_strictly_and_returns_full_month_names(evaluate):
    texts = ["2020-02-29", "2021-02-29", "2020-2-9", "2020"]
    assert evaluate("STRING", texts, month_name(parse_iso_date(col("x")))) == [
        "February",
        None,
        None,
        None,
    ]


def test_period_bounds_are_inclusive_and_end_date_covers_full_day(evaluate):
    timestamps = [
        dt.datetime(2020, 1, *day_and_time)
        for day_and_time in ((1, 9), (1, 10), (2, 23, 59, 59), (3, 0))
    ]
    full_day_filter = in_period(col("x"), "2020-01-01 10:00", "2020-01-02")
    assert evaluate("TIMESTAMP_NTZ", timestamps, full_day_filter) == [
        False,
        True,
        True,
        False,
    ]
    utc_offset_filter = in_period(col("x"), "2020-01-01", "2020-01-01T11:00+01:00")
    assert evaluate("TIMESTAMP_NTZ", timestamps, utc_offset_filter) == [
        True,
        True,
        False,
        False,
    ]
