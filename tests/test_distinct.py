"""Tests for per-group distinct counts against Spark's built-in aggregates and manually computed results."""

import datetime as dt

import pytest
from pyspark.sql.functions import count, count_distinct

from strayfinder.operators.distinct import distinct_counts
from strayfinder.plans.traffic import aggregate_user_days
from tests.comparing import assert_rows


def test_unskewed_user_days_are_counted_exactly_in_one_shuffle(table, capsys):
    day = dt.date(2020, 1, 1)
    # Synthetic page views.
    endpoints = [
        "a",
        "a",
        "A",
        "a ",
        "",
        None,
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    rows = [(1, day, endpoint, "192.0.2.1") for endpoint in endpoints] + [
        (1, day, None, ""),
        (1, day, "a", None),
    ]
    rows += [
        (2, day, None, None),
        (None, day, "a", "192.0.2.2"),
        (1, None, "b", "192.0.2.2"),
    ]
    schema = "user_id BIGINT, view_date DATE, endpoint STRING, source_ip STRING"
    user_days_df = aggregate_user_days(table(schema, rows))
    user_days_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert user_days_df.dtypes[2:] == [
        ("pages", "bigint"),
        ("endpoints", "bigint"),
        ("ips", "bigint"),
    ]
    assert_rows(user_days_df, [(1, day, 8, 6, 2), (2, day, 0, 0, 0)])
    assert_rows(aggregate_user_days(table(schema, [])), [])


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_skewed_keys_are_isolated_and_counted_correctly(
    spark, request, written, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("without_broadcasts")
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id div 16 END AS key"
    df = spark.range(200_000).selectExpr(
        key_expr, "string(nullif(id % 7, 0)) AS few", "id div 3 AS many"
    )
    actual_df = distinct_counts(
        df, ["key"], {"n_few": "few", "n_many": "many"}, count("few")
    )
    assert_rows(written[-1], [(None,), (-1,)])
    assert_rows(
        actual_df,
        df.groupBy("key").agg(
            count("few"), count_distinct("few"), count_distinct("many")
        ),
    )


def test_avoids_collect_set_for_heavily_duplicated_input(spark, capsys):
    df = spark.range(40_000).selectExpr(
        "id div 20 AS key", "id % 2 AS one", "id % 3 AS other"
    )
    actual_df = distinct_counts(df, ["key"], {"ones": "one", "others": "other"})
    actual_df.explain()
    assert "collect_set" not in capsys.readouterr().out
    assert_rows(actual_df, [(key, 2, 3) for key in range(2000)])
