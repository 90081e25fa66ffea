"""Tests for skew-safe joins, row numbering and connected components."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from strayfinder.operators.components import connected_components
from strayfinder.operators.joins import latest_per_key, lookup_join
from strayfinder.operators.ranking import with_row_number
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half of the rows are duplicates with key 7, and a quarter have a null key."""
    return spark.range(0, 24_000, 1, 24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(table):
    return table(
        "key BIGINT, name STRING",
        [(None, "none"), (7, "hot"), *[(key, str(key)) for key in range(8, 900)]],
    )


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    without_broadcasts, facts, lookup, how, null_matches
):
    right_df = lookup.withColumnRenamed("key", "other")
    expected = facts.join(
        right_df, expr("key <=> other" if null_matches else "key = other"), how
    ).drop("other")
    assert_rows(lookup_join(facts, lookup, ["key"], how, null_matches), expected)


def test_hot_key_is_spread_across_partitions(spark, without_broadcasts, facts, lookup):
    joined = lookup_join(facts, lookup, ["key"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_latest_per_key_keeps_ties(table):
    old = dt.date(2017, 1, 1)
    new = dt.date(2018, 1, 1)
    rows = [
        (1, 1, old),
        (2, 1, old),
        (3, 2, old),
        (4, 2, new),
        (5, 2, None),
        (6, None, new),
        (7, 3, None),
    ]
    assert_rows(
        latest_per_key(table("id INT, key INT, day DATE", rows), ["key"], "day").select(
            "id"
        ),
        zip([1, 2, 4]),
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr("id % 3 AS team", "-id AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = with_row_number(df, ["team"], ["key"], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(numbered, [(n % 3, -n, 999 - n // 3) for n in range(3_000)])


@pytest.mark.parametrize("small_graph_edges", [10, 10_000])
def test_connected_components_of_path_star_and_isolated_node(table, small_graph_edges):
    path = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 100) for leaf in range(101, 400)],
        (500, 500),
    ]
    members = {}
    for node, component in collect_rows(
        connected_components(table("a BIGINT, b BIGINT", edges), small_graph_edges)
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(60)),
        list(range(100, 400)),
        [500],
    ]
