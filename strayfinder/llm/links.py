"""Aggregate per-task links between distinct contents into one row per document, without enumerating all pairs.

A *node* represents all rows with the same content. It is a struct of their minimum ``id`` and the content
``digest``, so the minimum node of a connected component contains the component's minimum id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
    struct,
)

from strayfinder.llm.arrays import lengths_to_offsets
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

NODE_TYPE = "STRUCT<id: BIGINT, digest: BINARY>"
LINK_STATS_SCHEMA = f"node {NODE_TYPE}, n_links BIGINT, root {NODE_TYPE}"

_NO_ID = 2**63 - 1


class LinkStats:
    """Per-task link statistics: the number of rows linked to each node, and a union-find forest of the nodes."""

    def __init__(self, nodes: pa.Array, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at the given indices. Each link must be passed only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._unite(left, right)

    def add_runs(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link all nodes in each left index range to all nodes in its right range, without enumerating the pairs.

        Each argument has a row of starts and a row of ends. Paired ranges must be either identical or disjoint.
        """
        copy_offsets = lengths_to_offsets(self._copies)
        is_same_range = left[0] == right[0]
        self._links += self._covering(
            left, copy_offsets[right[1]] - copy_offsets[right[0]]
        )
        self._links += self._covering(
            right, (copy_offsets[left[1]] - copy_offsets[left[0]]) * ~is_same_range
        )
        self._links -= self._covering(left, is_same_range) * self._copies
        non_last_indices = np.flatnonzero(
            self._covering(np.hstack([left, right]) - [[0], [1]], 1)
        )
        self._unite(
            np.append(left[0], non_last_indices),
            np.append(right[0], non_last_indices + 1),
        )

    def rows(self) -> pa.Table:
        """Return one ``LINK_STATS_SCHEMA`` row for each node with at least one link."""
        linked_indices = np.flatnonzero(self._links)
        roots = self._nodes.take(self._roots[linked_indices])
        return pa.table(
            {
                "node": self._nodes.take(linked_indices),
                "n_links": self._links[linked_indices],
                "root": roots,
            }
        )

    def _covering(
        self, index_ranges: np.ndarray, weights: np.ndarray | int
    ) -> np.ndarray:
        """Return, for each node, the total weight of the index ranges that contain it."""
        deltas = np.zeros(len(self._links) + 1, np.int64)
        np.add.at(deltas, index_ranges[0], weights)
        np.subtract.at(deltas, index_ranges[1], weights)
        return np.cumsum(deltas[:-1])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents


def distinct_contents(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate rows of ``id`` and ``digest`` into one row per digest, with its ``node`` and ``copies`` count."""
    node = (
        struct(coalesce(F.min("id"), lit(_NO_ID)), "digest")
        .cast(NODE_TYPE)
        .alias("node")
    )
    return (
        members.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(node, count("*").alias("copies"), *aggregates)
    )


def assign_clusters(
    members: DataFrame, contents: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and any extra columns of ``contents`` to each member.

    ``is_first`` flags the members that match their component's minimum node. Exact duplicates are linked to each
    other. A member whose digest is missing from ``contents`` has no links.
    """
    link_stats = materialize(link_stats)
    totals = link_stats.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = contents.join(totals, "node", "left").join(
        find_min_reachable_nodes(link_stats.drop("n_links")), "node", "left"
    )
    nodes_df = nodes_df.withColumn("n_links", expr("copies - 1 + coalesce(n_links, 0)"))
    nodes_df = nodes_df.withColumn("root", coalesce("root", "node")).drop(
        "node", "copies"
    )
    member_node = struct(coalesce("id", lit(_NO_ID)), "digest").cast(NODE_TYPE)
    output_columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce(nullif("root.id", lit(_NO_ID)), "id"),
        "is_first": isnull("root") | (col("root") == member_node),
    }
    return (
        lookup_join(members, nodes_df, ["digest"])
        .withColumns(output_columns)
        .drop("root")
    )


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its connected component's minimum node, omitting self-mappings.

    Each iteration attaches every node to its smallest neighbour's parent and rewires all other edges to the parents
    of their endpoints (Liu and Tarjan, 2019). The edge count never grows, and edges are never collected to the driver.
    """
    edges = edges.toDF("node", "root").filter("node != root")
    edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        parents_df = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined_df = lookup_join(edges, parents_df.toDF("root", "above"), ["root"]).join(
            parents_df, "node"
        )
        joined_df = joined_df.withColumn("above", coalesce("above", "root"))
        observation = Observation()
        joined_df = joined_df.observe(
            observation,
            count_if(expr("root != parent OR root != above")).alias("moved"),
        )
        rewired_df = joined_df.selectExpr(
            "if(root = parent, node, parent) AS lower", "above"
        ).filter("lower != above")
        edges = materialize(
            rewired_df.selectExpr(
                "greatest(lower, above) node", "least(lower, above) root"
            ).distinct()
        )
        if edges.isEmpty() or not observation.get["moved"]:
            return edges
