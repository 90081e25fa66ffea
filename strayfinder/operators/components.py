"""Connected components of a graph of any size, by contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

# Once the graph has at most this many edges, it is processed in memory on the driver.
SMALL_GRAPH_EDGES = 200_000


def connected_components(
    edges: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Return the ``component`` of every ``node`` in a two-column edge list. A component's ID is one of its nodes.

    While the graph is large, every node merges into the member of its neighbourhood that has the lowest hash.
    Each iteration removes a constant fraction of the nodes in expectation, regardless of the graph's topology.
    """
    edges = edges.toDF("node", "other")
    mappings = []
    while (
        remaining_edges := edges.limit(small_graph_edges + 1).toArrow()
    ).num_rows > small_graph_edges:
        adjacency_df = edges.selectExpr(
            "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
        )
        representative = min_by(
            "other", struct(xxhash64(lit(len(mappings)), "other"), "other")
        )
        mappings.append(
            materialize(
                adjacency_df.groupBy("node").agg(representative.alias("component"))
            )
        )
        contracted_df = map_nodes_to_components(
            edges, mappings[-1], "node", "other"
        ).filter("node != other")
        undirected_df = contracted_df.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = materialize(undirected_df.distinct())

    components_df = edges.sparkSession.createDataFrame(
        _components_in_memory(remaining_edges)
    )
    for mapping_df in reversed(mappings):
        components_df = materialize(
            map_nodes_to_components(mapping_df, components_df, "component")
        )
    return components_df


def map_nodes_to_components(
    df: DataFrame, components_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their component IDs. Unmatched nodes are left unchanged."""
    mapped_df = df
    for column in columns:
        lookup_df = components_df.select("node", "component").toDF(column, "_merged")
        mapped_df = lookup_join(mapped_df, lookup_df, [column], skew_of=df)
        mapped_df = mapped_df.withColumn(column, coalesce("_merged", column)).drop(
            "_merged"
        )
    return mapped_df


def _components_in_memory(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [column.combine_chunks() for column in edges.columns]
    ).dictionary_encode()
    left, right = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
