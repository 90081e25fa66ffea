"""Near-duplicate detection and clustering of embeddings by cosine similarity."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    col,
    concat,
    exists,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    lpad,
    sqrt,
    transform,
    unhex,
    when,
    xxhash64,
)

from strayfinder.functions.columns import quoted
from strayfinder.llm.batches import map_groups, map_partitions, shuffle_partitions
from strayfinder.llm.embeddings.cells import (
    plan_search_tasks,
    split_into_cells,
    unit_vectors,
)
from strayfinder.llm.embeddings.cover_tree import (
    CoverTree,
    build_tree,
    find_similar_pairs,
    find_similar_ranges,
    cosine_to_distance,
)
from strayfinder.llm.expressions import evaluate_once
from strayfinder.llm.links import (
    NODE_TYPE,
    LINK_STATS_SCHEMA,
    LinkStats,
    distinct_contents,
    assign_clusters,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

MIN_COSINE = 0.9
MAX_CELL_POINTS = 4096

_TREE_ARRAYS = {
    "points": "f8",
    "firsts": "i8",
    "sizes": "i8",
    "radii": "f8",
    "children": "i8",
}
_TREE_SCHEMA = ", ".join(
    [
        "cell BIGINT",
        f"nodes ARRAY<{NODE_TYPE}>",
        "copies ARRAY<BIGINT>",
        *(f"{name} BINARY" for name in _TREE_ARRAYS),
    ]
)


class _Cell(NamedTuple):
    """A cell's cover tree, with the graph node and duplicate count of each point."""

    tree: CoverTree
    nodes: pa.Array
    copies: np.ndarray


def cosine_clusters(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Cluster rows by linking vectors with a cosine similarity of at least ``min_cosine``, in double precision.

    Returns, for each row, its integer ID, ``n_links`` (the number of other rows linked to it), ``component_id`` (the
    minimum ID in its connected component) and ``kept`` (whether it has that ID). Other columns are ignored. Vectors
    that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of different
    dimensions. Repeated rows count as ordinary duplicates, and a null ID is never the minimum.
    """

    def compute_link_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _cell_pairs(batches):
            yield from _links(left, right, min_cosine).rows().to_batches()

    members, points, task_trees = _build_candidate_trees(
        embeddings, id_col, vector_col, min_cosine, cell_points
    )
    link_stats = map_partitions(task_trees, compute_link_stats, LINK_STATS_SCHEMA)
    clusters = assign_clusters(
        members.drop("unit"), points.select("digest", "node", "copies"), link_stats
    )
    return clusters.select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        expr("id <=> component_id AS kept"),
    )


def cosine_pairs(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return the ``cosine_clusters`` links between distinct unit vectors, as ``left_id`` <= ``right_id`` pairs.

    Rows with the same unit vector are represented by their minimum ID. The number of pairs is quadratic in the size
    of a near-duplicate group.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _cell_pairs(batches):
            for i, j in find_similar_pairs(left.tree, right.tree, min_cosine):
                ids = np.sort(
                    [
                        left.nodes.field("id").to_numpy()[i],
                        right.nodes.field("id").to_numpy()[j],
                    ],
                    0,
                )
                yield pa.record_batch(
                    list(ids[:, (i < j) | (left is not right)]),
                    names=["left_id", "right_id"],
                )

    task_trees = _build_candidate_trees(
        embeddings, id_col, vector_col, min_cosine, cell_points
    )[2]
    return map_partitions(task_trees, generate_pairs, "left_id BIGINT, right_id BIGINT")


def _build_candidate_trees(
    embeddings: DataFrame,
    id_col: str,
    vector_col: str,
    min_cosine: float,
    cell_points: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, their distinct unit vectors, and the candidate cells' trees partitioned by search task."""
    normalized = embeddings.select(
        col(quoted(id_col)).cast("long"), _unit_vector(col(quoted(vector_col)))
    ).toDF("id", "unit")
    members = materialize(normalized.withColumn("digest", _hash_vector(col("unit"))))
    points = distinct_contents(members, first("unit").alias("unit"))
    points, pairs = split_into_cells(
        points, float(cosine_to_distance(min_cosine)), cell_points
    )
    cells = points.select("cell", "digest", "node", "copies", "unit")
    trees = materialize(
        map_groups(
            cells,
            ["cell"],
            lambda cell: _build_tree_row(cell, min_cosine),
            _TREE_SCHEMA,
        )
    )
    task_trees = lookup_join(
        materialize(plan_search_tasks(points, pairs, cell_points)),
        trees,
        ["cell"],
        "inner",
    )
    return (
        members,
        points,
        task_trees.repartition(
            shuffle_partitions(trees), "meeting"
        ).sortWithinPartitions("meeting"),
    )


def _unit_vector(vector: Column) -> Column:
    """L2-normalize a vector, or return null if that is undefined.

    Prescaling by a power of two prevents overflow and underflow in the sum of squares.
    """

    def divide(values: Column, divisor: Column) -> Column:
        return evaluate_once(
            divisor, lambda denominator: transform(values, lambda x: x / denominator)
        )

    def l2_norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))

    def normalize(values: Column) -> Column:
        max_abs = greatest(array_max(values), -array_min(values))
        is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists(values, isnull)
        prescaled = divide(
            values, F.pow(lit(2.0), least(floor(log2(max_abs)), lit(1023)))
        )
        return when(
            is_valid,
            evaluate_once(prescaled, lambda scaled: divide(scaled, l2_norm(scaled))),
        )

    return evaluate_once(vector.cast("ARRAY<DOUBLE>"), normalize)


def _hash_vector(vector: Column) -> Column:
    """Return a vector's 128-bit hash, or null for null. Values are hashed directly, as casting to string is slow."""
    # Spark hashes -0.0 as 0.0. Including the signs distinguishes them, like any other values with different bits.
    signs = when(
        array_contains(vector, 0.0), transform(vector, lambda x: F.pow(x, -1.0) < 0)
    )
    hashes = [
        lpad(F.hex(xxhash64(lit(seed), vector, signs)), 16, "0") for seed in range(2)
    ]
    return when(vector.isNotNull(), unhex(concat(*hashes)))


def _build_tree_row(cell: pa.Table, min_cosine: float) -> pa.Table:
    cell = cell.sort_by("digest")
    tree, order = build_tree(unit_vectors(cell), min_cosine)
    members = cell.select(["node", "copies"]).take(order).columns
    nodes, copies = (
        pa.ListArray.from_arrays([0, len(cell)], column.combine_chunks())
        for column in members
    )
    arrays = {
        name: [getattr(tree, name).astype(dtype).tobytes()]
        for name, dtype in _TREE_ARRAYS.items()
    }
    return pa.table(
        {"cell": cell["cell"][:1], "nodes": nodes, "copies": copies, **arrays}
    )


def _cell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Cell, _Cell]]:
    """Yield the cell pairs to compare, holding only one search task's trees in memory at a time."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, task_rows in itertools.groupby(rows, lambda row: row["meeting"].as_py()):
        cells_by_id = {
            row["cell"].as_py(): (_cell(row), row["partners"].as_py())
            for row in task_rows
        }
        yield from (
            (cell, cells_by_id[partner][0])
            for cell, partners in cells_by_id.values()
            for partner in partners
        )


def _links(left: _Cell, right: _Cell, min_cosine: float) -> LinkStats:
    """Compute link statistics between two cells or within one. Fully matching nodes cost O(m + n), not O(m * n)."""
    cells = [left] if left is right else [left, right]
    stats = LinkStats(
        pa.concat_arrays([cell.nodes for cell in cells]),
        np.concatenate([cell.copies for cell in cells]),
    )
    for left_runs, right_runs in find_similar_ranges(left.tree, right.tree, min_cosine):
        if left is right:
            stats.add_runs(
                left_runs[:, left_runs[0] <= right_runs[0]],
                right_runs[:, left_runs[0] <= right_runs[0]],
            )
        else:
            stats.add_runs(left_runs, right_runs + len(left.nodes))
    return stats


def _cell(row: pa.StructScalar) -> _Cell:
    tree = CoverTree(
        **{
            name: np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in _TREE_ARRAYS.items()
        }
    )
    nodes = row["nodes"].values
    copies = row["copies"].values.to_numpy()
    return _Cell(
        tree._replace(points=tree.points.reshape(len(nodes), -1)), nodes, copies
    )
