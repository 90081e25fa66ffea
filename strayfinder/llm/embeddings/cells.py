"""Distributed construction and traversal of the tree's upper levels, which are too large for a single task.

These nodes, called cells, are nested and have a centre and a covering radius like any other node. They use a bounded
fan-out instead of a halved radius, because in high dimensions a single halving can separate all points at once.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from strayfinder.llm.arrays import mix64
from strayfinder.llm.batches import map_groups
from strayfinder.llm.embeddings.cover_tree import MARGIN
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.ranking import with_row_number
from strayfinder.sources.scratch import materialize

_MAX_CHILDREN = 32

# A cell group ("shelf") has as many full cells as fit in this coordinate budget, clamped to the bounds below.
_CELL_GROUP_COORDINATES = 1 << 22
_FEWEST_ON_SHELF, _MOST_ON_SHELF = 2, 8


def split_into_cells(
    points: DataFrame, max_distance: float, max_cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each distinct ``unit`` vector, keyed by ``digest``, to a ``cell`` of at most ``max_cell_points`` points.

    A point's ``lineage`` is the path from the root to its cell. Also returns the unique (``left``, ``right``) cell
    pairs that could contain two points within ``max_distance``. There is one root per vector dimension, with that
    dimension as its ID, so vectors of different dimensions are never compared.
    """
    root = size("unit").cast("long")
    points = materialize(
        points.withColumns({"cell": root, "lineage": array(root), "distance": lit(0.0)})
    )
    cells = materialize(points.groupBy("cell").count())
    pairs = cells.selectExpr("cell AS left", "cell AS right")
    for level in itertools.count():
        oversized = cells.filter(col("count") > max_cell_points)
        if oversized.isEmpty():
            return points, pairs
        fanout = least(ceil(col("count") * 1.5 / max_cell_points), lit(_MAX_CHILDREN))
        num_buckets = ceil(col("count") / max_cell_points).alias("portions")
        points = materialize(
            _split_cells(
                points,
                oversized.select("cell", fanout.alias("ways"), num_buckets),
                level,
            )
        )
        ball_aggs = [
            min_by("unit", "distance").alias("centre"),
            F.max("distance").alias("radius"),
        ]
        cells = materialize(
            points.groupBy("parent", "cell").agg(count("*").alias("count"), *ball_aggs)
        )
        pairs = materialize(_child_pairs(pairs, cells, max_distance))


def plan_search_tasks(
    points: DataFrame, pairs: DataFrame, max_cell_points: int
) -> DataFrame:
    """Return one row per search task (``meeting``) and ``cell``, with the cells to compare it to (``partners``).

    Consecutive cells in tree order form a group (``shelf``), and all pairs between two groups form one task. A cell
    is therefore shuffled once per partner group, and no task holds more than two groups.
    """
    cells = points.select(
        "cell", "lineage", col("lineage")[0].alias("length")
    ).distinct()
    capacity = floor(_CELL_GROUP_COORDINATES / (col("length") * max_cell_points))
    group_size = greatest(least(capacity, lit(_MOST_ON_SHELF)), lit(_FEWEST_ON_SHELF))
    groups = with_row_number(cells, ["length"], ["lineage"], "place")
    groups = materialize(
        groups.select(
            "cell", xxhash64("length", floor(col("place") / group_size)).alias("shelf")
        )
    )
    for side in ("left", "right"):
        pairs = lookup_join(pairs, groups.toDF(side, f"{side}_shelf"), [side], "inner")
    task_id = xxhash64(sort_array(array("left_shelf", "right_shelf"))).alias("meeting")
    task_cells = pairs.select(
        task_id, expr("stack(2, left, right, right, NULL) AS (cell, partner)")
    )
    return task_cells.groupBy("meeting", "cell").agg(
        collect_list("partner").alias("partners")
    )


def unit_vectors(points: pa.Table) -> np.ndarray:
    """Return the ``unit`` vectors of one or more points in a cell as a matrix, one row per point."""
    return points["unit"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)


def _split_cells(points: DataFrame, splits: DataFrame, level: int) -> DataFrame:
    """Hash-sample up to ``ways`` centres from each cell in ``splits`` and reassign its points to the nearest one.

    Each cell is salted into ``portions`` buckets and its centres are replicated to all of them, so no task holds an
    entire oversized cell.
    """
    points = points.withColumn("parent", col("cell"))
    to_split = lookup_join(points, splits, ["cell"], "inner").withColumn(
        "draw", xxhash64("digest", lit(level))
    )
    by_slot = to_split.groupBy("parent", "portions", pmod("draw", "ways").alias("slot"))
    centres = by_slot.agg(min_by("unit", "draw").alias("unit")).selectExpr(
        "parent",
        "unit",
        "xxhash64(parent, slot) AS child",
        "explode(sequence(0, portions - 1)) AS portion",
    )
    passthrough = points.drop("cell", "distance")
    salt = pmod(xxhash64("draw"), "portions").alias("portion")
    rows = to_split.select(*passthrough.columns, "draw", salt).unionByName(
        centres, allowMissingColumns=True
    )
    schema = f"{passthrough.schema.toDDL()}, cell BIGINT, distance DOUBLE"
    reassigned = map_groups(rows, ["parent", "portion"], _assign_nearest_centre, schema)
    unchanged = lookup_join(points, splits.select("cell"), ["cell"], "left_anti")
    return unchanged.unionByName(
        reassigned.withColumn("lineage", array_append("lineage", col("cell")))
    )


def _assign_nearest_centre(rows: pa.Table) -> pa.Table:
    """Return the point rows with the ``cell`` and ``distance`` of their nearest centre. Ties are broken by hash."""
    vectors, is_centre = unit_vectors(rows), rows["child"].is_valid().to_numpy()
    children = rows["child"].drop_null().to_numpy()
    points = rows.filter(~is_centre)
    centres, vectors = vectors[is_centre], vectors[~is_centre]
    # Dot products are too imprecise to separate near duplicates and could place a centre outside its own cell.
    distances = np.array(
        [np.linalg.norm(vectors - centre, axis=1) for centre in centres]
    )
    tiebreakers = mix64(children[:, None] ^ points["draw"].to_numpy())
    nearest = np.lexsort((tiebreakers, distances), axis=0)[0]
    points = points.drop_columns(["draw", "portion", "child"]).append_column(
        "cell", pa.array(children[nearest])
    )
    return points.append_column("distance", pa.array(distances.min(axis=0)))


def _child_pairs(pairs: DataFrame, cells: DataFrame, max_distance: float) -> DataFrame:
    """Run one dual-tree traversal step, returning child pairs whose covering balls are within ``max_distance``."""
    balls = cells.select("parent", struct("cell", "centre", "radius"))
    children = pairs.join(balls.toDF("left", "one"), "left").join(
        balls.toDF("right", "other"), "right"
    )
    gap = (
        _euclidean_distance(col("one.centre"), col("other.centre"))
        - col("one.radius")
        - col("other.radius")
    )
    candidates = children.filter("left != right OR one.cell <= other.cell").filter(
        gap <= max_distance + MARGIN
    )
    return candidates.selectExpr("one.cell AS left", "other.cell AS right")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
