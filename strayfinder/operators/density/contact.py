"""Check whether two point sets come within the radius of each other, without comparing all pairs.

A pair of bounding boxes is pruned if they are farther apart than the radius, and accepted if they are guaranteed
to contain neighbours. Unresolved pairs are subdivided and checked again. Points are compared directly only once
the boxes contain few points or the maximum split depth is reached.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from strayfinder.operators.density.grid import Grid
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize

# Boxes up to this weight (point count) are expanded directly into individual points.
SMALL_BOX_THRESHOLD = 256

_MAX_SPLIT_DEPTH = 32


def find_connected_pairs(
    grid: Grid,
    pairs_df: DataFrame,
    keys: Sequence[str],
    points_df: DataFrame,
    sides: Sequence[str] = ("", "other_"),
) -> DataFrame:
    """Return the distinct values of ``keys`` for which at least one pair of boxes contains neighbouring points.

    ``pairs_df`` should be cheap to read. ``points_df`` has the cell and coordinates of every point in the boxes.
    ``sides`` lists the column prefixes of the pair sides that are cells; any other side is a single point.
    """
    pairs_df = pairs_df.withColumns({f"{side}subcell": lit(0) for side in sides})
    points_df = points_df.withColumn("subcell", lit(0))
    matches, depth = [], 0
    while True:
        matches.append(pairs_df.filter(grid.touching()).select(*keys))
        unresolved_df = lookup_join(pairs_df, matches[-1].distinct(), keys, "left_anti")
        max_weight = unresolved_df.agg(
            F.max(greatest(lit(0), *[f"{side}weight" for side in sides]))
        ).collect()[0][0]
        if max_weight is None:
            break

        stack_args = ", ".join(f"{side}cell, {side}subcell" for side in sides)
        box_keys_df = unresolved_df.selectExpr(
            f"stack({len(sides)}, {stack_args}) AS (cell, subcell)"
        ).distinct()
        box_points_df = materialize(
            lookup_join(
                points_df, box_keys_df, ["cell", "subcell"], "left_semi"
            ).distinct()
        )
        box_points_df = box_points_df.withColumnRenamed("subcell", "parent")
        if max_weight <= SMALL_BOX_THRESHOLD or depth >= _MAX_SPLIT_DEPTH:
            matches.append(
                _subdivide_boxes(unresolved_df, box_points_df, sides)
                .filter(grid.neighbours())
                .select(*keys)
            )
            break

        depth = min(depth + max(1, 6 // grid.space.dimensions), _MAX_SPLIT_DEPTH)
        points_df = box_points_df.withColumn("subcell", grid.subcell(depth))
        children_df = grid.boxes(points_df, ["cell", "parent", "subcell"])
        pairs_df = materialize(
            _subdivide_boxes(unresolved_df, children_df, sides).filter(~grid.apart())
        )
        points_df = points_df.drop("parent")
    return reduce(DataFrame.unionByName, matches).distinct()


def _subdivide_boxes(
    pairs_df: DataFrame, children_df: DataFrame, sides: Sequence[str]
) -> DataFrame:
    """Replace each box on the given sides with its children, joining the box's subcell to their ``parent``."""
    for side in sides:
        prefixed_df = children_df.toDF(*[side + name for name in children_df.columns])
        join_keys = [f"{side}cell", f"{side}parent"]
        replaced_cols = [name for name in prefixed_df.columns if name not in join_keys]
        parent_pairs_df = pairs_df.withColumnRenamed(
            f"{side}subcell", f"{side}parent"
        ).drop(*replaced_cols)
        pairs_df = lookup_join(parent_pairs_df, prefixed_df, join_keys, "inner").drop(
            f"{side}parent"
        )
    return pairs_df
