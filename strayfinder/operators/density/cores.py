"""Non-iterative classification of DBSCAN core points and noise.

A cell with at least ``min_samples`` points is *dense*: all are core points, so no distances are computed,
regardless of row count. Every other cell is *sparse*. A point in a sparse cell is a core point if the cells
entirely within its radius already contain enough points. Only the remaining points need an exact neighbour
count, and the number of them near any cell is bounded by a constant, so the total cost stays linear.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from strayfinder.functions.columns import quoted
from strayfinder.operators.density.grid import (
    Grid,
    DbscanParams,
    Space,
    with_other_prefix,
    with_grid_column_names,
    mark_non_nullable,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.sources.scratch import materialize
from strayfinder.sources.sizes import repartition_for_compute


@dataclass(frozen=True)
class Census:
    """The core status of every point under every setting of a grid.

    ``points`` has the cell, coordinates and ``key`` of every row. ``cells`` has the bounding box and smallest ``key``
    of every cell. ``sparse`` has each distinct point in the sparse cells with its smallest ``key``, its row count
    (``copies``) and ``is_core``. A non-core point appears there once for each of its few neighbours; a neighbour
    with null coordinates represents any neighbour in a dense cell.
    """

    grid: Grid
    points: DataFrame
    cells: DataFrame
    sparse: DataFrame

    @classmethod
    def take(
        cls,
        df: DataFrame,
        space: Space,
        settings: Sequence[DbscanParams],
        key: str | None = None,
    ) -> "Census":
        """Classify the rows that have all features. A row ``key`` is needed only for numbering clusters."""
        grid = Grid(space, settings)
        select_exprs = [
            "_cell AS cell",
            *space.each("_x# AS x#"),
            f"{quoted(key) if key else 0} AS key",
        ]
        points_df = grid.place(df.filter(space.is_point_sql)).selectExpr(*select_exprs)
        cells_df = materialize(
            grid.boxes(points_df, ["cell"], F.min("key").alias("key"))
        )
        return cls(
            grid,
            points_df,
            cells_df,
            materialize(_classify_sparse(grid, points_df, cells_df)),
        )

    @property
    def place(self) -> list[str]:
        """The columns that identify a distinct point under one setting."""
        return ["cell", *self.grid.space.each("x#")]

    def core_cells(self) -> DataFrame:
        """Return the bounding box and smallest ``key`` of the core points in each cell that has any."""
        sparse_core_cells_df = self.grid.boxes(
            self.sparse.filter("is_core"), ["cell"], F.min("key").alias("key")
        )
        return self._dense_cells().unionByName(sparse_core_cells_df)

    def core_points(self) -> DataFrame:
        """Return the cell and coordinates of every core point. The result may contain duplicates."""
        dense_points_df = lookup_join(
            self.points.drop("key"),
            self._dense_cells().select("cell"),
            ["cell"],
            "left_semi",
        )
        return dense_points_df.unionByName(
            self.sparse.filter("is_core").select(*self.place)
        )

    def fringe(self) -> DataFrame:
        """Return the cell, coordinates and ``copies`` of each non-core point, with one row per neighbour.

        ``other_cell`` is the neighbour's cell if the neighbour is a core point, and null otherwise.
        """
        core_status_df = with_other_prefix(
            self.sparse.filter("is_core").select(*self.place, "is_core")
        )
        neighbours_df = self.sparse.filter("NOT is_core").join(
            core_status_df, core_status_df.columns[:-1], "left"
        )
        core_cell_expr = (
            "if(other_x0 IS NULL OR other_is_core, other_cell, NULL) AS other_cell"
        )
        return neighbours_df.selectExpr(*self.place, "copies", core_cell_expr)

    def noise(self) -> DataFrame:
        """Return the cell, coordinates and ``copies`` of each non-core point with no core point within the radius."""
        core_counts_df = (
            self.fringe()
            .groupBy(*self.place, "copies")
            .agg(count("other_cell").alias("cores"))
        )
        return core_counts_df.filter("cores = 0").drop("cores")

    def _dense_cells(self) -> DataFrame:
        return self.cells.filter(self.grid.enough("weight"))


def find_noise_rows(
    df: DataFrame, space: Space, setting: DbscanParams = DbscanParams()
) -> DataFrame:
    """Return the rows that DBSCAN would label as noise (-1), without building the clusters.

    ``df`` is read several times, so materialize it first if it is expensive to compute.
    """
    census = Census.take(df, space, [setting])
    noise_df = with_grid_column_names(materialize(census.noise().select(*census.place)))
    return lookup_join(
        census.grid.place(df), noise_df, noise_df.columns, "left_semi"
    ).select(*map(quoted, df.columns))


def _classify_sparse(
    grid: Grid, points_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    expand_dimensions = grid.space.each
    point_keys = ["cell", *expand_dimensions("x#")]
    point_cols = [*point_keys, "key", "copies"]
    sparse_points_df = lookup_join(
        points_df,
        cells_df.filter(~grid.enough("weight")).select("cell"),
        ["cell"],
        "left_semi",
    )
    sparse_points_df = repartition_for_compute(
        sparse_points_df, "cell", grid.fan_out, as_large_as=cells_df
    )
    distinct_points_df = sparse_points_df.groupBy(*point_keys).agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )

    # Including the block in the partition key lets the window reuse the join's partitioning.
    nearby_cells_df = materialize(
        grid.nearby(grid.as_boxes(distinct_points_df), cells_df)
        .select(
            *point_cols,
            "block",
            "other_cell",
            "other_weight",
            grid.covered().alias("is_covered"),
        )
        .withColumn(
            "certain",
            expr("sum(if(is_covered, other_weight, 0))").over(
                Window.partitionBy("block", *point_keys)
            ),
        )
        .withColumn("is_core", grid.enough("certain"))
        .filter("NOT is_core OR cell = other_cell")
        .select(*point_cols, "is_core", "other_cell", "other_weight")
    )

    unresolved_df = mark_non_nullable(
        nearby_cells_df.filter("NOT is_core").drop("is_core")
    )
    candidates_df = lookup_join(
        with_other_prefix(mark_non_nullable(points_df.drop("key"))),
        unresolved_df,
        ["other_cell"],
        "inner",
    )
    sparse_neighbour_coords = [
        when(~grid.enough("other_weight"), col(name)).alias(name)
        for name in expand_dimensions("other_x#")
    ]
    neighbour_counts_df = (
        candidates_df.filter(grid.neighbours())
        .groupBy(*point_cols, "other_cell", *sparse_neighbour_coords)
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy(*point_keys)))
        .withColumn("is_core", grid.enough("count"))
        .filter(f"NOT is_core OR {' AND '.join(expand_dimensions('x# = other_x#'))}")
    )
    confirmed_cores_df = nearby_cells_df.filter("is_core").select(
        *point_cols, "is_core"
    )
    return neighbour_counts_df.drop("count").unionByName(
        confirmed_cores_df, allowMissingColumns=True
    )
