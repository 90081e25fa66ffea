"""Density-based novelty detection: flag new rows that are not near the dense regions of a baseline."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from strayfinder.functions.columns import quoted
from strayfinder.functions.numbers import finite_double_sql
from strayfinder.operators.density.contact import find_connected_pairs
from strayfinder.operators.density.cores import Census
from strayfinder.operators.density.grid import (
    Grid,
    DbscanParams,
    Space,
    with_grid_column_names,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.scaling import Scaler
from strayfinder.sources.files import join_path
from strayfinder.sources.scratch import create_literal_df, materialize
from strayfinder.sources.versions import read_table, write_table


@dataclass(frozen=True)
class DensityBaseline:
    """A fitted baseline: its feature space, core points (``cores``) and their per-cell bounding boxes (``cells``)."""

    space: Space
    setting: DbscanParams
    cells: DataFrame
    cores: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        params: DbscanParams = DbscanParams(),
    ) -> "DensityBaseline":
        """Scale rows with no missing ``features`` to the unit cube and find their core points."""
        complete_df = df.filter(
            " AND ".join(f"{finite_double_sql(name)} IS NOT NULL" for name in features)
        )
        core_index = Census.take(
            complete_df, Space.unit_cube(complete_df, features), [params]
        )
        return cls(
            core_index.grid.space,
            params,
            core_index.core_cells().drop("key"),
            core_index.core_points(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DensityBaseline":
        """Load a baseline from a directory written by ``save``."""
        params_df, cells_df, cores_df = (
            read_table(spark, join_path(path, name))
            for name in ("setting", "cells", "cores")
        )
        return cls(
            Space(Scaler.load(spark, join_path(path, "scaler"))),
            DbscanParams(*params_df.collect()[0]),
            cells_df,
            cores_df,
        )

    def save(self, path: str) -> None:
        """Save the scaler, parameters, cells and core points required by ``score``."""
        spark = self.cells.sparkSession
        self.space.scaler.save(spark, join_path(path, "scaler"))
        params_df = create_literal_df(
            spark, [astuple(self.setting)], "eps DOUBLE, min_samples INT, slack DOUBLE"
        )
        for name, df in (
            ("setting", params_df),
            ("cells", self.cells),
            ("cores", self.cores),
        ):
            write_table(df, join_path(path, name))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``is_novel``, which is true if no core point is within the radius and null if a feature is missing.

        Rows in a cell containing a core point are never novel, so only the other rows are compared with nearby cells.
        """
        grid = Grid(self.space, [self.setting])
        per_axis = self.space.each
        core_cells_df = self.cells.selectExpr("cell AS _cell", "true AS _in_core_cell")
        indexed_df = grid.place(df)
        flagged_df = lookup_join(indexed_df, core_cells_df, ["_cell"])
        unmatched_df = flagged_df.filter(
            "_cell >= 0 AND _in_core_cell IS NULL"
        ).selectExpr("_cell AS cell", *per_axis("_x# AS x#"))
        pairs_df = materialize(
            grid.nearby(grid.as_boxes(unmatched_df.distinct()), self.cells)
        )
        near_core_df = materialize(
            find_connected_pairs(
                grid, pairs_df, per_axis("x#"), self.cores, sides=["other_"]
            )
        )

        joined_df = lookup_join(
            flagged_df,
            with_grid_column_names(near_core_df.selectExpr("*", "true AS near_core")),
            per_axis("_x#"),
            skew_of=indexed_df,
        )
        is_novel = f"CASE WHEN {self.space.is_point_sql} THEN _in_core_cell IS NULL AND _near_core IS NULL END"
        return joined_df.selectExpr(*map(quoted, df.columns), f"{is_novel} AS is_novel")
