"""DBSCAN cluster labelling. Core points in a cell are all neighbours, so the connectivity graph uses cells as nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from strayfinder.functions.columns import quoted
from strayfinder.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from strayfinder.operators.density.contact import find_connected_pairs
from strayfinder.operators.density.cores import Census
from strayfinder.operators.density.grid import (
    DbscanParams,
    Space,
    with_other_prefix,
    with_grid_column_names,
)
from strayfinder.operators.joins import lookup_join
from strayfinder.operators.ranking import with_row_number
from strayfinder.sources.scratch import materialize
from strayfinder.sources.sizes import is_broadcastable, repartition_for_compute

NOISE = -1


def dbscan(
    df: DataFrame, key: str, space: Space, setting: DbscanParams = DbscanParams()
) -> DataFrame:
    """Run DBSCAN and add ``label`` and ``is_core``; both are null for rows with a missing feature.

    Clusters are numbered from 0 by their smallest core point ``key``, which must be unique. A non-core row gets the
    lowest label among its neighbouring core points, or -1 for noise. This matches a sequential scan in key order.
    ``df`` is read several times, so materialize it first if it is expensive to compute.
    """
    return _assign_labels(df, key, space, [setting]).drop("_setting")


def dbscan_sweep(
    df: DataFrame, key: str, space: Space, settings: Sequence[DbscanParams]
) -> DataFrame:
    """Run ``dbscan`` for all settings in shared passes, returning each row once per ``setting`` (numbered from 1)."""
    return (
        _assign_labels(df, key, space, settings)
        .withColumn("setting", col("_setting") + 1)
        .drop("_setting")
    )


def label_counts(labelled_df: DataFrame, output_col: str) -> DataFrame:
    """Return the row count per label in ``output_col``."""
    return labelled_df.groupBy("label").agg(count("*").alias(output_col))


def _assign_labels(
    df: DataFrame, key: str, space: Space, settings: Sequence[DbscanParams]
) -> DataFrame:
    census = Census.take(df, space, settings, key)
    cells_df = materialize(census.core_cells())
    clusters_df = materialize(
        _number_clusters(
            _connect_cells(census, cells_df), are_few=is_broadcastable(cells_df)
        )
    )
    neighbour_labels_df = census.fringe().join(
        clusters_df.toDF("other_cell", "label"), "other_cell", "left"
    )
    non_core_df = materialize(
        neighbour_labels_df.groupBy(*census.place).agg(
            expr(f"coalesce(min(label), {NOISE}) AS fringe_label")
        )
    )

    gridded_df = census.grid.place(df)
    labelled_df = lookup_join(
        gridded_df, with_grid_column_names(clusters_df), ["_cell"]
    )
    return lookup_join(
        labelled_df,
        with_grid_column_names(non_core_df),
        ["_cell", *space.each("_x#")],
        skew_of=gridded_df,
    ).selectExpr(
        *map(quoted, df.columns),
        "_setting",
        "coalesce(_fringe_label, _label) AS label",
        "CASE WHEN _cell >= 0 THEN _fringe_label IS NULL END AS is_core",
    )


def _connect_cells(census: Census, cells_df: DataFrame) -> DataFrame:
    """Return each core ``cell`` with its ``setting``, smallest core point ``key`` and connected component (``part``)."""
    grid = census.grid
    pairs_df = grid.nearby(
        repartition_for_compute(cells_df, "cell", grid.fan_out), cells_df
    ).filter("cell < other_cell")
    pairs_df = materialize(
        pairs_df.select("cell", "other_cell", grid.touching().alias("is_linked"))
    )

    # Bounding boxes resolve nearly all connections. Only pairs still in different components need an exact check.
    components_df = connected_components(pairs_df.filter("is_linked").drop("is_linked"))
    cells_df = map_nodes_to_components(
        cells_df.withColumn("part", col("cell")), components_df, "part"
    )
    members_df = cells_df.select(
        "cell", grid.setting_number().alias("setting"), "key", "part"
    )
    unlinked_df = (
        pairs_df.filter("NOT is_linked")
        .join(cells_df, "cell")
        .join(with_other_prefix(cells_df), "other_cell")
    )
    unresolved_df = unlinked_df.filter("part != other_part")
    if unresolved_df.isEmpty():
        return members_df
    component_edges_df = find_connected_pairs(
        grid, materialize(unresolved_df), ["part", "other_part"], census.core_points()
    )
    return map_nodes_to_components(
        members_df, connected_components(component_edges_df), "part"
    )


def _number_clusters(members_df: DataFrame, are_few: bool) -> DataFrame:
    """Return each cell's ``label``: the rank of its component within its setting, ordered by smallest key."""
    min_keys_df = members_df.groupBy("setting", "part").agg(F.min("key").alias("key"))
    if are_few:
        ranked_df = min_keys_df.withColumn(
            "label", row_number().over(Window.partitionBy("setting").orderBy("key")) - 1
        )
    else:
        ranked_df = with_row_number(min_keys_df, ["setting"], ["key"], "label")
    return lookup_join(
        members_df, ranked_df.selectExpr("part", "int(label) AS label"), ["part"]
    ).select("cell", "label")
