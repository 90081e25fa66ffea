"""Exact k-nearest-neighbour (kNN) search for data whose density may vary by orders of magnitude.

Points are sorted along a Z-order curve and split into *patches*, spatial partitions of a few thousand points. Each
point's search is bounded by its k-th nearest neighbour among a few hundred nearby points. Candidate patches are found
by traversing a bounding-box tree, and each query point is routed to every patch within its bound, usually just its
own. There it scans the k-d tree leaves within its bound. Pairs are aggregated in the task that finds them, so only
points are shuffled.
"""

import math
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, row_number, shiftright, sqrt

from strayfinder.functions.numbers import double_sql
from strayfinder.operators.density.grid import Space, with_other_prefix
from strayfinder.operators.joins import lookup_join
from strayfinder.session import add_library_to_worker_path
from strayfinder.sources.scratch import materialize

# Z-order resolution per axis is _CHUNKS * _CHUNK_BITS bits, slightly more than the precision of a double.
_CHUNKS = 7
_CHUNK_BITS = 8

# Leaf capacity is max(_LEAF_POINTS, k). Initial search bounds are computed over up to _BOUNDING_LEAVES leaves.
_LEAF_POINTS = 20
_BOUNDING_LEAVES = 16
_PATCH_LEAVES = 256

# Leaves to scan first to tighten a query's bound, when more than twice this many of a patch's leaves are in range.
_SCOUTED_LEAVES = 6

# Queries against a patch are bucketed by source patch (the lane column), then searched in fixed-size batches.
_PATCHES_PER_LANE = 64
_VISITORS_AT_ONCE = 256

# The bounding-box tree has a branching factor of 2 ** _LEVEL_BITS.
_LEVEL_BITS = 6

# Relative tolerance added to the squared-distance bounds so that rounding error cannot drop a neighbour.
_WIDENING = 1e-9

Batches = Iterator[pa.RecordBatch]


class _Pairs(NamedTuple):
    """Query row indexes (``point``, ascending), patch row indexes (``other``) and their ``squared`` distances."""

    point: np.ndarray
    other: np.ndarray
    squared: np.ndarray


# Result of summarizing pairs: the query index of each output row, and the additional output columns.
_Summary = tuple[np.ndarray, dict]


def with_core_distance(df: DataFrame, space: Space, k: int = 20) -> DataFrame:
    """Add ``core_distance``, the smallest radius containing ``k`` points, and drop rows with missing features.

    The count includes the row itself, and duplicate points count separately. The distance is null if there
    are fewer than ``k`` points in total.
    """
    core_dists_df = _core_distances(df, space, [k])
    lookup_df = materialize(
        core_dists_df.selectExpr(*space.each("x# AS _x#"), f"core_{k} AS core_distance")
    )
    return lookup_join(_with_coordinates(df, space), lookup_df, space.each("_x#")).drop(
        *space.each("_x#")
    )


def min_reachability_distances(
    df: DataFrame, space: Space, min_samples: set[int], floor: float = 0.0
) -> DataFrame:
    """Return each distinct point with its ``copies`` and minimum reachability distance, ``absorbed_<min_samples>``.

    This is the smallest radius, at least ``floor``, at which the point is in range of a core point and so is not noise.
    """
    k, point_cols = max(min_samples), [*space.each("x#"), "copies"]
    output_cols = {count: f"absorbed_{count}" for count in min_samples}

    def compute_min_reachability(pairs: _Pairs, patch_points: pa.Table) -> _Summary:
        query_idx, offsets = np.unique(pairs.point, return_index=True)
        distances = np.maximum(np.sqrt(pairs.squared), floor)
        radii = {}
        for count, name in output_cols.items():
            core_dists = patch_points[f"other_core_{count}"].to_numpy()[pairs.other]
            radii[name] = np.minimum.reduceat(
                np.maximum(distances, core_dists), offsets
            )
        return query_idx, radii

    core_dists_df = materialize(
        _core_distances(df, space, min_samples, floor).fillna(math.inf)
    )
    within_floor = col(f"core_{k}") <= floor
    queries_df = core_dists_df.filter(~within_floor).withColumn(
        "bound", col(f"core_{k}") ** 2 * (1 + _WIDENING)
    )
    searched_df = _search_patches(
        queries_df,
        core_dists_df,
        space,
        k,
        compute_min_reachability,
        [f"{name} DOUBLE" for name in output_cols.values()],
    )
    clamped_df = core_dists_df.filter(within_floor).select(
        *point_cols, *[lit(floor).alias(name) for name in output_cols.values()]
    )
    return (
        searched_df.groupBy(*point_cols)
        .agg(*[F.min(name).alias(name) for name in output_cols.values()])
        .unionByName(clamped_df)
    )


def find_nearest_neighbours(df: DataFrame, space: Space, k: int) -> DataFrame:
    """Pair each distinct point (``x0``..., ``copies``) with its ``k`` nearest neighbours (``other_x0``...).

    Each pair has a ``distance`` and a 1-based ``rank``. A point is its own neighbour, and duplicates count separately.
    """
    rank = row_number().over(Window.partitionBy(*space.each("x#")).orderBy("squared"))
    ranked_df = (
        candidate_pairs(df, space, k)
        .filter("squared <= bound")
        .withColumn("rank", rank)
    )
    return (
        ranked_df.filter(col("rank") <= k)
        .withColumn("distance", sqrt("squared"))
        .drop("squared", "bound")
    )


def candidate_pairs(df: DataFrame, space: Space, k: int) -> DataFrame:
    """Return every pair the search evaluates, with its ``squared`` distance and the query point's ``bound``."""

    def list_pairs(pairs: _Pairs, patch_points: pa.Table) -> _Summary:
        other_coords = {
            name: patch_points[name].take(pairs.other)
            for name in space.each("other_x#")
        }
        return pairs.point, {**other_coords, "squared": pairs.squared}

    points, fields = _assign_patches(df, space, k), [
        *space.each("other_x# DOUBLE"),
        "squared DOUBLE",
    ]
    return _search_patches(
        points.filter("copies > 0"),
        points,
        space,
        k,
        list_pairs,
        fields,
        beyond_bound=True,
    ).drop("patch")


def _core_distances(
    df: DataFrame, space: Space, ranks: Collection[int], floor: float = 0.0
) -> DataFrame:
    """Return each distinct point with its ``patch``, ``copies`` and the neighbour distance ``core_<rank>`` per rank.

    Points known to have all those neighbours within ``floor`` skip the search and are assigned ``floor``.
    """
    k, point_cols = max(ranks), ["patch", *space.each("x#"), "copies"]

    def collect_knn_distances(pairs: _Pairs, _: pa.Table) -> _Summary:
        query_idx, offsets, counts = np.unique(
            pairs.point, return_index=True, return_counts=True
        )
        is_top_k = np.arange(len(pairs.point)) - np.repeat(offsets, counts) < k
        sq_dists = pairs.squared[np.lexsort((pairs.squared, pairs.point))][is_top_k]
        return query_idx, {
            "squared": pa.ListArray.from_arrays(
                np.append(0, np.minimum(counts, k).cumsum()), sq_dists
            )
        }

    points = _assign_patches(df, space, k)
    within_floor = sqrt("bound") <= floor
    distinct_df = points.filter("copies > 0")
    searched_df = (
        _search_patches(
            distinct_df.filter(~within_floor),
            points,
            space,
            k,
            collect_knn_distances,
            ["squared ARRAY<DOUBLE>"],
        )
        .groupBy(*point_cols)
        .agg(expr("sort_array(flatten(collect_list(squared))) AS squared"))
        .select(
            *point_cols,
            *[sqrt(get("squared", rank - 1)).alias(f"core_{rank}") for rank in ranks],
        )
    )
    clamped_df = distinct_df.filter(within_floor).select(
        *point_cols, *[lit(floor).alias(f"core_{rank}") for rank in ranks]
    )
    return searched_df.unionByName(clamped_df)


def _search_patches(
    queries_df: DataFrame,
    points: DataFrame,
    space: Space,
    k: int,
    summarize: Callable[[_Pairs, pa.Table], _Summary],
    summary_fields: list[str],
    beyond_bound: bool = False,
) -> DataFrame:
    """Search each patch of ``points`` in range of a query, adding the ``summary_fields`` computed by ``summarize``.

    The pairs passed to ``summarize`` include the query's ``k`` nearest neighbours in the patch that are within its
    bound. With ``beyond_bound``, they include every point scanned.
    """
    per_axis = space.each
    query_fields = [
        "patch BIGINT",
        *per_axis("x# DOUBLE"),
        "copies BIGINT",
        "bound DOUBLE",
    ]
    query_cols, coord_cols, other_coord_cols = (
        [field.split()[0] for field in query_fields],
        per_axis("x#"),
        per_axis("other_x#"),
    )

    def search_patch(queries: pa.Table, patch_points: pa.Table) -> pa.Table:
        patch = _Patch(_coordinates(patch_points, other_coord_cols), k)
        results = []
        for offset in range(0, max(queries.num_rows, 1), _VISITORS_AT_ONCE):
            batch = queries.slice(offset, _VISITORS_AT_ONCE)
            pairs = patch.pairs(
                _coordinates(batch, coord_cols), batch["bound"].to_numpy(), beyond_bound
            )
            query_idx, columns = summarize(pairs, patch_points)
            results.append(
                pa.table(
                    {
                        **{name: batch[name].take(query_idx) for name in query_cols},
                        **columns,
                    }
                )
            )
        return pa.concat_tables(results).combine_chunks()

    patch_pairs_df = _find_candidate_patches(queries_df, points, space)
    min_sq_dist = space.squared_length(
        "greatest(0D, other_low# - x#, x# - other_high#)"
    )
    routed_df = lookup_join(queries_df, patch_pairs_df, ["patch"], "inner").filter(
        f"{min_sq_dist} <= bound"
    )
    buckets_df = patch_pairs_df.selectExpr("other_patch AS patch", "lane").distinct()
    patch_points_df = with_other_prefix(
        lookup_join(points.drop("copies", "bound"), buckets_df, ["patch"], "inner")
    )
    return (
        routed_df.select("other_patch", "lane", *query_cols)
        .groupBy("other_patch", "lane")
        .cogroup(patch_points_df.groupBy("other_patch", "other_lane"))
        .applyInArrow(search_patch, ", ".join([*query_fields, *summary_fields]))
    )


class _Patch:
    """An in-memory index of one patch, stored as k-d tree leaves that are NaN-padded to equal size."""

    def __init__(self, coords: np.ndarray, k: int):
        self._k, capacity = k, max(_LEAF_POINTS, k)
        leaves = _kd_split(coords, np.arange(coords.shape[1]), capacity)
        self._rows = np.full((len(leaves), capacity), -1)
        for slots, rows in zip(self._rows, leaves):
            slots[: len(rows)] = rows
        self._axes = np.array([np.append(axis, np.nan)[self._rows] for axis in coords])
        self._lows, self._highs = np.nanmin(self._axes, axis=2), np.nanmax(
            self._axes, axis=2
        )

    def pairs(
        self, queries: np.ndarray, bounds: np.ndarray, beyond_bound: bool
    ) -> _Pairs:
        """Pair each query with the points in leaves that may contain any of its k nearest neighbours."""
        axis_ranges = zip(queries[:, :, None], self._lows, self._highs)
        leaf_sq_dists = sum(
            (np.minimum(np.maximum(x, low), high) - x) ** 2
            for x, low, high in axis_ranges
        )
        bounds = bounds[:, None].copy()
        if len(
            refine_idx := np.flatnonzero(
                (leaf_sq_dists <= bounds).sum(axis=1) > 2 * _SCOUTED_LEAVES
            )
        ):
            nearest_leaves = np.argpartition(
                leaf_sq_dists[refine_idx], _SCOUTED_LEAVES
            )[:, :_SCOUTED_LEAVES]
            sq_dists = self._squared(
                queries, refine_idx.repeat(_SCOUTED_LEAVES), nearest_leaves.ravel()
            ).reshape(len(refine_idx), -1)
            bounds[refine_idx, 0] = np.fmin(
                bounds[refine_idx, 0], _knn_upper_bound(sq_dists, self._k)
            )
        query_idx, leaf_idx = np.nonzero(leaf_sq_dists <= bounds)
        sq_dists = self._squared(queries, query_idx, leaf_idx)
        scan_idx, slots = np.nonzero(
            sq_dists <= (np.inf if beyond_bound else bounds[query_idx])
        )
        return _Pairs(
            query_idx[scan_idx],
            self._rows[leaf_idx[scan_idx], slots],
            sq_dists[scan_idx, slots],
        )

    def _squared(
        self, queries: np.ndarray, points: np.ndarray, leaf_idx: np.ndarray
    ) -> np.ndarray:
        return sum(
            (x[points, None] - axis[leaf_idx]) ** 2
            for x, axis in zip(queries, self._axes)
        )


def _coordinates(points: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.array([points[name].to_numpy() for name in names])


def _knn_upper_bound(squared: np.ndarray, k: int) -> np.ndarray:
    return np.partition(squared, k - 1)[:, k - 1] * (1 + _WIDENING)


def _with_coordinates(df: DataFrame, space: Space) -> DataFrame:
    coordinates = [
        f"{sql} AS {name}"
        for sql, name in zip(space.coordinates_sql(), space.each("_x#"))
    ]
    return df.filter(space.is_point_sql).selectExpr("*", *coordinates)


def _assign_patches(df: DataFrame, space: Space, k: int) -> DataFrame:
    """Return each point with its ``copies``, search ``bound`` and ``patch`` ID, numbered along the Z-order curve."""
    if k < 1:
        raise ValueError("k must be positive")
    per_axis = space.each
    # Keep at most k copies of a point, as more cannot affect the kNN result. Only the first copy stores the count.
    coords_df = (
        _with_coordinates(df, space)
        .selectExpr(*per_axis("_x# AS x#"))
        .groupBy(*per_axis("x#"))
        .count()
    )
    coords_df = coords_df.selectExpr(
        "*", f"explode(sequence(1, least(count, {k}))) AS copy"
    )
    coords_df = coords_df.selectExpr(
        *per_axis("x#"), "if(copy = 1, count, 0) AS copies"
    )
    schema = ", ".join(
        [
            *per_axis("x# DOUBLE"),
            "copies BIGINT, bound DOUBLE, task BIGINT, number BIGINT",
        ]
    )
    add_library_to_worker_path(df.sparkSession)
    points = materialize(
        _sort_by_z_order(coords_df, space).mapInArrow(
            lambda batches: _split_into_patches(batches, k), schema
        )
    )
    patches_per_task = (points.agg(F.max("number")).first()[0] or 0) + 1
    return points.withColumn(
        "patch", col("task") * patches_per_task + col("number")
    ).drop("task", "number")


def _split_into_patches(batches: Batches, k: int) -> Batches:
    capacity, patch_number = max(_LEAF_POINTS, k), 0
    for batch in batches:
        coords, bounds = _coordinates(batch, batch.schema.names[:-1]), np.full(
            batch.num_rows, np.inf
        )
        for patch in _kd_split(
            coords, np.arange(batch.num_rows), capacity * _PATCH_LEAVES
        ):
            for rows in _kd_split(coords, patch, capacity * _BOUNDING_LEAVES):
                if len(rows) >= k:
                    bounds[rows] = _knn_upper_bound(
                        sum((axis[rows, None] - axis[rows]) ** 2 for axis in coords), k
                    )
            extra_columns = {
                "bound": bounds[patch],
                "task": np.full(len(patch), TaskContext.get().partitionId()),
                "number": np.full(len(patch), patch_number),
            }
            patch_number += 1
            yield pa.record_batch(
                {
                    **dict(zip(batch.schema.names, batch.take(patch).columns)),
                    **extra_columns,
                }
            )


def _kd_split(coords: np.ndarray, rows: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Recursively split points at the median of their widest axis until no leaf exceeds ``capacity``."""
    if len(rows) <= capacity:
        return [rows]
    sorted_rows = rows[
        np.argsort(coords[np.ptp(coords[:, rows], axis=1).argmax(), rows])
    ]
    return [
        leaf
        for half in np.array_split(sorted_rows, 2)
        for leaf in _kd_split(coords, half, capacity)
    ]


def _find_candidate_patches(
    queries_df: DataFrame, points: DataFrame, space: Space
) -> DataFrame:
    """Pair each patch with the box of every ``other_patch`` within its largest query bound, bucketed by ``lane``."""
    per_axis = space.each
    box_aggs = [
        expr(sql)
        for sql in (*per_axis("min(x#) AS low#"), *per_axis("max(x#) AS high#"))
    ]
    parent_box_aggs = [
        expr(sql)
        for sql in (*per_axis("min(low#) AS low#"), *per_axis("max(high#) AS high#"))
    ]
    patches_df = materialize(points.groupBy("patch").agg(*box_aggs))
    query_boxes_df = materialize(
        queries_df.groupBy("patch").agg(F.max("bound").alias("reach"), *box_aggs)
    )
    patch_bits = max(patches_df.agg(F.max("patch")).first()[0] or 0, 1).bit_length()
    query_cols = query_boxes_df.columns
    min_sq_dist = space.squared_length(
        "greatest(0D, low# - other_high#, other_low# - high#)"
    )
    pairs_df = query_boxes_df.selectExpr(
        "*", f"shiftright(patch, {patch_bits}) AS other_patch"
    )
    for shift in reversed(range(0, patch_bits, _LEVEL_BITS)):
        boxes_df = patches_df.groupBy(shiftright("patch", shift).alias("patch")).agg(
            *parent_box_aggs
        )
        boxes_df = with_other_prefix(boxes_df).withColumn(
            "parent", shiftright("other_patch", _LEVEL_BITS)
        )
        pairs_df = lookup_join(
            pairs_df.selectExpr(*query_cols, "other_patch AS parent"),
            boxes_df,
            ["parent"],
            "inner",
        )
        pairs_df = pairs_df.filter(f"{min_sq_dist} <= reach")
    source_index = (
        row_number().over(Window.partitionBy("other_patch").orderBy("patch")) - 1
    )
    return materialize(
        pairs_df.drop(*query_cols[1:]).withColumn(
            "lane", F.floor(source_index / _PATCHES_PER_LANE)
        )
    )


def _sort_by_z_order(points: DataFrame, space: Space) -> DataFrame:
    """Sort points by Z-order (Morton code), interleaving coordinate bits one chunk at a time with a lookup table."""
    chunks = range(2**_CHUNK_BITS)
    morton_table = [
        sum((chunk >> bit & 1) << bit * space.dimensions for bit in range(_CHUNK_BITS))
        for chunk in chunks
    ]
    quantization_scale = double_sql(2.0 ** (_CHUNKS * _CHUNK_BITS - 1) / space.extent)
    quantized_df = points.selectExpr(
        "*",
        f"array({', '.join(f'{bits}L' for bits in morton_table)}) AS spread",
        *space.each(f"floor(x# * {quantization_scale}) AS tick#"),
    )
    key_exprs = [
        " | ".join(
            space.each(
                f"shiftleft(spread[shiftright(tick#, {chunk * _CHUNK_BITS}) & {chunks[-1]}], #)"
            )
        )
        for chunk in reversed(range(_CHUNKS))
    ]
    key_cols = [f"word{position}" for position in range(_CHUNKS)]
    keyed_df = quantized_df.selectExpr(
        *points.columns, *[f"{sql} AS {name}" for sql, name in zip(key_exprs, key_cols)]
    )
    return (
        keyed_df.repartitionByRange(*key_cols)
        .sortWithinPartitions(*key_cols)
        .drop(*key_cols)
    )
