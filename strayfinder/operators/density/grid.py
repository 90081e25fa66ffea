"""Spatial grid index with cells small enough that all points in a cell are neighbours (Gan and Tao, 2015).

A point has coordinate columns ``x0``, ``x1`` and so on. Its ``cell`` ID bit-packs the setting index and one cell
index per axis, so multiple settings can share a query plan without their join keys colliding. A bounding box
summarizes a set of points by their ``weight`` (count), the corners ``low0``... and ``high0``..., and the coordinates
of one representative point. In a pair of points or boxes, the right-hand columns are prefixed with ``other_``.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.functions.numbers import double_sql, is_finite_sql
from strayfinder.operators.joins import salted_join
from strayfinder.operators.measures import column_moments
from strayfinder.operators.scaling import ScaleParams, Scaler
from strayfinder.sources.sizes import is_broadcastable

# Added to eps so that points exactly eps apart remain neighbours despite floating-point error.
RADIUS_TOLERANCE = 1e-12

# The number of neighbouring cells grows exponentially with the number of features.
MAX_FEATURES = 6

# Shrink cells by this fraction of their maximum size to absorb rounding error in indexes of up to 30 bits.
_MARGIN = 1e-6
_MAX_INDEX_BITS = 30

# Minimum and maximum distance between two bounding boxes along one axis.
_MIN_AXIS_DISTANCE_SQL = "greatest(0D, low# - other_high#, other_low# - high#)"
_MAX_AXIS_DISTANCE_SQL = "greatest(high# - other_low#, other_high# - low#)"


@dataclass(frozen=True)
class DbscanParams:
    """DBSCAN parameters.

    A core point has at least ``min_samples`` points, including itself, within Euclidean distance ``eps``.
    With ``slack``, points up to ``eps * (1 + slack)`` apart may also count as neighbours when that saves
    computation. The approximate result lies between the exact results for the two radii.
    """

    eps: float = 0.1
    min_samples: int = 20
    slack: float = 0.0

    def __post_init__(self):
        if not (self.eps > 0 and self.min_samples >= 1 and self.slack >= 0):
            raise ValueError(
                "eps and min_samples must be positive, and slack must not be negative"
            )

    @property
    def radius(self) -> float:
        """The distance within which points are always neighbours."""
        return self.eps + RADIUS_TOLERANCE

    @property
    def outer_radius(self) -> float:
        """The distance beyond which points are never neighbours."""
        return max(self.radius, self.eps * (1 + self.slack))


@dataclass(frozen=True)
class Space:
    """A feature space that maps feature columns to coordinates in the range ``[0, extent]``."""

    scaler: Scaler
    extent: float = 1.0

    def __post_init__(self):
        if not 1 <= self.dimensions <= MAX_FEATURES:
            raise ValueError(f"density methods take 1 to {MAX_FEATURES} features")

    @classmethod
    def unit_cube(cls, df: DataFrame, features: Sequence[str]) -> "Space":
        """Create a space that min-max scales each feature so that all have equal weight."""
        return cls(Scaler.fit(df, features))

    @classmethod
    def own_units(cls, df: DataFrame, features: Sequence[str]) -> "Space":
        """Create a space that measures distances in the features' original units."""
        moments = column_moments(df, features)
        scaler = Scaler(
            {name: ScaleParams(stats.low, 1.0) for name, stats in moments.items()}
        )
        return cls(
            scaler,
            max(
                (stats.high - stats.low for stats in moments.values() if stats.varies),
                default=1.0,
            ),
        )

    @property
    def dimensions(self) -> int:
        """The number of features."""
        return len(self.scaler.scales)

    @property
    def is_point_sql(self) -> str:
        """A SQL predicate that checks whether every feature has a finite value."""
        return " AND ".join(
            is_finite_sql(f"double({quoted(name)})") for name in self.scaler.scales
        )

    def coordinates_sql(self) -> list[str]:
        """Return SQL expressions for the coordinates of a row with no missing features."""
        return [
            scale.sql(f"double({quoted(name)})")
            for name, scale in self.scaler.scales.items()
        ]

    def each(self, template: str) -> list[str]:
        """Expand a column name or SQL template for each axis, replacing ``#`` with the axis index."""
        return [template.replace("#", str(axis)) for axis in range(self.dimensions)]

    def squared_length(self, component: str) -> str:
        """Return SQL for the squared norm of a vector, given a template for its components."""
        return " + ".join(self.each(f"pow({component}, 2)"))


class Grid:
    """A grid index over a feature space for one or more DBSCAN settings, indexed from 0.

    ``fan_out`` is the maximum number of blocks that ``nearby`` searches per bounding box.
    """

    def __init__(self, space: Space, settings: Sequence[DbscanParams]):
        if not settings:
            raise ValueError("name at least one setting")
        self.space = space
        self.settings = list(settings)
        self.fan_out = 3**space.dimensions
        self._cells_per_radius = math.sqrt(space.dimensions) / (1 - _MARGIN)
        # Pad each side with two blocks to fit points just outside the space and their adjacent blocks.
        self._block_width = math.ceil(self._cells_per_radius)
        self._first_index = 2 * self._block_width
        max_cells_per_axis = max(
            math.ceil(space.extent / self._side(params)) for params in settings
        )
        self._bits = (max_cells_per_axis + 2 * self._first_index).bit_length()
        if (
            self._bits > _MAX_INDEX_BITS
            or self._bits * space.dimensions + (len(settings) - 1).bit_length() > 63
        ):
            raise ValueError("eps is too small beside the range of the features")

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row per setting, adding ``_setting``, the coordinates ``_x0``... and ``_cell``.

        The cell ID is -1 if the row has a missing feature or lies more than one radius outside the space.
        """
        space = self.space
        require_columns(df, space.scaler.scales)
        setting_index_sql = (
            "0"
            if len(self.settings) == 1
            else f"explode(sequence(0, {len(self.settings) - 1}))"
        )
        coordinates = [
            f"{sql} AS _x{axis}" for axis, sql in enumerate(space.coordinates_sql())
        ]
        max_offset = self._per_setting(
            "_setting",
            lambda params: space.extent / 2 + params.radius * (1 + _MARGIN / 2),
        )
        in_bounds = " AND ".join(
            space.each(f"abs(_x# - {double_sql(space.extent / 2)}) <= {max_offset}")
        )
        cells_per_unit = self._per_setting("_setting", self._cells_per_unit)
        indexes = space.each(f"floor(_x# * {cells_per_unit} + {self._first_index})")
        points_df = df.selectExpr("*", *coordinates, f"{setting_index_sql} AS _setting")
        return points_df.selectExpr(
            "*",
            f"coalesce(if({in_bounds}, {self._pack('_setting', indexes)}, NULL), -1) AS _cell",
        )

    def subcell(self, depth: int) -> Column:
        """Return a hash ID for the point's subcell after bisecting every axis ``depth`` times."""
        subcells_per_unit = self._per_cell(
            lambda params: self._cells_per_unit(params) * 2**depth
        )
        return expr(
            f"xxhash64({', '.join(self.space.each(f'floor(x# * {subcells_per_unit})'))})"
        )

    def boxes(
        self, points_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate each group of points into a bounding box, along with any ``extra_aggs``."""
        per_axis = self.space.each
        representative = per_axis(
            f"min_by(x#, xxhash64({', '.join(per_axis('x#'))})) AS x#"
        )
        box_aggs = [
            "count(*) AS weight",
            *per_axis("min(x#) AS low#"),
            *per_axis("max(x#) AS high#"),
            *representative,
        ]
        return points_df.groupBy(*group_cols).agg(*map(expr, box_aggs), *extra_aggs)

    def as_boxes(self, points_df: DataFrame) -> DataFrame:
        """Convert each point to a single-point bounding box."""
        return points_df.selectExpr(
            "*", *self.space.each("x# AS low#"), *self.space.each("x# AS high#")
        )

    def nearby(self, boxes_df: DataFrame, cells_df: DataFrame) -> DataFrame:
        """Join each box in ``boxes_df`` to the boxes in ``cells_df`` that are within the radius.

        Cells are grouped into fixed-size blocks at least one radius wide, which makes this an equi-join on
        adjacent blocks. Each pair retains the ``block`` of its left-hand box.
        """
        # One side is exploded over adjacent blocks. The optimizer does not account for that fan-out, so choose the
        # join strategy explicitly: explode on the fly against a broadcast table, or explode the smaller side.
        if is_broadcastable(cells_df):
            left_df = self._around(self._in_block(boxes_df))
            right_df = with_other_prefix(self._in_block(cells_df))
            pairs_df = left_df.join(
                broadcast(right_df), expr("near_block = other_block")
            ).drop("near_block")
        else:
            right_df = with_other_prefix(
                self._around(self._in_block(cells_df))
            ).withColumnRenamed("other_near_block", "block")
            pairs_df = salted_join(
                self._in_block(boxes_df), right_df, ["block"], "inner"
            )
        return pairs_df.filter(~self.apart()).drop("other_block")

    def setting_number(self) -> Column:
        """Return the setting index encoded in ``cell``."""
        return expr(self._setting_of_cell)

    def enough(self, count_sql: str) -> Column:
        """Check whether a neighbour count meets ``min_samples`` for the setting encoded in ``cell``."""
        return expr(
            f"{count_sql} >= {self._per_cell(lambda params: params.min_samples)}"
        )

    def neighbours(self) -> Column:
        """Check whether two points are within the radius of each other."""
        return self._within("x# - other_x#", lambda params: params.radius)

    def touching(self) -> Column:
        """Check whether two boxes are guaranteed to have a pair of points within the outer radius.

        This holds if their representative points are in range. It also holds if two opposing faces are entirely
        in range, because every face of a bounding box contains a point.
        """
        face_gap = "least(abs(low# - other_high#), abs(other_low# - high#))"
        reductions = ", ".join(
            self.space.each(f"pow({_MAX_AXIS_DISTANCE_SQL}, 2) - pow({face_gap}, 2)")
        )
        face_sq_dist = f"{self.space.squared_length(_MAX_AXIS_DISTANCE_SQL)} - greatest(0D, {reductions})"
        point_sq_dist = self.space.squared_length("x# - other_x#")
        return expr(
            f"least({point_sq_dist}, {face_sq_dist}) <= {self._per_cell(lambda params: params.outer_radius**2)}"
        )

    def apart(self) -> Column:
        """Check whether the minimum distance between two boxes exceeds the radius."""
        return ~self._within(_MIN_AXIS_DISTANCE_SQL, lambda params: params.radius)

    def covered(self) -> Column:
        """Check whether every point in one box is within the outer radius of every point in the other."""
        return self._within(_MAX_AXIS_DISTANCE_SQL, lambda params: params.outer_radius)

    @property
    def _setting_of_cell(self) -> str:
        return f"shiftright(cell, {self._bits * self.space.dimensions})"

    def _in_block(self, df: DataFrame) -> DataFrame:
        indexes = self.space.each(
            f"(shiftright(cell, # * {self._bits}) & {2**self._bits - 1}) div {self._block_width}"
        )
        return mark_non_nullable(
            df.selectExpr("*", f"{self._pack(self._setting_of_cell, indexes)} AS block")
        )

    def _around(self, boxes_df: DataFrame) -> DataFrame:
        """Explode each box into one row per ``near_block``: its own block and adjacent blocks within the radius."""
        per_axis = self.space.each
        width = self._block_width
        per_unit = self._per_cell(self._cells_per_unit)
        boundary_dists_df = boxes_df.selectExpr(
            "*",
            *per_axis(
                f"(low# * {per_unit} + {self._first_index}) % {width} / {per_unit} AS to_lower#"
            ),
            *per_axis(
                f"({width} - (high# * {per_unit} + {self._first_index}) % {width}) / {per_unit} AS to_upper#"
            ),
        )
        steps = [
            f"{sum(step << axis * self._bits for axis, step in enumerate(direction))}L"
            for direction in product((0, 1, 2), repeat=self.space.dimensions)
        ]
        # Each bit field of a step is 0 for the previous block, 1 for the current block and 2 for the next block.
        gap = f"CASE shiftright(step, # * {self._bits}) & 3 WHEN 0 THEN to_lower# WHEN 2 THEN to_upper# ELSE 0D END"
        centre_step = steps[len(steps) // 2]
        return (
            mark_non_nullable(boundary_dists_df)
            .selectExpr("*", f"explode(array({', '.join(steps)})) AS step")
            .filter(self._within(gap, lambda params: params.radius * (1 + _MARGIN)))
            .selectExpr(
                *boxes_df.columns, f"block + step - {centre_step} AS near_block"
            )
        )

    def _pack(self, setting_index_sql: str, indexes: Iterable[str]) -> str:
        fields = [*indexes, f"bigint({setting_index_sql})"]
        return " | ".join(
            f"shiftleft({field}, {position * self._bits})"
            for position, field in enumerate(fields)
        )

    def _within(
        self, component: str, get_radius: Callable[[DbscanParams], float]
    ) -> Column:
        return expr(
            f"{self.space.squared_length(component)} <= {self._per_cell(lambda params: get_radius(params) ** 2)}"
        )

    def _side(self, params: DbscanParams) -> float:
        return params.outer_radius / self._cells_per_radius

    def _cells_per_unit(self, params: DbscanParams) -> float:
        return 1 / self._side(params)

    def _per_cell(self, get_value: Callable[[DbscanParams], float]) -> str:
        return self._per_setting(self._setting_of_cell, get_value)

    def _per_setting(
        self, setting_index_sql: str, get_value: Callable[[DbscanParams], float]
    ) -> str:
        values = [double_sql(get_value(params)) for params in self.settings]
        return (
            values[0]
            if len(set(values)) == 1
            else f"get(array({', '.join(values)}), int({setting_index_sql}))"
        )


def mark_non_nullable(df: DataFrame) -> DataFrame:
    """Mark all columns except ``key`` as non-nullable, so null checks do not dominate the generated distance code."""
    return df.selectExpr(
        *[
            name if name == "key" else f"coalesce({name}, 0) AS {name}"
            for name in df.columns
        ]
    )


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column with ``other_`` for use as the right-hand side of a pair."""
    return df.toDF(*[f"other_{name}" for name in df.columns])


def with_grid_column_names(df: DataFrame) -> DataFrame:
    """Prefix every column with an underscore to match the columns added by ``Grid.place``."""
    return df.toDF(*[f"_{name}" for name in df.columns])
