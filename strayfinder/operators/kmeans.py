"""K-means with restarts that produces the same centroids regardless of partitioning.

Initialization uses k-means|| (Bahmani et al., 2012): a few passes sample candidate centroids from all rows by key
hash, and each restart selects its initial centroids from them. Each Lloyd iteration is then a single aggregation
over all rows that updates every restart at once. Only centroids and sums leave the executors. MLlib's ``KMeans``
does not support restarts, and its result depends on the partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from strayfinder.functions.columns import quoted, require_columns
from strayfinder.functions.numbers import double_sql, finite_double_sql
from strayfinder.operators.measures import column_moments
from strayfinder.operators.splitting import SEED
from strayfinder.session import add_library_to_worker_path
from strayfinder.sources.scratch import create_literal_df, materialize
from strayfinder.sources.versions import read_table, write_table

RESTARTS = 10
MAX_ITERATIONS = 300

# Each seeding pass samples OVERSAMPLING * k candidate centroids.
SEEDING_PASSES = 2
OVERSAMPLING = 16

# Convergence threshold for a run's total squared centroid shift, relative to the mean feature variance.
TOLERANCE = 1e-4

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class KMeans:
    """A fitted k-means model. ``centres`` holds the centroids over the feature ``columns``, indexed from 0."""

    columns: Sequence[str]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        columns: Sequence[str],
        k: int,
        seed: int = SEED,
        restarts: int = RESTARTS,
    ) -> "KMeans":
        """Fit ``k`` centroids to the rows with no missing features. Without such rows, the model has no centroids.

        ``key_col`` uniquely identifies a row. All restarts iterate until the one with the lowest cost over all rows
        converges. Its centroids are sorted by their coordinates to assign cluster IDs.
        """
        require_columns(df, [key_col, *columns])
        add_library_to_worker_path(df.sparkSession)
        feature_names = [f"x{i}" for i in range(len(columns))]
        feature_exprs = [
            f"{finite_double_sql(column)} AS {name}"
            for column, name in zip(columns, feature_names)
        ]
        points_df = materialize(
            df.selectExpr(
                f"xxhash64({seed}L, {quoted(key_col)}) AS hash", *feature_exprs
            ).dropna()
        )

        moments = list(column_moments(points_df, feature_names).values())
        if not moments[0].n:
            return cls(list(columns), [])
        convergence_tol = TOLERANCE * np.mean(
            [stats.population_std**2 for stats in moments]
        )
        candidates = np.array([[stats.mean for stats in moments]])
        for iteration in range(SEEDING_PASSES):
            candidates = np.vstack(
                [
                    candidates,
                    _sample_by_squared_distance(
                        points_df, candidates, OVERSAMPLING * k, iteration
                    ),
                ]
            )
        [weights], [candidates], _ = _lloyd_step(points_df, candidates[None])
        rng = np.random.default_rng(seed)
        run_centroids = np.array(
            [
                _pick_seeds(candidates, weights, k, rng, convergence_tol)
                for _ in range(restarts)
            ]
        )

        for iteration in range(SEEDING_PASSES, SEEDING_PASSES + MAX_ITERATIONS):
            sizes, new_centroids, costs = _lloyd_step(points_df, run_centroids)
            best = int(np.argmax(costs <= costs.min() * (1 + 1e-9)))
            if not sizes[best].all() and costs[best] > moments[
                0
            ].n * _rounding_tolerance(run_centroids[best]):
                new_centroids[best, sizes[best].argmin()] = _sample_by_squared_distance(
                    points_df, run_centroids[best], 1, iteration
                )[0]
            elif (
                (new_centroids[best] - run_centroids[best]) ** 2
            ).sum() <= convergence_tol + _rounding_tolerance(run_centroids[best]):
                break
            run_centroids = new_centroids
        return cls(list(columns), sorted(run_centroids[best].tolist()))

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "KMeans":
        """Load a model written by ``save``."""
        model_df = read_table(spark, table)
        return cls(
            model_df.columns[1:], [list(row[1:]) for row in sorted(model_df.collect())]
        )

    def save(self, spark: SparkSession, table: str) -> None:
        """Write the model to a table with one row per centroid."""
        schema = ", ".join(
            ["cluster_id INT", *[f"{quoted(name)} DOUBLE" for name in self.columns]]
        )
        rows = [
            (cluster_id, *centroid) for cluster_id, centroid in enumerate(self.centres)
        ]
        write_table(create_literal_df(spark, rows, schema).coalesce(1), table)

    def nearest(self) -> Column:
        """Return the cluster ID of each row's nearest centroid, or null if a feature is missing."""
        if not self.centres:
            return lit(None).cast("int")
        distances = f"array({', '.join(map(self._squared_distance_sql, self.centres))})"
        return expr(f"int(array_position({distances}, array_min({distances})) - 1)")

    def centre_of(self, cluster_id: Column) -> Column:
        """Return the centroid coordinates for the given cluster ID."""
        centroids_sql = ", ".join(
            f"array({', '.join(map(double_sql, centroid))})"
            for centroid in self.centres
        )
        return get(
            expr(f"CAST(array({centroids_sql}) AS ARRAY<ARRAY<DOUBLE>>)"), cluster_id
        )

    def _squared_distance_sql(self, centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({finite_double_sql(name)} - {double_sql(coord)}, 2)"
            for name, coord in zip(self.columns, centroid)
        )


def _squared_distances(
    features: Sequence[np.ndarray], centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (centroids, points), given the points as one array per feature."""
    return sum(
        (feature - coordinates[:, None]) ** 2
        for feature, coordinates in zip(features, centroids.T)
    )


def _sample_by_squared_distance(
    points_df: DataFrame, centroids: np.ndarray, num_samples: int, iteration: int
) -> np.ndarray:
    """Sample rows without replacement, weighted by squared distance to the nearest centroid."""

    def add_sampling_weights(batches: Batches) -> Batches:
        for batch in batches:
            features = [column.to_numpy() for column in batch.columns[1:]]
            yield batch.append_column(
                "pull", pa.array(_squared_distances(features, centroids).min(axis=0))
            )

    weighted_df = points_df.mapInArrow(
        add_sampling_weights, f"{points_df.schema.toDDL()}, pull DOUBLE"
    ).filter("pull > 0")
    sampling_key = expr(
        f"-ln((shiftrightunsigned(xxhash64(hash, {iteration}), 11) + 1) / pow(2, 53)) / pull"
    )
    samples = (
        weighted_df.orderBy(sampling_key, "hash")
        .limit(num_samples)
        .select(*points_df.columns[1:])
        .collect()
    )
    return np.array(samples).reshape(-1, centroids.shape[1])


def _lloyd_step(
    points_df: DataFrame, run_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Perform one Lloyd iteration for all runs, returning each run's cluster sizes, updated centroids and cost."""
    k = run_centroids.shape[1]
    sum_cols = ["size", "cost", *points_df.columns[1:]]

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            features, sums = [column.to_numpy() for column in batch.columns[1:]], []
            for sq_distances in (
                _squared_distances(features, centroids) for centroids in run_centroids
            ):
                labels = sq_distances.argmin(axis=0)
                sums.append(
                    [
                        np.bincount(labels, values, k)
                        for values in (None, sq_distances.min(axis=0), *features)
                    ]
                )
            yield pa.record_batch(
                [np.arange(len(run_centroids) * k), *np.hstack(sums)],
                names=["centre", *sum_cols],
            )

    partial_sums_df = points_df.mapInArrow(
        compute_partial_sums,
        ", ".join(["centre BIGINT", *[f"{name} DOUBLE" for name in sum_cols]]),
    )
    totals = np.array(
        sorted(partial_sums_df.groupBy("centre").sum(*sum_cols).collect())
    ).reshape(len(run_centroids), k, -1)
    sizes = totals[:, :, [1]]
    means = np.divide(
        totals[:, :, 3:], sizes, out=run_centroids.copy(), where=sizes > 0
    )
    return sizes[:, :, 0], means, totals[:, :, 2].sum(axis=1)


def _pick_seeds(
    candidates: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    convergence_tol: float,
) -> np.ndarray:
    """Reduce the candidates to ``k`` initial centroids with k-means++, weighting each by its assigned row count."""
    features = np.ascontiguousarray(candidates.T)
    centroids = candidates[[rng.choice(len(weights), p=weights / weights.sum())]]
    while len(centroids) < k:
        scores = weights * _squared_distances(features, centroids).min(axis=0)
        scores = scores if scores.any() else weights
        centroids = np.vstack(
            [centroids, candidates[rng.choice(len(scores), p=scores / scores.sum())]]
        )

    for _ in range(MAX_ITERATIONS):
        labels = _squared_distances(features, centroids).argmin(axis=0)
        cluster_weights = np.bincount(labels, weights, k)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, weights * feature, k) for feature in features]
        )
        prev_centroids = centroids
        centroids = np.divide(
            sums, cluster_weights, out=centroids.copy(), where=cluster_weights > 0
        )
        if ((centroids - prev_centroids) ** 2).sum() <= convergence_tol:
            break
    return centroids


def _rounding_tolerance(centroids: np.ndarray) -> float:
    """Return the squared distance that floating-point error can introduce between identical points and their mean."""
    return float((centroids**2).sum(axis=1).max()) * 1e-24
