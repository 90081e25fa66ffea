"""Brute-force, in-memory reference implementations for verifying the distributed algorithms."""

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.sqrt(((points[:, None] - other_points[None]) ** 2).sum(axis=2))


def min_max_scale(values: np.ndarray) -> np.ndarray:
    """Min-max scale each column using its finite values. Non-finite values become NaN."""
    finite = np.where(np.isfinite(values), values, np.nan)
    col_min = np.nanmin(finite, axis=0)
    col_max = np.nanmax(finite, axis=0)
    return (finite - col_min) / np.where(col_max > col_min, col_max - col_min, 1)


def dbscan(
    points: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run DBSCAN in row order and return each point's cluster label and core-point flag."""
    is_neighbor = pairwise_distances(points, points) <= eps + 1e-12
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for seed_index in np.flatnonzero(is_core):
        if labels[seed_index] == -1:
            cluster_id = labels.max() + 1
            frontier = [seed_index]
            while len(frontier):
                reached = is_neighbor[frontier].any(axis=0) & (labels == -1)
                labels[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def best_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest within-cluster sum of squares across randomly initialized runs of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(100):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(labels)
                ]
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)
