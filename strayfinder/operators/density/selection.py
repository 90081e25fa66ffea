"""Hyperparameter selection for DBSCAN's ``eps`` and ``min_samples``.

A radius that is too small labels the edge of a cluster as noise, but those points join the cluster at a slightly
larger radius, whereas true outliers remain noise. Each setting is therefore scored by its *persistence*: the fraction
of its noise points that remain noise at the next larger radius. The noise set only shrinks as the radius grows, so
noise counts are enough to compute this.

The counts come from a nearest-neighbour search. A point stops being noise at its minimum reachability distance, the
smallest radius at which it is in range of a core point, so all parameter combinations can be evaluated at once.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from strayfinder.operators.density.grid import DbscanParams, Space
from strayfinder.operators.density.neighbours import min_reachability_distances

# Candidate radii as fractions of the space's extent: a geometric sequence from 0.001 to 0.71 with a ratio of about 1.4.
RADII = tuple(float(f"{2 ** (-step / 2):.2g}") for step in range(20, 0, -1))
MIN_SAMPLES = (5, 10, 20)

# Outliers are rare by definition, so a setting with a higher noise fraction than this has missed the clusters.
MAX_NOISE_SHARE = 0.1


class Candidate(NamedTuple):
    """An evaluated setting with its ``noise`` count, ``persistent`` noise count and resulting ``score``."""

    eps: float
    min_samples: int
    points: int
    noise: int
    persistent: int
    score: float


def score_settings(
    df: DataFrame,
    space: Space,
    radii: Sequence[float] = (),
    min_samples: Sequence[int] = MIN_SAMPLES,
) -> list[Candidate]:
    """Score every combination of ``radii`` and ``min_samples``.

    The largest radius is only used to score the previous one. ``radii`` defaults to ``RADII`` scaled by the
    space's extent, regardless of table size.
    """
    radii = sorted(set(radii or [fraction * space.extent for fraction in RADII]))
    if len(radii) < 2:
        raise ValueError("name at least two different radii")
    param_grid = [DbscanParams(eps, count) for count in min_samples for eps in radii]
    is_noise = [
        col(f"absorbed_{params.min_samples}") > params.radius for params in param_grid
    ]
    count_aggs = [
        coalesce(F.sum(when(condition, col("copies"))), lit(0))
        for condition in (lit(True), *is_noise)
    ]
    reachability_df = min_reachability_distances(
        df, space, set(min_samples), floor=min(params.radius for params in param_grid)
    )
    num_points, *counts = reachability_df.agg(*count_aggs).first()
    noise_counts = dict(zip(param_grid, counts))

    candidates = []
    for count in min_samples:
        for eps, next_eps in zip(radii, radii[1:]):
            noise = noise_counts[DbscanParams(eps, count)]
            persistent = noise_counts[DbscanParams(next_eps, count)]
            candidates.append(
                Candidate(
                    eps,
                    count,
                    num_points,
                    noise,
                    persistent,
                    _wilson_lower_bound(persistent, noise),
                )
            )
    return candidates


def select_best_candidate(
    candidates: Sequence[Candidate], max_noise_share: float = MAX_NOISE_SHARE
) -> Candidate:
    """Return the top-scoring candidate within ``max_noise_share``, falling back to the one with the least noise."""
    eligible = [
        candidate
        for candidate in candidates
        if candidate.noise <= max_noise_share * candidate.points
    ]
    if not eligible:
        return min(candidates, key=lambda candidate: (candidate.noise, candidate.eps))
    return min(
        eligible,
        key=lambda candidate: (
            -candidate.score,
            candidate.noise - candidate.persistent,
            candidate.eps,
        ),
    )


def _wilson_lower_bound(successes: int, trials: int, z: float = 1.96) -> float:
    """Return the lower bound of the Wilson score interval, so that small samples cannot score highly by chance."""
    if not successes:
        return 0.0
    return (
        successes
        + z * z / 2
        - z * math.sqrt(successes * (trials - successes) / trials + z * z / 4)
    ) / (trials + z * z)
