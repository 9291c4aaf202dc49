"""Deterministic k-means clustering for 2D points.

A single k-means run often converges to a poor local optimum, and even seeded initialization depends
on partitioning. This implementation first aggregates the points into a fixed-size grid, runs many
restarts on that small summary, and then refines the best result on the full dataset in Spark.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# K-means has converged when no centroid moves by more than this fraction of the data's extent.
CONVERGENCE_TOLERANCE = 1e-3

Point = tuple[float, float]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def k_means(
    points: DataFrame,
    k: int,
    cells_per_side: int = 64,
    n_init: int = 32,
    max_passes: int = 50,
) -> list[Point]:
    """Return the sorted centroids of ``k`` non-empty clusters, at most one per distinct point.

    ``points`` must have two non-null numeric columns of moderate magnitude and is scanned several
    times. Raises ``ConvergenceError`` if k-means has not converged after ``max_passes`` iterations
    over the full dataset.
    """
    points = points.toDF("x", "y")
    k = points.distinct().limit(k).count()
    if k == 0:
        return []
    extent = (
        points.agg(F.greatest(*(F.max(axis) - F.min(axis) for axis in "xy"))).first()[0]
        or 1.0
    )
    cell = F.struct(*(F.floor(F.col(axis) / extent * cells_per_side) for axis in "xy"))
    centroids = _fit_with_restarts(_group_means(points, cell), k, n_init, max_passes)

    for _ in range(max_passes):
        means = [
            (x, y)
            for x, y, _ in _group_means(points, nearest_centroid("x", "y", centroids))
        ]
        if len(means) < k:
            means.append(_farthest_point(points, means))
        elif (
            np.abs(np.subtract(means, centroids)).max()
            <= CONVERGENCE_TOLERANCE * extent
        ):
            return centroids
        centroids = sorted(means)
    raise ConvergenceError(
        f"The {k} centres have not settled after {max_passes} passes"
    )


def nearest_centroid(x: str, y: str, centroids: Sequence[Point]) -> Column:
    """Return the zero-based index of the nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(x, y, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def exact_mean(column: str) -> Column:
    """Average a column using decimal arithmetic so the result is independent of row order."""
    return F.avg(F.col(column).cast("decimal(28,18)")).cast("double")


def _squared_distances(x: str, y: str, centroids: Sequence[Point]) -> Column:
    distances = [(F.col(x) - cx) ** 2 + (F.col(y) - cy) ** 2 for cx, cy in centroids]
    return F.array(*distances).cast("array<double>")


def _group_means(
    points: DataFrame, group_key: Column
) -> list[tuple[float, float, int]]:
    """Collect each group's mean and size, sorted by key. The number of groups must be bounded."""
    aggregations = [exact_mean("x"), exact_mean("y"), F.count("*")]
    groups = points.groupBy(group_key.alias("group")).agg(*aggregations)
    return [(x, y, size) for _, x, y, size in sorted(groups.collect())]


def _farthest_point(points: DataFrame, centroids: Sequence[Point]) -> Point:
    distance = F.array_min(_squared_distances("x", "y", centroids))
    return tuple(points.orderBy(distance.desc(), "x", "y").first())


def _fit_with_restarts(
    cells: Sequence[tuple[float, float, int]], k: int, n_init: int, max_passes: int
) -> list[Point]:
    """Return the centroids of the lowest-cost weighted k-means++ run on non-empty grid cells."""
    coords = np.array(cells)[:, :2]
    weights = np.array(cells)[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(max_passes):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            means = member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    runs = (fit_once() for _ in range(n_init))
    best = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return sorted(map(tuple, best.tolist()))
