"""Deterministic k-means.

MLlib's initial centroids depend on partitioning, and it runs only one initialization. This implementation compares
several initializations on a summary of all rows: the count and mean per cell of a fixed grid. Lloyd's algorithm then
runs on the full data from the best one, with one aggregation per iteration, until the centroids converge.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.storage.sizes import SizedFrame

# Maximum cell count and extent of the grid from the origin. Out-of-range points fall into the outermost cells.
_GRID_CELLS = 2**16
_GRID_EXTENT = 3.0

_RANDOM_STARTS = 8

# Converged when no centroid moves by more than this fraction of the distance between the closest two.
_CONVERGENCE_TOLERANCE = 0.005

# Coordinates and centroids are rounded to this many decimals so summation order does not affect them.
_DECIMALS = 9


class ConvergenceError(RuntimeError):
    """Raised when the centroids do not converge within the iteration limit."""


def assign_clusters(
    rows: SizedFrame, features: Sequence[Column], k: int, max_iterations: int = 2000
) -> DataFrame:
    """Add a zero-based `cluster` column. `features` should be roughly zero-centred with unit scale."""
    feature_cols = [f"_axis_{i}" for i in range(len(features))]
    scale = 10.0**_DECIMALS
    points_df = rows.frame.withColumns(
        {
            name: F.rint(value * scale) / scale
            for name, value in zip(feature_cols, features)
        }
    )
    if not rows.rows:
        return rows.frame.withColumn("cluster", F.lit(0))

    centroids = _choose_initial_centroids(
        *_aggregate_to_grid(points_df, feature_cols), k
    )
    for _ in range(max_iterations):
        new_centroids = _reseed_empty_clusters(
            points_df,
            feature_cols,
            _compute_cluster_means(points_df, feature_cols, centroids),
            k,
        )
        if new_centroids.shape == centroids.shape and _has_converged(
            centroids, new_centroids
        ):
            return _with_nearest_centroid(points_df, feature_cols, centroids).select(
                *rows.frame.columns, "cluster"
            )
        centroids = new_centroids
    raise ConvergenceError(f"k-means has not settled after {max_iterations} iterations")


def _aggregate_to_grid(
    points_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each non-empty grid cell."""
    num_buckets = int(_GRID_CELLS ** (1 / len(feature_cols)))
    buckets = (
        F.width_bucket(name, F.lit(-_GRID_EXTENT), F.lit(_GRID_EXTENT), num_buckets)
        for name in feature_cols
    )
    grouped = points_df.groupBy(
        *(
            F.least(F.greatest(bucket, F.lit(1)), F.lit(num_buckets))
            for bucket in buckets
        )
    )
    summary = np.array(
        sorted(grouped.agg(*map(F.avg, feature_cols), F.count("*")).collect()),
        dtype=float,
    )
    return summary[:, len(feature_cols) : -1].round(_DECIMALS), summary[:, -1]


def _with_nearest_centroid(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the `cluster` of the nearest centroid and the squared `_distance` to it."""
    distances = (
        " + ".join(
            f"pow({name} - ({json.dumps(value)}D), 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    )
    return (
        points_df.withColumn("_distances", F.array(*map(F.expr, distances)))
        .withColumn("_distance", F.array_min("_distances"))
        .withColumn(
            "cluster", F.expr("CAST(array_position(_distances, _distance) - 1 AS int)")
        )
    )


def _compute_cluster_means(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Return the mean of each non-empty cluster."""
    means = (
        _with_nearest_centroid(points_df, feature_cols, centroids)
        .groupBy("cluster")
        .avg(*feature_cols)
        .collect()
    )
    return np.array([row[1:] for row in sorted(means)]).round(_DECIMALS)


def _reseed_empty_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Replace missing centroids with the points farthest from the existing ones, while distinct points remain."""
    while len(centroids) < k:
        candidates = _with_nearest_centroid(points_df, feature_cols, centroids).where(
            "_distance > 0"
        )
        farthest = (
            candidates.orderBy(F.desc("_distance"), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest is None:
            break
        centroids = np.vstack([centroids, list(farthest)])
    return centroids


def _has_converged(centroids: np.ndarray, new_centroids: np.ndarray) -> bool:
    pairwise_distances = _squared_distances(centroids, centroids)[
        np.triu_indices(len(centroids), 1)
    ]
    return ((new_centroids - centroids) ** 2).sum(
        axis=1
    ).max() <= _CONVERGENCE_TOLERANCE**2 * pairwise_distances.min(initial=np.inf)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _choose_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    _, centroids = min(
        (
            _fit(points, weights, initial)
            for initial in _generate_initial_centroids(points, weights, k)
        ),
        key=itemgetter(0),
    )
    return centroids[np.lexsort(centroids.T[::-1])].round(_DECIMALS)


def _generate_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield centroids of quantile bins along each axis (a baseline to beat), then k-means++ initializations."""
    for values in points.T:
        order = np.argsort(values, kind="stable")
        bins = (np.cumsum(weights[order]) - weights[order] / 2) * k // weights.sum()
        yield _weighted_centroids(points[order], weights[order], bins)
    rng = np.random.default_rng(0)
    for _ in range(_RANDOM_STARTS):
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * _squared_distances(points, centroids).min(
                axis=1
            )
        yield centroids


def _weighted_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            np.average(points[labels == label], 0, weights[labels == label])
            for label in np.unique(labels)
        ]
    )


def _fit(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm while the weighted sum of squared distances decreases. Return it and the centroids."""
    best_cost = np.inf
    while (
        cost := weights
        @ (distances := _squared_distances(points, centroids)).min(axis=1)
    ) < best_cost:
        best_cost = cost
        centroids = _weighted_centroids(points, weights, distances.argmin(axis=1))
    return best_cost, centroids
