"""K-means clustering of companies into peer groups by the size and spread of their expenses.

Spark first counts the companies in each cell of a grid, and the initial centroids are fitted to
that bounded summary. They are close enough to the final result that k-means over all companies
usually converges in two passes. The algorithm is deterministic, so the clusters do not depend on
how the rows are partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from trimestra.functions.measures import unrounded_mean
from trimestra.storage import materialize

GRID_SIZE = 128
MAX_ITERATIONS = 300
# K-means has converged once at most this fraction of companies is closer to another cluster's mean.
REASSIGNMENT_TOLERANCE = 0.01

_AXIS_FEATURES = {"x": "log_size", "y": "log_spread"}


def _build_company_profiles(expenses: DataFrame) -> DataFrame:
    spread_expr = (
        "ln(double(max(valor_despesas) * 100) / double(min(valor_despesas) * 100))"
    )
    return (
        expenses.filter(col("valor_despesas") > 0)
        .groupBy("registro_ans")
        .agg(
            log(unrounded_mean(col("valor_despesas"))).alias("log_size"),
            expr(f"{spread_expr} AS log_spread"),
            expr("count(*) >= 2 AS has_spread"),
        )
        .filter("has_spread")
        .drop("has_spread")
    )


def _standardise_profiles(profiles: DataFrame) -> tuple[DataFrame, list[float]]:
    """Add ``x`` and ``y``, in standard deviations above the minimum, and return their ranges."""
    feature_stats = (
        array(F.min(name), F.max(name), stddev_pop(name))
        for name in _AXIS_FEATURES.values()
    )
    scaled_columns, axis_ranges = {}, []
    for (axis, name), stats in zip(
        _AXIS_FEATURES.items(), profiles.select(*feature_stats).first()
    ):
        low, high, stddev = (value or 0.0 for value in stats)
        # Round to nine significant digits to remove noise from floating-point summation order.
        scale = float(f"{stddev:.9g}") if high > low else 1.0
        scaled_columns[axis] = (col(name) - low) / scale
        axis_ranges.append((high - low) / scale)
    return profiles.withColumns(scaled_columns), axis_ranges


def _bin_points_to_grid(
    points: DataFrame, axis_ranges: list[float], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounding-box midpoint and count of the points in each non-empty grid cell.

    The grid is refined only while fewer than ``k`` cells are non-empty, which bounds the result to
    ``k`` times the number of cells in the initial grid.
    """
    bounds = [F.min("x"), F.min("y"), F.max("x"), F.max("y")]
    for resolution in (GRID_SIZE**level for level in range(1, 9)):
        cell_keys = (
            floor(col(axis) * (resolution / (span or 1)))
            for axis, span in zip(_AXIS_FEATURES, axis_ranges)
        )
        cells = points.groupBy(*cell_keys).agg(*bounds, count("*")).toArrow()
        summary = np.unique(np.column_stack(cells.columns[2:]), axis=0)
        low = summary[:, :2]
        high = summary[:, 2:4]
        counts = summary[:, 4]
        if len(summary) >= k or (low == high).all():
            break
    return (low + high) / 2, counts


def _compute_cluster_means(
    labels: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    totals = np.column_stack([np.bincount(labels, axis_sums) for axis_sums in sums.T])
    return totals / np.bincount(labels, counts)[:, None]


def _init_centroids(cells: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means on the cells, seeding missing centroids where the error is largest."""
    labels = np.zeros(len(cells), dtype=int)
    for _ in range(MAX_ITERATIONS):
        centroids = _compute_cluster_means(labels, cells * counts[:, None], counts)
        distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
        new_labels = distances.argmin(axis=1)
        if len(np.unique(new_labels)) < min(k, len(cells)):
            new_labels[(distances.min(axis=1) * counts).argmax()] = len(centroids)
        new_labels = np.unique(new_labels, return_inverse=True)[1]
        if (new_labels == labels).all():
            break
        labels = new_labels
    return centroids


def _centroid_distances(centroids: np.ndarray) -> Column:
    return array(*(expr(f"hypot(x - {x}D, y - {y}D)") for x, y in centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each point."""
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _run_kmeans_step(
    points: DataFrame, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the fraction of points reassigned by the new centroids, and the new cluster means.

    Empty clusters are omitted from the means.
    """
    sums = (F.sum(col(axis).cast("decimal(38,20)")) for axis in _AXIS_FEATURES)
    transitions = points.groupBy(
        _nearest_centroid(old_centroids).alias("old"),
        _nearest_centroid(new_centroids).alias("new"),
    )
    stats = np.array(sorted(transitions.agg(count("*"), *sums).collect()), dtype=float)
    old_labels = stats[:, 0]
    new_labels = stats[:, 1].astype(int)
    counts = stats[:, 2]
    dense_labels = np.unique(new_labels, return_inverse=True)[1]
    reassignment_rate = counts[old_labels != new_labels].sum() / counts.sum()
    return reassignment_rate, _compute_cluster_means(dense_labels, stats[:, 3:], counts)


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return the centroids and the means of their clusters.

    An empty cluster is reseeded at the point farthest from the remaining cluster means.
    """
    k = len(centroids)
    means = centroids
    means_are_valid = False
    for _ in range(MAX_ITERATIONS):
        reassignment_rate, next_means = _run_kmeans_step(points, centroids, means)
        if (
            means_are_valid
            and len(next_means) == k
            and reassignment_rate <= REASSIGNMENT_TOLERANCE
        ):
            return centroids, means
        centroids = means
        means = next_means
        means_are_valid = len(next_means) == k
        if not means_are_valid:
            farthest_point = F.max(
                struct(array_min(_centroid_distances(means)), *_AXIS_FEATURES)
            )
            means = np.vstack([means, points.agg(farthest_point).first()[0][1:]])
    raise RuntimeError(f"the peer groups did not settle in {MAX_ITERATIONS} passes")


def cluster_peer_groups(expenses: DataFrame, k: int = 5) -> DataFrame:
    """Cluster companies with two or more positive amounts; ``cluster_no`` rises with firm size."""
    points, axis_ranges = _standardise_profiles(
        materialize(_build_company_profiles(expenses))
    )
    cells, counts = _bin_points_to_grid(points, axis_ranges, k)
    if len(cells) < 2:
        return points.withColumn("cluster_no", lit(1)).drop(*_AXIS_FEATURES)
    centroids, means = _run_kmeans(points, _init_centroids(cells, counts, k))
    cluster_ranks = np.lexsort(means.T[::-1]).argsort() + 1
    cluster_no = get(lit(cluster_ranks.tolist()), _nearest_centroid(centroids))
    return points.withColumn("cluster_no", cluster_no).drop(*_AXIS_FEATURES)
