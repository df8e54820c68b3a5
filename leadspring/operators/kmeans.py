"""K-means on vectors of shares (proportions), with results independent of partitioning.

MLlib's initialization samples from each partition, so its clusters change with the file layout.
Here the rows are first aggregated into a grid of bounded size, on which many restarts are cheap.
The best centres are then refined on the full data. Sums use fixed-point arithmetic, so summation
order does not matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_GRID_CELLS = 25_000
_NUM_RESTARTS = 16
_MAX_ITERATIONS_PER_RESTART = 100
_FIXED_POINT_SCALE = 2**28
# Refinement stops when another iteration would reassign at most this fraction of the rows.
_CONVERGENCE_THRESHOLD = 0.005


def cluster_shares(
    df: DataFrame, share_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to the cluster centre.

    Each row's ``share_cols`` must be non-negative and sum to 1. ``df`` is read once per iteration.
    """
    resolution = max(
        n for n in range(1, 65) if math.comb(n + len(share_cols), n) <= _MAX_GRID_CELLS
    )
    cell = F.array(*(F.floor(F.col(column) * resolution) for column in share_cols))
    _, weights, points, _ = _compute_group_means(df, share_cols, cell, cell)
    if not len(weights):
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    centres = _select_initial_centres(points, weights, num_clusters)
    previous_centres = None
    while True:
        cluster = _nearest_centre(share_cols, centres)
        previous_cluster = (
            F.lit(-1)
            if previous_centres is None
            else _nearest_centre(share_cols, previous_centres)
        )
        nonempty_ids, sizes, means, num_reassigned = _compute_group_means(
            df, share_cols, cluster, previous_cluster
        )
        if len(nonempty_ids) < num_clusters and (
            outlier := _find_farthest_point(df, share_cols, means)
        ):
            centres = np.vstack([means, outlier])
            previous_centres = None
        elif num_reassigned > _CONVERGENCE_THRESHOLD * sizes.sum():
            centres, previous_centres = means, centres[nonempty_ids]
        else:
            distance = F.sqrt(F.get(_squared_distances(share_cols, centres), "cluster"))
            return df.withColumn("cluster", previous_cluster).withColumn(
                "distance", distance
            )


def _compute_group_means(
    df: DataFrame, share_cols: Sequence[str], group: Column, previous_group: Column
) -> tuple[list, np.ndarray, np.ndarray, int]:
    """Return the sorted groups, their sizes and means, and the number of reassigned rows."""
    sums = F.array(
        *(
            F.sum(F.rint(F.col(column) * _FIXED_POINT_SCALE).cast("long"))
            for column in share_cols
        )
    )
    num_reassigned = F.count_if(F.col("_group") != F.col("_earlier"))
    grouped = df.withColumns({"_group": group, "_earlier": previous_group}).groupBy(
        "_group"
    )
    stats = sorted(grouped.agg(F.count("*"), sums, num_reassigned).collect())
    groups, sizes, totals, reassigned_counts = (
        zip(*stats, strict=True) if stats else ((),) * 4
    )
    sizes = np.array(sizes, dtype=float)
    totals = np.array(totals, dtype=float).reshape(len(sizes), len(share_cols))
    return (
        list(groups),
        sizes,
        totals / _FIXED_POINT_SCALE / sizes[:, None],
        sum(reassigned_counts),
    )


def _squared_distances(share_cols: Sequence[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        diffs = (
            f"({column} - {value!r}D)"
            for column, value in zip(share_cols, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array(*(F.expr(build_distance_sql(centre)) for centre in centres.tolist()))


def _nearest_centre(share_cols: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(share_cols, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    df: DataFrame, share_cols: Sequence[str], centres: np.ndarray
) -> list[float]:
    """Return the point farthest from its nearest centre, or ``[]`` if every row is on a centre."""
    min_squared_distance = F.array_min(_squared_distances(share_cols, centres))
    squared_distance, *point = df.agg(
        F.max(F.struct(min_squared_distance, *share_cols))
    ).first()[0]
    return point if squared_distance > len(share_cols) / _FIXED_POINT_SCALE**2 else []


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    rng = np.random.default_rng(0)
    candidates = [
        _fit_weighted_kmeans(points, weights, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        candidates,
        key=lambda centres: weights
        @ _pairwise_squared_distances(points, centres).min(axis=1),
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with weighted k-means++ and run Lloyd's algorithm to convergence or the iteration limit."""
    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < num_clusters and sampling_weights.sum() > 0:
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _pairwise_squared_distances(
            points, points[seed_indices]
        ).min(axis=1)
    centres = points[seed_indices]
    for _ in range(_MAX_ITERATIONS_PER_RESTART):
        assignments = _pairwise_squared_distances(points, centres).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _pairwise_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    differences = points[:, None] - centres
    return np.einsum("pcd,pcd->pc", differences, differences)
