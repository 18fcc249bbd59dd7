"""K-means clustering with explicit initial centres.

MLlib's ``KMeans`` samples its initial centres per partition, so its clusters depend on the file
layout, and it cannot be warm-started from an existing clustering. Here each iteration is one
distributed sum and the result depends only on the points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, get, lit, sqrt, zip_with
from pyspark.sql.types import IntegerType

from erario.errors import ConvergenceError
from erario.operators.vectors import (
    as_matrix,
    distributed_sum,
    dot,
    deterministic_sample,
    row_chunks,
)

# Distances below this are within the numerical error of ``centre_distances``.
_DISTANCE_EPSILON = 1e-7


def centre_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each row to each centre, omitting the row's own squared norm."""
    return (centres**2).sum(axis=1) - 2 * matrix @ centres.T


def _nearest_centre_indices(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(matrix), len(centres))
    return np.concatenate(
        [centre_distances(matrix[rows], centres).argmin(axis=1) for rows in chunks]
    )


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to the row's ``vector``."""

    @arrow_udf(IntegerType())
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centre_indices(as_matrix(vectors), centres), pa.int32()
        )

    return assign_clusters("vector")


def distance_to(centres: np.ndarray, centre_index: Column) -> Column:
    """Return the Euclidean distance from the row's ``vector`` to the centre at ``centre_index``."""
    deltas = zip_with(
        "vector", get(lit(centres.tolist()), centre_index), lambda x, centre: x - centre
    )
    return sqrt(dot(deltas, deltas))


def _cluster_totals(
    matrix: np.ndarray, labels: np.ndarray, cluster_count: int
) -> np.ndarray:
    """Return each cluster's row count followed by its column sums."""
    return np.stack(
        [np.bincount(labels, weights, cluster_count) for weights in [None, *matrix.T]],
        axis=1,
    )


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each point to its nearest centre.

    Attributes:
        centres: The centres that define the clusters.
        sizes: The number of points in each cluster.
        means: Each cluster's mean, or its centre if it is empty.
        moved: The number of points that changed cluster compared with the previous centres.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved: int

    def explained(self) -> float:
        """Return the sum of squares explained by the cluster means. Higher values indicate tighter clusters."""
        return float(self.sizes @ (self.means**2).sum(axis=1))


def cluster_points(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray | None = None
) -> Clustering:
    """Assign points to their nearest centres and compute the cluster statistics in one pass."""

    def partial_sum(matrix: np.ndarray) -> np.ndarray:
        labels = _nearest_centre_indices(matrix, centres)
        has_moved = labels != (
            -1
            if previous_centres is None
            else _nearest_centre_indices(matrix, previous_centres)
        )
        return _cluster_totals(
            np.column_stack([has_moved, matrix]), labels, len(centres)
        )

    totals = distributed_sum(points, partial_sum, (len(centres), centres.shape[1] + 2))
    sizes = totals[:, :1]
    moved = totals[:, 1]
    sums = totals[:, 2:]
    means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
    return Clustering(centres, sizes.ravel().astype(int), means, int(moved.sum()))


def seed_centres(
    points: DataFrame, cluster_count: int, sample_size: int = 512, attempts: int = 8
) -> np.ndarray:
    """Return the best of several k-means++ initialisations, each drawn from and refined on a fixed-size sample."""
    sample = as_matrix(
        deterministic_sample(points, sample_size).select("vector").toArrow()["vector"]
    )
    rng = np.random.default_rng(0)

    def squared_errors(centres: np.ndarray) -> np.ndarray:
        return ((sample - centres[_nearest_centre_indices(sample, centres)]) ** 2).sum(
            axis=1
        )

    def fit_on_sample() -> np.ndarray:
        centres = rng.choice(sample, 1)
        while len(centres) < cluster_count:
            weights = squared_errors(centres) + _DISTANCE_EPSILON**4
            centres = np.vstack(
                [centres, rng.choice(sample, p=weights / weights.sum())]
            )
        for _ in range(20):
            totals = _cluster_totals(
                sample, _nearest_centre_indices(sample, centres), cluster_count
            )
            np.divide(
                totals[:, 1:], totals[:, :1], out=centres, where=totals[:, :1] > 0
            )
        return centres

    return min(
        (fit_on_sample() for _ in range(attempts)),
        key=lambda centres: squared_errors(centres).sum(),
    )


def _farthest_point(points: DataFrame, centres: np.ndarray) -> list[float] | None:
    """Return the point farthest from its nearest centre, or None if every point coincides with a centre."""
    distances = points.withColumn("gap", distance_to(centres, nearest_centre(centres)))
    farthest = distances.orderBy(desc("gap"), "id").first()
    return farthest.vector if farthest.gap > _DISTANCE_EPSILON else None


def fit_kmeans(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = 0.015,
    max_passes: int = 200,
) -> Clustering:
    """Run k-means from the best initialisation until at most a ``tolerance`` fraction of points would be reassigned.

    Inertia never increases, so the result is at least as good as every initialisation. An empty
    cluster is reseeded with the point farthest from its nearest centre. Raises ``ConvergenceError``
    if the fit does not converge within ``max_passes``.
    """
    clustering = max(
        (cluster_points(points, centres) for centres in initial_centres),
        key=Clustering.explained,
    )
    for _ in range(max_passes):
        centres, is_nonempty = clustering.means.copy(), clustering.sizes > 0
        reseed_point = (
            None if is_nonempty.all() else _farthest_point(points, centres[is_nonempty])
        )
        if reseed_point is not None:
            centres[is_nonempty.argmin()] = reseed_point
        next_clustering = cluster_points(points, centres, clustering.centres)
        if (
            reseed_point is None
            and next_clustering.moved <= tolerance * clustering.sizes.sum()
        ):
            return clustering
        clustering = next_clustering
    raise ConvergenceError(f"K-means has not settled after {max_passes} passes.")
