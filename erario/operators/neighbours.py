"""Cosine k-nearest-neighbour search on unit vectors: exact for small query sets, approximate for all points.

Points have an ``id`` and a ``vector``. They are partitioned into tiles of bounded size. Each tile is
scored by matrix multiplication and emits only the top matches per query. The full set of pairs is
never materialised, and a dense region produces more tiles rather than larger ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from erario.operators.balance import broadcast_if_small
from erario.operators.kmeans import centre_distances
from erario.operators.order_statistics import top_n_per_group
from erario.operators.vectors import as_matrix, deterministic_sample, row_chunks
from erario.sources.scratch import materialize

TILE_POINTS = 8192

# Similarities equal to nine decimal places are ties, so floating-point error cannot affect the ranking.
_TIE_SCALE = 1e9

_REGION_POINTS = 256
_SHORTLIST_FACTOR = 16
_CALIBRATION_POINTS = 400


def _tile_count(tile_points: int) -> Column:
    """Return an aggregate expression for the number of tiles needed along one grid axis."""
    return greatest(ceil(count("*") / tile_points), lit(1))


def _replicate_to_tiles(
    points: DataFrame, hash_axis: str, replication_axis: str
) -> DataFrame:
    """Hash each point to one row or column of its region's grid and replicate it along the other axis."""
    return points.select(
        "region",
        pmod(xxhash64("id"), col(f"{hash_axis}s")).alias(hash_axis),
        explode(sequence(lit(0), col(f"{replication_axis}s") - 1)).alias(
            replication_axis
        ),
        "id",
        "vector",
        lit(hash_axis == "row").alias("is_seeker"),
    )


def _top_k_in_regions(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` most similar candidates that share a ``region`` with it, excluding self-matches.

    Every point must carry its region's grid dimensions: ``rows`` for queries and ``columns`` for candidates.
    """

    def score_tile(tile: pa.Table) -> pa.Table:
        tile_queries = tile.filter(tile["is_seeker"])
        tile_candidates = tile.filter(~tile["is_seeker"].to_numpy()).sort_by("id")
        ids = tile_queries["id"].to_numpy()
        peer_ids = tile_candidates["id"].to_numpy()
        limit = min(k + 1, len(peer_ids))
        top_idx = np.zeros((len(ids), limit), int)
        scores = np.zeros((len(ids), limit))
        if top_idx.size:
            vectors = as_matrix(tile_queries["vector"])
            peer_vectors = as_matrix(tile_candidates["vector"])
            for rows in row_chunks(len(ids), len(peer_ids)):
                similarity = vectors[rows] @ peer_vectors.T
                sort_keys = np.arange(len(peer_ids)) / len(peer_ids) - np.rint(
                    similarity * _TIE_SCALE
                )
                top_idx[rows] = sort_keys.argpartition(limit - 1, axis=1)[:, :limit]
                scores[rows] = np.take_along_axis(similarity, top_idx[rows], axis=1)
        return pa.table(
            {
                "id": ids.repeat(limit),
                "peer_id": peer_ids[top_idx.ravel()],
                "similarity": scores.ravel(),
            }
        )

    tiles = _replicate_to_tiles(queries, "row", "column").unionByName(
        _replicate_to_tiles(candidates, "column", "row")
    )
    scored = tiles.groupBy("region", "row", "column").applyInArrow(
        score_tile, "id bigint, peer_id bigint, similarity double"
    )
    order_by = [desc(rint(col("similarity") * _TIE_SCALE)), "peer_id"]
    return top_n_per_group(
        scored.filter(col("id") != col("peer_id")), ["id"], order_by, k
    )


def exact_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours as ``(id, peer_id, similarity, place)``.

    Ties are broken by the smaller id. Takes one pass over the candidates per ``tile_points`` queries.
    """
    rows, columns = (
        points.agg(_tile_count(tile_points)).scalar()
        for points in (queries, candidates)
    )
    grid = {"region": lit(0), "rows": rows, "columns": columns}
    return _top_k_in_regions(queries.withColumns(grid), candidates.withColumns(grid), k)


class _RegionIndex:
    """Two-level index that finds a point's nearest region centres without an exhaustive search.

    A subset of the centres defines coarse zones. Each point is assigned to its nearest zone and
    scored only against the shortlist of centres near that zone.
    """

    def __init__(self, centres: np.ndarray, probe_count: int) -> None:
        stride = math.isqrt(len(centres))
        self._centres = centres
        self._zones = centres[::stride]
        self._wanted = probe_count
        self._shortlist_size = min(
            _SHORTLIST_FACTOR * max(stride, probe_count), len(centres)
        )
        self._shortlists: dict[int, np.ndarray] = {}

    def nearest(self, matrix: np.ndarray) -> np.ndarray:
        """Return the ``probe_count`` nearest regions for each row, unsorted."""
        zones = _k_nearest_centres(matrix, self._zones, 1).ravel()
        regions = np.empty((len(matrix), self._wanted), np.int32)
        for zone in np.unique(zones):
            if zone not in self._shortlists:
                self._shortlists[zone] = _k_nearest_centres(
                    self._zones[[zone]], self._centres, self._shortlist_size
                )[0]
            shortlist = self._shortlists[zone]
            in_zone = zones == zone
            regions[in_zone] = shortlist[
                _k_nearest_centres(
                    matrix[in_zone], self._centres[shortlist], self._wanted
                )
            ]
        return regions


def _k_nearest_centres(matrix: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest centres."""
    distances = (
        centre_distances(matrix[rows], centres)
        for rows in row_chunks(len(matrix), len(centres))
    )
    return np.concatenate(
        [chunk.argpartition(k - 1, axis=1)[:, :k] for chunk in distances]
    )


def _nearest_regions(centres: np.ndarray, probe_count: int) -> Column:
    """Return an array column of the ``probe_count`` regions nearest to the row's ``vector``."""

    @arrow_udf(ArrayType(IntegerType()))
    def assign_regions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _RegionIndex(centres, probe_count)
        for vectors in batches:
            regions = index.nearest(as_matrix(vectors)).ravel()
            yield pa.ListArray.from_arrays(
                np.arange(0, len(regions) + 1, probe_count, np.int32), regions
            )

    return assign_regions("vector")


def _region_centres(points: DataFrame, region_count: int) -> np.ndarray:
    """Average the points assigned to each of ``region_count`` sampled seeds, so regions follow the data density."""
    seeds = as_matrix(
        deterministic_sample(points, region_count).select("vector").toArrow()["vector"]
    )
    means = array(*[avg(col("vector")[axis]) for axis in range(seeds.shape[1])])
    by_region = points.select(
        _nearest_regions(seeds, 1)[0].alias("region"), "vector"
    ).groupBy("region")
    return as_matrix(
        by_region.agg(means.alias("mean")).toArrow().sort_by("region")["mean"]
    )


def _estimate_probe_count(
    points: DataFrame, candidates: DataFrame, centres: np.ndarray, k: int, recall: float
) -> int:
    """Estimate from a sample how many regions each query must probe to reach the target ``recall``."""
    sample = deterministic_sample(points, _CALIBRATION_POINTS, seed=1).select(
        "id", "vector"
    )
    ground_truth = exact_neighbours(sample, candidates, k).join(broadcast(sample), "id")
    peer_regions = candidates.select(col("id").alias("peer_id"), "region").join(
        broadcast(ground_truth), "peer_id"
    )
    vectors, regions = peer_regions.select("vector", "region").toArrow().columns

    def measure_recall(probe_count: int) -> float:
        return (
            (
                _RegionIndex(centres, probe_count).nearest(as_matrix(vectors))
                == regions.to_numpy()[:, None]
            )
            .any(axis=1)
            .mean()
        )

    probe_count = 1
    while measure_recall(probe_count) < recall:
        probe_count = min(math.ceil(1.25 * probe_count), len(centres))
    return probe_count


def approximate_neighbours(
    points: DataFrame, k: int, recall: float = 0.97, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per point, or all other points if there are fewer.

    Uses an inverted file (IVF) search. The space is partitioned into regions around centres that
    follow the data density, and each point probes only its nearest regions. The number of probes
    needed to reach the target ``recall`` is calibrated on the data.
    The output schema matches ``exact_neighbours``. The input is scanned several times.
    """
    # Vectors equal to six decimal places are interchangeable as neighbours, so keep at most k + 1 duplicates.
    rounded = points.select(
        "id", "vector", transform("vector", lambda x: rint(x * 1e6)).alias("rounded")
    )
    representatives = materialize(
        top_n_per_group(rounded, ["rounded"], ["id"], k + 1).select("id", "vector")
    )
    size = representatives.count()
    if size < 2:
        return exact_neighbours(points, points, k)
    centres = _region_centres(
        representatives, math.ceil(min(size / _REGION_POINTS, 4 * math.sqrt(size)))
    )
    candidates = materialize(
        representatives.withColumn("region", _nearest_regions(centres, 1)[0])
    )
    regions, region_sizes = (
        column.to_numpy()
        for column in candidates.groupBy("region").count().toArrow().columns
    )

    # Probe enough regions that even the smallest ones together contain k other points.
    min_probes = (
        np.searchsorted(
            np.sort(np.bincount(regions, region_sizes, len(centres))).cumsum()[:-1],
            k + 1,
        )
        + 1
    )
    probe_count = max(
        _estimate_probe_count(points, candidates, centres, k, recall), int(min_probes)
    )
    probe_lists = materialize(
        points.select(
            "id", "vector", _nearest_regions(centres, probe_count).alias("regions")
        )
    )
    queries = probe_lists.select("id", "vector", explode("regions").alias("region"))
    rows = queries.groupBy("region").agg(_tile_count(tile_points).alias("rows"))
    columns = candidates.groupBy("region").agg(
        _tile_count(tile_points).alias("columns")
    )
    grids = broadcast_if_small(materialize(rows.join(columns, "region")))
    return _top_k_in_regions(
        queries.join(grids, "region"), candidates.join(grids, "region"), k
    )
