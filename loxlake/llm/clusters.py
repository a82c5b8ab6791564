"""Group vectors around centroids, comparing each vector with few of them.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives |xc| |pq| >= | |xp| |cq| - |xq| |cp| |.
The pivots never move, so a vector's distances to them are measured once and stored with it. In each round they bound
its distance to every centroid from below; only centroids that may be the nearest are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.llm.tables import stored
from loxlake.llm.vectors import add_up, as_matrix, mean_of, nearest_candidate, total_sums, whole_vectors

CENTROIDS, ROUNDS, COMPONENTS, SCALE = 16, 3, 64, 64
PIVOTS = 5
#: Share by which bounds are widened; far above the error of a few 64-bit operations.
SLACK = 1e-12


class Clusters(NamedTuple):
    """``members`` (``vec_id``, ``cluster``, ``distance``) and the final ``centroids``."""

    members: DataFrame
    centroids: np.ndarray


def choose_pivots(candidates: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Candidates far from each other, the first one included; equal ones are chosen once."""
    chosen = [0]
    while len(chosen) < min(count, len(candidates)):
        away = np.min([((candidates - candidates[i]) ** 2).sum(axis=1) for i in chosen], axis=0)
        if not away.max():
            break
        chosen.append(int(away.argmax()))
    return candidates[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of the others."""
    return np.sqrt(np.stack([((points - x) ** 2).sum(axis=1) for x in others], axis=1))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """What each vector's distance to each centroid is at least, from its distances to the pivots."""
    between, of_centroids = distances(pivots, pivots), distances(centroids, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, two = to_pivots[:, [p]] * of_centroids[:, q], to_pivots[:, [q]] * of_centroids[:, p]
        np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / between[p, q], out=bounds)
    return bounds


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point, the first if several are, and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    likely = np.sqrt(((points - centroids[bounds.argmin(axis=1)]) ** 2).sum(axis=1))
    return nearest_candidate(points, centroids, bounds <= likely[:, None] * (1 + SLACK))


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", centroids: int = CENTROIDS,
                    rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: int = 1) -> Clusters:
    """Assign every usable vector to the nearest of some centroids, after moving these a few times.

    Components become whole numbers, floor(scale * x). Vectors that are null, have another number of components, or
    hold null or non-finite ones are left out. The first centroids are the vectors with the smallest hashes of seed
    and id (null ids last); each round moves a centroid to the mean of its vectors, rounded down, if it has any. With
    fewer vectors than centroids, each vector starts one. Repeated rows count each time.
    """
    vectors = whole_vectors(table, components, scale, vec_id=id_col, vector=vector_col)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(chance.asc_nulls_last(), "vector").limit(centroids).select("vector").collect()
    now = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), components)
    pivots = choose_pivots(now) if len(now) else now

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = distances(as_matrix(batch), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "vector", "to_pivots"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    measured = stored(vectors.select("vec_id", "vector").mapInArrow(measure, f"vec_id {id_type}, vector array<int>, to_pivots array<double>"),
                      "measured-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            if batch.num_rows:
                points = as_matrix(batch)
                to_pivots = np.array(batch.column("to_pivots").flatten()).reshape(len(points), -1)
                yield batch, points, *nearest_centroids(points, to_pivots, centres, pivots)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centres: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centres), components + 1), dtype=np.int64)
            for _, points, nearest, _ in assigned(batches, centres):
                add_up(points, nearest, total)
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "sums"])

        now = now.copy()
        partial = measured.select("vector", "to_pivots").mapInArrow(sums, "cluster int, sums array<long>")
        for cluster, *found in total_sums(partial, ["cluster"], components + 1):
            now[cluster] = mean_of(found)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distance in assigned(batches, now):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    return Clusters(measured.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long"), now)
