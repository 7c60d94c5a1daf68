"""K-means on integer vectors with an equal-average equal-variance search for the nearest centroid.

For vectors of k components, squared distance is at least the squared difference of
their component sums over k, and also at least that plus the squared difference of
their deviations.  Centroids are sorted by mean, and each vector looks outward from its
own: it stops once the means alone are too far apart, skips centroids whose deviation
rules them out, and works out the others' distance exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.shipping import ship_by_value
from stockroom.llm.common import materialize

LARGEST = 1 << 25  # with 64 components below this, every sum of squares fits 64 bits
MARGIN = 1 + 1e-9  # bounds are doubles; only those clearly above the best distance reject


def _spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """How far each vector lies from the one that has its mean in every component."""
    k = vectors.shape[1]
    return np.sqrt((k * np.einsum("ij,ij->i", vectors, vectors) - sums * sums) / k)


class Centroids:
    """Centroids in ascending order of their mean."""

    def __init__(self, centers: list[list[int]]):
        centers = np.array(centers, np.int64)
        self.number = np.argsort(centers.sum(axis=1), kind="stable")
        self.centers = centers[self.number]
        self.sums = self.centers.sum(axis=1)
        self.spreads = _spread(self.centers, self.sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's nearest centroid (the smaller number on a tie) and the squared distance."""
        n, k = vectors.shape
        sums = vectors.sum(axis=1)
        spreads = _spread(vectors, sums)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        found, best = np.full(n, len(self.sums)), np.full(n, np.iinfo(np.int64).max)
        looking = np.arange(n)
        while len(looking):
            low, high, own = left[looking], right[looking], sums[looking]
            below = np.where(low >= 0, own - self.sums[low], np.inf)
            above = np.where(high < len(self.sums), self.sums[np.minimum(high, len(self.sums) - 1)] - own, np.inf)
            bound = np.minimum(below, above) ** 2 / k
            near = bound <= best[looking] * MARGIN
            looking, bound, low, high, down = looking[near], bound[near], low[near], high[near], (below <= above)[near]
            at = np.where(down, low, high)
            left[looking] -= down
            right[looking] += ~down
            maybe = bound + (spreads[looking] - self.spreads[at]) ** 2 <= best[looking] * MARGIN
            rows, at = looking[maybe], at[maybe]
            apart = vectors[rows] - self.centers[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best


def _matrix(column: pa.Array, size: int, scale: int) -> np.ndarray:
    return np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every whole vector.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  A component x counts as the
    integer ``floor(scale * x)``.  Vectors of another length, or with a component that is missing,
    not finite or beyond 2**25 as an integer, are left out.  The first centroids are the vectors with the smallest
    SHA-256 of ``seed:vec_id`` (fewer if there are fewer vectors).  Each round moves every centroid to the
    floored mean of its vectors; one without vectors stays.  Repeated rows count as often as they occur.

    What reaches the driver are the centroids and their sums.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") == size) & whole)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    if not first:
        return _described(rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), [])
    centers = [[int(x) for x in np.floor(scale * np.array(r.embedding))] for r in first]

    def sums(batches):
        search = Centroids(centers)
        total, count = np.zeros((len(centers), size), np.int64), np.zeros(len(centers), np.int64)
        for batch in batches:
            found = _matrix(batch.column("embedding"), size, scale)
            number, _ = search.nearest(found)
            order = np.argsort(number, kind="stable")
            own, begin = np.unique(number[order], return_index=True)
            if len(own):
                total[own] += np.add.reduceat(found[order], begin, axis=0)
                count[own] += np.diff(np.append(begin, len(order)))
        place = np.arange(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(centers)), size)), pa.array(np.tile(place, len(centers))), pa.array(total.ravel()), pa.array(np.repeat(count, size))],
            ["cluster", "place", "total", "n"],
        )

    def assign(batches):
        search = Centroids(centers)
        for batch in batches:
            number, distance = search.nearest(_matrix(batch.column("embedding"), size, scale))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        parts = rows.select("embedding").mapInArrow(sums, "cluster bigint, place bigint, total bigint, n bigint")
        moved = [list(center) for center in centers]
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            moved[r.cluster][r.place] = r.total // r.n
        centers = moved
    kind = rows.schema["vec_id"].dataType.simpleString()
    return _described(materialize(rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "clusters"), centers)


def _described(assigned: DataFrame, centers: list[list[int]]) -> DataFrame:
    """``assigned`` with each cluster's and the whole inertia and the centroid's digest."""
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, center)).encode()).hexdigest() for center in centers]
    known = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    table = assigned.sparkSession.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # one row per centroid
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


ship_by_value(__name__)
