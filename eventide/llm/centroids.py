"""Cluster vectors around centroids, with the equal-average equal-variance nearest search.

A vector's distance to a centroid is at least what their means and deviations differ by. So
centroids are sorted by mean and tried outward from the vector's own: where the means alone
are too far apart the search ends, where the deviations add too much a centroid is skipped,
and only for the rest is the distance taken, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.session import materialize

DIMENSIONS = 64
#: Components are counted in parts of one by so many.
SCALE = 64
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``parts``, the components times ``scale`` rounded down.

    Vectors of another length or with a null, infinite or undefined component are left out.
    """
    sound = (F.size(column) == dimensions) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    def part(x: F.Column) -> F.Column:
        return F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(x.cast("double") * scale).cast("double"))).cast("int")

    return vectors.where(sound).select("vec_id", F.transform(column, part).alias("parts"))


class NearestCentroid:
    """The nearest of ``centroids`` (whole numbers) for many vectors at once; the smaller number wins ties."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums, self.deviations = self._spread(self.centroids)
        self.tried = 0  # distances taken in full, for tests

    @staticmethod
    def _spread(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x.sum(axis=1)
        return sums, np.sqrt(np.maximum(0.0, (x * x).sum(axis=1) - sums.astype(float) ** 2 / x.shape[1]))

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for each row of ``x``."""
        sums, deviations = self._spread(x)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        best = np.full(len(x), np.iinfo(np.int64).max)
        nearest, open_ = np.full(len(x), len(self.sums)), np.arange(len(x))
        while len(open_):
            a, b = left[open_], right[open_]
            below = np.where(a >= 0, sums[open_] - self.sums[a], np.iinfo(np.int64).max)
            above = np.where(b < len(self.sums), self.sums[np.minimum(b, len(self.sums) - 1)] - sums[open_], np.iinfo(np.int64).max)
            down = below <= above
            far = np.minimum(below, above).astype(float) ** 2 / x.shape[1]
            reach = best[open_] * (1 + 1e-9) + 1  # bounds are rounded, distances are not
            going = (far <= reach) & ((a >= 0) | (b < len(self.sums)))
            open_, a, b, down, far, reach = (v[going] for v in (open_, a, b, down, far, reach))
            at = np.where(down, a, b)
            left[open_] -= down
            right[open_] += ~down
            close = far + (deviations[open_] - self.deviations[at]) ** 2 <= reach
            rows, at = open_[close], at[close]
            away = x[rows] - self.centroids[at]
            distance, number = (away * away).sum(axis=1), self.number[at]
            self.tried += len(rows)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < nearest[rows]))
            best[rows[nearer]], nearest[rows[nearer]] = distance[nearer], number[nearer]
        return nearest, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of all ``whole_vectors``."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = NearestCentroid(centroids)
        for batch in batches:
            if batch.num_rows:
                cluster, distance = find(_matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(nearest, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid in the middle of its vectors, rounded down; one without vectors stays."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, sums = NearestCentroid(centroids), np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                cluster, _ = find(x)
                order = np.argsort(cluster, kind="stable")
                first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                sums[cluster[order][first]] += np.add.reduceat(np.column_stack([x, np.ones(len(x), np.int64)])[order], first)
        cells = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(cells, size + 1).astype(np.int32)), pa.array(np.tile(np.arange(size + 1, dtype=np.int32), len(cells))),
                                          pa.array(sums[cells].ravel())], ["cluster", "place", "total"])

    moved, totals = centroids.copy(), np.zeros((len(centroids), size + 1), object)
    for row in vectors.mapInArrow(add_up, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.place] = row.total
    for k, (*sums, count) in enumerate(totals):
        if count:
            moved[k] = [s // count for s in sums]
    return moved


def fit(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> np.ndarray:
    """Centroids of ``whole_vectors`` after ``rounds`` of assigning and moving, one per row.

    They start as the vectors whose ids, hashed with ``seed``, come first; fewer vectors give
    fewer centroids. The driver holds the centroids and their sums only.
    """
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(chance, "parts").limit(clusters).select("parts").collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(len(first), len(first[0].parts) if first else 0)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(vectors, centroids)
    return centroids


def cluster_report(embeddings: DataFrame, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster of every usable vector, with the inertia of its cluster and of all, and a digest of its centroid."""
    vectors = materialize(whole_vectors(embeddings))
    centroids = fit(vectors, clusters, rounds)
    placed = assign(vectors, centroids) if len(centroids) else vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    placed = materialize(placed)
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per centroid
    total = F.sum("cluster_inertia").over(W.partitionBy())
    names = vectors.sparkSession.createDataFrame([(k, ",".join(map(str, c.tolist()))) for k, c in enumerate(centroids)], "cluster int, centroid string")
    about = inertia.select("*", total.alias("inertia")).join(names, "cluster").withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
