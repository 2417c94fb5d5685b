"""Clusters vectors around centroids, rescanning only those whose cluster may have changed.

A vector stays with its centroid while the centroids have moved less than the gap
between its second nearest centroid and its own.  Each cluster therefore keeps a heap
of its vectors, ordered by when that gap expires.  The gaps are offset by the
cluster's accumulated drift at the time of entry, so an entry never changes: it is at
the top as soon as the drift reaches it.

The heaps are runs of rows sorted by cluster and expiry.  Popping reads the rows whose
expiry lies between the drift of the round before and the present one, and Parquet's
statistics skip the rest.  Popped vectors are compared with all centroids and enter a heap again, in
the next run.  An old entry needs no deletion, as drift never falls behind it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.vectors import added_up, check_range, integer_vectors, sums_by_group
from crashlens.llm.words import binary_column
from crashlens.sources.workspace import job_dir

_HEAP = "vec_id long, vector binary, previous int, cluster int, expires double"
_LEAST_STEP = 1.0  # centroids are whole numbers, so one that moves at all moves this far


@dataclass
class Clusters:
    """The vectors with their cluster and squared distance, and the final centroids."""

    members: DataFrame  # vec_id, cluster, distance
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, first: Column, dimension: int, scale: int = 1024) -> Clusters:
    """Lloyd's algorithm over ``vec_id`` and ``embedding``, with components of ``floor(scale * x)``.

    The first centroids are the vectors that come first by ``first``; equal ones are
    ordered by ``vec_id`` and components.  Each round assigns every vector to its nearest
    centroid (the lower number if two are equally near) and moves the centroids to the
    rounded-down means; one without vectors stays.  Vectors of another length than
    ``dimension``, NULL ones and those with a component that is NULL or not finite are left
    out.  Repeated rows count each time.  With fewer vectors than ``clusters`` there are
    fewer clusters, and none without vectors.  Other columns are ignored.
    """
    source = vectors.where(F.size("embedding") == dimension).select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    start = source.where(finite).orderBy(first, "vec_id", "embedding").select("embedding").limit(clusters).toArrow()
    _, _, values = integer_vectors(start.column("embedding").combine_chunks(), scale)
    centroids = values.reshape(-1, dimension)
    if not len(centroids):
        return Clusters(source.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _, found = integer_vectors(batch.column("embedding"), scale)
            found = found.reshape(-1, dimension)
            check_range(found, dimension)
            yield _entries(batch.column("vec_id").take(pa.array(rows)), found, np.full(len(rows), -1), centroids, drift)

    # The first centroids are single vectors and move far, so no gap would outlast the first round.
    drift = np.zeros(len(centroids))
    sums = _changes(source.mapInArrow(enter, _HEAP), centroids.shape)
    centroids, _ = _moved(centroids, sums)
    if rounds > 1:
        heaps = _Heaps(source.sparkSession)
        sums = _changes(heaps.add(source.mapInArrow(enter, _HEAP)), centroids.shape)
        centroids, steps = _moved(centroids, sums)
        for _ in range(rounds - 2):
            before, drift = drift, drift + steps
            popped = heaps.entries(lambda i: (F.col("expires") > before[i]) & (F.col("expires") <= drift[i]), len(drift))
            entered = heaps.add(popped.mapInArrow(_rescan(centroids, drift), _HEAP))
            sums += _changes(entered.where("previous != cluster"), centroids.shape)
            centroids, steps = _moved(centroids, sums)
        live = heaps.entries(lambda i: F.col("expires") > drift[i], len(drift))
        drift = drift + steps
    else:
        live = source.mapInArrow(enter, _HEAP)
        drift = np.full(len(centroids), np.inf)  # everything is rescanned
    return Clusters(live.mapInArrow(_measure(centroids, drift), "vec_id long, cluster int, distance long"), centroids)


class _Heaps:
    """The clusters' heaps: one folder of sorted entries per round, in the shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.runs = spark, job_dir(spark, "cluster_heaps"), []

    def _read(self, *runs: str) -> DataFrame:
        return self.spark.read.schema(_HEAP).parquet(*runs)  # one scan, which packs small files into few tasks

    def add(self, entries: DataFrame) -> DataFrame:
        """Stores new entries and returns them."""
        self.runs.append(f"{self.folder}/{len(self.runs)}")
        entries.sortWithinPartitions("cluster", "expires").write.option("compression", "zstd").parquet(self.runs[-1])
        return self._read(self.runs[-1])

    def entries(self, condition: Callable[[int], Column], clusters: int) -> DataFrame:
        """The entries that meet the condition of their cluster."""
        return self._read(*self.runs).where(reduce(Column.__or__, [(F.col("cluster") == i) & condition(i) for i in range(clusters)]))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every vector to every centroid."""
    out = np.empty((len(vectors), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        apart = vectors - centroid
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def _entries(ids: pa.Array, vectors: np.ndarray, previous: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> pa.RecordBatch:
    """Heap entries of vectors that were just compared with all centroids."""
    distances = squared_distances(vectors, centroids)
    cluster = distances.argmin(1) if len(vectors) else np.zeros(0, np.int64)
    nearest = np.sqrt(distances.min(1, initial=np.iinfo(np.int64).max))
    distances[np.arange(len(vectors)), cluster] = np.iinfo(np.int64).max
    second = np.sqrt(distances.min(1, initial=np.iinfo(np.int64).max))
    # Rounding must never make an entry expire too late.
    gap = second - nearest - 1e-9 * (second + nearest + drift[cluster])
    expires = drift[cluster] + np.maximum(gap, _LEAST_STEP / 2)
    edges = np.arange(len(vectors) + 1) * vectors.shape[1]
    return pa.RecordBatch.from_arrays([ids, binary_column(vectors.astype("<i4").ravel(), edges), pa.array(previous, pa.int32()),
                                       pa.array(cluster, pa.int32()), pa.array(expires)],
                                      names=["vec_id", "vector", "previous", "cluster", "expires"])


def _vectors(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    joined = b"".join(batch.column("vector").to_pylist())
    return np.frombuffer(joined, "<i4").reshape(-1, dimension).astype(np.int64)


def _rescan(centroids: np.ndarray, drift: np.ndarray):
    def rescan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _entries(batch.column("vec_id"), _vectors(batch, centroids.shape[1]), batch.column("cluster").to_numpy(), centroids, drift)

    return rescan


def _measure(centroids: np.ndarray, drift: np.ndarray):
    """Final clusters and distances: only expired entries are compared with all centroids."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _vectors(batch, centroids.shape[1]), batch.column("cluster").to_numpy().copy()
            expired = batch.column("expires").to_numpy() <= drift[cluster]
            if expired.any():
                cluster[expired] = squared_distances(vectors[expired], centroids).argmin(1)
            apart = vectors - centroids[cluster]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(np.einsum("ij,ij->i", apart, apart))],
                                             names=["vec_id", "cluster", "distance"])

    return measure


def _changes(entries: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What entries add to the size and sum of each cluster, less what they took from their previous one."""
    clusters, dimension = shape

    def part(batch: pa.RecordBatch) -> np.ndarray:
        vectors, previous = _vectors(batch, dimension), batch.column("previous").to_numpy()
        left = previous >= 0
        return (sums_by_group(vectors, batch.column("cluster").to_numpy(), clusters)
                - sums_by_group(vectors[left], previous[left], clusters))

    return added_up(entries, part, (clusters, dimension + 1))


def _moved(centroids: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The new centroids, and by how much each cluster's gaps shrink at most."""
    used = sums[:, 0] > 0
    moved = centroids.copy()
    moved[used] = sums[used, 1:] // sums[used, :1]
    apart = (moved - centroids).astype(float)
    steps = np.sqrt((apart * apart).sum(1)) * (1 + 1e-9)
    others = [np.delete(steps, i).max(initial=0.0) for i in range(len(steps))]
    return moved, steps + others
