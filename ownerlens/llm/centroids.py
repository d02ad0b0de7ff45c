"""Clusters vectors around centroids in exact integer arithmetic.

The nearest centroid is found by equal-average equal-variance search. Centroids lie sorted by
the mean of their components. A vector scans them outward from its own mean, and skips those
whose mean and deviation alone put them farther away than the best one so far. Whatever is
left is compared by its exact integer distance, so the result is that of a full comparison.

Vectors stay where they are read. A task hands back one row of sums for each centroid, so a
cluster that holds most vectors costs no more than any other, and a pass is repeated safely
if an executor is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import releases_memory
from ownerlens.session import read_table

LARGEST = 1 << 27    # components are cut to this size, so that distances fit 64 bits
SLACK = 1e-9         # share of the vectors' lengths by which rounding may blur a bound
ROWS = 4096          # vectors compared at a time


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid, the smaller number if
    several are equally near. Both hold rows of integers."""
    size = np.sqrt(points.shape[1])

    def shape(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mean = rows.mean(1)
        return mean, np.sqrt(((rows - mean[:, None]) ** 2).sum(1)), np.sqrt((rows.astype(float) ** 2).sum(1))

    mean, deviation, length = shape(points)
    c_mean, c_deviation, c_length = shape(centroids)
    order = np.argsort(c_mean, kind="stable")
    # Means of no centroid at both ends stop the scan there.
    means = np.concatenate([[-np.inf], c_mean[order], [np.inf]])
    above = np.searchsorted(means, mean)
    below = above - 1
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), len(centroids))
    active = np.arange(len(points))
    while len(active):
        down, up = mean[active] - means[below[active]], means[above[active]] - mean[active]
        gap, at = np.minimum(down, up), np.where(down <= up, below[active], above[active])
        inside = np.isfinite(gap)
        active, gap, at, down = active[inside], gap[inside], at[inside], (down <= up)[inside]
        c = order[at - 1]
        reach = np.sqrt(best[active].astype(float)) + SLACK * (length[active] + c_length.max())
        near = size * gap <= reach  # all later centroids differ more in their mean
        active, gap, c, down, reach = active[near], gap[near], c[near], down[near], reach[near]
        below[active[down]] -= 1
        above[active[~down]] += 1
        near = np.hypot(size * gap, deviation[active] - c_deviation[c]) <= reach
        row, c = active[near], c[near]
        distance = ((points[row] - centroids[c]) ** 2).sum(1)
        better = (distance < best[row]) | ((distance == best[row]) & (c < number[row]))
        best[row[better]], number[row[better]] = distance[better], c[better]
    return number, best


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    return np.clip(np.floor(values.astype(float) * scale), -LARGEST, LARGEST).astype(np.int64)


def _slices(batch: pa.RecordBatch, vector: str, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, ROWS):
        rows = batch.slice(start, ROWS)
        flat = rows.column(vector).flatten().to_numpy(zero_copy_only=False)
        yield rows, whole_numbers(flat, scale).reshape(rows.num_rows, -1)


def _sums(centroids: np.ndarray, vector: str, scale: int) -> Callable:
    """For each centroid: how many vectors are nearest to it, their distances and components summed."""
    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            for _, points in _slices(batch, vector, scale):
                number, distance = nearest(points, centroids)
                np.add.at(totals, number, np.column_stack([np.ones_like(distance), distance, points]))
        used = np.flatnonzero(totals[:, 0])
        yield pa.record_batch([pa.array(used), *map(pa.array, totals[used].T)],
                              ["cluster", *_names(centroids.shape[1] + 2)])
    return run


def _names(n: int) -> list[str]:
    return [f"s{i}" for i in range(n)]


def _totals(vectors: DataFrame, centroids: np.ndarray, vector: str, scale: int) -> dict[int, list[int]]:
    """Per used centroid: number of vectors, sum of distances, sums of components."""
    names = _names(centroids.shape[1] + 2)
    schema = ", ".join(f"{c} long" for c in ["cluster", *names])
    sums = vectors.select(vector).mapInArrow(_sums(centroids, vector, scale), schema)
    # One row for each centroid comes to the driver.
    return {r[0]: list(r[1:]) for r in sums.groupBy("cluster").agg(*[F.sum(c) for c in names]).collect()}


def is_complete(vector: Column, dimensions: int) -> Column:
    """Whether a vector has all components, each a finite number."""
    return F.coalesce((F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: int = 256, seed: int = 2, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``vectors`` plus ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster, and over all) and ``centroid_sha256``.

    Vectors of another length, or with a component that is null or not finite, are left out;
    an empty table stays empty. The first centroids are those vectors whose key, with the
    seed, has the smallest hashes: all of them if there are fewer than ``clusters``. Rows that
    repeat count each time. Input columns of the five names are replaced.
    """
    own = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    kept = vectors.where(is_complete(F.col(vector), dimensions))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = (kept.select(name.alias("name"), F.col(vector).alias("vector"))
             .orderBy(F.col("name").asc_nulls_last(), "vector").limit(clusters).collect())
    centroids = whole_numbers(np.array([r.vector for r in first]).reshape(-1, dimensions), scale)
    for _ in range(rounds if first else 0):
        for c, (n, _, *sums) in _totals(kept, centroids, vector, scale).items():
            centroids[c] = [s // n for s in sums]
    last = _totals(kept, centroids, vector, scale) if first else {}
    inertia = np.array([last.get(c, [0, 0])[1] for c in range(len(centroids))], np.int64)
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    @releases_memory
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _slices(batch, "_vector", scale):
                number, distance = nearest(points, centroids)
                yield pa.record_batch(
                    [*rows.columns[1:], pa.array(number.astype(np.int32)), pa.array(distance),
                     pa.array(inertia[number]), pa.array(np.full(len(number), inertia.sum())),
                     pa.array(names[number].tolist(), pa.string())], [*rows.schema.names[1:], *own])

    rows = kept.select(F.col(vector).alias("_vector"), *[c for c in kept.columns if c not in own])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(assigned, ", ".join(filter(None, [
        schema, "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"])))


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every complete embedding."""
    return cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")
