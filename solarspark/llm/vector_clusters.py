"""Centroid clustering over a vector-approximation file.

Every component of a vector is compressed to a cell of a few bits. From a small table per centroid,
the cells give an interval that holds the vector's distance to it. Most vectors have one centroid
whose interval lies below all others; only for the rest are full vectors measured, and only against
the centroids whose intervals overlap. All arithmetic is on integers, so results are exact and don't
depend on how the rows are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.shared import stored

#: Cells per component: two components share a byte.
CELLS = 16

FAR = np.iinfo(np.int64).max


def integer_vectors(vectors: DataFrame, key: str, column: str, dims: int, scale: int) -> DataFrame:
    """``key`` and the vector as ``floor(scale · component)``, for vectors that can be measured."""
    limit = math.isqrt((2**63 - 1) // dims) // 2  # beyond it, a squared distance overflows
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= limit), F.lit(False)))
    return (vectors.select(F.col(key).alias("key"), scaled.alias("scaled")).where((F.size("scaled") == dims) & usable)
            .select("key", F.transform("scaled", lambda x: F.floor(x)).alias("vector")))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def spread(dims: int):
    """Per component: sums for mean and deviation, and the extremes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dims), np.zeros(dims)
        low, high = np.full(dims, FAR), np.full(dims, -FAR)
        for batch in batches:
            v = matrix(batch.column("vector"), dims)
            if len(v):
                n, total, squares = n + len(v), total + v.sum(axis=0), squares + (v.astype(float) ** 2).sum(axis=0)
                low, high = np.minimum(low, v.min(axis=0)), np.maximum(high, v.max(axis=0))
        if n:
            yield pa.RecordBatch.from_pydict({"dim": np.arange(dims), "n": np.full(dims, n), "total": total, "squares": squares, "low": low, "high": high})

    return run


def cell_edges(whole: DataFrame, dims: int) -> np.ndarray:
    """``CELLS + 1`` integer edges per component, equally likely cells if it is normally distributed.

    Cell c holds the integers from edge c on and below edge c + 1.
    """
    sums = (whole.mapInArrow(spread(dims), "dim long, n long, total double, squares double, low long, high long").groupBy("dim")
            .agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")], F.min("low").alias("low"), F.max("high").alias("high")))
    edges = np.zeros((dims, CELLS + 1), np.int64)
    steps = [NormalDist().inv_cdf(i / CELLS) for i in range(1, CELLS)]
    for r in sums.collect():  # one row per component
        mean = r.total / r.n
        deviation = math.sqrt(max(0.0, r.squares / r.n - mean * mean))
        inner = np.clip([math.floor(mean + deviation * s) for s in steps], r.low, r.high + 1)
        edges[r.dim] = [r.low, *inner, r.high + 1]
    return edges


def compress(edges: np.ndarray):
    """Adds the cells of every vector, two to a byte."""
    dims = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column("vector"), dims)
            cells = np.zeros((len(v), dims + dims % 2), np.uint8)
            for d in range(dims):
                cells[:, d] = np.searchsorted(edges[d, 1:-1], v[:, d], "right")
            packed = cells[:, ::2] << 4 | cells[:, 1::2]
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "vector": batch.column("vector"),
                                              "cells": pa.array([row.tobytes() for row in packed], pa.binary())})

    return run


def bounds(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of cells and each of its values: least and greatest squared distance per centroid."""
    low, high = edges[:, :-1, None], np.maximum(edges[:, 1:, None] - 1, edges[:, :-1, None])
    at = centroids.T[:, None, :]
    near = np.maximum(np.maximum(low - at, at - high), 0) ** 2
    far = np.maximum(np.abs(at - low), np.abs(at - high)) ** 2
    if len(edges) % 2:
        near, far = (np.concatenate([t, np.zeros_like(t[:1])]) for t in (near, far))
    return tuple((t[::2, :, None] + t[1::2, None, :]).reshape(len(t) // 2, CELLS * CELLS, -1) for t in (near, far))


def assign(cells: np.ndarray, v: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The nearest centroid of each vector, the first of those at the same distance."""
    near, far = (sum(t[b][cells[:, b]] for b in range(cells.shape[1])) for t in tables)
    possible = near <= far.min(axis=1, keepdims=True)
    chosen = possible.argmax(axis=1)
    unsure = np.flatnonzero(possible.sum(axis=1) > 1)
    row, c = np.nonzero(possible[unsure])
    exact = np.full((len(unsure), len(centroids)), FAR)
    for i in range(0, len(row), 1 << 16):
        r, k = row[i : i + (1 << 16)], c[i : i + (1 << 16)]
        exact[r, k] = ((v[unsure[r]] - centroids[k]) ** 2).sum(axis=1)
    chosen[unsure] = exact.argmin(axis=1)
    return chosen


def assigned(edges: np.ndarray, centroids: np.ndarray, sums: bool):
    """Assigns the vectors of a task; gives each cluster's sums, or each vector's cluster and distance."""
    dims, tables = len(edges), bounds(edges, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            v = matrix(batch.column("vector"), dims)
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(v), -1)
            at = assign(cells, v, centroids, tables)
            if sums:
                n += np.bincount(at, minlength=len(n))
                for c in np.unique(at):
                    totals[c] += v[at == c].sum(axis=0)
            else:
                yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "cluster": at.astype(np.int32), "distance": ((v - centroids[at]) ** 2).sum(axis=1)})
        if sums:
            c, d = np.divmod(np.arange(totals.size), dims)
            yield pa.RecordBatch.from_pydict({"cluster": c, "dim": d, "n": n[c], "total": totals.ravel()})

    return run


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1",
            key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Cluster all vectors around ``k`` centroids, moved ``rounds`` times to the mean of their vectors.

    Components become ``floor(scale · x)``. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:key``. A mean is rounded down; a centroid without vectors stays; of centroids at the same
    distance, the first counts. One row per vector: the key, ``cluster``, the squared ``distance``, its sums
    ``cluster_inertia`` and ``inertia`` over the cluster and over all, and the final ``centroid``.

    Vectors that are null, of another length, or hold a component that is null, not finite or too large
    for its squared distance to fit 64 bits take no part. Repeated rows all count; a null key has a cluster
    but is no first centroid. With fewer than ``k`` vectors there are fewer centroids, and without any the result is
    empty. Other columns play no part.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, key, column, dims, scale)
    order = F.sha2(F.concat(F.lit(seed + ":"), F.col("key").cast("string")), 256)
    first = whole.where(F.col("key").isNotNull()).orderBy(order, "vector").limit(k).collect()
    kind = vectors.schema[key].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r.vector for r in first], np.int64)
    edges = cell_edges(whole, dims)
    file = stored(whole.mapInArrow(compress(edges), f"key {kind}, vector array<long>, cells binary"), "vector-cells")
    for _ in range(rounds):
        parts = file.mapInArrow(assigned(edges, centroids, True), "cluster long, dim long, n long, total long")
        for r in parts.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            if r.n:
                centroids[r.cluster, r.dim] = r.total // r.n
    found = stored(file.mapInArrow(assigned(edges, centroids, False), f"key {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")  # at most k rows
    return (found.join(F.broadcast(about), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
