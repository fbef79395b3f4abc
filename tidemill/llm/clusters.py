"""Centroid clustering of vectors with exact integer arithmetic, pruned by a vector-approximation file.

Each component of a vector is filed in one of 16 cells between the bounds of its dimension, two
dimensions to a byte. For a centroid, the edges of a cell bound how much a dimension can add to the
squared distance; these bounds are looked up in tables, for both dimensions of a byte at once. Their
sums put every distance in an interval. Only where another centroid's interval overlaps the best one
is the full vector looked at. All sums are of whole numbers, so results depend on no order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.sources.storage import stored

CELLS = 16
#: Rows from which the edges of the cells are taken, at most; every row is filed.
SAMPLE_ROWS = 20_000
#: Scaled components are kept within this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
CHUNK_ROWS = 4_096


def cell_edges(sample: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Edges of the cells of every dimension, one row each, that hold equally many sampled rows."""
    inner = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0, method="lower").T if len(sample) else np.repeat(low[:, None], CELLS - 1, axis=1)
    return np.column_stack([low, inner, high + 1]).astype(np.int64)


def file_cells(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell of every component, two in a byte."""
    cells = np.stack([np.searchsorted(own[1:-1], points[:, d], "right") for d, own in enumerate(edges)], axis=1).astype(np.uint8)
    if cells.shape[1] % 2:
        cells = np.column_stack([cells, np.zeros(len(cells), np.uint8)])
    return cells[:, ::2] * CELLS + cells[:, 1::2]


def bound_tables(centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """What a byte of cells adds to the least and to the largest squared distance from each centroid.

    The result has one table for each byte, and in its rows first all least, then all largest values.
    """
    first, last = edges[:, :-1, None], edges[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    least = np.maximum(np.maximum(first - at, at - last), 0) ** 2
    most = np.maximum(abs(first - at), abs(last - at)) ** 2
    both = np.concatenate([least, most], axis=2)
    if len(both) % 2:
        both = np.concatenate([both, np.zeros((1, *both.shape[1:]), np.int64)])
    return (both[::2, :, None] + both[1::2, None, :]).reshape(len(both) // 2, CELLS * CELLS, -1)


def nearest_centroids(points: np.ndarray, cells: np.ndarray, centroids: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The nearest centroid of every point; ties go to the first."""
    bounds = np.zeros((len(points), 2 * len(centroids)), np.int64)
    for table, own in zip(tables, cells.T, strict=True):
        bounds += table[own]
    least, most = bounds[:, : len(centroids)], bounds[:, len(centroids) :]
    possible = least <= most.min(axis=1, keepdims=True)
    nearest = possible.argmax(axis=1)
    unclear = np.flatnonzero(possible.sum(axis=1) > 1)
    row, centroid = np.nonzero(possible[unclear])
    distances = np.full((len(unclear), len(centroids)), np.iinfo(np.int64).max)
    distances[row, centroid] = ((points[unclear[row]] - centroids[centroid]) ** 2).sum(axis=1)
    nearest[unclear] = distances.argmin(axis=1)
    return nearest


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of a task by the thousand, with their points as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), CHUNK_ROWS):
            chunk = batch.slice(start, CHUNK_ROWS)
            yield chunk, chunk.column("point").flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), size).astype(np.int64)


def _file(edges: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, points in _chunks(batches, len(edges)):
            cells = pa.array([own.tobytes() for own in file_cells(points, edges)], pa.binary())
            yield pa.RecordBatch.from_arrays([*chunk.columns, cells], ["id", "point", "cells"])

    return run


def _assign(edges: np.ndarray, centroids: np.ndarray):
    tables = bound_tables(centroids, edges)

    def run(batches: Iterator[pa.RecordBatch]):
        for chunk, points in _chunks(batches, len(edges)):
            cells = np.frombuffer(b"".join(chunk.column("cells").to_pylist()), np.uint8).reshape(len(chunk), -1)
            yield chunk, points, nearest_centroids(points, cells, centroids, tables)

    return run


def _sums(edges: np.ndarray, centroids: np.ndarray):
    """For each task and centroid, how many vectors are nearest to it and the sums of their components."""
    assign = _assign(edges, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), len(edges) + 1), np.int64)
        for _, points, nearest in assign(batches):
            for cluster in np.unique(nearest):
                own = points[nearest == cluster]
                sums[cluster] += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "sums"])

    return run


def _distances(edges: np.ndarray, centroids: np.ndarray):
    assign = _assign(edges, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, points, nearest in assign(batches):
            distance = ((points - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def _filed(points: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """``points`` with their cells, and the edges of these."""
    values = points.select(F.posexplode("point").alias("at", "x")).groupBy("at").agg(F.min("x"), F.max("x"), F.count("*"))
    low, high, rows = (np.array(c, np.int64) for c in zip(*(r[1:] for r in values.orderBy("at").collect()), strict=True))
    share = int(min(1.0, SAMPLE_ROWS / rows[0]) * 1_000_000)
    sample = points.filter(F.pmod(F.xxhash64("id", "point"), F.lit(1_000_000)) < share).select("point").limit(SAMPLE_ROWS)
    edges = cell_edges(np.array([r.point for r in sample.collect()], np.int64).reshape(-1, size), low, high)
    return stored(points.mapInArrow(_file(edges), "id long, point array<int>, cells binary")), edges


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Cluster the vectors of ``size`` components around ``k`` centroids, by squared distance.

    A component x counts as the whole number floor(scale * x), at most 2**27 in size. The first
    centroids are the vectors whose ids, after ``seed`` and a colon, have the smallest SHA-256. Each
    round assigns every vector to the nearest centroid, ties to the smaller number, and moves each
    centroid that has vectors to their mean, rounded down.

    Returns for each vector ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (the distances summed over its cluster and over all; null beyond 64 bits) and its
    ``centroid``. Vectors that are null, of another size, or with a null or non-finite component are
    left out. Repeated rows count each; rows without an id count, but start no cluster if others
    can. With fewer than ``k`` vectors there are as many clusters. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    points = stored(vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), whole.alias("point")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r.point for r in points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()], np.int64)
    if not len(centroids):
        columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` long, {columns}")

    filed, edges = _filed(points, size)
    for _ in range(rounds):
        sums = filed.mapInArrow(_sums(edges, centroids), "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "x"))
        totals = {(r.cluster, r.at): int(r.x) for r in sums.groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()}
        for cluster in range(len(centroids)):
            if n := totals[cluster, size]:
                centroids[cluster] = [totals[cluster, at] // n for at in range(size)]

    found = stored(filed.mapInArrow(_distances(edges, centroids), "id long, cluster int, distance long"))
    sums = {r.cluster: int(r.x) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("x")).collect()}
    inertia = {c: x if x < 1 << 63 else None for c, x in [*sums.items(), (-1, sum(sums.values()))]}
    rows = [(c, inertia[c], inertia[-1], centroids[c].tolist()) for c in sums]
    clusters = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.withColumnRenamed("id", id_col).join(F.broadcast(clusters), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
