"""K-means over whole-number vectors, with most distances read from short approximations.

Every vector is stored twice: in full, and as a few bits per dimension that
name the cell it lies in (a vector approximation file). For a set of centroids,
one small table per dimension holds the least and greatest squared distance
from each cell to each centroid. Adding up the entries of a vector's cells
brackets its distance to every centroid, and only where brackets overlap is the
full vector compared. Assignments are those of exact arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import stored
from gridlens.llm.vectors import finite, matrix
from gridlens.session import configure

#: Cells per dimension, and vectors whose distances are bracketed at once.
CELLS, TILE = 64, 2048
#: Whole-number components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``: each component times ``scale``, rounded down. Other lengths and unfinished vectors are left out."""
    value = F.transform("embedding", lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    kept = vectors.where((F.size("embedding") == dimensions) & finite("embedding"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("point"))


def approximations(points: DataFrame) -> DataFrame:
    """Vectors in blocks: ids, full vectors, the cell of each component (one dimension after another), and where cells begin."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            full = matrix(batch.column("point"))
            low = full.min(axis=0).astype(np.int64)
            width = (full.max(axis=0) - low) // CELLS + 1
            cells = ((full - low) // width).astype(np.uint8).T
            ids = batch.column("vec_id").to_pylist()
            parts = [pa.array([ids], pa.list_(pa.int64()))] + [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (full, cells, low, width)]
            yield pa.RecordBatch.from_arrays(parts, ["ids", "full", "cells", "low", "width"])

    return points.mapInArrow(blocks, "ids array<long>, full binary, cells binary, low binary, width binary")


def bracket_tables(low: np.ndarray, width: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance from each cell of each dimension to each centroid: (dimension, cell, centroid)."""
    first = (low[:, None] + width[:, None] * np.arange(CELLS))[:, :, None]
    last = first + width[:, None, None] - 1
    at = centroids.T[:, None, :]
    return np.maximum(np.maximum(first - at, at - last), 0) ** 2, np.maximum(np.abs(at - first), np.abs(at - last)) ** 2


def nearest(full: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the smallest number among equals; full vectors are read only where brackets overlap."""
    chosen = np.zeros(len(full), np.int64)
    for start in range(0, len(full), TILE):
        cell = cells[:, start : start + TILE]
        least = sum(table[c] for table, c in zip(tables[0], cell))
        most = sum(table[c] for table, c in zip(tables[1], cell))
        possible = least <= most.min(axis=1, keepdims=True)
        chosen[start : start + TILE] = possible.argmax(axis=1)
        open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[open_rows])
        apart = full[start + open_rows[row]].astype(np.int64) - centroids[centroid]
        exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = np.einsum("ij,ij->i", apart, apart)
        chosen[start + open_rows] = exact.argmin(axis=1)
    return chosen


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, full vectors and nearest centroids, block by block."""
    for batch in batches:
        for block in batch.to_pylist():
            low, width = (np.frombuffer(block[name], np.int64) for name in ("low", "width"))
            full = np.frombuffer(block["full"], np.int32).reshape(len(block["ids"]), -1)
            cells = np.frombuffer(block["cells"], np.uint8).reshape(len(low), -1)
            yield block["ids"], full, nearest(full, cells, bracket_tables(low, width, centroids), centroids)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for _, full, cluster in _assigned(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            present, begin = np.unique(cluster[order], return_index=True)
            total[present, :-1] += np.add.reduceat(full[order].astype(np.int64), begin, axis=0)
            total[:, -1] += np.bincount(cluster, minlength=k)
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    total = [[0] * (dimensions + 1) for _ in range(k)]
    summed = blocks.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    for cluster, place, value in summed.collect():  # at most one value per centroid and dimension
        total[cluster][place] = int(value)
    return np.array([[x // row[-1] for x in row[:-1]] if row[-1] else old for row, old in zip(total, centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``): one row per vector with its cluster, distances and the cluster's centroid.

    Components are multiplied by ``scale`` and rounded down; vectors of another
    length than ``dimensions``, or with null or non-finite components, are left
    out. The first centroids are the vectors whose hashed ``seed:vec_id`` is
    smallest (a missing id comes last, equal ids by vector), fewer if there are
    fewer vectors. Repeated rows count each. Other columns are ignored. A sum of
    distances that exceeds 64 bits is null.
    """
    spark = vectors.sparkSession
    points = whole_numbers(vectors, dimensions, scale)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(lot.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(len(first), dimensions)
    blocks = stored(approximations(points), "approximations")
    for _ in range(rounds if len(first) else 0):
        centroids = moved_centroids(blocks, centroids)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, full, cluster in _assigned(batches, centroids):
            apart = full - centroids[cluster]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(np.einsum("ij,ij->i", apart, apart))], ["vec_id", "cluster", "distance"])

    found = stored(blocks.mapInArrow(distances, "vec_id long, cluster int, distance long"), "assignments")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("apart")).collect()  # one row per centroid
    whole = sum(int(row["apart"]) for row in sums)
    fits = lambda total: int(total) if total < 1 << 63 else None
    described = [(row["cluster"], fits(row["apart"]), fits(whole), hashlib.sha256(",".join(map(str, centroids[row["cluster"]].tolist())).encode()).hexdigest()) for row in sums]
    clusters_found = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters_found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all vectors in the folder's ``embeddings`` table."""
    configure(spark)
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
