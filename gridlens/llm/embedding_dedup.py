"""Groups of vectors that point almost the same way.

Vectors are turned so that their first dimensions tell most about them
(principal components) and compared tile by tile. Products of the first
dimensions are added up first; what the remaining dimensions can still add is
at most the product of their lengths, and a pair is dropped as soon as even that
can't reach the threshold. Copies of a vector are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.packing import by_bucket, packed, unpacked
from gridlens.llm.tables import partitions, stored
from gridlens.llm.vectors import finite, matrix
from gridlens.session import configure

#: Bytes of vectors in a block (two are compared in one task), vectors in a tile, and steps in which products are added up.
BLOCK_BYTES, TILE, STEPS = 32 << 20, 2048, 4
#: Vectors that the principal components are fitted on. They decide how soon pairs are dropped, never which are linked.
FITTED_VECTORS = 10_000

_BLOCK = "size int, block int, nodes binary, copies binary, vectors binary"


def principal_axes(distinct: DataFrame) -> dict[int, np.ndarray]:
    """The principal axes of the most common vector length in a hashed sample, widest first."""
    sample = distinct.orderBy("a", "b").limit(FITTED_VECTORS).select("embedding").toPandas()["embedding"]
    lengths = sample.map(len)
    if sample.empty:
        return {}
    size = int(lengths.mode()[0])
    unit = _unit(np.stack(sample[lengths == size]).astype(np.float64))
    return {size: np.linalg.eigh(unit.T @ unit)[1][:, ::-1]}


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def tile_links(x: tuple, y: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two tiles whose cosine reaches the threshold. A tile is (unit vectors, turned vectors, lengths left after each step)."""
    size = x[0].shape[1]
    slack, cuts = size * 2.0**-23, np.linspace(0, size, STEPS + 1).astype(int)
    head = x[1][:, : cuts[1]] @ y[1][:, : cuts[1]].T
    row, column = np.nonzero(head + np.outer(x[2][1], y[2][1]) >= threshold - slack)
    total = head[row, column]
    for step in range(2, STEPS + 1):
        left, right = (tile[1][:, cuts[step - 1] : cuts[step]] for tile in (x, y))
        many = 8 * len(row) > head.size
        total = total + ((left @ right.T)[row, column] if many else np.einsum("ij,ij->i", left[row], right[column]))
        alive = total + x[2][step][row] * y[2][step][column] >= threshold - slack
        row, column, total = row[alive], column[alive], total[alive]
    close = np.flatnonzero(total < threshold + slack)  # too close to call in single precision
    linked = np.ones(len(row), bool)
    for part in np.array_split(close, len(close) // (1 << 18) + 1):
        linked[part] = np.einsum("ij,ij->i", x[0][row[part]], y[0][column[part]]) >= threshold
    return row[linked], column[linked]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees that links connect; every member of a tree points at its smallest one."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _compare(axes: dict[int, np.ndarray], threshold: float) -> Callable[[tuple, pa.Table], pa.Table]:
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        size, low, high = (k.as_py() for k in key)
        blocks = np.repeat(table.column("block").to_numpy(), [len(n) // 8 for n in table.column("nodes").to_pylist()])
        order = np.argsort(blocks, kind="stable")
        nodes, copies = (unpacked(table.column(c), np.int64)[order] for c in ("nodes", "copies"))
        unit = _unit(unpacked(table.column("vectors"), np.float64).reshape(-1, size)[order])
        turned = (unit @ axes[size] if size in axes else unit).astype(np.float32)
        cuts = np.linspace(0, size, STEPS + 1).astype(int)
        left = np.array([np.sqrt(np.einsum("ij,ij->i", turned[:, c:], turned[:, c:])) for c in cuts])
        first = int(np.searchsorted(blocks[order], high)) if low < high else len(nodes)
        tiles = [slice(a, min(a + TILE, end)) for begin, end in ((0, first), (first, len(nodes))) for a in range(begin, end, TILE)]
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for x in tiles:
            for y in tiles:
                if y.start < x.start or (low < high and (x.start >= first or y.start < first)):
                    continue
                row, column = tile_links(*((unit[t], turned[t], left[:, t]) for t in (x, y)), threshold)
                row, column = row + x.start, column + y.start
                if x == y:
                    row, column = row[row < column], column[row < column]
                links += np.bincount(row, copies[column], len(nodes)).astype(np.int64) + np.bincount(column, copies[row], len(nodes)).astype(np.int64)
                root = joined(root, row, column)
        found = np.flatnonzero(links)
        return pa.table([pa.array(nodes[found]), pa.array(links[found]), pa.array(nodes[root[found]])], ["node", "links", "root"])

    return compare


def block_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """For every vector with links, once per pair of blocks: ``node``, ``links`` (copies counted) and ``root``, a node it is connected with."""
    spark = distinct.sparkSession
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    count = max(math.ceil(8 * total * width / BLOCK_BYTES), math.ceil(math.sqrt(4 * partitions(spark))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                order, cuts = by_bucket(rows.column("block").to_numpy(), count)
                used = np.flatnonzero(np.diff(cuts))
                ends = np.append(cuts[used], len(order))
                vectors = matrix(rows.column("embedding")).astype(np.float64)[order]
                values = [packed(rows.column(c).to_numpy()[order], ends) for c in ("node", "copies")]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), size, np.int32)), pa.array(used.astype(np.int32)), *values, packed(vectors.ravel(), ends * size)], ["size", "block", "nodes", "copies", "vectors"])

    dealt = distinct.select("node", "copies", "embedding", F.size("embedding").alias("size"), F.pmod("a", F.lit(count)).cast("int").alias("block"))
    blocks = dealt.mapInArrow(pack, _BLOCK)
    meets = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    pairs = meets.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return pairs.groupBy("size", "low", "high").applyInArrow(_compare(principal_axes(distinct), threshold), "node long, links long, root long")


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``threshold``; other columns are ignored.

    Returns one row per given row: ``vec_id``; ``n_links``, the other rows it is
    linked with; ``component_id``, the smallest id it can reach over links,
    itself included; and ``kept``, true where that is its own id. Null and zero
    vectors and those with null or non-finite components link with nothing, and
    vectors link only with others of their length. Repeated rows count each. Rows
    without an id take part; their component is that of the rows they reach.
    """
    usable = F.coalesce(finite("embedding") & F.exists("embedding", lambda x: x != 0), F.lit(False))
    hashes = {name: F.when(usable, F.xxhash64(F.lit(name), "embedding")) for name in ("a", "b")}
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumns(hashes)
    distinct = rows.where("a IS NOT NULL").groupBy("a", "b", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = stored(block_links(distinct, threshold), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node <> root").selectExpr("node AS a", "root AS b"))
    named = distinct.drop("embedding").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = named.join(smallest, "component").select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.when(F.col("a").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    result = rows.drop("embedding").join(answers, ["a", "b"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar vectors in the folder's ``embeddings`` table."""
    configure(spark)
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
