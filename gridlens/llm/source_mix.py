"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. Its documents are taken a whole
number of times, plus once more with a common probability. Those last draws are
made by the cube method: three undecided documents at a time exchange
probability along the one direction that changes neither the expected number of
documents nor the expected number of words, until one of them is decided. What
remains undecided is at most two documents of each block, which are settled
together per source, beside a few others that even out what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import read_documents, stored, texts
from gridlens.llm.words import slices, word_counts

#: Weights that the sources take in turn, and how often a source's words may be repeated.
WEIGHTS, MOST_REPEATS = (5, 2, 1), 3
#: Documents whose draws are balanced in one task.
BLOCK_ROWS = 50_000
#: About so many documents of each source wait for the last step, which brings the source close to its target.
LANDING_ROWS = 64


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words; rows that share both keys are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(word_counts(batch.column("text")))], ["doc_id", "source", "size"])

    counted = texts(docs, "source").mapInArrow(count, "doc_id long, source string, size long")
    return counted.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words of all sources, shared out by weight.

    Sources take the weights in turn in code-point order, a missing source
    last. No target exceeds ``most`` times its source; the excess goes to the
    others by weight. A source reaches its limit in order of limit to weight, so
    the first one that doesn't settles the share of all that follow.
    """
    ordered = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    filling = Window.partitionBy(F.lit(0)).orderBy("fills_at", F.col("source").asc_nulls_last())
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("weight", turn)
        .withColumn("fills_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - most * (F.sum("source_size").over(filling) - F.col("source_size")))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("level").isNull() | (F.col("fills_at") <= F.col("level")), most * F.col("source_size").cast("double")).otherwise(F.col("weight") * F.col("level")))
        .select("source", "source_size", "documents", "target")
    )


def cube_flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 while their sum, and that of probability times size, stay as they are.

    At most two stay undecided.
    """
    p, s = chance.tolist(), size.tolist()
    draws = iter(rng.random(3 * len(p) + 3).tolist())
    waiting, some = iter(range(len(p))), []
    while True:
        some = [i for i in some if 0.0 < p[i] < 1.0]
        while len(some) < 3 and (i := next(waiting, None)) is not None:
            if 0.0 < p[i] < 1.0:
                some.append(i)
        if len(some) < 3:
            return np.array(p)
        a, b, c = (s[i] for i in some)
        way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        ahead = min((1 - p[i]) / w if w > 0 else p[i] / -w for i, w in zip(some, way) if w)
        back = min(p[i] / w if w > 0 else (1 - p[i]) / -w for i, w in zip(some, way) if w)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, w in zip(some, way):
            moved = p[i] + step * w
            p[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved


def cube_landing(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Decide every document: fly, draw the last two, then turn over documents, largest first, that bring the total nearer.

    The flight leaves the largest documents to the end, so without the last
    step one of them could put a small source well off its target.
    """
    moved = cube_flight(chance, size, rng)
    decided = np.where(rng.random(len(moved)) < moved, 1.0, 0.0)
    missing = float(chance @ size - decided @ size)
    for i in np.argsort(-size, kind="stable"):
        change = size[i] * (1 - 2 * decided[i])
        if 0 < chance[i] < 1 and abs(missing - change) < abs(missing):
            decided[i], missing = 1 - decided[i], missing - change
    return decided


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words of every document.

    The draws depend on the seed and the documents only, not on how rows are
    spread. Null and empty texts have size 0 and are drawn like others. Rows
    with equal ``doc_id`` and ``source`` count as one document; either may be
    null.
    """
    sizes = stored(document_sizes(docs), "document-sizes")
    targets = source_targets(sizes, weights, most).withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rows = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("copies", F.floor("ratio").cast("int"))
        .withColumn("chance", F.col("ratio") - F.col("copies"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / BLOCK_ROWS)))
        .withColumn("late", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("documents")) < LANDING_ROWS)
        .select("doc_id", "source", "size", "source_size", "target", "copies", "chance", "block", "late")
    )

    def draw(decide: Callable[[np.ndarray, np.ndarray, np.random.Generator], np.ndarray]):
        def drawn(table: pa.Table) -> pa.Table:
            table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
            source = table["source"][0].as_py()
            rng = np.random.default_rng([seed, table["block"][0].as_py(), zlib.crc32((source or "").encode()), source is None])
            moved = decide(table["chance"].to_numpy(), table["size"].to_numpy(), rng)
            return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(moved))

        return drawn

    flown = rows.where("NOT late").groupBy("source", "block").applyInArrow(draw(cube_flight), rows.schema)
    flown = stored(flown.union(rows.where("late")), "balanced-draws")
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = flown.where(undecided).withColumn("block", F.lit(BLOCK_ROWS).cast("long")).groupBy("source").applyInArrow(draw(cube_landing), rows.schema)
    copies = F.col("copies") + F.col("chance").cast("int")
    return flown.where(~undecided).union(landed).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document of the corpus."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
