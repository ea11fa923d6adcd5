"""Document quality from hashed word n-grams, by logistic regression.

The model is trained with follow-the-regularised-leader updates: each weight
has a learning rate of its own and stays exactly 0 until its n-gram has proved
useful, which suits features that are mostly rare. A document's score is the
sparse dot product of its n-gram shares with the weights, so it doesn't depend
on the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_documents, texts
from gridlens.llm.words import MARKS, find_words, slices, text_bytes


#: The name that stands for a word just repeated.
AGAIN = np.uint64(1)


@dataclass(frozen=True)
class TrainingOptions:
    """``max_rows`` bounds the labelled documents that a model is fitted on; the rest are left out by hash of their id."""

    max_rows: int = 10_000
    slots: int = 1 << 18
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    scale: float = 20.0


def ngram_slots(batch: pa.RecordBatch, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, and where each document's begin.

    Punctuation marks count as words of their own. A pair belongs to the
    document of its first word; the last word of a text has no pair. A word
    that repeats one of the two before it is read as a sign for "again", so
    that droning texts look alike whichever word they repeat.
    """
    words = find_words(*text_bytes(batch.column("text")), classes=MARKS)
    place = np.arange(len(words.name)) - np.repeat(words.first[:-1], np.diff(words.first))
    again = np.zeros(len(words.name), bool)
    for back in (1, 2):
        again[back:] |= (words.name[back:] == words.name[:-back]) & (place[back:] >= back)
    words.name[again] = AGAIN
    pairs, at = words.sequences(2)
    both = np.full(2 * len(words.name), -1, np.int64)
    both[::2] = (words.name % np.uint64(slots)).astype(np.int64)
    both[2 * at + 1] = (pairs % np.uint64(slots)).astype(np.int64)
    used = both >= 0
    return both[used], np.concatenate([[0], np.cumsum(used)])[2 * words.first]


def train(examples: list[tuple[np.ndarray, int]], options: TrainingOptions) -> np.ndarray:
    """Weights for every slot and, last, the intercept. Without examples all are 0."""
    o, bias = options, options.slots
    z, n = np.zeros(o.slots + 1), np.zeros(o.slots + 1)

    def weights(z, n):
        return np.where(np.abs(z) <= o.l1, 0.0, (np.sign(z) * o.l1 - z) / ((o.beta + np.sqrt(n)) / o.alpha + o.l2))

    sparse = []
    for slots, label in examples:
        at, count = np.unique(slots, return_counts=True)
        sparse.append((np.append(at, bias), np.append(o.scale * count / max(len(slots), 1), 1.0), label))
    order = np.random.default_rng(7)
    for _ in range(o.epochs):
        for k in order.permutation(len(sparse)):
            at, x, label = sparse[k]
            z_at, n_at = z[at], n[at]
            w = weights(z_at, n_at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] = z_at + g - (np.sqrt(n_at + g * g) - np.sqrt(n_at)) / o.alpha * w
            n[at] = n_at + g * g
    return weights(z, n)


def fit_quality_model(docs: DataFrame, labels: DataFrame, options: TrainingOptions = TrainingOptions()) -> np.ndarray:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    Rows without an id or a label are ignored; a document labelled twice counts
    once, as the worse of its labels. At most ``options.max_rows`` labelled
    documents are used, always the same ones; these meet in one task, and only
    the finished weights reach the driver.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(options.max_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            slots, first = ngram_slots(batch, options.slots)
            packed = [slots[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(packed, pa.binary())], ["doc_id", "quality", "slots"])

    def fit(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["doc_id"].to_pylist(), table["slots"].to_pylist(), table["quality"].to_pylist()))
        model = train([(np.frombuffer(slots, np.int32), label) for _, slots, label in rows], options)
        return pa.table({"weights": pa.array([model.astype(np.float32).tobytes()], pa.binary())})

    marked = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = marked.mapInArrow(features, "doc_id long, quality int, slots binary").groupBy().applyInArrow(fit, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(options.slots + 1, np.float32)


def probability(batch: pa.RecordBatch, weights: np.ndarray, slots: int) -> np.ndarray:
    """The chance of label 1 for each text of a batch."""
    at, first = ngram_slots(batch, slots)
    sums = np.concatenate([[0.0], np.cumsum(weights[at], dtype=np.float64)])[first]
    dot = TrainingOptions.scale * np.diff(sums) / np.maximum(np.diff(first), 1) + float(weights[-1])
    return 1 / (1 + np.exp(-np.clip(dot, -35, 35)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for every row.

    A null or empty text has no n-grams and gets the intercept's score.
    Repeated rows are scored alike and all kept.
    """
    slots = len(weights) - 1
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            p = probability(batch, model.value, slots)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return texts(docs).mapInArrow(score, "doc_id long, score double, predicted int")


def accepted(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model predicts to be of quality 1."""
    slots, columns = len(weights) - 1, docs.columns
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("boolean")
    def good(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array(np.concatenate([probability(piece, model.value, slots) >= 0.5 for piece in slices(batch)] or [np.zeros(0, bool)]))

    return docs.where(good(F.coalesce("text", F.lit("")))).select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one id in three, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out third of the labels."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality_model(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
