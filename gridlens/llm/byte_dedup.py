"""Removing long byte strings that occur earlier in the corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.repeats import Windows, covered, without_repeats
from gridlens.llm.tables import read_documents
from gridlens.llm.words import mix, text_bytes

WINDOW_BYTES, ANCHOR_BYTES = 100, 32

_U = np.uint64
_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of an odd base modulo 2^64, kept for later texts."""
    known = _POWERS.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * _U(pow(base, len(known), 1 << 64))])
    _POWERS[base] = known
    return known


def byte_windows(batch: pa.RecordBatch, length: int = WINDOW_BYTES) -> Windows:
    """All windows of so many bytes; the anchor is the smallest name among the shorter strings inside."""
    data, offsets = text_bytes(batch.column("text"))
    n = len(data) - length + 1
    last = np.repeat(offsets[1:], np.diff(offsets))
    at = np.flatnonzero(np.arange(max(n, 0)) + length <= last[: max(n, 0)])
    if not len(at):
        return Windows(np.zeros(0, np.uint64), np.zeros(0, np.uint64), at, at, np.zeros(0, np.uint64))
    values = mix(np.arange(1, 257, dtype=np.uint64))[data]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(data))[: len(data)])])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))

    def names(size: int) -> np.ndarray:
        return mix((sums[size:] - sums[:-size]) * inverse[: len(sums) - size])

    short = names(ANCHOR_BYTES)
    after = _smallest(short[1:], length - ANCHOR_BYTES)
    least = np.minimum(short[: len(after)], after)
    past = np.append(short[length - ANCHOR_BYTES + 1 :], ~_U(0))  # the name that only the next window reaches
    twice = np.unique(least[short[: len(after)] == np.minimum(after, past)])  # an anchor that returns before its stretch ends
    return Windows(names(length)[at], least[at], at, np.searchsorted(offsets, at, "right") - 1, twice)


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values, from two overlapping stretches at a time."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def remove_repeated_bytes(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or before in the same one. A null
    text is empty.
    """

    def finish(batch: pa.RecordBatch, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        gone = covered(at, length, len(data))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        opens[begins] = gone[begins]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) for flags in (gone, opens))
        left = np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
        kept = data[~gone].tobytes()
        hashes = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(left[:-1], left[1:])]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), pa.array(hashes)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return without_repeats(docs, lambda batch: byte_windows(batch, length), finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", within=True)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document occur earlier in the corpus, and a checksum of what is left."""
    return remove_repeated_bytes(read_documents(spark, folder))
