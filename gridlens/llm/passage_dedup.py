"""Removing passages that an earlier document holds too, by recompression of its words.

Each round joins some neighbouring symbols into one: a symbol is a left or a
right one by its name, and a left one takes the right one after it. What is
joined depends on the two symbols alone and names are hashes of content, so the
inside of a repeated passage turns into the same symbols in every document and
every task. A run of one word has equal neighbours, which never join, and stays
as it is. After two rounds a symbol has up to four words. With three words on
either side, which are all that can influence it, it lies inside every repeat
that holds these words, and serves as the anchor by which repeats are found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.repeats import Windows, covered, without_repeats
from gridlens.llm.tables import read_documents
from gridlens.llm.words import find_words, mix, text_bytes

WINDOW_WORDS, ROUNDS = 13, 2
#: Words beside a symbol that can decide its extent.
MARGIN = (1 << ROUNDS) - 1

_U = np.uint64


def recompress(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Start of each symbol after some rounds over the words of several documents, and the symbols' names."""
    start, opens = np.arange(len(names)), np.zeros(len(names) + 1, bool)
    opens[first] = True
    for turn in range(rounds):
        right = (mix(names + _U(turn)) & _U(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:] & ~opens[start[1:]])
        names = names.copy()
        names[joined] = mix(names[joined] * _U(0x9E3779B97F4A7C15) + names[joined + 1])
        start, names = np.delete(start, joined + 1), np.delete(names, joined + 1)
    return start, names


def word_windows(batch: pa.RecordBatch, length: int = WINDOW_WORDS) -> Windows:
    """All windows of so many words; the anchor is the smallest name among the symbols inside, with their margins."""
    words = find_words(*text_bytes(batch.column("text")))
    names, at = words.sequences(length)
    if not len(at):
        return Windows(names, names, at, at)
    start, symbols = recompress(words.name, words.first)
    end = np.append(start[1:], len(words.name))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.name))])
    low, high = np.maximum(start - MARGIN, 0), np.minimum(end + MARGIN, len(words.name))
    value = mix(symbols + sums[high] - sums[low])  # names the symbol together with the words beside it
    best = np.full(len(words.name), ~_U(0))
    for back in range(length - 2 * MARGIN):
        place = start - MARGIN - back
        fits = (place >= 0) & (place + length >= end + MARGIN)
        best[place[fits]] = np.minimum(best[place[fits]], value[fits])
    return Windows(names, best[at], at, np.searchsorted(words.first, at, "right") - 1)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and the ``kept_text`` of every row.

    A word goes if it lies in ``length`` consecutive words that also start in a
    document with a smaller id. Kept words are joined by single spaces. A null
    text has no words.
    """

    def finish(batch: pa.RecordBatch, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        words = find_words(*text_bytes(batch.column("text")))
        gone = covered(at, length, len(words.name))
        raw, kept = words.data.tobytes(), []
        spans = list(zip(words.start.tolist(), words.end.tolist(), gone.tolist()))
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            kept.append(b" ".join([raw[s:e] for s, e, out in spans[a:b] if not out]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        hashes = [hashlib.sha256(k).hexdigest() for k in kept]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed), pa.array(hashes), pa.array([k.decode() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return without_repeats(docs, lambda batch: word_windows(batch, length), finish, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string", within=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and what is left."""
    return remove_repeated_passages(read_documents(spark, folder)).drop("kept_text")
