"""Words and word-sequence names of whole batches of texts, computed on their UTF-8 bytes.

Every function works on arrays that span many documents, so the cost of a word
is a few nanoseconds and no Python string is made for it. A name is a 64-bit
hash of the content alone: equal words, or equal sequences of words, get equal
names in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_U = np.uint64
#: Masks that keep the first 0 to 8 of eight bytes.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Byte classes: 0 separates words (space and \t \n \v \f \r), 1 belongs to a word.
PLAIN = np.ones(256, np.uint8)
PLAIN[[9, 10, 11, 12, 13, 32]] = 0

#: As PLAIN, but ASCII punctuation is class 2, so a word and the marks around it are separate tokens.
MARKS = PLAIN.copy()
for _low, _high in ((33, 48), (58, 65), (91, 97), (123, 127)):
    MARKS[_low:_high] = 2

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES, rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, or one longer text, and at most ``rows`` rows."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = min(row + rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield batch.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each row begins (with the end of the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a run of documents, in order. Document d has words ``first[d]`` to ``first[d + 1] - 1``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    name: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of all runs of ``length`` words inside one document, and the index of each run's first word."""
        n = len(self.name) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + length <= last[:n])
        return sequence_names(self.name, length)[at], at


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """The name of each run of ``length`` consecutive names."""
    n = len(names) - length + 1
    out = np.full(max(n, 0), length, np.uint64)
    for k in range(length if n > 0 else 0):
        out = out * _U(0xD6E8FEB86659FD93) + names[k : k + n]
    return mix(out)


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = PLAIN, fold: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of one byte class other than 0, and name each run by its content.

    ``fold`` maps bytes before naming, for instance to lower case.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    cuts = np.flatnonzero(change)
    used = kind[cuts[:-1]] != 0
    start, end = cuts[:-1][used], cuts[1:][used]
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first, span_names(data if fold is None else fold[data], start, end))


def span_names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names of the byte spans ``start`` to ``end``, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each place on
    # The length is spread over all bits first, so that a NUL at the end never makes up for a missing character.
    names = _absorb((end - start).astype(np.uint64) * _U(0xA0761D6478BD642F), eight[start], end - start)
    more, at = np.flatnonzero(end - start > 8), 8
    while len(more):
        names[more] = _absorb(names[more], eight[start[more] + at], end[more] - start[more] - at)
        at += 8
        more = more[end[more] - start[more] > at]
    return mix(names)


def _absorb(names: np.ndarray, eight: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Fold the first ``left`` (at most 8) of eight bytes into each name."""
    names = (names ^ (eight & _KEEP[np.minimum(left, 8)])) * _U(0x9E3779B97F4A7C15)
    return names ^ (names >> _U(32))


def word_counts(texts: pa.Array) -> np.ndarray:
    """Words in each text, without naming them."""
    data, offsets = text_bytes(texts)
    inside = PLAIN[data] != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = inside[begins]
    return np.diff(np.searchsorted(np.flatnonzero(starts), offsets))  # numbers for each word, not for each byte
