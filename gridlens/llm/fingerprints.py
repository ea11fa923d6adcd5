"""Fingerprints of texts from prefix polynomial hashes.

One pass over a text gives the hash of every prefix; the hash of any span then
follows from two of them, whatever its length. A fingerprint holds the hash of
the whole text and the smallest hashes of its short spans, by which two texts
can be compared without being read again. The longest common start of two texts
is found by binary search over their prefix hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import partitions, read_documents, stored, texts
from gridlens.llm.words import mix

#: The modulus, and one base for each of the two hashes kept of every prefix.
PRIME, BASES = (1 << 31) - 1, (1_000_003, 911_382_323)
#: Characters of a compared span, and how many of their hashes a fingerprint keeps (a byte of each).
SPAN_CHARS, SLOTS = 16, 128

_U = np.uint64
_POWERS: dict[int, np.ndarray] = {}


def _mod(x: np.ndarray) -> np.ndarray:
    """Remainder by PRIME, which is one less than a power of two."""
    x = (x & _U(PRIME)) + (x >> _U(31))
    return np.where(x >= _U(PRIME), x - _U(PRIME), x)


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of a base, kept for later texts."""
    known = _POWERS.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, _mod(_mod(known * _U(pow(base, len(known), PRIME))))])
    _POWERS[base] = known
    return known


class PrefixHashes:
    """A text's characters and the hashes of all its prefixes."""

    def __init__(self, text: str):
        self.chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + _U(1)
        n = len(self.chars)
        self.prefixes = []
        for base in BASES:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_mod(_mod(self.chars * _powers(base, n)[:n])), out=sums[1:])
            self.prefixes.append(sums % _U(PRIME))

    def __len__(self) -> int:
        return len(self.chars)

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of a length; equal spans have equal hashes wherever they stand."""
        n = len(self) - length + 1
        inverse = pow(BASES[0], -1, PRIME)
        apart = self.prefixes[0][length:] + _U(PRIME) - self.prefixes[0][:n]
        return _mod(_mod(_mod(apart) * _powers(inverse, n)[:n]))

    def common_start(self, other: PrefixHashes) -> int:
        """Length of the longest common start, by binary search."""
        low, high = 0, min(len(self), len(other))
        while low < high:
            middle = (low + high + 1) // 2
            if all(a[middle] == b[middle] for a, b in zip(self.prefixes, other.prefixes)):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hash of the whole text, its length, and one byte for each slot's smallest span hash, in hex."""
        n = len(self)
        whole = int(self.prefixes[0][n]) << 32 | int(self.prefixes[1][n])
        return f"{whole:016x}{n:010x}" + self._slots().tobytes().hex()

    def _slots(self) -> np.ndarray:
        if not len(self):
            return np.zeros(SLOTS, np.uint8)
        hashes = mix(self.spans(min(SPAN_CHARS, len(self))))
        edges = np.arange(SLOTS, dtype=np.uint64) << _U(57)
        few = hashes[(hashes & _U((1 << 57) - 1)) < _U(int(min(1.0, 16 * SLOTS / len(hashes)) * ((1 << 57) - 1)) + 1)]
        for some in (few, hashes):  # the smallest of each slot are among the few, unless a slot has none there
            some = np.sort(some)
            at = np.searchsorted(some, edges)
            filled = (at < len(some)) & ((some[np.minimum(at, len(some) - 1)] >> _U(57)) == np.arange(SLOTS, dtype=np.uint64)) if len(some) else np.zeros(SLOTS, bool)
            if filled.all():
                break
        own = np.flatnonzero(filled)  # an empty slot takes over the next filled one
        return (some[at[own[np.searchsorted(own, np.arange(SLOTS)) % len(own)]]] & _U(255)).astype(np.uint8)


def likeness(a: str, b: str) -> float:
    """Estimated share of common spans, 0 to 1, from two fingerprints; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[26:]), np.uint8) for f in (a, b))
    return max(0.0, (float((x == y).mean()) - 1 / 256) / (1 - 1 / 256))


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the one that follows."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, common_start long"


def _compared(doc_id: int | None, text: str, mine: PrefixHashes, name: str, following: str, next_name: str) -> dict:
    edited = edited_text(text, following)
    other = PrefixHashes(edited)
    edited_name = other.fingerprint()
    return {
        "doc_id": doc_id, "n_chars": len(mine), "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": name, "edited_fingerprint": edited_name, "near_edited": likeness(name, edited_name), "near_next": likeness(name, next_name),
        "common_start": mine.common_start(other),
    }


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited form, whose end comes from the next document by ``doc_id``.

    After the last document comes the first. Null ids come first, rows with
    equal ids are ordered by text, and a null text is empty. Documents are
    sorted in ranges of ids; only the first and the last of each range are
    compared in a step of their own.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("common_start", pa.int64())])
    edges = schema.append(pa.field("range", pa.int32())).append(pa.field("last", pa.bool_())).append(pa.field("text", pa.string()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            for doc_id, text, part in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("range").to_pylist()):
                mine = PrefixHashes(text)
                name = mine.fingerprint()
                if held is None:
                    rows.append({"doc_id": doc_id, "range": part, "last": False, "text": text})
                else:
                    rows.append(_compared(*held, text, name))
                held = (doc_id, text, mine, name)
                if len(rows) >= 2000:
                    yield pa.RecordBatch.from_pylist(rows, edges)
                    rows = []
        if held is not None:
            rows.append({"doc_id": held[0], "range": part, "last": True, "text": held[1]})
        yield pa.RecordBatch.from_pylist(rows, edges)

    def close(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["range"], r["last"]))
        firsts = [r for r in rows if not r["last"]]
        out = []
        for k, row in enumerate(r for r in rows if r["last"]):
            mine, following = PrefixHashes(row["text"]), firsts[(k + 1) % len(firsts)]["text"]
            out.append(_compared(row["doc_id"], row["text"], mine, mine.fingerprint(), following, PrefixHashes(following).fingerprint()))
        return pa.Table.from_pylist(out, schema)

    ranged = texts(docs).repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    done = stored(ranged.withColumn("range", F.spark_partition_id()).mapInArrow(compare, _RESULT + ", range int, last boolean, text string"), "fingerprints")
    names = [f.name for f in schema]
    return done.where("last IS NULL").select(names).union(done.where("last IS NOT NULL").select("doc_id", "range", "last", "text").groupBy().applyInArrow(close, _RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited form."""
    return fingerprint_documents(read_documents(spark, folder))
