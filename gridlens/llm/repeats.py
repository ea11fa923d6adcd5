"""Finding every window of the corpus that also starts in an earlier document.

A window is a run of a fixed number of words or bytes. Comparing all windows of
a corpus would shuffle several times its size, so the search has two steps. Each
window has an anchor, a name drawn from its own content alone, which a whole
stretch of neighbouring windows shares; equal windows have equal anchors. First
whole stretches are compared: one that also stands in an earlier document goes
with all its windows, as most of a copied text does. Then the windows of the
others are compared, each distinct stretch once, and only where different
stretches share an anchor. Documents are read in groups, and answers go back to
the group that needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.packing import by_bucket, one_each, packed, unpacked
from gridlens.llm.tables import partitions, texts
from gridlens.llm.words import mix, slices

_U = np.uint64


@dataclass
class Windows:
    """Windows of some documents: ``name``, ``anchor``, place ``at`` and ``doc`` of each, in order.

    ``twice`` lists anchors that can come back within one stretch of windows.
    """

    name: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    doc: np.ndarray
    twice: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))


Parse = Callable[[pa.RecordBatch], Windows]


def _pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.sort_by("doc_id").combine_chunks().to_batches():
        yield from slices(batch)


def _filled(table: pa.Table) -> pa.Table:
    """Only rows that hold names, so that many groups with little for each other exchange few rows."""
    sizes = [pc.binary_length(table[c]) for c in ("names", "late") if c in table.column_names]
    return table.filter(pc.greater(pc.max_element_wise(*sizes), 0))


def _occurrences(windows: Windows) -> np.ndarray:
    """The first window of each stretch with one anchor."""
    if not len(windows.anchor):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], (windows.anchor[1:] != windows.anchor[:-1]) | (windows.doc[1:] != windows.doc[:-1])]))


def _stretches(windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first window of each stretch, how many windows it has, and its name: that of its windows together."""
    first = _occurrences(windows)
    size = np.diff(np.append(first, len(windows.name)))
    total = np.add.reduceat(windows.name, first) if len(first) else np.zeros(0, np.uint64)
    return first, size, mix(total + size.astype(np.uint64))


def _own_repeats(table: pa.Table, parse: Parse) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors of a group in order, and whether each occurs more than once in it."""
    found = [x for w in map(parse, _pieces(table)) for x in (w.anchor[_occurrences(w)], w.twice)]
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _listed(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def is_late(names: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which names another group has in an earlier document."""
    late = np.zeros(len(names), bool)
    if len(names):
        order, begin, times = one_each(names)
        late[order] = np.repeat(np.minimum.reduceat(firsts[order], begin), times) < firsts[order]
    return late


def compare_stretches(names: np.ndarray, firsts: np.ndarray, anchors: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the stretches whose windows have to be compared, and of those that stand in an earlier document."""
    late = is_late(names, firsts)
    new = np.flatnonzero(~late)
    if len(new):
        order, begin, times = one_each(anchors[new])
        new = new[order]
        new = new[np.repeat(np.minimum.reduceat(part[new], begin) < np.maximum.reduceat(part[new], begin), times)]
    return new, np.flatnonzero(late)


def without_repeats(docs: DataFrame, parse: Parse, finish: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], schema: str, within: bool) -> DataFrame:
    """Apply ``finish`` to the documents and the windows (their document and place) that start earlier too.

    Earlier means a smaller ``doc_id`` or, with ``within``, a smaller place in
    the same document. A row without an id comes before all others; rows with
    equal ids are not compared with each other. A null text is empty.
    """
    groups = 2 * partitions(docs.sparkSession)
    grouped = texts(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    spread = np.arange(groups, dtype=np.int32)

    def first_owners(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """Each distinct name once, with its first owner and what else came with it, in order of the owners."""
        names, owners, *more = map(np.concatenate, zip(*found))
        _, first = np.unique(names, return_index=True)  # pieces are in order of doc_id
        first.sort()  # equal owners side by side take little room once compressed
        return names[first], owners[first], *(x[first] for x in more)

    def send_stretches(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for piece in _pieces(table):
            windows = parse(piece)
            first, _, names = _stretches(windows)
            found.append((names, piece.column("doc_id").to_numpy()[windows.doc[first]], windows.anchor[first]))
        names, owners, anchors = first_owners(found)
        order, cuts = by_bucket((anchors % _U(groups)).astype(np.int32), groups)
        rest = (anchors[order] >> _U(32)).astype(np.uint32)  # anchors that agree by chance only cause more windows to be compared
        return _filled(pa.table({"bucket": spread, "part": np.full(groups, table["part"][0].as_py(), np.int32), "names": packed(names[order], cuts), "firsts": packed(owners[order], cuts), "anchors": packed(rest, cuts)}))

    def senders(table: pa.Table) -> np.ndarray:
        return np.repeat(table["part"].to_numpy(), pc.binary_length(table["names"]).to_numpy() // 8)

    def meet_stretches(table: pa.Table) -> pa.Table:
        names, part = unpacked(table["names"], np.uint64), senders(table)
        new, late = compare_stretches(names, unpacked(table["firsts"], np.int64), unpacked(table["anchors"], np.uint32), part)
        (order, cuts), (late_order, late_cuts) = by_bucket(part[new], groups), by_bucket(part[late], groups)
        return _filled(pa.table({"part": spread, "names": packed(names[new][order], cuts), "late": packed(names[late][late_order], late_cuts)}))

    def send_windows(table: pa.Table, met: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "names": pa.array([], pa.binary()), "firsts": pa.array([], pa.binary()), "late": pa.array([], pa.binary())})
        asked, found = np.sort(unpacked(met["names"], np.uint64)), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for piece in _pieces(table) if len(asked) else ():
            windows = parse(piece)
            _, size, names = _stretches(windows)
            compared = np.repeat(_listed(names, asked), size)
            found.append((windows.name[compared], piece.column("doc_id").to_numpy()[windows.doc[compared]]))
        names, owners = first_owners(found)
        order, cuts = by_bucket((names % _U(groups)).astype(np.int32), groups)
        part = table["part"][0].as_py()
        late = [b""] * groups
        late[part] = b"".join(met["late"].to_pylist())  # the group's own answers pass through to the last step
        return _filled(pa.table({"bucket": spread, "part": np.full(groups, part, np.int32), "names": packed(names[order], cuts), "firsts": packed(owners[order], cuts), "late": pa.array(late, pa.binary())}))

    def meet_windows(table: pa.Table) -> pa.Table:
        names, part = unpacked(table["names"], np.uint64), senders(table)
        late = is_late(names, unpacked(table["firsts"], np.int64))
        order, cuts = by_bucket(part[late], groups)
        answers = pa.table({"part": spread, "names": packed(names[late][order], cuts), "late": pa.array([b""] * groups, pa.binary())})
        passed = table.select(["part", "late"]).add_column(1, "names", pa.array([b""] * table.num_rows, pa.binary()))
        return _filled(pa.concat_tables([answers, passed]))

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _empty(schema)
        # Each of these starts in a document before all of this group that hold it.
        elsewhere, stretches = (np.sort(unpacked(earlier[c], np.uint64)) for c in ("names", "late"))
        anchors, times = _own_repeats(table, parse)
        repeated, out, seen_names, seen_docs = anchors[times > 1], [], np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for piece in _pieces(table):
            windows, ids = parse(piece), piece.column("doc_id").to_numpy()
            mine = ids[windows.doc]
            _, size, whole = _stretches(windows)
            gone = _listed(windows.name, elsewhere) | np.repeat(_listed(whole, stretches), size)
            local = np.flatnonzero(_listed(windows.anchor, repeated))
            if len(local):
                names, first, kind = np.unique(windows.name[local], return_index=True, return_inverse=True)
                gone[local] |= mine[local[first]][kind] < mine[local]
                if within:
                    order = np.lexsort((local, windows.doc[local], kind))
                    gone[local[order[1:]]] |= (kind[order[1:]] == kind[order[:-1]]) & (windows.doc[local[order[1:]]] == windows.doc[local[order[:-1]]])
                before = _listed(windows.name[local], seen_names)
                gone[local[before]] |= seen_docs[np.searchsorted(seen_names, windows.name[local[before]])] < mine[local[before]]
                new = ~_listed(names, seen_names)
                seen_names, seen_docs = np.concatenate([seen_names, names[new]]), np.concatenate([seen_docs, mine[local[first[new]]]])
                order = np.argsort(seen_names)
                seen_names, seen_docs = seen_names[order], seen_docs[order]
            out.append(finish(piece, windows.doc[gone], windows.at[gone]))
        return pa.Table.from_batches(out)

    sent = grouped.groupBy("part").applyInArrow(send_stretches, "bucket int, part int, names binary, firsts binary, anchors binary")
    met = sent.groupBy("bucket").applyInArrow(meet_stretches, "part int, names binary, late binary")
    windows = grouped.groupBy("part").cogroup(met.groupBy("part")).applyInArrow(send_windows, "bucket int, part int, names binary, firsts binary, late binary")
    earlier = windows.groupBy("bucket").applyInArrow(meet_windows, "part int, names binary, late binary")
    done = grouped.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(remove, schema)
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def _empty(schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.table({name: pa.array([], kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))})


def covered(at: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window that starts at one of ``at``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + length, -1)
    return np.cumsum(edge[:-1]) > 0
