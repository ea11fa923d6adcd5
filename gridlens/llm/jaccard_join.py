"""Exact similarity join of documents by the Jaccard index of their word shingles.

The join never forms all pairs of a group. It works from the outside in:

1. A document can only link if most of its shingles occur elsewhere too, so
   shingles are counted once and all other documents are settled at once.
2. The rest are gathered into families: two similar sets must share a shingle
   among the rarest of each, so the holders of such a shingle meet, and those
   whose sketches don't rule it out join one family. Sharing a passage alone
   joins nobody, or families would grow together as a corpus grows.
3. Inside a family, sets are compared through index lists ordered by set size,
   which lets a search skip to the block of possible sizes. A set much like the
   one before it takes over that set's counted overlaps and only looks up the
   shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components
from gridlens.llm.packing import by_bucket, one_each, packed, unpacked
from gridlens.llm.sketches import parity_sketch, possible_links
from gridlens.llm.tables import discard, partitions, read_documents, sendable, stored, texts
from gridlens.llm.words import LOWER, find_words, mix, sequence_names, slices, text_bytes

#: Stands for a missing id, so no document may have it.
NO_ID = -(2**63 - 1)
#: Words of a shingle, and the least similarity of two linked documents in percent.
SHINGLE_WORDS, PERCENT = 5, 75
#: Shingles compared in one task; larger families are split into pairs of blocks of about half this size.
TASK_SHINGLES = 2_000_000
#: Most frequent shingles that are known to every task when it picks a set's rarest ones.
FREQUENT = 1 << 20
#: Sets that meet in one task because of one shingle; more of them meet in pairs of blocks of half this size.
MEETING = 1 << 14
#: Documents of a batch at most, so that 16 bits tell them apart.
MOST_HOLDERS = (1 << 16) - 1

_U = np.uint64


def shingle_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text shorter than a shingle has its whole word sequence as one."""
    found = find_words(*text_bytes(batch.column("text")), fold=LOWER)
    names, at = found.sequences(words)
    cuts = np.searchsorted(at, found.first)
    sets = [np.unique(names[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for d in np.flatnonzero((np.diff(found.first) > 0) & (np.diff(cuts) == 0)):
        short = found.name[found.first[d] : found.first[d + 1]]
        sets[d] = sequence_names(short, len(short))
    return sets


def dealt_shingles(sets: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of at most MOST_HOLDERS sets, dealt out by bucket.

    Returns the buckets used, where each one's shingles begin (with the end of
    the last), the shingles as 32 bits, the steps from holder to holder, and how
    many shingles of each set another one holds too. A single holder is counted
    from 1; 0 stands for several. ``sets`` is emptied, and arrays with a value
    for each shingle go as soon as they have been used: they are most of the
    memory of a task.
    """
    sizes = [len(s) for s in sets]
    every, holder = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    sets.clear()
    order, begin, times = one_each(every)
    shared = np.bincount(holder[order[np.repeat(times > 1, times)]], minlength=len(sizes))
    first, once = order[begin], times == 1
    del order, begin, times
    single = np.zeros(len(every), bool)
    single[first[once]] = True
    several = every[first[~once]]
    del first, once
    names = np.concatenate([several, every[single]])
    holder = np.concatenate([np.zeros(len(several), np.uint16), holder[single] + np.uint16(1)])
    del every, single, several
    order, cuts = by_bucket((names % _U(buckets)).astype(np.int32), buckets)
    names, holder = (names >> _U(32)).astype(np.uint32)[order], holder[order]
    del order
    used = np.flatnonzero(np.diff(cuts))
    steps = np.diff(holder, prepend=np.uint16(0))
    steps[cuts[used]] = holder[cuts[used]]
    return used, np.append(cuts[used], cuts[-1]), names, steps, shared


def shared_counts(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``n_shared``: how many of a document's shingles another row may hold too.

    Shingles travel as 32 bits beside their bucket, so a chance collision can
    raise ``n_shared`` but nothing lowers it. A shingle that a task sees in
    several documents is sent on once for all of them. Holders travel as steps
    from one document of the batch to the next, and the answers go back to the
    batch, which is known by its ids; so rows must come in a repeatable order,
    as they do from files.
    """
    buckets = 2 * partitions(docs.sparkSession)
    schema = "bucket int, batch long, rest binary, steps binary, ids binary, sizes binary, shared binary"
    answer = "batch long, at binary, times binary, ids binary, sizes binary, shared binary"

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole, size=8 << 20, rows=MOST_HOLDERS)):
            sets = [s for piece in slices(batch) for s in shingle_sets(piece, words)]
            ids = np.array(batch.column("doc_id").fill_null(NO_ID))
            sizes = np.array([len(s) for s in sets], np.int64)
            used, ends, names, steps, shared = dealt_shingles(sets, buckets)
            key = int.from_bytes(blake2b(ids.tobytes(), digest_size=8).digest(), "little", signed=True)
            told = [pa.array([ids.tobytes()], pa.binary()), pa.array([sizes.tobytes()], pa.binary()), pa.array([shared.astype(np.int64).tobytes()], pa.binary())]
            none = pa.nulls(len(used), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), key)), packed(names, ends), packed(steps, ends), none, none, none],
                schema_names,
            )
            yield pa.RecordBatch.from_arrays([pa.array([key % buckets], pa.int32()), pa.array([key]), *[pa.nulls(1, pa.binary())] * 2, *told], schema_names)

    def meet(table: pa.Table) -> pa.Table:
        own = table.filter(table["ids"].is_valid())
        sent = table.filter(table["ids"].is_null())
        rest, steps = unpacked(sent["rest"], np.uint32), unpacked(sent["steps"], np.uint16)
        n = np.array([len(r) // 4 for r in sent["rest"].to_pylist()], np.int64)
        walked = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
        holder = walked[1:] - np.repeat(walked[np.cumsum(n) - n], n)
        order, _, times = one_each(rest)
        found = order[np.repeat(times > 1, times)]
        found = found[holder[found] > 0]
        rows, counts = np.unique(np.repeat(np.arange(len(n)), n)[found] << 16 | holder[found], return_counts=True)
        cuts = np.searchsorted(rows >> 16, np.arange(len(n) + 1))
        none = pa.nulls(len(n), pa.binary())
        answers = pa.table([sent["batch"], packed((rows & 0xFFFF).astype(np.uint16), cuts), packed(counts.astype(np.int32), cuts), none, none, none], answer_names)
        none = pa.nulls(len(own), pa.binary())
        return pa.concat_tables([answers, pa.table([own["batch"], none, none, own["ids"], own["sizes"], own["shared"]], answer_names)])

    def total(table: pa.Table) -> pa.Table:
        ids, sizes, shared = (unpacked(table[c].drop_null(), np.int64) for c in ("ids", "sizes", "shared"))
        at, times = unpacked(table["at"].drop_null(), np.uint16), unpacked(table["times"].drop_null(), np.int32)
        more = np.bincount(at.astype(np.int64) - 1, times, len(ids)).astype(np.int64)
        return pa.table({"doc_id": ids, "n_shingles": sizes, "n_shared": shared + more})

    schema_names, answer_names = ([part.split()[0] for part in text.split(", ")] for text in (schema, answer))
    met = docs.mapInArrow(probe, schema).groupBy("bucket").applyInArrow(meet, answer)
    rows = met.groupBy("batch").applyInArrow(total, "doc_id long, n_shingles long, n_shared long")
    return rows.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.sum("n_shared").alias("n_shared"))


def distinct_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Each distinct shingle set once, under its smallest document (``id``, ``size``, ``shingles``), and links from copies to it.

    The stored tables that both are read from come third.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            sets = shingle_sets(batch, words)
            sums = [np.array([s.sum(dtype=np.uint64), mix(s ^ _U(len(s))).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sums, pa.binary()), pa.array([len(s) for s in sets], pa.int32()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "content", "size", "shingles"],
            )

    built = docs.mapInArrow(build, "id long, content binary, size int, shingles binary").where("size > 0")
    sets = stored(built.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    first = stored(sets.groupBy("content").agg(F.min(F.struct("id", "row")).alias("first")).select("content", "first.*"), "first-copies")
    copies = sets.select("id", "content").join(first.select("content", F.col("id").alias("first")), "content")
    return sets.join(sendable(first.select("row")), "row", "left_semi").select("id", "size", "shingles"), copies.selectExpr("id AS a", "first AS b").where("a <> b"), [sets, first]


def families(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node`` and ``component`` of every set that may have a partner; sets in different components never link."""
    buckets = 2 * partitions(sets.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, times = np.unique(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64), return_counts=True)
            order, cuts = by_bucket((names % _U(buckets)).astype(np.int32), buckets)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), packed(names[order], cuts), packed(times[order].astype(np.int32), cuts)], ["bucket", "names", "times"])

    def often(table: pa.Table) -> pa.Table:
        names, place = np.unique(unpacked(table["names"], np.int64), return_inverse=True)
        times = np.bincount(place, unpacked(table["times"], np.int32), len(names)).astype(np.int64)
        return pa.table({"name": names[times > 3], "times": times[times > 3]})

    counted = sets.mapInArrow(count, "bucket int, names binary, times binary").groupBy("bucket").applyInArrow(often, "name long, times long")
    rows = counted.orderBy(F.desc("times"), "name").limit(FREQUENT).toPandas()
    rows = rows.sort_values("name")
    frequent = sets.sparkSession.sparkContext.broadcast((rows["name"].to_numpy(np.int64), rows["times"].to_numpy(np.int64)))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_times = frequent.value
        for batch in batches:
            names, holders = [], []
            for key, shingles in zip(batch.column("id").to_pylist(), batch.column("shingles").to_pylist()):
                s = np.frombuffer(shingles, np.int64)
                times = np.zeros(len(s), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    times = np.where(known[at] == s, known_times[at], 0)
                keep = len(s) - (percent * len(s) + 99) // 100 + 1
                names.append(s[np.lexsort((s, times))[:keep]])
                holders.append(np.full(keep, key, np.int64))
            names, holders = np.concatenate(names), np.concatenate(holders)
            order, cuts = by_bucket((names.astype(np.uint64) % _U(buckets)).astype(np.int32), buckets)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), packed(names[order], cuts), packed(holders[order], cuts)], ["bucket", "name", "holder"])

    def meet(table: pa.Table) -> pa.Table:
        names, holders = unpacked(table["name"], np.int64), unpacked(table["holder"], np.int64)
        order, begin, times = one_each(names)
        found: dict[int, np.ndarray] = {}
        if len(names):
            # Neighbouring shingles mostly have the same holders, who need to meet only once.
            who = np.add.reduceat(mix(holders[order].astype(_U)), begin)
            _, first = np.unique(who, return_index=True)
            for k in first[times[first] > 1].tolist():
                members = np.unique(holders[order[begin[k] : begin[k] + times[k]]])
                blocks = np.array_split(members, -(-2 * len(members) // MEETING)) if len(members) > MEETING else [members]
                for i, one in enumerate(blocks):
                    for j in range(i + (len(blocks) > 1), len(blocks)):
                        found[int(mix(who[k : k + 1] + _U(i << 32 | j)).view(np.int64)[0])] = one if i == j else np.concatenate([one, blocks[j]])
        return pa.table({"meeting": pa.array(list(found), pa.int64()), "members": pa.array(list(found.values()), pa.list_(pa.int64()))})

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [parity_sketch(np.frombuffer(s, np.uint64)) for s in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), pa.array(drawn, pa.binary())], ["id", "size", "sketch"])

    def compare(table: pa.Table) -> pa.Table:
        a, b = possible_links(table["meeting"].to_numpy(), table["id"].to_numpy(), table["size"].to_numpy().astype(np.int64), table["sketch"].to_pylist(), percent)
        return pa.table({"a": a, "b": b})

    sent = sets.select("id", "shingles").mapInArrow(rarest, "bucket int, name binary, holder binary")
    meetings = sent.groupBy("bucket").applyInArrow(meet, "meeting long, members array<long>").dropDuplicates(["meeting"])
    sketches = sets.select("id", "size", "shingles").mapInArrow(sketch, "id long, size int, sketch binary")
    met = meetings.select("meeting", F.explode("members").alias("id")).join(sketches, "id").withColumn("bucket", F.pmod("meeting", F.lit(buckets)))
    return connected_components(met.groupBy("bucket").applyInArrow(compare, "a long, b long"))


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly those of the sets that chains of similar sets connect."""
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), sets[k][:1].tolist(), ids[k]))
    ids, sets = ids[order], [sets[k] for k in order]
    sizes, m = np.array([len(s) for s in sets]), len(sets)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    tokens = [token[a:b] * m for a, b in zip(cuts[:-1], cuts[1:])]
    index = np.sort(token * m + np.repeat(np.arange(m), sizes))

    def overlaps(lists: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the index lists hold each set from ``low`` to ``high``; other blocks are skipped."""
        begin, end = np.searchsorted(index, lists + low), np.searchsorted(index, lists + high)
        n = end - begin
        at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
        return np.bincount(index[at] - np.repeat(lists, n) - low, minlength=high - low)

    group, links, last = np.arange(m), [], None
    for i in range(m):
        low, high = i + 1, int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        if low >= high:
            last = None
            continue
        counts = None
        if last is not None:
            before, until, known = last
            gone, new = np.setdiff1d(tokens[before], tokens[i], True), np.setdiff1d(tokens[i], tokens[before], True)
            if len(gone) + len(new) < sizes[i] // 2 and until > low:
                counts = known[low - before - 1 :] - overlaps(gone, low, until) + overlaps(new, low, until)
                if high > until:
                    counts = np.concatenate([counts, overlaps(tokens[i], until, high)])
        if counts is None:
            counts = overlaps(tokens[i], low, high)
        last = (i, high, counts)
        alike = 100 * counts >= percent * (sizes[i] + sizes[low:high] - counts)
        near, at = np.unique(group[low:high][alike], return_index=True)
        for other, k in zip(near, np.flatnonzero(alike)[at]):
            if other != group[i]:
                links.append((int(ids[i]), int(ids[low + k])))
                group[group == other] = group[i]
    return links


def similar_sets(sets: DataFrame, family: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of each family."""
    placed = sets.join(sendable(stored(family, "families")), F.col("id") == F.col("node")).select("component", "id", "size", "shingles")
    blocks = placed.groupBy("component").agg(F.ceil(2 * F.sum("size") / TASK_SHINGLES).cast("int").alias("blocks"))
    large = stored(blocks.where("blocks > 1"), "large-families")
    count = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("id"), count).cast("int")
    dealt = (
        placed.join(sendable(large), "component", "left")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
        .select("component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "id", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        links = linked_sets(table["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    dealt = dealt.repartition(4 * partitions(sets.sparkSession), "component", "i", "j")  # little data, but much work on it
    return dealt.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their shingle sets' intersection is at least
    ``percent`` of their union; a component holds what links connect and is
    named by its smallest ``doc_id``. A document without words has no shingles
    and is alone. Rows that repeat an id count as one document with the larger
    set's size; rows without an id give one row without a component.
    """
    docs = texts(docs)
    counts = stored(shared_counts(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))), words), "shared-counts")
    possible = counts.where(f"doc_id <> {NO_ID} AND n_shingles > 0 AND 100 * n_shared >= {percent} * n_shingles").select("doc_id")
    sets, copies, used = distinct_sets(docs.join(sendable(possible), "doc_id", "left_semi"), words)
    links = similar_sets(sets, families(sets, percent), percent)
    found = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    discard(*used)
    return counts.join(found, "doc_id", "left").selectExpr(f"nullif(doc_id, {NO_ID}) AS doc_id", "n_shingles", f"coalesce(component, nullif(doc_id, {NO_ID})) AS component_id")


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-identical documents over the whole corpus."""
    return similar_documents(read_documents(spark, folder))
