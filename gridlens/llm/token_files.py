"""Token ids of a corpus in Parquet files that can be read selectively.

Documents are written in the order of their ids, one row each, with the ids in
a list column. Dictionary pages keep frequent tokens short, values outside the
dictionary are delta-encoded, and row groups and pages are kept small enough
that a reader who wants some documents, or only their lengths, skips the rest
by the page index.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import partitions, read_documents, texts
from gridlens.llm.words import slices, span_names, text_bytes
from gridlens.session import workspace

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
#: Encoded parts that a Python worker remembers.
KNOWN_PARTS = 500_000
#: Writer settings: bytes of a row group and of a page, and the format version with delta encoding.
LAYOUT = {
    "compression": "zstd", "parquet.block.size": str(32 << 20), "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20), "parquet.writer.version": "PARQUET_2_0",
}


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE surely starts a new word: each text's start, and a space before a visible character.

    Tokens never cross such a place, so the parts between them can be encoded
    on their own. Characters that might be unusual white space don't count as
    visible.
    """
    after = np.append(data[1:], 32) if len(data) else data
    visible = ((after > 32) & (after < 127)) | ((after >= 0xC3) & (after <= 0xDF)) | ((after >= 0xE4) & (after <= 0xE9))
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 32) & visible
    cut[offsets] = True
    return np.flatnonzero(cut)


def encode_texts(column: pa.Array, tokenizer, end_id: int, known: dict[int, bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each closed by ``end_id``, and where each text's begin.

    Every distinct part is encoded once; ``known`` keeps the ids of up to
    KNOWN_PARTS parts by name for later calls.
    """
    known = {} if known is None else known
    data, offsets = text_bytes(column)
    cuts = _cuts(data, offsets)
    if len(data):
        names, sample, kind = np.unique(span_names(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        names = names.tolist()
        new = [k for k, name in enumerate(names) if name not in known]
        raw, begin, end = data.tobytes(), cuts[sample].tolist(), cuts[sample + 1].tolist()
        encoded = tokenizer.encode_batch_fast([raw[begin[k] : end[k]].decode("utf-8") for k in new], add_special_tokens=False)
        fresh = {names[k]: np.array(e.ids, np.int32).tobytes() for k, e in zip(new, encoded)}
        found = [known[name] if name in known else fresh[name] for name in names]
        if len(known) + len(fresh) <= KNOWN_PARTS:
            known.update(fresh)
    else:
        kind, found = np.zeros(0, np.int64), []
    size = np.array([len(f) // 4 for f in found], np.int64)
    begin = np.cumsum(size) - size
    ids = np.frombuffer(b"".join(found), np.int32)
    count = size[kind]
    before = np.concatenate([[0], np.cumsum(count)])
    starts = before[np.searchsorted(cuts[: len(kind)], offsets)] if len(kind) else np.zeros(len(offsets), np.int64)
    flat = ids[np.arange(before[-1]) + np.repeat(begin[kind] - before[:-1], count)]
    return np.insert(flat, starts[1:], end_id).astype(np.int32), starts + np.arange(len(starts))


@lru_cache(maxsize=1)
def _loaded(model: str) -> tuple[Any, dict[int, bytes]]:
    """The tokenizer and the parts it has encoded, kept by a Python worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(model), {}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write ``doc_id``, ``n_tokens`` and ``tokens`` of every row, in order of ``doc_id`` over all files.

    A null text is empty and has only the end id. Rows without an id come
    first; rows with equal ids stand together, ordered by text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _loaded(model.value)
        for batch in (piece for whole in batches for piece in slices(whole, size=4 << 20)):
            ids, starts = encode_texts(batch.column("text"), tokenizer, end_id, known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))], ["doc_id", "n_tokens", "tokens"])

    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = texts(docs).repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>").write.options(**LAYOUT).parquet(path)


def part_number(file: str) -> Column:
    """The number in a part file's name. Names themselves fall out of order once numbers outgrow their five digits."""
    return F.regexp_extract(file, r"^part-(\d+)", 1).cast("long")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: each document's ``start`` among all ids, ``n_tokens``, and the checksum of its ids."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            ids = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            checks = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("file", "row", "doc_id")), lists.value_lengths().cast(pa.int64()), pa.array(checks, pa.int64())], ["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    rows = files.select(*place, "doc_id", "tokens").mapInArrow(sums, "file string, row long, doc_id long, n_tokens long, ids_crc32 long")
    before = Window.partitionBy(F.lit(0)).orderBy(part_number("file")).rowsBetween(Window.unboundedPreceding, -1)
    totals = files.select(place[0], "n_tokens").groupBy("file").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = (F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start")
    return rows.join(totals, "file").select("doc_id", start, "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return what reading them back gives for each document."""
    docs = read_documents(spark, folder)
    path = workspace(spark, "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_index(spark, path)
