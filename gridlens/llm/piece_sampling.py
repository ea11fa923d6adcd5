"""Sampled segmentations of texts into SentencePiece pieces, and the way back.

All ways to cut a word into pieces form a lattice. Going forward, each place in
it gets the summed weight of all ways that lead there; going backward from the
end, pieces are drawn in proportion to those sums, which samples a whole
segmentation exactly by its probability. Random numbers are a hash of the
document's id and the place, so a document is always cut the same way.

Pieces start at a space or go on within a word, so words are cut independently:
the forward sums of a distinct word are computed once for all its occurrences.
A character without a piece is spelled in byte pieces, so decoding gives back
every text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_documents, texts
from gridlens.llm.words import mix, sequence_names, slices, span_names, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Longest word in bytes; longer ones are cut at a character. Longest piece in characters.
WORD_BYTES, PIECE_CHARS = 192, 16
#: Leading bits of a name by which most character runs are seen not to be a piece.
LISTED_BITS = 18

_U = np.uint64


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as arrays: text pieces by length and name, and every piece's bytes."""

    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # sorted names, ids, weights, beginnings of names
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def load_pieces(path: str, sharpness: float = 0.3) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    Its scores rank pieces by how early they were merged. A piece's weight is
    one over its rank, to the power of ``sharpness``: 0 draws all cuts alike,
    more prefers few and common pieces.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    content = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    for b, i in enumerate(byte_ids):
        content[i] = bytes([b])
    spelled = set(byte_ids.tolist())
    found: dict[int, list[tuple[int, int, float]]] = {n: [] for n in range(1, PIECE_CHARS + 1)}
    for i in range(size):
        piece = content[i].decode("utf-8", "replace")
        if i in spelled or not piece or " " in piece[1:] or len(piece) > PIECE_CHARS:
            continue
        name = int(sequence_names(_char_names(np.array([ord(c) for c in piece])), len(piece))[0])
        found[len(piece)].append((name, i, (100 - model.get_score(i)) ** -sharpness))
    tables = []
    for rows in found.values():
        rows.sort()
        names = np.array([r[0] for r in rows], np.uint64)
        listed = np.zeros(1 << LISTED_BITS, bool)
        listed[names >> _U(64 - LISTED_BITS)] = True
        tables.append((names, np.array([r[1] for r in rows], np.int32), np.array([r[2] for r in rows]), listed))
    return Pieces(tables, byte_ids.astype(np.int32), np.frombuffer(b"".join(content), np.uint8), np.concatenate([[0], np.cumsum([len(c) for c in content])]))


def _char_names(chars: np.ndarray) -> np.ndarray:
    return mix(chars.astype(np.uint64) + _U(1))


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices of several ranges, one after another."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at a text's start, at each space, and around each line break. Ends with the length."""
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 32) | (data == 10)
    cut[1:] |= np.append(data == 10, False)[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    more = []
    for k in np.flatnonzero(np.diff(cuts) > WORD_BYTES):
        for at in range(cuts[k] + WORD_BYTES, cuts[k + 1] - 4, WORD_BYTES):
            while data[at] & 0xC0 == 0x80:
                at += 1
            more.append(at)
    return np.union1d(cuts, np.array(more, np.int64)) if more else cuts


@dataclass(frozen=True)
class Lattice:
    """Places after each character of each distinct word; ``row + column`` is a place, by character and word.

    ``share[place]`` holds running shares of the ways whose last piece has 1, 2,
    ... characters, ``ids[place]`` these pieces (-1: the character itself, in bytes).
    """

    row: np.ndarray
    column: np.ndarray
    length: np.ndarray
    chars: np.ndarray
    share: np.ndarray
    ids: np.ndarray


def _lattice(chars: np.ndarray, first: np.ndarray, pieces: Pieces) -> Lattice:
    """Forward sums over all words at once. Words lie side by side, longest first, so every step reads whole stretches."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    many = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), "right")
    row = np.concatenate([[0], np.cumsum(many)])
    chars = chars[np.concatenate([first[order[:m]] + t for t, m in enumerate(many)])] if len(many) else chars
    names = _char_names(chars)
    ids, weights = np.full((PIECE_CHARS, len(chars)), -1, np.int32), np.zeros((PIECE_CHARS, len(chars)), np.float32)
    for start in range(len(many)):
        running = np.zeros(many[start], np.uint64)
        for k, (known, known_ids, known_weights, listed) in enumerate(pieces.by_length[: len(many) - start]):
            m, at = many[start + k], row[start + k]
            running = running[:m] * _U(0xD6E8FEB86659FD93) + names[at : at + m]
            whole = mix(running + _STARTS[k])
            maybe = np.flatnonzero(listed[whole >> _U(64 - LISTED_BITS)])
            if len(maybe):
                spot = np.minimum(np.searchsorted(known, whole[maybe]), len(known) - 1)
                hit = known[spot] == whole[maybe]
                maybe, spot = maybe[hit] + at, spot[hit]
                ids[k, maybe] = known_ids[spot]
                weights[k, maybe] = known_weights[spot] * 3.0**k  # the same factor for every way through a word
    weights[0, ids[0] < 0] = 1e-3
    totals = []
    for t, m in enumerate(many):
        here, total, running = slice(row[t], row[t] + m), np.zeros(m), []
        for k in range(min(t + 1, PIECE_CHARS)):
            total = total + (weights[k, here] * totals[t - k - 1][:m] if t > k else weights[k, here])
            running.append(total)
        for k in range(PIECE_CHARS):
            weights[k, here] = running[k] / total if k < len(running) else 1.0
        totals.append(total)
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    return Lattice(row, column, length, chars, np.ascontiguousarray(weights.T), np.ascontiguousarray(ids.T))


def _starts() -> np.ndarray:
    """What a name's starting value has become after 1, 2, ... characters."""
    out = []
    for n in range(1, PIECE_CHARS + 1):
        value = n
        for _ in range(n):
            value = value * 0xD6E8FEB86659FD93 % (1 << 64)
        out.append(value)
    return np.array(out, np.uint64)


_STARTS = _starts()


def sample_pieces(column: pa.Array, keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text's begin. A space is put before each text, as SentencePiece does."""
    raw, old = text_bytes(column)
    offsets = old + np.arange(len(old))
    data = np.empty(len(raw) + len(old) - 1, np.uint8)
    data[offsets[:-1]] = 32
    inner = np.ones(len(data), bool)
    inner[offsets[:-1]] = False
    data[inner] = raw
    cuts = _word_cuts(data, offsets)
    words = len(cuts) - 1
    names = span_names(data, cuts[:-1], cuts[1:])
    _, sample, kind = np.unique(names, return_index=True, return_inverse=True)
    length = cuts[sample + 1] - cuts[sample]
    content = data[_ranges(cuts[sample], length)]
    leading = (content & 0xC0) != 0x80
    first = np.concatenate([[0], np.cumsum(leading)])[np.concatenate([[0], np.cumsum(length)])]
    chars = np.frombuffer(content.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    lattice = _lattice(chars, first, pieces)

    text_first = np.searchsorted(cuts, offsets)
    text = np.repeat(np.arange(len(old) - 1), np.diff(text_first))
    seed = mix(keys.astype(np.uint64)[text] + mix((np.arange(words) - text_first[text]).astype(np.uint64)))
    left, column, live, drawn = lattice.length[kind], lattice.column[kind], np.arange(words), []
    while len(live):
        place = lattice.row[left - 1] + column
        chance = (mix(seed + left.astype(np.uint64)) >> _U(40)).astype(np.float32) * np.float32(0.999999 * 2.0**-24)  # stays below a rounded 1
        passed = (lattice.share[place] <= chance[:, None]).view(np.uint64)
        size = (((passed[:, 0] + passed[:, 1]) * _U(0x0101010101010101)) >> _U(56)).astype(np.int64)  # adds up the 16 truth values
        drawn.append((live, lattice.ids[place, size], lattice.chars[place]))
        left = left - size - 1
        on = left > 0
        live, left, column, seed = live[on], left[on], column[on], seed[on]
    count = np.zeros(words, np.int64)
    for at, _, _ in drawn:
        count[at] += 1
    ends = np.cumsum(count)
    out, spelled = np.empty(int(ends[-1]) if words else 0, np.int32), np.zeros(int(ends[-1]) if words else 0, np.uint32)
    for back, (at, piece, char) in enumerate(drawn):
        out[ends[at] - 1 - back] = piece
        spelled[ends[at] - 1 - back] = char
    starts = np.concatenate([[0], ends])[text_first]
    lone = np.flatnonzero(out < 0)
    if len(lone):
        spelling = [chr(c).encode("utf-8", "surrogatepass") for c in spelled[lone].tolist()]
        wide = np.ones(len(out), np.int64)
        wide[lone] = [len(s) for s in spelling]
        moved = np.concatenate([[0], np.cumsum(wide)])
        whole = np.repeat(out, wide)
        whole[_ranges(moved[lone], wide[lone])] = pieces.byte_ids[np.frombuffer(b"".join(spelling), np.uint8)]
        out, starts = whole, moved[starts]
    return out, starts


def join_pieces(ids: np.ndarray, starts: np.ndarray, pieces: Pieces) -> list[bytes]:
    """The UTF-8 text of each run of pieces, without the space put before it."""
    length = np.diff(pieces.offsets)[ids]
    data = pieces.data[_ranges(pieces.offsets[ids], length)].tobytes()
    cuts = np.concatenate([[0], np.cumsum(length)])[starts].tolist()
    return [data[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:])]


def encode_documents(docs: DataFrame, model_path: str, sharpness: float = 0.3) -> DataFrame:
    """``doc_id``, sampled ``pieces``, their number, and ``lossless``: whether decoding them gives the text again.

    A null text is encoded as an empty one, which is a single space piece. Rows
    with equal id and text are cut alike; rows without an id share one seed.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path, sharpness))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in slices(whole)):
            keys = batch.column("doc_id").fill_null(-1).to_numpy().astype(np.int64)
            ids, starts = sample_pieces(batch.column("text"), keys, model.value)
            data, offsets = text_bytes(batch.column("text"))
            data = data.tobytes()
            same = [t == data[a:b] for t, a, b in zip(join_pieces(ids, starts, model.value), offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)), pa.array(np.diff(starts)), pa.array(same)],
                ["doc_id", "pieces", "n_pieces", "lossless"],
            )

    return texts(docs).mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``pieces``; a null list gives an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            starts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            found = join_pieces(lists.flatten().to_numpy(zero_copy_only=False), starts, model.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode("utf-8") for t in found], pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(decode, "doc_id long, text string")


def model_file(folder: str | None = None) -> str:
    """The piece model in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in sampled pieces."""
    return encode_documents(read_documents(spark, folder), model_file())
