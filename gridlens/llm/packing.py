"""Arrays in binary columns: many values travel in one row, dealt out by bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array."""
    width = values.dtype.itemsize
    if len(values) * width >= 1 << 31:
        raise OverflowError(f"{len(values)} values of {width} bytes are too many for one batch: deal them to more partitions")
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values of a packed column, one row after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def by_bucket(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal buckets together, and where each of them begins."""
    if buckets <= 1 << 16:
        bucket = bucket.astype(np.uint16)  # sorted by counting, which is several times as fast
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def one_each(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts values, where each distinct value begins in it, and how often it occurs."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(values) else np.zeros(0, np.int64)
    return order, begin, np.diff(np.append(begin, len(values)))
