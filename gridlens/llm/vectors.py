"""Vectors in list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for vectors with no null, NaN or infinite component; null vectors give null."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def matrix(column: pa.Array) -> np.ndarray:
    """One row per list; all lists have the same length and no nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
