"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """True for a vector that is not null and holds no null, NaN or infinite entry."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def longest(frame: DataFrame, vector: str) -> tuple[int, int]:
    """Number of rows and largest vector length."""
    n, width = frame.agg(F.count("*"), F.max(F.size(vector))).first()
    return n, width or 0


def scaled_floors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * entry)`` of each vector as a row of whole doubles; shorter vectors end in zeros."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    entries = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    if (lengths == width).all():
        return entries.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = entries
    return out
