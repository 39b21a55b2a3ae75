"""Whitening of embeddings: projections on the leading principal components, each with unit variance.

Entries are held as whole numbers, so sums over all rows do not depend on their
order.  Tasks send one sum for each pair of dimensions; only the covariance
matrix, whose size is fixed by the vectors' length, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.spectrum import leading_eigenpairs
from barcast.llm.tables import read_table
from barcast.llm.vectors import all_finite, longest, scaled_floors


@dataclass
class Whitening:
    """A fitted transformation of the whole numbers ``floor(scale * entry) + offset``."""

    scale: int
    offset: int
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def _summed(rows: DataFrame, shape: tuple[int, int], of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the matrices that ``of`` gives for batches of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += of(batch.column(0))
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros(shape)
    for row in rows.mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[row.i, row.j] = row.value
    return out


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0) -> Whitening:
    """Fits a transformation to all vectors of ``embedding`` that :func:`whiten` keeps.

    Directions without variance give no component, so a table of equal vectors
    or without rows has none.
    """
    rows = vectors.filter(all_finite("embedding")).select("embedding")
    n, width = longest(rows, "embedding")
    sums = _summed(rows, (1, width), lambda c: scaled_floors(c, width, scale).sum(axis=0, keepdims=True))[0]
    centre = np.round(sums / max(n, 1))
    rest = sums / max(n, 1) - centre

    def products(column: pa.Array) -> np.ndarray:
        own = scaled_floors(column, width, scale) - centre
        return own.T @ own

    covariance = _summed(rows, (width, width), products) / max(n, 1) - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, components)
    projection = axes.T / np.sqrt(values)
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max(initial=0)
    return Whitening(scale, offset, n, sums + offset * n, projection, values / (np.trace(covariance) or 1), float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distances of ``n * x`` from ``sums``; null beyond the range of a long."""
    fits = ((n * x - sums) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    exact = (n * np.where(fits[:, None], x, 0).astype(np.int64) - np.where(np.abs(sums) < 2.0**62, sums, 0).astype(np.int64)) ** 2
    return pa.array(exact.sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component.

    Vectors that are null or hold a null, NaN or infinite entry are left out;
    shorter ones count as ending in zeros.  Repeated rows are answered each, also
    with a null id.  ``deviation`` is null where it exceeds a long.
    """
    width, k = len(fit.sums), len(fit.explained)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = scaled_floors(batch.column(1), width, fit.scale) + fit.offset
            projected = (x - fit.sums / fit.n) @ fit.projection
            row, total = np.repeat(np.arange(len(x)), k), len(x) * k
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(total, fit.n)),
                _deviations(x, fit.n, fit.sums).take(pa.array(row)),
                pa.array(projected.ravel()),
                pa.array(np.tile(fit.explained, len(x))),
                pa.array(np.full(total, fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = vectors.filter(all_finite("embedding")).select(F.col("vec_id").cast("long"), "embedding")
    return rows.mapInArrow(transform, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened leading components of all ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors, fit_whitening(vectors, offset=100_000))
