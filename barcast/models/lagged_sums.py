"""Least squares on lagged values, for many series at once.

A regression of a series on its own past needs only the sums of products of
its lagged values.  Spark computes those sums, one row per series; the
functions here solve the small systems of a whole batch of series together.
Every array's first axis is the series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_sums(rows: DataFrame, values: Sequence[Column], valid: Column, keys: Sequence[str]) -> DataFrame:
    """``keys, sums``: the matrix of sums of all products of two ``values`` over each key's ``valid`` rows.

    Every row is multiplied by each of its values in turn, so an aggregate holds
    one row of the matrix.  Nulls count as 0.
    """
    row = F.array(*(F.when(valid, F.coalesce(v, F.lit(0.0))).otherwise(0.0) for v in values))
    each = rows.select(*keys, row.alias("v")).select(*keys, "v", F.posexplode("v").alias("i", "factor"))
    sums = F.array(*(F.sum(F.col("factor") * F.col("v")[j]) for j in range(len(values))))
    matrix = each.groupBy(*keys, "i").agg(sums.alias("sums")).groupBy(*keys)
    return matrix.agg(F.sort_array(F.collect_list(F.struct("i", "sums"))).getField("sums").alias("sums"))


def regress(sums: np.ndarray, target: int, terms: Sequence[int], penalty: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients of ``terms``, residual sums of squares and the inverted systems.

    A term without variance gets the coefficient 0.  ``penalty`` draws all
    coefficients but the constant's, term 0, towards 0.
    """
    total = sums[:, target, target]
    if not len(terms):
        return np.zeros((len(sums), 0)), total, np.zeros((len(sums), 0, 0))
    system = sums[:, terms][:, :, terms]
    size = np.sqrt(np.einsum("bii->bi", system))
    size = np.where(size > 0, size, 1.0)
    scaled = system / (size[:, :, None] * size[:, None, :]) + np.diag([penalty * (t > 0) + 1e-12 for t in terms])
    inverse = np.linalg.inv(scaled + np.eye(len(terms)) * (np.einsum("bii->bi", system) == 0)[:, None, :])
    inverse = inverse / (size[:, :, None] * size[:, None, :])
    right = sums[:, terms, target]
    coefficients = np.einsum("bij,bj->bi", inverse, right)
    fitted = 2 * np.einsum("bi,bi->b", coefficients, right) - np.einsum("bi,bij,bj->b", coefficients, system, coefficients)
    return coefficients, np.maximum(total - fitted, 0.0), inverse


def corrected_aic(rss: np.ndarray, least: np.ndarray, n: np.ndarray, terms: int) -> np.ndarray:
    """AICc of a Gaussian regression, infinite where ``n`` rows are too few; ``least`` is the smallest sum of squares told from 0."""
    k = terms + 1
    spare = n - k - 1
    fit = n * np.log(np.maximum(rss, least) / np.maximum(n, 1))
    return np.where(spare > 0, fit + 2 * k + 2 * k * (k + 1) / np.maximum(spare, 1), np.inf)


def stable(coefficients: np.ndarray, margin: float = 1.01) -> np.ndarray:
    """Whether all roots of ``1 - c1 z - c2 z^2 - ...`` lie further out than ``margin``, by stepping the order down."""
    rest = coefficients * margin ** np.arange(1, coefficients.shape[1] + 1)
    good = np.ones(len(rest), dtype=bool)
    while rest.shape[1]:
        last, rest = rest[:, -1:], rest[:, :-1]
        good &= np.abs(last[:, 0]) < 1
        rest = (rest + last * rest[:, ::-1]) / np.where(np.abs(last) < 1, 1 - last * last, 1)
        rest = np.clip(rest, -1e6, 1e6)
    return good
