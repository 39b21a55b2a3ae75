"""The best tickers of many price bands, without pairing bands and tickers.

The bands' edges cut the price axis into cells, so a band holds whole cells
only.  Each cell keeps the ``k`` best tickers that ever closed in it, and so do
blocks of 2, 4, 8, ... neighbouring cells.  Any band is put together from at
most two blocks of each size, and its best tickers are among theirs.  Work
grows with bars and with bands, not with their product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.range_stats import covering_blocks

BAND = ["band_low", "band_high"]


def _cell_finder(edges: np.ndarray):
    """Column function: the cell of a price, odd on an edge and even between two."""

    @F.pandas_udf("long")
    def cell(price: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, price, "left") + np.searchsorted(edges, price, "right"))

    return cell


def _best(scored: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc_nulls_last(), "ticker")
    return scored.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def best_per_band(bands: DataFrame, bars: DataFrame, scored: DataFrame, k: int) -> DataFrame:
    """For each distinct band the ``k`` rows of ``scored`` (one per ``ticker``)
    with the greatest ``score``, ties by ticker, among the tickers with a close
    of any date in the band, edges included.

    The distinct edges, a number for each, are all that Spark's driver collects.
    """
    asked = bands.select(*BAND).distinct()
    edges = np.unique(asked.select(F.explode(F.array(*BAND)).alias("edge")).distinct().toPandas()["edge"].to_numpy(dtype=float))
    cell = _cell_finder(edges)
    largest = (2 * len(edges) + 1).bit_length()
    closed = bars.where(F.col("close").isNotNull()).select("ticker", cell("close").alias("cell")).distinct()
    in_cells = _best(closed.join(scored, "ticker"), ["cell"], k)
    sized = in_cells.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(largest))))
    blocks = _best(sized.withColumn("block", F.expr("shiftright(cell, size)")).drop("cell").distinct(), ["size", "block"], k)
    located = asked.select(*BAND, cell("band_low").alias("first"), (cell("band_high") + 1).alias("end"))
    parts = located.select(*BAND, F.inline(covering_blocks(F.col("first"), F.col("end"), largest)))
    return _best(parts.join(blocks, ["size", "block"]).drop("size", "block").distinct(), BAND, k)
