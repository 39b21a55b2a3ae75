"""Model input series built from bars.

Every model sees, per key (normally ``ticker``), the dated rows in row
order; keys with fewer than ``min_rows`` dated rows are skipped; rows with
a null close are then removed, leaving ``y_1..y_n`` (repeated days stay).
The series carries ``t`` (1..n) and ``prev`` (the previous close) from one
window pass, so later steps need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.history import dated
from barcast.schema import order_columns, row_order


def model_series(
    bars: DataFrame,
    min_rows: int = 30,
    keys: Iterable[str] = ("ticker",),
    column: str = "close",
) -> DataFrame:
    """``(keys..., t, date, price, prev)`` for keys with enough dated rows."""
    keys = list(keys)
    rows = dated(bars)
    if min_rows > 0:
        # The count shares the shuffle and sort of the indexing window below,
        # so the rows are read and exchanged once.
        counted = rows.withColumn("_n_dated", F.count("*").over(Window.partitionBy(*keys)))
        rows = counted.where(F.col("_n_dated") >= min_rows).drop("_n_dated")
    return index_closes(rows, keys, column)


def index_closes(rows: DataFrame, keys: Iterable[str] = ("ticker",), column: str = "close") -> DataFrame:
    """Number the non-null closes of already selected rows in row order."""
    keys = list(keys)
    kept = rows.where(F.col(column).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*row_order(columns=order_columns(rows)))
    extra = ["is_synthetic"] if "is_synthetic" in rows.columns else []
    return kept.select(
        *keys,
        F.row_number().over(w).cast("int").alias("t"),
        "date",
        F.col(column).alias("price"),
        F.lag(F.col(column)).over(w).alias("prev"),
        *extra,
    )


def eligible_keys(bars: DataFrame, min_rows: int = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Keys with at least ``min_rows`` dated rows (before nulls are dropped)."""
    keys = list(keys)
    return (
        dated(bars).groupBy(*keys).agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= min_rows).select(*keys)
    )
