"""Slices, filters, per-ticker windows and reshaping of the bar table.

Per-ticker "last rows" operators use ``row_number() <= k`` over a window
ordered by the row order; Spark plans this as a ``WindowGroupLimit`` on
both sides of the shuffle, so each map task forwards at most ``k`` rows
per ticker and a heavy ticker never sends its whole history through one
task.  Ticker-level predicates (history length, ever in a price band) are
computed as aggregates with map-side combine and applied with a
semi-join, which adaptive execution broadcasts when the ticker list is
small and sort-merges (with skew splitting) otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.schema import bar_columns, order_columns, row_order
from barcast.schema import BAR_COLUMNS_SQL as _COLS
from barcast.schema import ROW_ORDER_DESC_SQL as _DESC
from barcast.schema import ROW_ORDER_SQL as _ASC
from barcast.sources.exchange import BARS_CTE as _BARS

DateLike = str | dt.date | None


def _date(value: DateLike) -> Column:
    return F.lit(value).cast("date")


def ticker_window(ascending: bool = True, keys: Iterable[str] = ("ticker",)) -> Window:
    """Window over each ticker (or other key) in row order."""
    return Window.partitionBy(*keys).orderBy(*row_order(ascending))


def dated(bars: DataFrame) -> DataFrame:
    """Rows with a date; every ordered operator starts from these."""
    return bars.where(F.col("date").isNotNull())


def slice_history(
    bars: DataFrame,
    tickers: Iterable[str] | DataFrame | None = None,
    start: DateLike = None,
    end: DateLike = None,
) -> DataFrame:
    """Rows of the chosen tickers within ``[start, end]``, both inclusive.

    A null date fails any range.  ``tickers`` matches exact text and may be
    a list or a one-column ``ticker`` DataFrame (applied as a semi-join).
    Both predicates reach the Parquet scan as pushed filters.
    """
    out = bars
    if start is not None:
        out = out.where(F.col("date") >= _date(start))
    if end is not None:
        out = out.where(F.col("date") <= _date(end))
    if isinstance(tickers, DataFrame):
        out = out.join(tickers.select("ticker"), "ticker", "left_semi")
    elif tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    return out


def sort_history(bars: DataFrame, partitions: int | None = None) -> DataFrame:
    """Bars hash-partitioned by ticker and sorted within each partition in
    row order (date, invented-after-real, series, values), ready for
    per-ticker scans or a sorted write; no global sort is needed."""
    parts = [partitions] if partitions else []
    return bars.repartition(*parts, "ticker").sortWithinPartitions(
        F.col("ticker").asc(), *row_order(columns=order_columns(bars))
    )


def project_ohlcv(history: DataFrame, ticker: str | None = None) -> DataFrame:
    """A single-symbol history tagged with its symbol (when given), narrowed
    to ``date, ticker, open, high, low, close, volume``."""
    out = history if ticker is None else history.withColumn("ticker", F.lit(ticker))
    return out.select("date", "ticker", "open", "high", "low", "close", "volume")


def filter_price_band(bars: DataFrame, low: float = 0.0, high: float = 5000.0) -> DataFrame:
    """Rows whose close lies in ``[low, high]``; a null close fails."""
    return bars.where(F.col("close").between(F.lit(low), F.lit(high)))


def drop_missing_close(bars: DataFrame) -> DataFrame:
    """Rows with a close; gaps are not filled."""
    return bars.where(F.col("close").isNotNull())


def require_history(bars: DataFrame, min_rows: int = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Dated rows of tickers with at least ``min_rows`` dated rows.

    Null closes and repeated rows count.  The forecast needs 30 rows and
    the screen 31.
    """
    keys = list(keys)
    rows = dated(bars)
    enough = (
        rows.groupBy(*keys).agg(F.count("*").alias("_n"))
        .where(F.col("_n") >= min_rows)
        .select(*keys)
    )
    return rows.join(enough, keys, "left_semi")


def repair_ohlc(bars: DataFrame) -> DataFrame:
    """Raise high to the largest of open, close and high, lower low likewise,
    and clamp close between them (a no-op by then).

    If any of open, high, low or close is null, the new high, low and close
    are null: ``greatest``/``least`` would silently skip the null.
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    new_high = F.when(present, F.greatest(o, c, h))
    new_low = F.when(present, F.least(o, c, lo))
    new_close = F.when(present, F.least(new_high, F.greatest(new_low, c)))
    return bars.withColumns({"high": new_high, "low": new_low, "close": new_close})


def last_rows(bars: DataFrame, n: int, keys: Iterable[str] = ("ticker",), pos_col: str = "pos") -> DataFrame:
    """The last ``n`` dated rows per key in row order; ``pos`` 1 is the last."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*row_order(False, order_columns(bars)))
    return (
        dated(bars)
        .withColumn(pos_col, F.row_number().over(w).cast("int"))
        .where(F.col(pos_col) <= n)
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """The last dated row of each ticker, even when its close is null."""
    return last_rows(bars, 1).select(*bar_columns(bars))


def trailing_bars(bars: DataFrame, n: int = 60) -> DataFrame:
    """The last ``n`` rows of each ticker (rows, not calendar days), with
    ``pos`` 1 for the last row."""
    return last_rows(bars, n).select(*bar_columns(bars), "pos")


def index_series(bars: DataFrame, column: str = "close", keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Each ticker's non-null closes numbered ``t`` = 1..n in row order, so
    weekends and holidays vanish: ``(ticker, t, date, price)``."""
    keys = list(keys)
    rows = dated(bars).where(F.col(column).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*row_order(columns=order_columns(bars)))
    extra = [k for k in keys if k != "ticker"]
    return rows.select(
        *extra,
        "ticker",
        F.row_number().over(w).cast("int").alias("t"),
        "date",
        F.col(column).alias("price"),
    )


def close_series(bars: DataFrame, column: str = "close") -> DataFrame:
    """Narrow bars to ``(ticker, date, price)``, the input of every model."""
    cols = ["ticker", "date", F.col(column).alias("price")]
    if "is_synthetic" in bars.columns:
        cols.append("is_synthetic")
    return bars.select(*cols)


def histories_in_price_band(bars: DataFrame, low: float = 0.0, high: float = 5000.0) -> DataFrame:
    """The whole history of every ticker that ever closed in ``[low, high]``.

    Rows outside the band, with a null close or a null date are kept too.
    """
    tickers = filter_price_band(bars, low, high).select("ticker").distinct()
    return bars.join(tickers, "ticker", "left_semi")


def price_volume_series(bars: DataFrame) -> DataFrame:
    """Open, close and volume of every dated row in long form:
    ``(ticker, date, measure, value)``."""
    return dated(bars).select("ticker", "date", "open", "close", "volume").unpivot(
        ["ticker", "date"], ["open", "close", "volume"], "measure", "value"
    )


# Reference SQL (DuckDB) of the jobs above, over the typed bars (``BARS_CTE``).

LATEST_BAR_SQL = f"{_BARS} SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {_DESC}) AS _rn FROM bars WHERE date IS NOT NULL) WHERE _rn = 1"

SLICE_HISTORY_SQL = f"{_BARS} SELECT {_COLS} FROM bars WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"

FILTER_PRICE_BAND_SQL = f"{_BARS} SELECT {_COLS} FROM bars WHERE close BETWEEN 0 AND 5000"

DROP_MISSING_CLOSE_SQL = f"{_BARS} SELECT {_COLS} FROM bars WHERE close IS NOT NULL"

PRICE_VOLUME_SERIES_SQL = (
    f"{_BARS} SELECT ticker, date, 'open' AS measure, open AS value FROM bars WHERE date IS NOT NULL "
    "UNION ALL SELECT ticker, date, 'close', close FROM bars WHERE date IS NOT NULL "
    "UNION ALL SELECT ticker, date, 'volume', volume FROM bars WHERE date IS NOT NULL"
)

REPAIR_OHLC_SQL = (
    f"{_BARS}, r AS (SELECT *, open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS _ok FROM bars) "
    "SELECT ticker, series, date, prev_close, open, "
    "CASE WHEN _ok THEN greatest(open, close, high) END AS high, "
    "CASE WHEN _ok THEN least(open, close, low) END AS low, last_trade_price, "
    "CASE WHEN _ok THEN least(greatest(open, close, high), greatest(least(open, close, low), close)) END AS close, "
    "avg_price, volume, turnover_lacs, traded, deliv_qty, deliv_per FROM r"
)

HISTORIES_IN_PRICE_BAND_SQL = f"{_BARS} SELECT {_COLS} FROM bars WHERE ticker IN (SELECT ticker FROM bars WHERE close BETWEEN 0 AND 5000)"

TRAILING_BARS_SQL = f"{_BARS} SELECT {_COLS}, CAST(pos AS INT) AS pos FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY {_DESC}) AS pos FROM bars WHERE date IS NOT NULL) WHERE pos <= 60"

INDEX_SERIES_SQL = f"{_BARS} SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY {_ASC}) AS INT) AS t, date, close AS price FROM bars WHERE date IS NOT NULL AND close IS NOT NULL"

REQUIRE_HISTORY_SQL = f"{_BARS} SELECT {_COLS} FROM bars WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM bars WHERE date IS NOT NULL GROUP BY ticker HAVING count(*) >= 30)"

