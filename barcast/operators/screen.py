"""Screening: rank tickers by predicted return over their recent rows.

A ticker is a candidate when any of its closes, of any date, lies in the
price band - its current price may lie outside it.  Its window is its last
``lookback`` rows in row order; windows under ``min_window`` rows are
dropped, null closes are removed, and the model is fitted on what is left.
The whole screen is one plan: semi-join on the candidate list, a per-ticker
``WindowGroupLimit``, one window pass and one aggregate, then a top-k.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import pct_change
from barcast.operators.history import dated, filter_price_band, last_rows
from barcast.operators.stats import volatility_pct
from barcast.schema import order_columns, row_order

SCREEN_LOOKBACK = 60
SCREEN_MIN_WINDOW = 31
SCREEN_TOP_K = 10


def candidate_tickers(bars: DataFrame, low: float = 0.0, high: float = 5000.0) -> DataFrame:
    """Tickers that ever closed in ``[low, high]``."""
    return filter_price_band(bars, low, high).select("ticker").distinct()


def screen_windows(
    bars: DataFrame,
    low: float = 0.0,
    high: float = 5000.0,
    lookback: int = SCREEN_LOOKBACK,
) -> DataFrame:
    """The last ``lookback`` dated rows of every candidate ticker."""
    rows = bars.join(candidate_tickers(bars, low, high), "ticker", "left_semi")
    return last_rows(rows, lookback)


def window_drift_stats(
    windows: DataFrame,
    keys: Iterable[str] = ("ticker",),
    min_window: int = SCREEN_MIN_WINDOW,
) -> DataFrame:
    """Drift fit and descriptive statistics of each window.

    ``prev`` is the previous non-null close in row order, so differences
    skip null closes exactly as removing them first would.  Windows under
    ``min_window`` rows or with fewer than three closes are dropped.
    """
    keys = list(keys)
    order = order_columns(windows)
    w = Window.partitionBy(*keys).orderBy(*row_order(columns=order)).rowsBetween(Window.unboundedPreceding, -1)
    close = F.col("close")
    prev = F.last(close, ignorenulls=True).over(w)
    d = F.col("_d")
    stats = (
        windows.withColumn("_d", close - prev)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            F.count(close).alias("_n"),
            F.max_by(close, F.when(close.isNotNull(), F.struct(*order))).alias("current_price"),
            F.avg(d).alias("drift"),
            F.stddev_samp(d).alias("sd"),
            volatility_pct(close).alias("volatility"),
            F.avg("volume").alias("volume"),
        )
    )
    return stats.where((F.col("_rows") >= min_window) & (F.col("_n") >= 3)).drop("_rows", "_n")


def drift_scores(stats: DataFrame, horizon: int | Column = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Predicted price at step ``horizon`` and the predicted return."""
    keys = list(keys)
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    predicted = F.col("current_price") + h * F.col("drift")
    return stats.select(
        *keys, "current_price", predicted.alias("predicted_price"),
        pct_change(predicted, F.col("current_price")).alias("predicted_return"),
        "volatility", "volume",
    )


def score_tickers_drift(
    bars: DataFrame,
    low: float = 0.0,
    high: float = 5000.0,
    horizon: int = 30,
    lookback: int = SCREEN_LOOKBACK,
    min_window: int = SCREEN_MIN_WINDOW,
) -> DataFrame:
    """Every screen candidate scored with the drift model; no ranking."""
    stats = window_drift_stats(screen_windows(bars, low, high, lookback), min_window=min_window)
    return drift_scores(stats, horizon)


def ranking_order() -> list[Column]:
    """Best predicted return first, nulls last, ties by ticker."""
    return [F.col("predicted_return").desc_nulls_last(), F.col("ticker").asc()]


def top_by_return(scores: DataFrame, k: int = SCREEN_TOP_K) -> DataFrame:
    """The ``k`` best predicted returns across tickers, ranked from 1.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: each
    partition keeps its own top ``k`` and only those travel.
    """
    top = scores.orderBy(*ranking_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*ranking_order())).cast("int")
    return top.select(rank.alias("rank"), *scores.columns)


def top_by_return_per(scores: DataFrame, keys: list[str], k: int = SCREEN_TOP_K) -> DataFrame:
    """Top ``k`` per key (one screen per request or as-of date)."""
    w = Window.partitionBy(*keys).orderBy(*ranking_order())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def screen_top_stocks_drift(
    bars: DataFrame,
    low: float = 0.0,
    high: float = 5000.0,
    horizon: int = 30,
    k: int = SCREEN_TOP_K,
    lookback: int = SCREEN_LOOKBACK,
    min_window: int = SCREEN_MIN_WINDOW,
) -> DataFrame:
    """The ``k`` candidates with the best predicted ``horizon``-day return
    under the drift model."""
    return top_by_return(score_tickers_drift(bars, low, high, horizon, lookback, min_window), k)


def screen_summary(screen: DataFrame) -> DataFrame:
    """Exactly one row: how many tickers the screen shows, their mean
    predicted return, the best return and the ticker at rank 1.  The count
    covers only the rows shown; an empty screen gives 0 and nulls."""
    return screen.agg(
        F.count("*").alias("n_tickers"),
        F.avg("predicted_return").alias("mean_return"),
        F.max("predicted_return").alias("best_return"),
        F.min_by("ticker", "rank").alias("best_ticker"),
    )


def month_ends(first_month: str, last_month: str) -> Column:
    """Array of the last calendar days of each month in the range."""
    first = F.to_date(F.lit(first_month + "-01"))
    last = F.to_date(F.lit(last_month + "-01"))
    starts = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.transform(starts, lambda d: F.last_day(d))


def monthly_screen_backtest_drift(
    bars: DataFrame,
    first_month: str = "2020-03",
    last_month: str = "2024-11",
    low: float = 0.0,
    high: float = 5000.0,
    horizon: int = 30,
    k: int = SCREEN_TOP_K,
    lookback: int = SCREEN_LOOKBACK,
    min_window: int = SCREEN_MIN_WINDOW,
    realized_days: int = 30,
) -> DataFrame:
    """Re-run the drift screen as of each month end on the rows known then,
    and compare each pick with its close ``realized_days`` later.

    Instead of one screen per month, every row is assigned to the month
    ends whose trailing window holds it: a row belongs to as-of day ``a``
    exactly when ``date <= a < date of the row lookback places later``.
    One explode, one window pass and one aggregate then score all months
    together, and a per-month ``WindowGroupLimit`` keeps the top ``k``.
    """
    rows = dated(bars)
    w = Window.partitionBy("ticker").orderBy(*row_order())
    rows = rows.withColumn("_later", F.lead("date", lookback).over(w))
    ends = month_ends(first_month, last_month)
    as_of = F.filter(
        ends,
        lambda a: (a >= F.col("date")) & (F.col("_later").isNull() | (a < F.col("_later"))),
    )
    windows = rows.select("*", F.explode(as_of).alias("as_of")).drop("_later")
    stats = window_drift_stats(windows, keys=["as_of", "ticker"], min_window=min_window)
    first_in_band = (
        filter_price_band(rows, low, high).groupBy("ticker").agg(F.min("date").alias("_first"))
    )
    stats = stats.join(first_in_band, "ticker", "inner").where(F.col("_first") <= F.col("as_of"))
    picks = top_by_return_per(drift_scores(stats, horizon, keys=["as_of", "ticker"]), ["as_of"], k)
    out = picks.join(realized_closes(rows, ends, realized_days), ["as_of", "ticker"], "left")
    return out.select(
        "as_of", "rank", "ticker", "current_price", "predicted_return", "realized_close",
        pct_change("realized_close", "current_price").alias("realized_return"),
    )


def realized_closes(rows: DataFrame, ends: Column, days: int) -> DataFrame:
    """``(as_of, ticker, realized_close)``: the close of the ticker's last row
    with a close dated on or before ``as_of + days``, for every as-of day.

    A close is the answer for exactly the as-of days ``a`` with
    ``date <= a + days < date of the next close``, so one explode over those
    days gives every answer without joining picks back to the history.
    """
    with_close = rows.where(F.col("close").isNotNull())
    w = Window.partitionBy("ticker").orderBy(*row_order(columns=order_columns(with_close)))
    nxt = F.lead("date").over(w)
    marked = with_close.select("ticker", "date", "close", nxt.alias("_next"))
    shift = F.lit(days)
    valid = F.filter(
        ends,
        lambda a: (F.date_add(a, shift) >= F.col("date"))
        & (F.col("_next").isNull() | (F.date_add(a, shift) < F.col("_next"))),
    )
    return marked.select("ticker", F.explode(valid).alias("as_of"), F.col("close").alias("realized_close"))


def _score_cte() -> str:
    from barcast.schema import ROW_ORDER_DESC_SQL
    from barcast.sources.exchange import BARS_CTE

    return (
        BARS_CTE
        + ", cand AS (SELECT DISTINCT ticker FROM bars WHERE close BETWEEN 0 AND 5000), "
        f"win AS (SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY ticker ORDER BY {ROW_ORDER_DESC_SQL}) AS pos "
        "FROM bars b WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM cand)) WHERE pos <= 60), "
        "ws AS (SELECT ticker, count(*) AS nrows, count(close) AS n, stddev_samp(close) / nullif(avg(close), 0) * 100 AS volatility, "
        "avg(volume) AS volume FROM win GROUP BY ticker), "
        "wd AS (SELECT ticker, pos, close, close - lag(close) OVER (PARTITION BY ticker ORDER BY pos DESC) AS d FROM win WHERE close IS NOT NULL), "
        "wf AS (SELECT ticker, arg_min(close, pos) AS current_price, avg(d) AS drift FROM wd GROUP BY ticker), "
        "scores AS (SELECT ticker, current_price, current_price + 30 * drift AS predicted_price, "
        "(30 * drift) / nullif(current_price, 0) * 100 AS predicted_return, volatility, volume "
        "FROM ws JOIN wf USING (ticker) WHERE nrows >= 31 AND n >= 3)"
    )


# Reference SQL (DuckDB) of the drift screen (band 0-5,000, horizon 30, top 10).
SCORE_TICKERS_DRIFT_CTE = _score_cte()

SCORE_TICKERS_DRIFT_SQL = SCORE_TICKERS_DRIFT_CTE + " SELECT * FROM scores"

SCREEN_TOP_STOCKS_DRIFT_CTE = (
    SCORE_TICKERS_DRIFT_CTE
    + ", screen AS (SELECT CAST(row_number() OVER (ORDER BY predicted_return DESC NULLS LAST, ticker) AS INT) AS rank, "
    "ticker, current_price, predicted_price, predicted_return, volatility, volume FROM scores QUALIFY rank <= 10)"
)

SCREEN_TOP_STOCKS_DRIFT_SQL = SCREEN_TOP_STOCKS_DRIFT_CTE + " SELECT * FROM screen"

SCREEN_SUMMARY_DRIFT_SQL = (
    SCREEN_TOP_STOCKS_DRIFT_CTE
    + " SELECT count(*) AS n_tickers, avg(predicted_return) AS mean_return, max(predicted_return) AS best_return, "
    "arg_min(ticker, rank) AS best_ticker FROM screen"
)


def _backtest_sql() -> str:
    from barcast.schema import ROW_ORDER_DESC_SQL
    from barcast.sources.exchange import BARS_CTE

    return (
        BARS_CTE
        + ", ends AS (SELECT CAST(last_day(m) AS DATE) AS as_of FROM "
        "(SELECT unnest(generate_series(DATE '2020-03-01', DATE '2024-11-01', INTERVAL 1 MONTH)) AS m)), "
        f"ranked AS (SELECT e.as_of, b.*, row_number() OVER (PARTITION BY e.as_of, b.ticker ORDER BY {ROW_ORDER_DESC_SQL}) AS pos "
        "FROM ends e JOIN bars b ON b.date <= e.as_of), "
        "win AS (SELECT * FROM ranked WHERE pos <= 60), "
        "cand AS (SELECT DISTINCT e.as_of, b.ticker FROM ends e JOIN bars b ON b.date <= e.as_of AND b.close BETWEEN 0 AND 5000), "
        "ws AS (SELECT as_of, ticker, count(*) AS nrows, count(close) AS n FROM win GROUP BY as_of, ticker), "
        "wd AS (SELECT as_of, ticker, pos, close, close - lag(close) OVER (PARTITION BY as_of, ticker ORDER BY pos DESC) AS d "
        "FROM win WHERE close IS NOT NULL), "
        "wf AS (SELECT as_of, ticker, arg_min(close, pos) AS current_price, avg(d) AS drift FROM wd GROUP BY as_of, ticker), "
        "sc AS (SELECT as_of, ticker, current_price, (30 * drift) / nullif(current_price, 0) * 100 AS predicted_return "
        "FROM ws JOIN wf USING (as_of, ticker) JOIN cand USING (as_of, ticker) WHERE nrows >= 31 AND n >= 3), "
        "top AS (SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY predicted_return DESC NULLS LAST, ticker) AS INT) AS rank "
        "FROM sc QUALIFY rank <= 10), "
        "rc AS (SELECT t.*, (SELECT b.close FROM bars b WHERE b.ticker = t.ticker AND b.close IS NOT NULL "
        f"AND b.date <= t.as_of + 30 ORDER BY {ROW_ORDER_DESC_SQL} LIMIT 1) AS realized_close FROM top t) "
        "SELECT as_of, rank, ticker, current_price, predicted_return, realized_close, "
        "(realized_close - current_price) / nullif(current_price, 0) * 100 AS realized_return FROM rc"
    )


# Reference SQL (DuckDB) of the month-end backtest, screening each month
# end from scratch.
MONTHLY_SCREEN_BACKTEST_DRIFT_SQL = _backtest_sql()
