"""Per-ticker statistics and data-quality reports.

All statistics are single ``groupBy().agg()`` passes: Spark computes
partial aggregates in every map task, so the shuffle carries one row per
ticker and task however the rows are distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import direction, pct_change
from barcast.operators.history import dated, last_rows, slice_history
from barcast.schema import BAR_COLUMNS
from barcast.schema import BAR_COLUMNS_SQL as _COLS
from barcast.schema import ROW_ORDER_DESC_SQL as _DESC
from barcast.sources.exchange import BARS_CTE as _BARS
from barcast.sources.quotes import QUOTE_BARS_SQL


def list_tickers(bars: DataFrame) -> DataFrame:
    """Distinct ticker texts, sorted; rows with null dates still count."""
    return bars.select("ticker").distinct().orderBy("ticker")


def volatility_pct(close: Column) -> Column:
    """100 x sample standard deviation / mean of the close (price levels)."""
    return F.try_divide(F.stddev_samp(close), F.avg(close)) * F.lit(100.0)


def price_stat_columns() -> list[Column]:
    close = F.col("close")
    return [
        F.count("*").alias("n_rows"),
        F.avg(close).alias("mean_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.avg("volume").alias("mean_volume"),
        volatility_pct(close).alias("volatility_pct"),
    ]


def price_stats(bars: DataFrame) -> DataFrame:
    """Mean close, highest high, lowest low, mean volume and volatility per
    ticker over all rows; each statistic skips nulls on its own."""
    return bars.groupBy("ticker").agg(*price_stat_columns())


def daily_change(bars: DataFrame) -> DataFrame:
    """Percent change between the last two dated rows of each ticker.

    The exchange's own previous-close column is not used; repeated days
    count as separate rows.
    """
    last_two = last_rows(bars, 2)
    out = last_two.groupBy("ticker").agg(
        F.max(F.when(F.col("pos") == 1, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("pos") == 2, F.col("close"))).alias("prev_close"),
    )
    change = pct_change("last_close", "prev_close")
    return out.select(
        "ticker", "last_close", "prev_close",
        change.alias("change_pct"), direction(change).alias("direction"),
    )


def describe_tickers(
    bars: DataFrame, start: str | dt.date | None = "2020-01-01", end: str | dt.date | None = "2024-12-31"
) -> DataFrame:
    """The dashboard description of each ticker over ``[start, end]``:
    latest close and daily change, range statistics and volatility."""
    rows = slice_history(bars, start=start, end=end)
    return describe_rows(rows)


def describe_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`describe_tickers` on rows that are already selected, grouped
    by ``keys`` (default ``ticker``)."""
    keys = keys or ["ticker"]
    rows = dated(rows)
    stats = rows.groupBy(*keys).agg(*price_stat_columns())
    last_two = last_rows(rows, 2, keys=keys)
    change = last_two.groupBy(*keys).agg(
        F.max(F.when(F.col("pos") == 1, F.col("close"))).alias("latest_close"),
        F.max(F.when(F.col("pos") == 2, F.col("close"))).alias("_prev"),
    )
    pct = pct_change("latest_close", "_prev")
    return stats.join(change, keys, "inner").select(
        *keys,
        "n_rows",
        "latest_close",
        pct.alias("change_pct"),
        direction(pct).alias("direction"),
        "mean_close",
        "max_high",
        "min_low",
        "mean_volume",
        "volatility_pct",
    )


def history_profile(bars: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per-ticker readiness for forecasting: dated row count, missing closes,
    last date with a close and whether padding is needed."""
    n = F.count("*")
    return (
        dated(bars)
        .groupBy("ticker")
        .agg(
            n.alias("n_rows"),
            F.count_if(F.col("close").isNull()).alias("n_missing_close"),
            F.max(F.when(F.col("close").isNotNull(), F.col("date"))).alias("last_close_date"),
        )
        .select(
            "ticker", "n_rows", "n_missing_close", "last_close_date",
            (F.col("n_rows") < min_rows).alias("needs_padding"),
            (F.col("n_rows") >= min_rows).alias("can_forecast"),
            (F.col("n_rows") >= min_rows + 1).alias("can_screen"),
        )
    )


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """Ticker-days that occur more than once, with row and distinct-row counts
    and the sorted distinct series.

    Distinct rows are counted by grouping on every bar column first (nulls
    compare equal in grouping), a two-level aggregation with map-side
    combine at both levels.
    """
    cols = [c for c in BAR_COLUMNS if c in bars.columns]
    copies = dated(bars).groupBy(*cols).agg(F.count("*").alias("_copies"))
    return (
        copies.groupBy("ticker", "date")
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count("*").cast("bigint").alias("n_distinct"),
            F.array_sort(F.collect_set("series")).alias("series_list"),
        )
        .where(F.col("n_rows") >= 2)
    )


def approx_close_percentiles(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of each ticker's non-null closes.

    ``percentile_approx`` returns actual closes; its rank error is at most
    ``n / accuracy``.  The sketch merges map-side, so the shuffle carries
    one sketch per ticker and task.
    """
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    return (
        bars.where(F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("ticker", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])
    )


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def approx_daily_symbol_counts(downloads: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day of download: exact distinct downloads and an approximate
    distinct ticker count (HyperLogLog++, relative standard error ``rsd``)."""
    from barcast.sources.quotes import normalize_symbol

    return (
        downloads.select(
            utc_date(F.col("downloaded_at")).alias("day"),
            "download_id",
            normalize_symbol("symbol").alias("ticker"),
        )
        .groupBy("day")
        .agg(
            F.count_distinct("download_id").alias("n_downloads"),
            F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
        )
    )


def source_close_mismatch(bars: DataFrame, quote_bars: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days where the exchange close (smallest EQ close of the day) and the
    consolidated quote close differ by more than ``tolerance`` relative."""
    exchange = (
        bars.where((F.col("series") == "EQ") & F.col("date").isNotNull() & F.col("close").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.min("close").alias("exchange_close"))
    )
    quote = quote_bars.where(F.col("close").isNotNull()).select(
        "ticker", "date", F.col("close").alias("quote_close")
    )
    joined = exchange.join(quote, ["ticker", "date"], "inner")
    e, q = F.col("exchange_close"), F.col("quote_close")
    return joined.where(F.abs(q - e) > F.lit(tolerance) * F.abs(e)).select(
        "ticker", "date", "exchange_close", "quote_close", pct_change(q, e).alias("diff_pct")
    )


def describe_sql(rows_sql: str, keys: str = "ticker") -> str:
    """SQL (DuckDB) CTEs describing ``rows_sql`` per ``keys``, ending in ``described``."""
    return (
        f"rows AS ({rows_sql}), "
        f"st AS (SELECT {keys}, count(*) AS n_rows, avg(close) AS mean_close, max(high) AS max_high, min(low) AS min_low, "
        f"avg(volume) AS mean_volume, stddev_samp(close) / nullif(avg(close), 0) * 100 AS volatility_pct FROM rows GROUP BY {keys}), "
        f"l2 AS (SELECT {keys}, close, row_number() OVER (PARTITION BY {keys} ORDER BY {_DESC}) AS pos FROM rows WHERE date IS NOT NULL), "
        f"ch AS (SELECT {keys}, max(CASE WHEN pos = 1 THEN close END) AS latest_close, max(CASE WHEN pos = 2 THEN close END) AS prev FROM l2 WHERE pos <= 2 GROUP BY {keys}), "
        f"dd AS (SELECT st.*, latest_close, (latest_close - prev) / nullif(prev, 0) * 100 AS change_pct FROM st JOIN ch USING ({keys})), "
        f"described AS (SELECT {keys}, n_rows, latest_close, change_pct, CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' END AS direction, "
        "mean_close, max_high, min_low, mean_volume, volatility_pct FROM dd)"
    )


LIST_TICKERS_SQL = f"{_BARS} SELECT DISTINCT ticker FROM bars"

PRICE_STATS_SQL = (
    f"{_BARS} SELECT ticker, count(*) AS n_rows, avg(close) AS mean_close, max(high) AS max_high, min(low) AS min_low, "
    "avg(volume) AS mean_volume, stddev_samp(close) / nullif(avg(close), 0) * 100 AS volatility_pct FROM bars GROUP BY ticker"
)

DAILY_CHANGE_SQL = (
    f"{_BARS}, l2 AS (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY {_DESC}) AS pos FROM bars WHERE date IS NOT NULL), "
    "a AS (SELECT ticker, max(CASE WHEN pos = 1 THEN close END) AS last_close, max(CASE WHEN pos = 2 THEN close END) AS prev_close FROM l2 WHERE pos <= 2 GROUP BY ticker) "
    "SELECT ticker, last_close, prev_close, (last_close - prev_close) / nullif(prev_close, 0) * 100 AS change_pct, "
    "CASE WHEN (last_close - prev_close) / nullif(prev_close, 0) >= 0 THEN 'up' WHEN (last_close - prev_close) / nullif(prev_close, 0) < 0 THEN 'down' END AS direction FROM a"
)

DESCRIBE_TICKERS_CTE = f"{_BARS}, " + describe_sql("SELECT * FROM bars WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'")

DESCRIBE_TICKERS_SQL = DESCRIBE_TICKERS_CTE + " SELECT * FROM described"

HISTORY_PROFILE_SQL = (
    f"{_BARS} SELECT ticker, count(*) AS n_rows, count(*) FILTER (WHERE close IS NULL) AS n_missing_close, "
    "max(date) FILTER (WHERE close IS NOT NULL) AS last_close_date, count(*) < 30 AS needs_padding, "
    "count(*) >= 30 AS can_forecast, count(*) >= 31 AS can_screen FROM bars WHERE date IS NOT NULL GROUP BY ticker"
)

DUPLICATE_BAR_REPORT_SQL = (
    f"{_BARS}, c AS (SELECT {_COLS}, count(*) AS k FROM bars WHERE date IS NOT NULL GROUP BY ALL) "
    "SELECT ticker, date, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct, "
    "list_sort(list_distinct(list(series) FILTER (WHERE series IS NOT NULL))) AS series_list "
    "FROM c GROUP BY ticker, date HAVING sum(k) >= 2"
)

SOURCE_CLOSE_MISMATCH_SQL = (
    f"{_BARS}, e AS (SELECT ticker, date, min(close) AS exchange_close FROM bars WHERE series = 'EQ' AND date IS NOT NULL AND close IS NOT NULL GROUP BY ticker, date), "
    f"q AS (SELECT ticker, date, close AS quote_close FROM ({QUOTE_BARS_SQL}) WHERE close IS NOT NULL) "
    "SELECT ticker, date, exchange_close, quote_close, (quote_close - exchange_close) / nullif(exchange_close, 0) * 100 AS diff_pct "
    "FROM e JOIN q USING (ticker, date) WHERE abs(quote_close - exchange_close) > 0.005 * abs(exchange_close)"
)

