"""The exchange's symbol listing and the histories of listed symbols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def symbol_universe(listing: DataFrame) -> DataFrame:
    """Distinct non-null symbols, compared as exact text (case and spaces kept)."""
    return (
        listing.select(F.col("symbol").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def read_symbol_listing(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a headed listing CSV; only its ``SYMBOL`` column is used."""
    df = spark.read.option("header", True).option("enforceSchema", False).csv(paths)
    by_lower = {c.strip().lower(): c for c in df.columns}
    if "symbol" not in by_lower:
        raise ValueError("listing file lacks a SYMBOL column")
    return df.select(F.col(f"`{by_lower['symbol']}`").alias("symbol"))


def first_symbols(universe: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest tickers in binary string order, ranked from 1.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``), so
    only ``n`` rows per partition travel; the rank is given after the limit.
    """
    top = universe.select("ticker").orderBy("ticker").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("ticker")).cast("int").alias("rank"), "ticker"
    )


def consolidate_histories(
    quote_bars: DataFrame,
    universe: DataFrame,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date = "2024-12-31",
) -> DataFrame:
    """Bars of every listed symbol between ``start`` and ``end`` inclusive.

    The quote bars are filtered by date first and then semi-joined with the
    universe on exact ticker text; a listed symbol with no bars in range
    contributes nothing.
    """
    in_range = quote_bars.where(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return in_range.join(universe.select("ticker"), "ticker", "left_semi").select(
        "date", "ticker", "open", "high", "low", "close", "volume"
    )


def ingest_report(universe: DataFrame, histories: DataFrame) -> DataFrame:
    """For each universe ticker: how many history rows loaded, and a status."""
    counts = histories.groupBy("ticker").agg(F.count("*").alias("n_rows"))
    joined = universe.select("ticker").join(counts, "ticker", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "ticker",
        F.when(n_rows > 0, F.lit("loaded")).otherwise(F.lit("missing")).alias("status"),
        n_rows.alias("n_rows"),
    )


def missing_symbols(universe: DataFrame, histories: DataFrame) -> DataFrame:
    """Universe tickers that loaded no rows (the failures alone)."""
    return universe.select("ticker").join(histories.select("ticker"), "ticker", "left_anti")


# Reference SQL (DuckDB) of the listing jobs.
SYMBOL_UNIVERSE_SQL = "SELECT DISTINCT symbol AS ticker FROM symbol_listing WHERE symbol IS NOT NULL"

FIRST_SYMBOLS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY ticker) AS INT) AS rank, ticker "
    f"FROM ({SYMBOL_UNIVERSE_SQL}) ORDER BY ticker LIMIT 10"
)


def _consolidated_sql() -> str:
    from barcast.sources.quotes import QUOTE_BARS_SQL

    return (
        f"SELECT date, ticker, open, high, low, close, volume FROM ({QUOTE_BARS_SQL}) "
        f"WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' "
        f"AND ticker IN ({SYMBOL_UNIVERSE_SQL})"
    )


CONSOLIDATE_HISTORIES_SQL = _consolidated_sql()

INGEST_REPORT_SQL = (
    f"SELECT u.ticker, CASE WHEN count(h.ticker) > 0 THEN 'loaded' ELSE 'missing' END AS status, "
    f"count(h.ticker) AS n_rows FROM ({SYMBOL_UNIVERSE_SQL}) u "
    f"LEFT JOIN ({CONSOLIDATE_HISTORIES_SQL}) h ON u.ticker = h.ticker GROUP BY u.ticker"
)
