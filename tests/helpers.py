"""Builders for small in-test tables."""

from __future__ import annotations

import datetime as dt

from barcast.schema import BAR_COLUMNS, BARS_DDL


def bars_df(spark, rows: list[dict]):
    """Typed bars from dicts; missing columns are null."""
    data = [tuple(r.get(c) for c in BAR_COLUMNS) for r in rows]
    return spark.createDataFrame(data, BARS_DDL)


def daily(ticker: str, closes: list, start: str = "2024-01-01", series: str = "EQ", volume: float = 100.0):
    """One bar per calendar day with the given closes (None allowed)."""
    day0 = dt.date.fromisoformat(start)
    out = []
    for i, c in enumerate(closes):
        out.append({
            "ticker": ticker, "series": series, "date": day0 + dt.timedelta(days=i),
            "open": c, "high": None if c is None else c + 1.0, "low": None if c is None else c - 1.0,
            "close": c, "volume": volume,
        })
    return out
