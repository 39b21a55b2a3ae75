"""One bar table stacked from several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIFIED_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def append_rows(*tables: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def unified_bars(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack bar tables from named sources into
    ``(source, ticker, date, open, high, low, close, volume)``.

    Every input row is kept once, with no de-duplication across or within
    sources; a column a source lacks is null.  This is a plain ``Union``:
    no shuffle.
    """
    tagged = []
    for name, df in sources.items():
        present = [c for c in UNIFIED_COLUMNS if c in df.columns]
        tagged.append(df.select(F.lit(name).alias("source"), *present))
    stacked = append_rows(*tagged)
    types = {"ticker": "string", "date": "date"}
    return stacked.select(
        "source", *[F.col(c).cast(types.get(c, "double")).alias(c) for c in UNIFIED_COLUMNS]
    )


def _unified_sql() -> str:
    from barcast.sources.close_file import CLOSE_HISTORY_BARS_SQL
    from barcast.sources.exchange import TYPED_BARS_SQL
    from barcast.sources.quotes import QUOTE_BARS_SQL

    cols = ", ".join(UNIFIED_COLUMNS)
    return (
        f"SELECT 'exchange' AS source, {cols} FROM ({TYPED_BARS_SQL}) UNION ALL "
        f"SELECT 'close_file' AS source, {cols} FROM ({CLOSE_HISTORY_BARS_SQL}) UNION ALL "
        f"SELECT 'quote' AS source, {cols} FROM ({QUOTE_BARS_SQL})"
    )


# Reference SQL (DuckDB) of unified_bars over the three sources.
UNIFIED_BARS_SQL = _unified_sql()
