"""The cleaner close-only file, with year-first dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.dates import parse_year_first
from barcast.functions.numbers import finite_or_null, plain_number


def close_history_bars(raw: DataFrame) -> DataFrame:
    """Close-only rows in the bar layout; open, high and low are null.

    One output row per input row.  A NaN close becomes null; an
    unreadable date gives null.
    """
    null_price = F.lit(None).cast("double")
    return raw.select(
        F.col("ticker").cast("string").alias("ticker"),
        parse_year_first(F.col("date_text").cast("string")).alias("date"),
        null_price.alias("open"),
        null_price.alias("high"),
        null_price.alias("low"),
        finite_or_null(F.col("close").cast("double")).alias("close"),
        F.col("volume").cast("double").alias("volume"),
    )


def read_clean_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a headed close-only CSV (``Ticker``, ``Date``, ``Close``, optional
    ``Volume``) into the layout of :func:`close_history_bars`."""
    df = spark.read.option("header", True).option("enforceSchema", False).csv(paths)
    by_lower = {c.strip().lower(): c for c in df.columns}
    for need in ("ticker", "date", "close"):
        if need not in by_lower:
            raise ValueError(f"close file lacks column {need!r}")
    volume = F.col(f"`{by_lower['volume']}`") if "volume" in by_lower else F.lit(None)
    raw = df.select(
        F.col(f"`{by_lower['ticker']}`").alias("ticker"),
        F.col(f"`{by_lower['date']}`").alias("date_text"),
        plain_number(F.col(f"`{by_lower['close']}`")).alias("close"),
        plain_number(volume.cast("string")).alias("volume"),
    )
    return close_history_bars(raw)


# Close-only rows in the bar layout (the reference SQL of close_history_bars).
CLOSE_HISTORY_BARS_SQL = r"""
SELECT ticker,
  CASE WHEN regexp_full_match(_t, '\d{4}[-/]\d{1,2}[-/]\d{1,2}')
       THEN CAST(try_strptime(printf('%04d-%02d-%02d',
              CAST(regexp_extract(_t, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$', 1) AS INT),
              CAST(regexp_extract(_t, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$', 2) AS INT),
              CAST(regexp_extract(_t, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$', 3) AS INT)), '%Y-%m-%d') AS DATE)
  END AS date,
  CAST(NULL AS DOUBLE) AS open, CAST(NULL AS DOUBLE) AS high, CAST(NULL AS DOUBLE) AS low,
  CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close,
  CAST(volume AS DOUBLE) AS volume
FROM (SELECT *, trim(date_text) AS _t FROM close_history)
"""
