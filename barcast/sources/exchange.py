"""The exchange's daily files: typed bars and the quarantine side output.

Raw rows arrive as text.  :func:`typed_bars` keeps one output row per raw
row (repeats, bad rows and repeated ticker-days stay) and turns bad cells
into nulls; :func:`quarantine_rows` says which raw rows had a cell that
could not be read and why.  Both are narrow transformations, so ingestion
is a single scan with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES, parse_day_first
from barcast.functions.numbers import is_bad_number_text, plain_number
from barcast.schema import NUMERIC_BAR_COLUMNS, RAW_SOURCE_COLUMN

# Columns of a raw exchange row, all text.
RAW_EXCHANGE_COLUMNS = [
    "ticker", "series", "date_text", "prev_close", "open", "high", "low",
    "last_price", "close", "avg_price", "volume", "turnover_lacs", "traded",
    "deliv_qty", "deliv_per",
]

# Header of the exchange's CSV files (matched without regard to case) and
# the raw column each one feeds.
EXCHANGE_CSV_HEADERS = {
    "ticker": "ticker",
    "series": "series",
    "date": "date_text",
    "prev_close": "prev_close",
    "open": "open",
    "high": "high",
    "low": "low",
    "last_price": "last_price",
    "close": "close",
    "avg_price": "avg_price",
    "volume": "volume",
    "turnover_lacs": "turnover_lacs",
    "traded": "traded",
    "deliv_qty": "deliv_qty",
    "deliv_per": "deliv_per",
}


def _text(name: str) -> Column:
    return F.col(name).cast("string")


def typed_bars(raw: DataFrame) -> DataFrame:
    """Raw exchange rows to the typed ``bars`` table, binding columns by name.

    ``ticker`` and ``series`` are copied verbatim; ``date`` parses the
    day-first ``date_text``; every numeric column parses the same-named
    text (``last_trade_price`` from ``last_price``).  Unreadable cells
    become null.
    """
    return raw.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.col("series").cast("string").alias("series"),
        parse_day_first(_text("date_text")).alias("date"),
        *[plain_number(_text(RAW_SOURCE_COLUMN[c])).alias(c) for c in NUMERIC_BAR_COLUMNS],
    )


def rejection_reason(raw: DataFrame) -> Column:
    """First failing check of a raw row: 'bad_date', 'bad_number' or null."""
    bad_date = parse_day_first(_text("date_text")).isNull()
    bad_number = reduce(
        lambda a, b: a | b,
        [is_bad_number_text(_text(RAW_SOURCE_COLUMN[c])) for c in NUMERIC_BAR_COLUMNS],
    )
    return F.when(bad_date, F.lit("bad_date")).when(bad_number, F.lit("bad_number"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date or a numeric cell cannot be read, with a reason.

    Null numeric cells and ``-`` are missing values, not failures.  Rows
    that pass both checks do not appear; repeats stay.
    """
    return (
        raw.select(
            F.col("ticker").cast("string").alias("ticker"),
            F.col("series").cast("string").alias("series"),
            _text("date_text").alias("date_text"),
            rejection_reason(raw).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def read_exchange_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headed exchange CSV files as raw text rows, binding by header name.

    Every cell is read as text (no schema inference, which would bind by
    position and guess types per file); headers are matched without
    regard to case.  A missing column raises, and so do files that are read
    together but order their columns differently.
    """
    df = spark.read.option("header", True).option("enforceSchema", False).csv(paths)
    by_lower = {c.strip().lower(): c for c in df.columns}
    missing = [h for h in EXCHANGE_CSV_HEADERS if h not in by_lower]
    if missing:
        raise ValueError(f"exchange file lacks columns: {missing}")
    return df.select(*[F.col(f"`{by_lower[h]}`").alias(raw) for h, raw in EXCHANGE_CSV_HEADERS.items()])


def write_exchange_ingest(raw: DataFrame, bars_path: str, quarantine_path: str) -> None:
    """Write typed bars and quarantined rows to two separate Parquet folders."""
    typed_bars(raw).write.mode("errorifexists").parquet(bars_path)
    quarantine_rows(raw).write.mode("errorifexists").parquet(quarantine_path)


def _number_sql(raw: str) -> str:
    t = f"trim(CAST({raw} AS VARCHAR))"
    return rf"CASE WHEN regexp_full_match({t}, '[+-]?\d+(\.\d+)?') THEN CAST({t} AS DOUBLE) END"


def _bad_number_sql(raw: str) -> str:
    t = f"trim(CAST({raw} AS VARCHAR))"
    return rf"({t} IS NOT NULL AND {t} NOT IN ('', '-') AND NOT regexp_full_match({t}, '[+-]?\d+(\.\d+)?'))"


_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES + MONTH_ABBREVIATIONS) + "]"

# Day-first date parts of the raw exchange rows, in SQL (DuckDB dialect).
_EXCHANGE_DATE_PARTS_SQL = rf"""
SELECT *,
  CASE WHEN _y IS NOT NULL AND _m IS NOT NULL AND _d IS NOT NULL AND _m > 0
       THEN CAST(try_strptime(printf('%04d-%02d-%02d', _y, _m, _d), '%Y-%m-%d') AS DATE) END AS _date
FROM (
  SELECT *,
    CAST(_dd AS INT) AS _d,
    CASE WHEN regexp_full_match(_mm, '\d+') THEN CAST(_mm AS INT)
         ELSE ((list_position({_MONTHS_SQL}, lower(_mm)) - 1) % 12) + 1 END AS _m,
    CASE WHEN length(_yy) = 2
         THEN CAST(_yy AS INT) + CASE WHEN CAST(_yy AS INT) >= 69 THEN 1900 ELSE 2000 END
         ELSE CAST(_yy AS INT) END AS _y
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(_t, '(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})')
           THEN regexp_extract(_t, '^(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})$', 1)
           WHEN regexp_full_match(_t, '\d{{8}}') THEN substr(_t, 1, 2) END AS _dd,
      CASE WHEN regexp_full_match(_t, '(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})')
           THEN regexp_extract(_t, '^(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})$', 2)
           WHEN regexp_full_match(_t, '\d{{8}}') THEN substr(_t, 3, 2) END AS _mm,
      CASE WHEN regexp_full_match(_t, '(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})')
           THEN regexp_extract(_t, '^(\d{{1,2}})[-/. ](\d{{1,2}}|[A-Za-z]+)[-/. ](\d{{4}}|\d{{2}})$', 3)
           WHEN regexp_full_match(_t, '\d{{8}}') THEN substr(_t, 5, 4) END AS _yy
    FROM (SELECT *, trim(CAST(date_text AS VARCHAR)) AS _t FROM exchange_bars)
  )
)
"""

# Typed bars from the raw exchange rows (the reference SQL of typed_bars).
TYPED_BARS_SQL = (
    "SELECT CAST(ticker AS VARCHAR) AS ticker, CAST(series AS VARCHAR) AS series, _date AS date, "
    + ", ".join(f"{_number_sql(RAW_SOURCE_COLUMN[c])} AS {c}" for c in NUMERIC_BAR_COLUMNS)
    + f" FROM ({_EXCHANGE_DATE_PARTS_SQL})"
)

# Quarantined raw rows with the first failing check.
QUARANTINE_ROWS_SQL = (
    "SELECT ticker, series, date_text, reason FROM ("
    "SELECT ticker, series, CAST(date_text AS VARCHAR) AS date_text, "
    "CASE WHEN _date IS NULL THEN 'bad_date' WHEN "
    + " OR ".join(_bad_number_sql(RAW_SOURCE_COLUMN[c]) for c in NUMERIC_BAR_COLUMNS)
    + f" THEN 'bad_number' END AS reason FROM ({_EXCHANGE_DATE_PARTS_SQL})) WHERE reason IS NOT NULL"
)

# Prefix that names the typed bars ``bars`` for queries written over them.
BARS_CTE = f"WITH bars AS ({TYPED_BARS_SQL})"
