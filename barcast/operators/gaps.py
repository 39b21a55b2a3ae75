"""Market days on which a ticker did not trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.sources.exchange import BARS_CTE


def trading_gaps(bars: DataFrame) -> DataFrame:
    """``ticker, first_missing, last_missing, missing_days``: every run of market days that a ticker skips between its first and last bar.

    A market day is one on which any ticker has a row.  The days are numbered
    once, so a gap shows as a jump between a ticker's successive days; absent
    days are never listed.  Spellings of a ticker count together.
    """
    present = bars.where(F.col("date").isNotNull()).select(F.upper(F.trim("ticker")).alias("ticker"), "date").distinct()
    by_date = Window.orderBy("date")  # one row a market day, however many bars there are
    calendar = present.select("date").distinct().select(
        "date", F.row_number().over(by_date).alias("day"), F.lag("date").over(by_date).alias("day_before"), F.lead("date").over(by_date).alias("day_after")
    )
    by_ticker = Window.partitionBy("ticker").orderBy("day")
    steps = present.join(calendar, "date").select(
        "ticker", F.lag("day_after").over(by_ticker).alias("first_missing"), F.col("day_before").alias("last_missing"),
        (F.col("day") - F.lag("day").over(by_ticker) - 1).cast("int").alias("missing_days"),
    )
    return steps.where("missing_days > 0")


# Reference SQL (DuckDB): lists the absent days and joins runs of them.
TRADING_GAPS_SQL = (
    f"{BARS_CTE}, present AS (SELECT DISTINCT upper(trim(ticker)) AS ticker, date FROM bars WHERE date IS NOT NULL), "
    "calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM present)), "
    "ends AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM present GROUP BY ticker), "
    "absent AS (SELECT ticker, date, day FROM ends JOIN calendar ON date BETWEEN first_day AND last_day ANTI JOIN present USING (ticker, date)), "
    "runs AS (SELECT *, day - row_number() OVER (PARTITION BY ticker ORDER BY day) AS run FROM absent) "
    "SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, CAST(count(*) AS INT) AS missing_days FROM runs GROUP BY ticker, run"
)
