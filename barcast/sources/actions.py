"""Corporate actions, and prices restated for them.

After a split or bonus issue every share becomes several, and prices before it
no longer compare with those after it.  Each ticker's actions are few, so they
travel as one short list per ticker; no row is matched with a range of dates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.stats import utc_date
from barcast.sources.exchange import BARS_CTE
from barcast.sources.quotes import newest_version, quote_rows

SHARE_ACTIONS = ("split", "bonus")


def listed_symbol(ticker: str = "ticker") -> Column:
    """A ticker without regard to case and outer spaces."""
    return F.upper(F.trim(ticker))


def actions_in_force(actions: DataFrame, last_days: DataFrame, kinds: Iterable[str] = SHARE_ACTIONS) -> DataFrame:
    """``symbol, actions``: each symbol's announced changes of its share count, as ``ex_date, ratio``.

    An action announced again counts once.  One whose day lies after the
    symbol's last bar (``last_days``: ``symbol, last_day``) is not in force yet;
    one without a day or a positive ratio never is.
    """
    ratio = F.col("ratio")
    known = actions.where(F.col("kind").isin(*kinds) & F.col("ex_date").isNotNull() & (ratio > 0) & (ratio < float("inf")))
    known = known.select(listed_symbol().alias("symbol"), "kind", "ex_date", "ratio").distinct()
    known = known.join(last_days, "symbol").where("ex_date <= last_day")
    return known.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("actions"))


def share_factor(after: Column) -> Column:
    """The product of the ratios in ``actions`` with a day later than ``after``; 1 if there are none."""
    later = F.filter(F.coalesce("actions", F.array().cast("array<struct<ex_date:date,ratio:double>>")), lambda a: a.ex_date > after)
    return F.aggregate(later, F.lit(1.0), lambda factor, a: factor * a.ratio)


def adjust_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Dated bars in terms of the shares of each ticker's last day.

    Prices are divided and volumes multiplied by ``factor``, the product of the
    ratios of all later splits and bonus issues in force.  Repeated rows stay.
    """
    rows = bars.where(F.col("date").isNotNull()).withColumn("symbol", listed_symbol())
    last_days = rows.groupBy("symbol").agg(F.max("date").alias("last_day"))
    rows = rows.join(actions_in_force(actions, last_days), "symbol", "left").withColumn("factor", share_factor(F.col("date")))
    prices = [(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return rows.select("ticker", "series", "date", *prices, (F.col("volume") * F.col("factor")).alias("volume"), "factor")


def adjusted_quotes(downloads: DataFrame, actions: DataFrame) -> DataFrame:
    """``ticker, date, close``: the newest download's adjusted closes, restated for splits that it could not know.

    A download knows the splits up to its own day (UTC).  Days whose newest
    download has no adjusted close are left out.
    """
    newest = quote_rows(downloads).groupBy("ticker", "date").agg(F.max_by(F.struct("adjusted", "downloaded_at"), newest_version()).alias("kept"))
    newest = newest.select(F.col("ticker").alias("symbol"), "date", "kept.*")
    last_days = newest.groupBy("symbol").agg(F.max("date").alias("last_day"))
    rows = newest.where("adjusted is not null").join(actions_in_force(actions, last_days, ["split"]), "symbol", "left")
    known = F.greatest(F.col("date"), utc_date(F.col("downloaded_at")))
    return rows.select(F.col("symbol").alias("ticker"), "date", (F.col("adjusted") / share_factor(known)).alias("close"))


# Reference SQL (DuckDB) of the restated bars.
ADJUSTED_BARS_SQL = (
    f"{BARS_CTE}, dated AS (SELECT *, upper(trim(ticker)) AS symbol, row_number() OVER () AS row_id FROM bars WHERE date IS NOT NULL), "
    "last AS (SELECT symbol, max(date) AS last_day FROM dated GROUP BY symbol), "
    "known AS (SELECT DISTINCT upper(trim(ticker)) AS symbol, kind, ex_date, ratio FROM corporate_actions "
    "WHERE kind IN ('split', 'bonus') AND ratio > 0 AND isfinite(ratio)), "
    "factors AS (SELECT d.row_id, product(k.ratio) AS f FROM dated d JOIN last USING (symbol) JOIN known k "
    "ON k.symbol = d.symbol AND k.ex_date > d.date AND k.ex_date <= last.last_day GROUP BY d.row_id) "
    "SELECT ticker, series, date, open / coalesce(f, 1) AS open, high / coalesce(f, 1) AS high, low / coalesce(f, 1) AS low, "
    "close / coalesce(f, 1) AS close, volume * coalesce(f, 1) AS volume, coalesce(f, 1) AS factor FROM dated LEFT JOIN factors USING (row_id)"
)
