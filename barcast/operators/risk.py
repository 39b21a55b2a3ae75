"""How risky each ticker has been."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.sources.actions import ADJUSTED_BARS_SQL

#: Market returns that differ by less say nothing about a ticker's sensitivity.
LEAST_MARKET_SPREAD = 1e-9


def ticker_risk(adjusted: DataFrame) -> DataFrame:
    """``ticker, n_returns, volatility_pct, worst_day_pct, max_drawdown_pct, beta`` from bars restated for splits.

    Of several closes on a day the smallest counts, and only those above 0.  A
    return reaches from one close to the next, whatever days lie between.  The
    market's return is the mean of all tickers' returns of a day.  Tickers with
    fewer than three closes have no row.
    """
    closes = adjusted.where("close > 0").groupBy(F.upper(F.trim("ticker")).alias("ticker"), "date").agg(F.min("close").alias("close"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    peak = F.max("close").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = closes.select("ticker", "date", (F.col("close") / F.lag("close").over(by_date) - 1).alias("own"), (1 - F.col("close") / peak).alias("fall"))
    market = rows.groupBy("date").agg(F.avg("own").alias("market"))
    own, all_ = F.col("own"), F.when(F.col("own").isNotNull(), F.col("market"))
    beta = F.when(F.max(all_) - F.min(all_) >= LEAST_MARKET_SPREAD, F.try_divide(F.covar_samp(own, all_), F.var_samp(all_)))
    report = rows.join(market, "date").groupBy("ticker").agg(
        F.count(own).cast("int").alias("n_returns"), (100 * F.stddev_samp(own)).alias("volatility_pct"), (100 * F.min(own)).alias("worst_day_pct"),
        (100 * F.max("fall")).alias("max_drawdown_pct"), beta.alias("beta"),
    )
    return report.where("n_returns >= 2")


# Reference SQL (DuckDB) over the restated bars.
TICKER_RISK_SQL = (
    f"WITH closes AS (SELECT upper(trim(ticker)) AS ticker, date, min(close) AS y FROM ({ADJUSTED_BARS_SQL}) WHERE close > 0 GROUP BY 1, 2), "
    "r AS (SELECT ticker, date, y, y / lag(y) OVER (PARTITION BY ticker ORDER BY date) - 1 AS own FROM closes), "
    "m AS (SELECT date, avg(own) AS market FROM r GROUP BY date), "
    "falls AS (SELECT a.ticker, max(100 * (1 - b.y / a.y)) AS fall FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.date <= b.date GROUP BY a.ticker) "
    "SELECT ticker, CAST(count(own) AS INT) AS n_returns, 100 * stddev_samp(own) AS volatility_pct, 100 * min(own) AS worst_day_pct, any_value(fall) AS max_drawdown_pct, "
    "CASE WHEN max(market) - min(market) >= 1e-9 THEN covar_samp(own, market) / var_samp(market) END AS beta "
    "FROM r JOIN m USING (date) JOIN falls USING (ticker) WHERE own IS NOT NULL GROUP BY ticker HAVING count(own) >= 2"
)
