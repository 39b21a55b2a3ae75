"""The screen with one fixed model, ARIMA(1,1,0) with drift, for every candidate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import pct_change
from barcast.operators.screen import SCORE_TICKERS_DRIFT_CTE, SCREEN_LOOKBACK, SCREEN_MIN_WINDOW, SCREEN_TOP_K, screen_windows, top_by_return
from barcast.operators.stats import volatility_pct
from barcast.schema import order_columns, row_order

#: Steps between closes that differ by less have no slope.
LEAST_SPREAD = 1e-6
#: Fewest closes for a fit.
LEAST_CLOSES = 5


def continued_steps(slope: Column, constant: Column, last_step: Column, horizon: int) -> Column:
    """The sum of the next ``horizon`` steps, each ``constant + slope *`` the one before it."""
    start = F.struct(last_step.alias("step"), F.lit(0.0).alias("total"))

    def following(state: Column, _: Column) -> Column:
        step = constant + slope * state.step
        return F.struct(step.alias("step"), (state.total + step).alias("total"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), start, following, lambda state: state.total)


def score_tickers_ar_steps(windows: DataFrame, horizon: int = 30, min_window: int = SCREEN_MIN_WINDOW) -> DataFrame:
    """Every window scored by least squares of each step between closes on the step before it.

    Windows under ``min_window`` rows or five closes, and those whose slope is
    not below 1 in size, are left out.
    """
    order = order_columns(windows)
    before = Window.partitionBy("ticker").orderBy(*row_order(columns=order)).rowsBetween(Window.unboundedPreceding, -1)
    rows = windows.withColumn("step", F.col("close") - F.last("close", ignorenulls=True).over(before))
    rows = rows.withColumn("past", F.when(F.col("step").isNotNull(), F.last("step", ignorenulls=True).over(before)))
    step, past, close, place = F.col("step"), F.col("past"), F.col("close"), F.struct(*order)
    fits = rows.groupBy("ticker").agg(
        F.count("*").alias("rows"), F.count(close).alias("closes"), F.max_by(close, F.when(close.isNotNull(), place)).alias("current_price"),
        F.max_by(step, F.when(step.isNotNull(), place)).alias("last_step"), F.max(past).alias("most"), F.min(past).alias("least"),
        F.regr_slope(step, past).alias("slope"), F.avg(F.when(past.isNotNull(), step)).alias("mean_step"), F.avg(past).alias("mean_past"),
        volatility_pct(close).alias("volatility"), F.avg("volume").alias("volume"),
    ).where((F.col("rows") >= min_window) & (F.col("closes") >= LEAST_CLOSES))
    fits = fits.withColumn("slope", F.when(F.col("most") - F.col("least") < LEAST_SPREAD, 0.0).otherwise(F.col("slope"))).where(F.abs("slope") < 1)
    fits = fits.withColumn("constant", F.col("mean_step") - F.col("slope") * F.col("mean_past"))
    predicted = F.col("current_price") + continued_steps(F.col("slope"), F.col("constant"), F.col("last_step"), horizon)
    return fits.select("ticker", "current_price", predicted.alias("predicted_price"), pct_change(predicted, F.col("current_price")).alias("predicted_return"), "volatility", "volume")


def screen_top_stocks_fixed(bars: DataFrame, low: float = 0.0, high: float = 5000.0, horizon: int = 30, k: int = SCREEN_TOP_K, lookback: int = SCREEN_LOOKBACK) -> DataFrame:
    """The ``k`` tickers of the price band with the best return predicted by ARIMA(1,1,0) with drift over their last rows."""
    return top_by_return(score_tickers_ar_steps(screen_windows(bars, low, high, lookback), horizon), k)


# Reference SQL (DuckDB): the same forecast in closed form.
SCREEN_TOP_STOCKS_FIXED_SQL = (
    f"{SCORE_TICKERS_DRIFT_CTE}, lagged AS (SELECT *, lag(d) OVER (PARTITION BY ticker ORDER BY pos DESC) AS x FROM wd), "
    "fit AS (SELECT ticker, arg_min(close, pos) AS y, arg_min(d, pos) AS d0, avg(d) FILTER (x IS NOT NULL) AS my, avg(x) AS mx, "
    "CASE WHEN max(x) - min(x) < 0.000001 THEN 0 ELSE covar_pop(d, x) / var_pop(x) END AS phi FROM lagged GROUP BY ticker HAVING count(close) >= 5), "
    "level AS (SELECT *, (my - phi * mx) / (1 - phi) AS mu FROM fit WHERE abs(phi) < 1), "
    "ahead AS (SELECT ticker, y, y + 30 * mu + (d0 - mu) * phi * (1 - phi ** 30) / (1 - phi) AS p FROM level), "
    "fixed AS (SELECT ticker, y AS current_price, p AS predicted_price, (p - y) / nullif(y, 0) * 100 AS predicted_return, ws.volatility, ws.volume "
    "FROM ahead JOIN ws USING (ticker) WHERE nrows >= 31) "
    "SELECT CAST(row_number() OVER (ORDER BY predicted_return DESC NULLS LAST, ticker) AS INT) AS rank, * FROM fixed QUALIFY rank <= 10"
)
