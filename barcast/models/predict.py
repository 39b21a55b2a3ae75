"""Forecasting pipelines built on the automatic seasonal ARIMA.

Each function composes the preparation (padding, row minimums, null removal,
indexing) with the fit and forecast of :mod:`barcast.models.arima`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import pct_change
from barcast.models.arima import fit_arima, forecast_arima
from barcast.models.series import index_closes, model_series
from barcast.models.summaries import horizon_end
from barcast.operators.history import dated, require_history
from barcast.operators.padding import pad_short_history
from barcast.operators.screen import (
    SCREEN_LOOKBACK,
    SCREEN_MIN_WINDOW,
    SCREEN_TOP_K,
    screen_windows,
    top_by_return,
)
from barcast.operators.stats import volatility_pct

FORECAST_MIN_ROWS = 30


def arima_series(bars: DataFrame, pad: bool = True, min_rows: int = FORECAST_MIN_ROWS) -> DataFrame:
    """Model input in the guarded order: pad short histories, require
    ``min_rows`` rows, drop null closes, number the closes."""
    rows = pad_short_history(bars, min_rows, keep_columns=True) if pad else dated(bars)
    return index_closes(require_history(rows, min_rows))


def fit_prices(bars: DataFrame, period: int = 7, pad: bool = True, **model) -> DataFrame:
    """The ``models`` table of the guarded forecast (stop before forecasting)."""
    return fit_arima(arima_series(bars, pad), period, **model)


def predict_prices(bars: DataFrame, horizon: int = 30, period: int = 7, pad: bool = True, **model) -> DataFrame:
    """Guarded forecast of every ticker's close.

    Tickers with 1 to 29 rows are padded with invented rows (counted in the
    models' ``n_synthetic``; ``pad=False`` turns this off), tickers still
    short of 30 rows are skipped, null closes are dropped, and a seasonal
    ARIMA of period ``period`` is selected and fitted per ticker.
    ``last_price`` is the final fitted close.  ``model`` may fix the order
    (``order``, ``seasonal_order``, ``constant``) to skip the search.
    """
    return forecast_arima(fit_prices(bars, period, pad, **model), horizon)


def screen_top_stocks(
    bars: DataFrame,
    low: float = 0.0,
    high: float = 5000.0,
    horizon: int = 30,
    k: int = SCREEN_TOP_K,
    lookback: int = SCREEN_LOOKBACK,
    min_window: int = SCREEN_MIN_WINDOW,
    period: int = 7,
) -> DataFrame:
    """Flagship screen: for tickers that ever closed in the band, fit an
    automatic seasonal ARIMA on the last ``lookback`` rows and rank the
    ``k`` best predicted ``horizon``-day returns.  Never pads; tickers whose
    fit fails are left out."""
    windows = screen_windows(bars, low, high, lookback)
    stats = (
        windows.groupBy("ticker")
        .agg(
            F.count("*").alias("_rows"),
            volatility_pct(F.col("close")).alias("volatility"),
            F.avg("volume").alias("volume"),
        )
        .where(F.col("_rows") >= min_window)
        .drop("_rows")
    )
    series = index_closes(windows.join(stats.select("ticker"), "ticker", "left_semi"))
    models = fit_arima(series, period)
    end = horizon_end(forecast_arima(models, horizon))
    scores = end.join(stats, "ticker", "inner").select(
        "ticker",
        F.col("last_price").alias("current_price"),
        F.col("predicted").alias("predicted_price"),
        pct_change("predicted", "last_price").alias("predicted_return"),
        "volatility",
        "volume",
    )
    return top_by_return(scores, k)


def holdout_accuracy_auto(bars: DataFrame, holdout: int = 30, period: int = 7, min_train: int = 30) -> DataFrame:
    """Hold out each ticker's last ``holdout`` closes, fit the automatic
    model on the rest, forecast them, and score errors and 95% coverage."""
    series = model_series(bars, FORECAST_MIN_ROWS)
    series = series.withColumn("_n", F.count("*").over(Window.partitionBy("ticker")))
    series = series.where(F.col("_n") >= holdout + min_train)
    cut = F.col("_n") - holdout
    train = series.where(F.col("t") <= cut).select("ticker", "t", "date", "price")
    test = series.where(F.col("t") > cut).select(
        "ticker", (F.col("t") - cut).cast("int").alias("step"), F.col("price").alias("actual")
    )
    models = fit_arima(train, period)
    fc = forecast_arima(models, holdout)
    a = F.col("actual")
    err = a - F.col("predicted")
    scored = fc.join(test, ["ticker", "step"], "inner").select(
        "ticker", err.alias("err"), a.alias("a"),
        ((a >= F.col("lower_95")) & (a <= F.col("upper_95"))).alias("inside"),
    )
    acc = scored.groupBy("ticker").agg(
        F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg(F.when(F.col("a") != 0, F.lit(100.0) * F.abs(F.col("err")) / F.abs(F.col("a")))).alias("mape"),
        F.avg(F.col("inside").cast("double")).alias("coverage_95"),
    )
    info = models.select("ticker", F.col("n_obs").alias("n_train"), "model")
    return info.join(acc, "ticker", "inner")


def series_by_date(bars: DataFrame) -> DataFrame:
    """Closes numbered by date, for tables with one row per ticker and day."""
    return index_closes(dated(bars))
