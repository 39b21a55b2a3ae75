"""Jobs built on the automatic seasonal ARIMA and the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models import arima, predict
from barcast.models.series import model_series
from barcast.operators import invest
from barcast.plans.inputs import load_bars, load_close_bars, load_quote_bars
from barcast.sources.tables import stored

HORIZON = 30
PERIOD = 7
# A fixed order for the given-order job: ARIMA(1,1,1)(0,0,1)[7] with drift.
GIVEN_ORDER = (1, 1, 1)
GIVEN_SEASONAL_ORDER = (0, 0, 1)
# The close-only path uses a yearly period, a 5-day horizon and fractional shares.
PROTOTYPE_PERIOD = 365
PROTOTYPE_HORIZON = 5
PROTOTYPE_AMOUNT = 10000.0


def predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.predict_prices(load_bars(spark, data_dir), HORIZON, PERIOD)


def fit_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.fit_prices(load_bars(spark, data_dir), PERIOD, pad=False)


def fit_arima_given_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.predict_prices(
        load_bars(spark, data_dir), HORIZON, PERIOD, pad=False,
        order=GIVEN_ORDER, seasonal_order=GIVEN_SEASONAL_ORDER,
    )


def choose_differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal and ordinary differences that the automatic model takes, with the statistics that decide."""
    found = arima.choose_differencing(model_series(load_bars(spark, data_dir), 30), PERIOD)
    return found.select("ticker", F.col("n").alias("n_obs"), F.lit(PERIOD).alias("period"), "seasonal_strength", "sd", "unit_root_stat", "d")


def screen_top_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.screen_top_stocks(load_bars(spark, data_dir))


def holdout_accuracy_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict.holdout_accuracy_auto(load_bars(spark, data_dir))


def quote_forecast_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-seasonal automatic ARIMA on each consolidated quote close series,
    30 steps ahead, with no padding or row minimum."""
    series = predict.series_by_date(load_quote_bars(spark, data_dir))
    return arima.forecast_arima(arima.fit_arima(series, 1), HORIZON)


def prototype_investment_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-only file: yearly-period automatic ARIMA per ticker, a 5-day
    forecast, and a fractional-share investment of 10,000."""
    series = predict.series_by_date(load_close_bars(spark, data_dir))
    forecasts = arima.forecast_arima(arima.fit_arima(series, PROTOTYPE_PERIOD), PROTOTYPE_HORIZON)
    return invest.fractional_investment(forecasts, PROTOTYPE_AMOUNT)


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus weekly and yearly seasonality per ticker on real dates:
    every history date and 30 future days, with components and 80% bounds."""
    from barcast.models.additive import forecast_additive as additive
    from barcast.operators.history import close_series, dated

    return additive(close_series(dated(load_bars(spark, data_dir))), HORIZON, 0.8)


def model_summary_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, coefficients with standard errors, variance and information
    criteria of the automatic model, one row per ticker and term."""
    return arima.model_summary(predict.fit_prices(load_bars(spark, data_dir), PERIOD, pad=False))


def training_accuracy_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error measures of the automatic model per ticker."""
    series = stored(predict.arima_series(load_bars(spark, data_dir), pad=False), "series")
    return arima.training_accuracy(series, arima.fit_arima(series, PERIOD), PERIOD)
