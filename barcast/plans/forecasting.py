"""Forecast, model and investment jobs over the typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models import arima, calibration, drift, summaries
from barcast.models.predict import arima_series
from barcast.models.series import index_closes
from barcast.operators import invest, padding, stats
from barcast.plans.inputs import load_bars, load_close_bars, load_quote_bars, stored_bars
from barcast.sources.actions import adjusted_quotes
from barcast.sources.tables import read_table, stored

AMOUNT = 10000.0
HORIZON = 30


def predict_prices_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON)


def fit_arima_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.fit_arima_drift(load_bars(spark, data_dir))


def forecast_mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.forecast_mean_model(load_bars(spark, data_dir), HORIZON)


def fit_ar1_css(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.fit_ar1_css(load_bars(spark, data_dir))


def forecast_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.forecast_summary(drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON))


def model_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.model_summary_drift(drift.fit_arima_drift(load_bars(spark, data_dir)))


def training_accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.training_accuracy_drift(load_bars(spark, data_dir))


def holdout_accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.holdout_accuracy_drift(load_bars(spark, data_dir))


def forecast_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and coverage of past drift forecasts by step, over every ticker and starting day."""
    return calibration.forecast_calibration_drift(load_bars(spark, data_dir), HORIZON)


def adjusted_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-adjusted quote closes forecast by drift and by an automatic non-seasonal ARIMA side by side."""
    closes = adjusted_quotes(read_table(spark, data_dir, "quote_downloads"), read_table(spark, data_dir, "corporate_actions"))
    closes = stored(closes, "adjusted_closes")
    bounds = {c: f"drift_{c}" for c in ("predicted", "lower_95", "upper_95")}
    by_drift = drift.predict_prices_drift(closes, HORIZON, min_rows=0).withColumnsRenamed(bounds)
    automatic = arima.forecast_arima(arima.fit_arima(index_closes(closes), 1), HORIZON)
    automatic = automatic.select("ticker", "step", *(F.col(c).alias(f"auto_{c}") for c in bounds))
    return by_drift.join(automatic, ["ticker", "step"], "left").select(
        "ticker", "step", "date", "last_price", *bounds.values(), *(f"auto_{c}" for c in bounds)
    )


def forecast_padded_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift forecasts with short histories padded first, so that new listings have one too."""
    rows = padding.pad_short_history(load_bars(spark, data_dir), 30, keep_columns=True)
    padded = rows.groupBy("ticker").agg(F.coalesce(F.bool_or("is_synthetic"), F.lit(False)).alias("padded"))
    series = index_closes(rows)
    first = series.where("t = 1").select("ticker", F.col("price").alias("first_price"))
    fit = drift.drift_fit(series)
    forecasts = drift.drift_forecast(fit, HORIZON).join(padded, "ticker").join(first, "ticker").join(fit.select("ticker", F.col("n").alias("n_obs")), "ticker")
    return forecasts.select("ticker", "step", "date", "padded", "n_obs", "first_price", "last_price", "predicted", "lower_95", "upper_95")


def quote_overlay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded ticker's quote closes, followed by a drift forecast where there are three or more."""
    closes = load_quote_bars(spark, data_dir).where("close is not null").select("ticker", "date", "close")
    none = F.lit(None).cast("double")
    history = closes.select("ticker", "date", F.lit("history").alias("kind"), F.col("close").alias("price"), none.alias("lower_95"), none.alias("upper_95"))
    forecasts = drift.predict_prices_drift(closes, HORIZON, min_rows=0)
    return history.union(forecasts.select("ticker", "date", F.lit("forecast"), "predicted", "lower_95", "upper_95"))


def close_file_investment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 put into fractional shares of each ticker of the close-only file, valued after a 5-day drift forecast."""
    end = summaries.horizon_end(drift.predict_prices_drift(load_close_bars(spark, data_dir), 5, min_rows=0)).where("last_price > 0")
    value = AMOUNT / F.col("last_price") * F.col("predicted")
    figures = {"current_price": F.col("last_price"), "predicted_price": F.col("predicted"), "shares": AMOUNT / F.col("last_price"), "future_value": value, "return_pct": (value - AMOUNT) / AMOUNT * 100}
    return end.select("ticker", *(F.round(F.round(x, 6), 2).alias(name) for name, x in figures.items()))


def investment_scenarios_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 in whole shares along each ticker's automatic forecast; a random walk with drift stands in where no model fits."""
    series = stored(arima_series(load_bars(spark, data_dir)), "series")
    automatic = arima.forecast_arima(arima.fit_arima(series, 7), HORIZON).select("ticker", "step", F.col("predicted").alias("chosen"))
    forecasts = drift.drift_forecast(drift.drift_fit(series), HORIZON).join(automatic, ["ticker", "step"], "left").where("last_price > 0")
    forecasts = forecasts.withColumn("predicted_price", F.coalesce("chosen", "predicted")).withColumn("shares", F.floor(AMOUNT / F.col("last_price")).cast("double"))
    value = F.col("shares") * F.col("predicted_price")
    return forecasts.select("ticker", "step", "date", "last_price", "shares", "predicted_price", value.alias("investment_value"), ((value - AMOUNT) / AMOUNT * 100).alias("return_pct"))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = stored_bars(spark, data_dir)
    return summaries.history_with_forecast(bars, stored(drift.predict_prices_drift(bars, HORIZON), "forecasts"))


def pad_short_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return padding.pad_short_history(load_bars(spark, data_dir))


def investment_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return invest.investment_path(drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON), AMOUNT)


def investment_outcome_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    scenarios = invest.investment_path(drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON), AMOUNT)
    return invest.investment_outcome(scenarios, AMOUNT)


def investment_milestones_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    scenarios = invest.investment_path(drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON), AMOUNT)
    return invest.investment_milestones(scenarios)


def fractional_investment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return invest.fractional_investment(drift.predict_prices_drift(load_bars(spark, data_dir), HORIZON), AMOUNT)


def ticker_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description, drift forecast summary and the outcome of a 10,000
    investment, one row per described ticker."""
    bars = load_bars(spark, data_dir)
    described = stats.describe_tickers(bars, "2020-01-01", "2024-12-31")
    forecasts = drift.predict_prices_drift(bars, HORIZON)
    summary = summaries.forecast_summary(forecasts).select(
        "ticker", "predicted", F.col("change_pct").alias("forecast_change_pct"), "half_width_pct"
    )
    outcome = invest.investment_outcome(invest.investment_path(forecasts, AMOUNT), AMOUNT).select(
        "ticker", "investment_value", "return_pct"
    )
    return (
        described.select("ticker", "latest_close", "change_pct", "volatility_pct")
        .join(summary, "ticker", "left")
        .join(outcome, "ticker", "left")
    )


def _report_card_sql() -> str:
    from barcast.models.summaries import FORECAST_SUMMARY_DRIFT_CTE
    from barcast.operators.invest import INVESTMENT_OUTCOME_DRIFT_CTE
    from barcast.operators.stats import describe_sql

    describe = describe_sql("SELECT * FROM bars WHERE date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'")
    return (
        INVESTMENT_OUTCOME_DRIFT_CTE
        + FORECAST_SUMMARY_DRIFT_CTE[FORECAST_SUMMARY_DRIFT_CTE.index(", fend AS"):]
        + ", " + describe
        + " SELECT d.ticker, d.latest_close, d.change_pct, d.volatility_pct, s.predicted, "
        "s.change_pct AS forecast_change_pct, s.half_width_pct, o.investment_value, o.return_pct "
        "FROM described d LEFT JOIN fsum s USING (ticker) LEFT JOIN outcome o USING (ticker)"
    )


# Reference SQL (DuckDB) of the report card.
TICKER_REPORT_CARD_SQL = _report_card_sql()
