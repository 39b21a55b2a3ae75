"""Reports over a forecast table (``ticker, step, date, predicted, bounds,
last_price``): the final step, and the forecast overlaid on history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import direction, pct_change


def horizon_end(forecasts: DataFrame, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """The forecast row at the final step of each key.

    A ``max_by`` aggregate over ``step``: combined map-side, no sort.
    """
    keys = list(keys)
    others = [c for c in forecasts.columns if c not in keys]
    return (
        forecasts.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), "step").alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def forecast_summary(forecasts: DataFrame, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """At the final step: predicted price, change from the last price,
    direction, and the 95% interval's half-width relative to the prediction."""
    keys = list(keys)
    end = horizon_end(forecasts, keys)
    change = pct_change("predicted", "last_price")
    half = F.try_divide(F.col("upper_95") - F.col("lower_95"), F.col("predicted")) * F.lit(100.0) / F.lit(2.0)
    return end.select(
        *keys, "step", "date", "last_price", "predicted",
        change.alias("change_pct"), direction(change).alias("direction"),
        half.alias("half_width_pct"),
    )


def history_with_forecast(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One timeline per forecast ticker: dated, non-null closes as kind
    'history' (no bounds, unpadded, repeats kept) then the forecast rows as
    kind 'forecast' with their 95% bounds."""
    tickers = forecasts.select("ticker").distinct()
    null = F.lit(None).cast("double")
    history = (
        bars.where(F.col("date").isNotNull() & F.col("close").isNotNull())
        .join(tickers, "ticker", "left_semi")
        .select("ticker", "date", F.lit("history").alias("kind"),
                F.col("close").alias("price"), null.alias("lower_95"), null.alias("upper_95"))
    )
    future = forecasts.select(
        "ticker", "date", F.lit("forecast").alias("kind"),
        F.col("predicted").alias("price"), "lower_95", "upper_95",
    )
    return history.unionByName(future)


def _summary_sql() -> str:
    from barcast.models.drift import DRIFT_FORECASTS_CTE

    return (
        DRIFT_FORECASTS_CTE
        + ", fend AS (SELECT * FROM forecasts QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY step DESC) = 1), "
        "fs AS (SELECT ticker, step, date, last_price, predicted, "
        "(predicted - last_price) / nullif(last_price, 0) * 100 AS change_pct, "
        "(upper_95 - lower_95) / nullif(predicted, 0) * 100 / 2 AS half_width_pct FROM fend)"
    )


# Reference SQL (DuckDB): final-step summary of the drift forecasts (``fsum``).
FORECAST_SUMMARY_DRIFT_CTE = (
    _summary_sql()
    + ", fsum AS (SELECT ticker, step, date, last_price, predicted, change_pct, "
    "CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' END AS direction, half_width_pct FROM fs)"
)

FORECAST_SUMMARY_DRIFT_SQL = FORECAST_SUMMARY_DRIFT_CTE + " SELECT * FROM fsum"

HISTORY_WITH_FORECAST_SQL = (
    _summary_sql()
    + " SELECT ticker, date, 'history' AS kind, close AS price, CAST(NULL AS DOUBLE) AS lower_95, CAST(NULL AS DOUBLE) AS upper_95 "
    "FROM bars WHERE date IS NOT NULL AND close IS NOT NULL AND ticker IN (SELECT ticker FROM forecasts) "
    "UNION ALL SELECT ticker, date, 'forecast', predicted, lower_95, upper_95 FROM forecasts"
)
