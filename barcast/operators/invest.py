"""Valuing an investment along a forecast.

All operators read a forecast table, so changing the amount needs no
refit.  Whole-share purchases count the cash left over as lost: an amount
below one share's price buys nothing and returns -100%.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import pct_change
from barcast.models.summaries import horizon_end

MILESTONE_DAYS = (1, 7, 14, 30)


def _check_amount(amount: float) -> None:
    if not amount > 0:
        raise ValueError("amount must be positive")


def investment_path(forecasts: DataFrame, amount: float = 10000.0, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Buy ``floor(amount / last_price)`` whole shares and value them at each
    forecast step; return is measured against ``amount``.  Tickers with a
    null or non-positive last price give no rows."""
    _check_amount(amount)
    keys = list(keys)
    amt = F.lit(float(amount))
    shares = F.floor(F.try_divide(amt, F.col("last_price"))).cast("double")
    value = F.col("shares") * F.col("predicted")
    return (
        forecasts.where(F.col("last_price") > 0)
        .withColumn("shares", shares)
        .select(
            *keys, "step", "date", "shares",
            F.col("predicted").alias("predicted_price"),
            value.alias("investment_value"),
            pct_change(value, amt).alias("return_pct"),
        )
    )


def investment_outcome(scenarios: DataFrame, amount: float = 10000.0) -> DataFrame:
    """Amount invested, final value, return and direction at the last step."""
    end = horizon_end(scenarios)
    return end.select(
        "ticker", F.lit(float(amount)).alias("amount"), "step", "shares",
        "investment_value", "return_pct",
        F.when(F.col("return_pct") >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def investment_milestones(scenarios: DataFrame, days: Iterable[int] = MILESTONE_DAYS) -> DataFrame:
    """Value at days 1, 7, 14, 30 and the horizon ``h``, without repeats.

    Day ``d`` reads step ``min(d, h)``; the list keeps first-occurrence
    order and ``position`` numbers it.  A milestone past the horizon keeps
    its label but shows the final step.
    """
    horizons = scenarios.groupBy("ticker").agg(F.max("step").alias("_h"))
    marks = F.array_distinct(F.array(*[F.lit(int(d)) for d in days], F.col("_h")))
    listed = horizons.select(
        "ticker", "_h", F.posexplode(marks).alias("_pos", "period_days")
    ).select(
        "ticker",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("period_days").cast("int").alias("period_days"),
        F.least(F.col("period_days"), F.col("_h")).cast("int").alias("step"),
    )
    return listed.join(scenarios, ["ticker", "step"], "inner").select(
        "ticker", "position", "period_days", "step",
        "predicted_price", "investment_value", "return_pct",
    )


def fractional_investment(forecasts: DataFrame, amount: float = 10000.0) -> DataFrame:
    """Buy ``amount / last_price`` fractional shares; report the final step,
    rounding every reported value to two decimals only at the end."""
    _check_amount(amount)
    amt = F.lit(float(amount))
    end = horizon_end(forecasts).where(F.col("last_price") > 0)
    shares = amt / F.col("last_price")
    value = shares * F.col("predicted")
    ret = pct_change(value, amt)
    return end.select(
        "ticker",
        F.round("last_price", 2).alias("current_price"),
        F.round("predicted", 2).alias("predicted_price"),
        F.round(shares, 2).alias("shares"),
        F.round(value, 2).alias("future_value"),
        F.round(ret, 2).alias("return_pct"),
    )


def _scenarios_cte() -> str:
    from barcast.models.drift import DRIFT_FORECASTS_CTE

    return (
        DRIFT_FORECASTS_CTE
        + ", sc AS (SELECT ticker, step, date, shares, predicted AS predicted_price, shares * predicted AS investment_value, "
        "(shares * predicted - 10000.0) / 10000.0 * 100 AS return_pct "
        "FROM (SELECT *, CAST(floor(10000.0 / last_price) AS DOUBLE) AS shares FROM forecasts WHERE last_price > 0))"
    )


# Reference SQL (DuckDB) of the investment jobs on the drift forecasts, amount 10,000.
INVESTMENT_SCENARIOS_CTE = _scenarios_cte()

INVESTMENT_SCENARIOS_SQL = INVESTMENT_SCENARIOS_CTE + " SELECT * FROM sc"

INVESTMENT_OUTCOME_DRIFT_CTE = (
    INVESTMENT_SCENARIOS_CTE
    + ", outcome AS (SELECT ticker, 10000.0 AS amount, step, shares, investment_value, return_pct, "
    "CASE WHEN return_pct >= 0 THEN 'up' ELSE 'down' END AS direction FROM sc "
    "QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY step DESC) = 1)"
)

INVESTMENT_OUTCOME_DRIFT_SQL = INVESTMENT_OUTCOME_DRIFT_CTE + " SELECT * FROM outcome"

INVESTMENT_MILESTONES_DRIFT_SQL = (
    INVESTMENT_SCENARIOS_CTE
    + ", hz AS (SELECT ticker, max(step) AS h FROM sc GROUP BY ticker), "
    "ms AS (SELECT ticker, h, unnest([1, 7, 14, 30, h]) AS d, unnest([1, 2, 3, 4, 5]) AS i FROM hz), "
    "md AS (SELECT * FROM ms QUALIFY row_number() OVER (PARTITION BY ticker, d ORDER BY i) = 1), "
    "mp AS (SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY i) AS INT) AS position, "
    "CAST(d AS INT) AS period_days, CAST(least(d, h) AS INT) AS step FROM md) "
    "SELECT mp.ticker, position, period_days, step, predicted_price, investment_value, return_pct "
    "FROM mp JOIN sc USING (ticker, step)"
)


def _fractional_sql() -> str:
    from barcast.models.drift import DRIFT_FORECASTS_CTE

    return (
        DRIFT_FORECASTS_CTE
        + ", fe AS (SELECT * FROM forecasts WHERE last_price > 0 QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY step DESC) = 1) "
        "SELECT ticker, round(last_price, 2) AS current_price, round(predicted, 2) AS predicted_price, "
        "round(10000.0 / last_price, 2) AS shares, round(10000.0 / last_price * predicted, 2) AS future_value, "
        "round((10000.0 / last_price * predicted - 10000.0) / 10000.0 * 100, 2) AS return_pct FROM fe"
    )


FRACTIONAL_INVESTMENT_DRIFT_SQL = _fractional_sql()
