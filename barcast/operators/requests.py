"""Answering the analysis screens' requests in bulk.

Each request names a kind (describe, forecast, invest, screen), a ticker,
a date range, a horizon, an amount or a price band.  Requests are first
validated; valid ones are answered together, in one plan for all requests
rather than one query per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import pct_change
from barcast.models.drift import drift_forecast
from barcast.operators.band_screen import BAND, best_per_band
from barcast.operators.range_fits import range_drift_fits
from barcast.operators.range_stats import describe_ranges
from barcast.models.summaries import forecast_summary
from barcast.operators.screen import (
    drift_scores,
    top_by_return_per,
    window_drift_stats,
)
from barcast.operators.history import last_rows

DEFAULT_HORIZON = 30
DEFAULT_AMOUNT = 10000.0
DEFAULT_START = "2020-01-01"


def request_validation(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Check every request and give the first reason it cannot run.

    Defaults: horizon 30, amount 10,000, start 2020-01-01; a null end is
    open.  Checks in order: missing_ticker, unknown_ticker, bad_horizon,
    bad_amount, bad_range, bad_band.  Adds ``start``/``end`` (after
    defaults) and the band for the answering jobs.
    """
    known = bars.select(F.col("ticker").alias("ticker_norm")).distinct().withColumn("_known", F.lit(True))
    norm = F.upper(F.trim(F.col("ticker")))
    r = requests.select(
        "*",
        norm.alias("ticker_norm"),
        F.coalesce(F.col("horizon"), F.lit(DEFAULT_HORIZON)).cast("int").alias("_horizon"),
        F.coalesce(F.col("amount"), F.lit(DEFAULT_AMOUNT)).cast("double").alias("_amount"),
        F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date")).alias("start"),
        F.col("end_date").alias("end"),
    ).join(known, "ticker_norm", "left")
    kind = F.col("kind")
    not_screen = ~kind.eqNullSafe(F.lit("screen"))
    reason = (
        F.when(not_screen & (F.col("ticker_norm").isNull() | (F.col("ticker_norm") == "")), "missing_ticker")
        .when(not_screen & F.col("_known").isNull(), "unknown_ticker")
        .when(kind.isin("forecast", "invest", "screen") & (F.col("_horizon") < 1), "bad_horizon")
        .when((kind == "invest") & (F.col("_amount") <= 0), "bad_amount")
        .when(F.col("end").isNotNull() & (F.col("start") > F.col("end")), "bad_range")
        .when(
            (kind == "screen")
            & (F.col("band_low").isNull() | F.col("band_high").isNull() | (F.col("band_low") > F.col("band_high"))),
            "bad_band",
        )
    )
    return r.select(
        "request_id", "kind", "ticker_norm",
        F.col("_horizon").alias("horizon"), F.col("_amount").alias("amount"),
        reason.isNull().alias("valid"), reason.alias("reason"),
        "start", "end", "band_low", "band_high",
    )


VALIDATION_COLUMNS = ["request_id", "kind", "ticker_norm", "horizon", "amount", "valid", "reason"]


def valid_requests(validated: DataFrame, kind: str) -> DataFrame:
    return validated.where(F.col("valid") & (F.col("kind") == kind))


def request_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of each request's ticker within its range, tagged with the
    request: an equi-join on ticker, then the range filter."""
    req = requests.select("request_id", F.col("ticker_norm").alias("ticker"), "start", "end", "horizon", "amount")
    joined = bars.where(F.col("date").isNotNull()).join(req, "ticker", "inner")
    in_range = (F.col("date") >= F.col("start")) & (F.col("end").isNull() | (F.col("date") <= F.col("end")))
    return joined.where(in_range)


def describe_requests(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """The ticker description over each valid describe request's range."""
    asked = valid_requests(validated, "describe").select("request_id", F.col("ticker_norm").alias("ticker"), "start", "end")
    return describe_ranges(asked, bars)


def _request_fits(validated: DataFrame, bars: DataFrame, kind: str) -> DataFrame:
    """Drift fit per request over its own range, from per-ticker running
    totals (see :mod:`barcast.operators.range_fits`)."""
    reqs = valid_requests(validated, kind).select(
        "request_id", F.col("ticker_norm").alias("ticker"), "start", "end", "horizon", "amount"
    )
    return range_drift_fits(reqs, bars, 30, keys=["horizon", "amount"])


def forecast_requests_drift(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Drift forecast summary for each valid forecast request, over its own
    range and horizon."""
    keys = ["request_id", "ticker"]
    fit = _request_fits(validated, bars, "forecast")
    forecasts = drift_forecast(fit, F.col("horizon"), keys)
    return forecast_summary(forecasts, keys)


def request_valuations(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Each valid invest request valued in whole shares at its final step.

    Only the final step is needed, so it is computed directly from the fit
    (``y_n + h * drift``) rather than by expanding every step.
    """
    fit = _request_fits(validated, bars, "invest").where((F.col("n") >= 3) & (F.col("last_price") > 0))
    h = F.col("horizon")
    predicted = F.col("last_price") + h * F.col("drift")
    shares = F.floor(F.col("amount") / F.col("last_price")).cast("double")
    value = shares * predicted
    return fit.select(
        "request_id", "ticker", "horizon", "amount", "last_price",
        shares.alias("shares"), predicted.alias("predicted_price"),
        value.alias("investment_value"), pct_change(value, F.col("amount")).alias("return_pct"),
    )


def screen_requests_drift(validated: DataFrame, bars: DataFrame, k: int = 10) -> DataFrame:
    """Each valid screen request answered with its own band and horizon
    over all bars, ranked and cut to ``k`` per request.

    Windows and drift fits do not depend on the band, so they are computed
    once per ticker and shared by every request.  The drift relative to the
    price orders tickers as their returns do at any horizon, so each distinct
    band needs only its ``k`` best tickers, whatever the horizons asked.
    """
    reqs = valid_requests(validated, "screen").select("request_id", "horizon", *BAND)
    stats = window_drift_stats(last_rows(bars, 60))
    best = best_per_band(reqs, bars, stats.withColumn("score", F.try_divide("drift", "current_price")), k)
    scored = drift_scores(reqs.join(best, BAND), F.col("horizon"), keys=["request_id", "ticker"])
    top = top_by_return_per(scored, ["request_id"], k)
    return top.select("request_id", "rank", "ticker", "current_price", "predicted_return")


def _validation_cte() -> str:
    from barcast.sources.exchange import BARS_CTE

    return (
        BARS_CTE
        + ", known AS (SELECT DISTINCT ticker FROM bars), "
        "r AS (SELECT request_id, kind, upper(trim(ticker)) AS ticker_norm, CAST(coalesce(horizon, 30) AS INT) AS horizon, "
        "CAST(coalesce(amount, 10000) AS DOUBLE) AS amount, coalesce(start_date, DATE '2020-01-01') AS start_d, "
        "end_date AS end_d, band_low, band_high FROM analysis_requests), "
        "v AS (SELECT r.*, CASE "
        "WHEN kind IS DISTINCT FROM 'screen' AND (ticker_norm IS NULL OR ticker_norm = '') THEN 'missing_ticker' "
        "WHEN kind IS DISTINCT FROM 'screen' AND ticker_norm NOT IN (SELECT ticker FROM known) THEN 'unknown_ticker' "
        "WHEN kind IN ('forecast', 'invest', 'screen') AND horizon < 1 THEN 'bad_horizon' "
        "WHEN kind = 'invest' AND amount <= 0 THEN 'bad_amount' "
        "WHEN end_d IS NOT NULL AND start_d > end_d THEN 'bad_range' "
        "WHEN kind = 'screen' AND (band_low IS NULL OR band_high IS NULL OR band_low > band_high) THEN 'bad_band' "
        "END AS reason FROM r)"
    )


# Reference SQL (DuckDB) of the request jobs.
REQUEST_VALIDATION_CTE = _validation_cte()

REQUEST_VALIDATION_SQL = (
    REQUEST_VALIDATION_CTE
    + " SELECT request_id, kind, ticker_norm, horizon, amount, reason IS NULL AS valid, reason FROM v"
)


def _request_rows(kind: str) -> str:
    return (
        f"rq AS (SELECT * FROM v WHERE reason IS NULL AND kind = '{kind}'), "
        "rb AS (SELECT b.*, rq.request_id, rq.horizon, rq.amount FROM bars b JOIN rq ON b.ticker = rq.ticker_norm "
        "WHERE b.date IS NOT NULL AND b.date >= rq.start_d AND (rq.end_d IS NULL OR b.date <= rq.end_d))"
    )


def _request_fit(kind: str) -> str:
    from barcast.schema import ROW_ORDER_SQL

    return (
        REQUEST_VALIDATION_CTE + ", " + _request_rows(kind)
        + ", rs AS (SELECT request_id, ticker, date, close AS price, horizon, amount, "
        f"row_number() OVER (PARTITION BY request_id ORDER BY {ROW_ORDER_SQL}) AS t FROM rb "
        "WHERE close IS NOT NULL AND request_id IN (SELECT request_id FROM rb GROUP BY request_id HAVING count(*) >= 30)), "
        "rd AS (SELECT *, price - lag(price) OVER (PARTITION BY request_id ORDER BY t) AS d FROM rs), "
        "rf AS (SELECT request_id, any_value(ticker) AS ticker, any_value(horizon) AS h, any_value(amount) AS amount, count(*) AS n, "
        "arg_max(price, t) AS last_price, max(date) AS last_date, avg(d) AS drift, stddev_samp(d) AS sd "
        "FROM rd GROUP BY request_id HAVING count(*) >= 3)"
    )


def _describe_requests_sql() -> str:
    from barcast.operators.stats import describe_sql

    return (
        REQUEST_VALIDATION_CTE + ", " + _request_rows("describe") + ", "
        + describe_sql("SELECT * FROM rb", "request_id, ticker") + " SELECT * FROM described"
    )


DESCRIBE_REQUESTS_SQL = _describe_requests_sql()

FORECAST_REQUESTS_DRIFT_SQL = (
    _request_fit("forecast")
    + ", fe AS (SELECT *, last_price + h * drift AS predicted, sd * sqrt(h) AS se FROM rf) "
    "SELECT request_id, ticker, CAST(h AS INT) AS step, last_date + CAST(h AS INT) AS date, last_price, predicted, "
    "(predicted - last_price) / nullif(last_price, 0) * 100 AS change_pct, "
    "CASE WHEN (predicted - last_price) / nullif(last_price, 0) >= 0 THEN 'up' "
    "WHEN (predicted - last_price) / nullif(last_price, 0) < 0 THEN 'down' END AS direction, "
    "(2 * 1.959963984540054 * se) / nullif(predicted, 0) * 100 / 2 AS half_width_pct FROM fe"
)

REQUEST_VALUATIONS_SQL = (
    _request_fit("invest")
    + ", fe AS (SELECT *, last_price + h * drift AS predicted, CAST(floor(amount / last_price) AS DOUBLE) AS shares "
    "FROM rf WHERE last_price > 0) "
    "SELECT request_id, ticker, CAST(h AS INT) AS horizon, amount, last_price, shares, predicted AS predicted_price, "
    "shares * predicted AS investment_value, (shares * predicted - amount) / amount * 100 AS return_pct FROM fe"
)


def _screen_requests_sql() -> str:
    from barcast.schema import ROW_ORDER_DESC_SQL

    return (
        REQUEST_VALIDATION_CTE
        + ", rq AS (SELECT * FROM v WHERE reason IS NULL AND kind = 'screen'), "
        f"win AS (SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY ticker ORDER BY {ROW_ORDER_DESC_SQL}) AS pos "
        "FROM bars b WHERE date IS NOT NULL) WHERE pos <= 60), "
        "ws AS (SELECT ticker, count(*) AS nrows, count(close) AS n FROM win GROUP BY ticker), "
        "wd AS (SELECT ticker, pos, close, close - lag(close) OVER (PARTITION BY ticker ORDER BY pos DESC) AS d FROM win WHERE close IS NOT NULL), "
        "wf AS (SELECT ticker, arg_min(close, pos) AS current_price, avg(d) AS drift FROM wd GROUP BY ticker), "
        "st AS (SELECT * FROM ws JOIN wf USING (ticker) WHERE nrows >= 31 AND n >= 3), "
        "pairs AS (SELECT rq.request_id, rq.horizon, st.* FROM rq JOIN st ON EXISTS "
        "(SELECT 1 FROM bars b WHERE b.ticker = st.ticker AND b.close BETWEEN rq.band_low AND rq.band_high)), "
        "sc AS (SELECT request_id, ticker, current_price, (horizon * drift) / nullif(current_price, 0) * 100 AS predicted_return FROM pairs) "
        "SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY predicted_return DESC NULLS LAST, ticker) AS INT) AS rank, "
        "ticker, current_price, predicted_return FROM sc QUALIFY rank <= 10"
    )


SCREEN_REQUESTS_DRIFT_SQL = _screen_requests_sql()
