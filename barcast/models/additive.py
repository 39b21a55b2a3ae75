"""Additive trend-and-seasonality forecasts on real dates (Taylor and Letham, 2018).

Per ticker, ``y(t) = trend(t) + weekly(t) + yearly(t) + noise`` on scaled
time and scaled values:

* the trend is piecewise linear with ``N_CHANGEPOINTS`` candidate changes
  at evenly spaced history rows within the first 80% of the history, under
  a Laplace prior of scale ``CHANGEPOINT_SCALE`` (an L1 penalty);
* weekly (Fourier order 3) and yearly (order 10) seasonality, each used
  only with at least two cycles of history, under a normal prior of scale
  ``SEASONALITY_SCALE`` (a ridge penalty);
* the MAP fit is found by iteratively reweighted penalised least squares.

Bounds (80% by default) are computed, not sampled, so results are
deterministic: noise variance plus the variance of future trend changes
drawn at the historical changepoint rate with the mean historical change
magnitude.  The fit runs once per ticker inside ``applyInPandas``; the
returned table holds every history date and ``horizon`` future calendar
days with the components, which sum to the prediction.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
TREND_SCALE = 5.0
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
WEEK_DAYS = 7.0
YEAR_DAYS = 365.25
IRLS_ITERATIONS = 30

OUTPUT_DDL = (
    "date date, is_future boolean, trend double, weekly double, yearly double, "
    "predicted double, lower double, upper double"
)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    arg = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(arg), np.cos(arg)])


def fit_additive(dates: np.ndarray, y: np.ndarray, horizon: int = 30, level: float = 0.8) -> pd.DataFrame:
    """Fit one series (``dates`` as numpy datetime64[D]) and return history
    dates plus ``horizon`` future days with components and bounds."""
    order = np.argsort(dates, kind="stable")
    dates, y = dates[order], y[order].astype(float)
    day0 = dates[0]
    days = (dates - day0).astype("timedelta64[D]").astype(float)
    span = max(days[-1], 1.0)
    t = days / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    hist_days = np.unique(days)
    future_days = hist_days[-1] + np.arange(1, horizon + 1, dtype=float)
    out_days = np.r_[hist_days, future_days]

    n = len(y)
    n_cp = min(N_CHANGEPOINTS, max(n - 1, 0)) if n > 2 else 0
    cp_rows = np.linspace(0, int(np.floor(n * CHANGEPOINT_RANGE)) - 1, n_cp + 1)[1:].round().astype(int) if n_cp else []
    cps = np.unique(t[cp_rows]) if n_cp else np.zeros(0)

    use_weekly = span >= 2 * WEEK_DAYS
    use_yearly = span >= 2 * YEAR_DAYS

    def design(dd: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tt = dd / span
        trend_cols = [np.ones_like(tt), tt] + [np.clip(tt - c, 0.0, None) for c in cps]
        trend = np.column_stack(trend_cols)
        weekly = _fourier(dd, WEEK_DAYS, WEEKLY_ORDER) if use_weekly else np.zeros((len(dd), 0))
        yearly = _fourier(dd, YEAR_DAYS, YEARLY_ORDER) if use_yearly else np.zeros((len(dd), 0))
        return trend, weekly, yearly

    tr, wk, yr = design(days)
    x = np.hstack([tr, wk, yr])
    n_tr, n_wk = tr.shape[1], wk.shape[1]
    ridge = np.r_[
        [1.0 / TREND_SCALE**2] * 2,
        np.zeros(len(cps)),
        [1.0 / SEASONALITY_SCALE**2] * (wk.shape[1] + yr.shape[1]),
    ]
    beta = np.linalg.lstsq(x, ys, rcond=None)[0] if n > 1 else np.r_[ys[0] if n else 0.0, np.zeros(x.shape[1] - 1)]
    sigma2 = max(float(np.var(ys - x @ beta)), 1e-10)
    xtx, xty = x.T @ x, x.T @ ys
    for _ in range(IRLS_ITERATIONS):
        delta = beta[2:n_tr]
        l1 = 1.0 / (CHANGEPOINT_SCALE * (np.abs(delta) + 1e-8))
        penalty = ridge.copy()
        penalty[2:n_tr] = l1
        beta_new = np.linalg.solve(xtx / sigma2 + np.diag(penalty + 1e-12), xty / sigma2)
        sigma2 = max(float(np.mean((ys - x @ beta_new) ** 2)), 1e-10)
        if np.allclose(beta_new, beta, rtol=1e-7, atol=1e-10):
            beta = beta_new
            break
        beta = beta_new

    tr_o, wk_o, yr_o = design(out_days)
    trend = tr_o @ beta[:n_tr]
    weekly = wk_o @ beta[n_tr:n_tr + n_wk] if n_wk else np.zeros(len(out_days))
    yearly = yr_o @ beta[n_tr + n_wk:] if yr.shape[1] else np.zeros(len(out_days))
    yhat = trend + weekly + yearly

    deltas = beta[2:n_tr]
    mean_change = float(np.mean(np.abs(deltas))) if len(deltas) else 0.0
    rate = len(cps)  # changepoints per unit of scaled history time
    t_out = out_days / span
    ahead = np.clip(t_out - 1.0, 0.0, None)
    trend_var = rate * 2.0 * mean_change**2 * ahead**3 / 3.0
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    half = z * np.sqrt(sigma2 + trend_var)

    out_dates = day0 + out_days.astype("timedelta64[D]")
    return pd.DataFrame({
        "date": [dt.date.fromisoformat(str(d)) for d in out_dates.astype("datetime64[D]")],
        "is_future": out_days > hist_days[-1],
        "trend": trend * scale,
        "weekly": weekly * scale,
        "yearly": yearly * scale,
        "predicted": yhat * scale,
        "lower": (yhat - half) * scale,
        "upper": (yhat + half) * scale,
    })


def forecast_additive(series: DataFrame, horizon: int = 30, level: float = 0.8, partitions: int | None = None) -> DataFrame:
    """History and ``horizon`` future days per ticker of ``series``
    (``ticker, date, price``) with trend, weekly and yearly components and
    ``level`` prediction bounds."""
    key = series.schema["ticker"]
    extra = _parse_datatype_string(OUTPUT_DDL)
    schema = StructType([StructField(key.name, key.dataType, True)] + list(extra.fields))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=schema.fieldNames())
        dates = pd.to_datetime(pdf["date"]).to_numpy().astype("datetime64[D]")
        out = fit_additive(dates, pdf["price"].to_numpy(dtype=float), horizon, level)
        out.insert(0, "ticker", pdf["ticker"].iloc[0])
        return out[schema.fieldNames()]

    n = partitions or max(series.sparkSession.sparkContext.defaultParallelism * 4, 1)
    rows = series.where(F.col("date").isNotNull() & F.col("price").isNotNull()).select("ticker", "date", "price")
    return rows.repartition(n, "ticker").groupBy("ticker").applyInPandas(run, schema)
