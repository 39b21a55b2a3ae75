"""Forecasting models on seeded series of known structure, and plan checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.models.additive import fit_additive, forecast_additive
from barcast.models.arima import choose_differencing, fit_arima, forecast_arima, model_summary
from barcast.models.lagged_sums import stable
from barcast.models.predict import predict_prices, screen_top_stocks
from barcast.models import drift
from barcast.operators import history
from barcast.plans.inputs import load_bars
from tests.conftest import data_dir
from tests.helpers import bars_df, daily

RNG = np.random.default_rng(20240105)


def _ar1(n, phi, rng):
    e = rng.normal(size=n + 200)
    x = np.zeros(n + 200)
    for t in range(1, n + 200):
        x[t] = phi * x[t - 1] + e[t]
    return x[200:] + 50.0


def _series(spark, named):
    """A model series from ``{name: values}``, one value a day."""
    rows = [(name, t, dt.date(2020, 1, 1) + dt.timedelta(days=t), float(v)) for name, values in named.items() for t, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "ticker string, t int, date date, price double").repartition(4)


def _forecasts(models, horizon):
    found = {}
    for r in forecast_arima(models, horizon).orderBy("ticker", "step").collect():
        found.setdefault(r.ticker, []).append(r)
    return found


def test_flat_straight_and_short_series(spark):
    line = 10.0 + 2.0 * np.arange(60)
    named = {"flat": np.full(60, 50.0), "line": line, "parabola": np.arange(60.0) ** 2, "few": np.arange(6.0), "one": [3.0]}
    models = fit_arima(_series(spark, named), 7)
    status = {r.ticker: r.status for r in models.collect()}
    assert status == {"flat": "ok", "line": "ok", "parabola": "ok", "few": "insufficient_data", "one": "insufficient_data"}
    found = _forecasts(models, 3)
    assert all((r.predicted, r.lower_95, r.upper_95) == pytest.approx((50.0,) * 3) for r in found["flat"])
    assert [r.predicted for r in found["line"]] == pytest.approx([130.0, 132.0, 134.0])
    # Two differences leave no constant: the last slope goes on.
    assert [r.predicted for r in found["parabola"]] == pytest.approx([3598.0, 3715.0, 3832.0])


def test_random_walks_take_one_difference_and_bounds_cover(spark):
    paths = {f"walk{i}": np.cumsum(RNG.normal(size=530)) + 200.0 for i in range(20)}
    models = fit_arima(_series(spark, {k: v[:500] for k, v in paths.items()}), 7)
    assert sum(r.d == 1 for r in models.collect()) >= 17
    inside = [r.lower_95 <= paths[name][499 + r.step] <= r.upper_95 for name, rows in _forecasts(models, 30).items() for r in rows]
    assert len(inside) == 600 and 0.8 <= np.mean(inside) <= 1.0


def test_known_models_are_recovered(spark):
    shocks = {i: RNG.normal(size=501) for i in range(10)}
    moving = {f"ma{i}": e[1:] + 0.5 * e[:-1] + 10.0 for i, e in shocks.items()}
    own = {f"ar{i}": _ar1(500, 0.7, RNG) for i in range(10)}
    for named, order, true in ((own, (1, 0, 0), 0.7), (moving, (0, 0, 1), 0.5)):
        series = _series(spark, named)
        given = [r.coefs[1].estimate for r in fit_arima(series, order=order).collect()]
        assert sum(abs(x - true) <= 0.1 for x in given) >= 9
        chosen = fit_arima(series, 7).collect()
        assert sum(r.d == 0 and r.sd == 0 for r in chosen) >= 9
        # An automatic choice may take other terms, but its errors are as small as the true model's.
        assert all(0.8 < r.sigma2 < 1.25 for r in chosen)


def test_estimates_equal_direct_least_squares(spark):
    y = _ar1(80, 0.5, RNG)
    fit = fit_arima(_series(spark, {"y": y}), order=(2, 0, 0)).first()
    x = np.stack([np.ones(78), y[1:-1], y[:-2]], axis=1)
    direct, rss = np.linalg.lstsq(x, y[2:], rcond=None)[:2]
    estimates = {c.term: c.estimate for c in fit.coefs}
    assert [estimates["ar1"], estimates["ar2"]] == pytest.approx(direct[1:], rel=1e-6)
    assert fit.sigma2 == pytest.approx(rss[0] / 75, rel=1e-6)
    errors = fit.sigma2 * np.linalg.inv(x.T @ x)
    assert fit.coefs[1].std_error == pytest.approx(errors[1, 1] ** 0.5, rel=1e-6)


def test_forecast_continues_by_hand(spark):
    y = [float(v) for v in RNG.normal(size=60).cumsum() + 50]
    models = fit_arima(_series(spark, {"y": y}), 7, order=(1, 1, 0), seasonal_order=(1, 0, 0), constant=True)
    c, a, s = (x.estimate for x in models.first().coefs)
    steps = list(np.diff(y))
    for _ in range(9):
        steps.append(c + a * steps[-1] + s * steps[-7])
    found = _forecasts(models, 9)["y"]
    assert [r.predicted for r in found] == pytest.approx(y[-1] + np.cumsum(steps[-9:]), rel=1e-8)
    spread = [(r.upper_95 - r.predicted) / 1.959963984540054 / models.first().sigma2**0.5 for r in found[:3]]
    effects = np.cumsum([1, a, a * a])
    assert spread == pytest.approx(np.sqrt(np.cumsum(effects**2)), rel=1e-8)


def test_weekly_and_yearly_cycles_take_a_seasonal_difference(spark):
    t = np.arange(154)
    weekly = {f"w{i}": 50 + 10 * np.sin(2 * np.pi * t[:140] / 7) + RNG.normal(size=140) for i in range(6)}
    models = fit_arima(_series(spark, weekly), 7)
    assert all(r.sd == 1 for r in models.collect())
    truth = 50 + 10 * np.sin(2 * np.pi * t[140:] / 7)
    assert all(np.abs([r.predicted for r in rows] - truth).max() < 4 for rows in _forecasts(models, 14).values())
    year = 100 + 20 * np.sin(2 * np.pi * np.arange(1100) / 365) + RNG.normal(size=1100)
    found = {r.ticker: r for r in fit_arima(_series(spark, {"long": year, "short": year[:400]}), 365).collect()}
    assert found["long"].sd == 1 and found["short"].sd == 0 and found["short"].status == "ok"


def test_a_given_order_is_fitted_even_where_its_terms_cancel(spark):
    walks = {f"walk{i}": RNG.normal(size=120).cumsum() + 100 for i in range(30)}
    models = fit_arima(_series(spark, walks), 7, order=(1, 1, 1), seasonal_order=(0, 0, 1)).collect()
    assert all(r.status == "ok" and r.model == "ARIMA(1,1,1)(0,0,1)[7] with constant" for r in models)


def test_stability_equals_the_roots():
    for _ in range(200):
        c = RNG.normal(size=4) * 0.6
        roots = np.roots(np.concatenate([[1], -c]))
        if abs(np.abs(roots).max() - 1) > 1e-6:
            assert stable(c[None], 1.0)[0] == (np.abs(roots).max() < 1)


def test_additive_recovers_trend_change_and_weekly_cycle():
    n = 800
    t = np.arange(n, dtype=float)
    slope = np.where(t < 500, 0.1, -0.05)
    y = 100 + np.cumsum(slope) + 3 * np.sin(2 * np.pi * t / 7) + RNG.normal(scale=0.5, size=n)
    dates = np.datetime64("2020-01-01") + np.arange(n).astype("timedelta64[D]")
    out = fit_additive(dates, y, 30)
    assert len(out) == n + 30 and out["is_future"].sum() == 30
    assert np.allclose(out["trend"] + out["weekly"] + out["yearly"], out["predicted"])
    final_slope = np.diff(out["trend"].to_numpy()[n - 60:n]).mean()
    assert abs(final_slope + 0.05) < 0.02
    weekly = out["weekly"].to_numpy()[n - 7:n]
    assert np.max(np.abs(weekly - 3 * np.sin(2 * np.pi * t[n - 7:] / 7))) < 0.5
    fut = out[out["is_future"]]
    assert (fut["lower"] <= fut["predicted"]).all() and (fut["predicted"] <= fut["upper"]).all()


def test_additive_job_on_spark(spark):
    rows = daily("AAA", [float(100.0 + 0.1 * i + 2 * np.sin(i)) for i in range(60)]) + daily("ONE", [5.0])
    out = forecast_additive(history.close_series(bars_df(spark, rows)), 30)
    counts = {r.ticker: r["count"] for r in out.groupBy("ticker").count().collect()}
    assert counts == {"AAA": 90}


def test_auto_arima_on_spark(spark):
    bars = load_bars(spark, data_dir("sf0.001"))
    fc = predict_prices(bars, horizon=10)
    assert fc.count() > 0 and fc.where(F.col("lower_95") > F.col("predicted")).count() == 0
    models = fit_arima(history.index_series(bars).withColumn("prev", F.lit(None)), 7)
    assert set(r.status for r in models.collect()) <= {"ok", "insufficient_data", "fit_failed"}
    summary = model_summary(models)
    no_terms = models.where((F.col("status") == "ok") & (F.size("coefs") == 0)).count()
    assert summary.where(F.col("term").isNull()).count() == no_terms
    diffs = choose_differencing(history.index_series(bars), 7).collect()
    assert all(r.d in (0, 1, 2) and r.sd in (0, 1) for r in diffs)
    top = screen_top_stocks(bars, horizon=30)
    ranks = [r.rank for r in top.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_padded_forecast_counts_synthetic_rows(spark):
    rows = daily("SHORT", [10.0 + 0.5 * i for i in range(12)]) + daily("LONG", [20.0 + (i % 3) for i in range(40)])
    from barcast.models.predict import fit_prices

    models = {r.ticker: r for r in fit_prices(bars_df(spark, rows), 7).collect()}
    assert models["SHORT"].n_synthetic == 19 and models["SHORT"].n_obs == 31
    assert models["LONG"].n_synthetic == 0


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_drift_jobs_run_without_python(spark):
    bars = load_bars(spark, data_dir("sf0.001"))
    for df in [drift.predict_prices_drift(bars), drift.fit_arima_drift(bars), drift.training_accuracy_drift(bars)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    quotes = spark.read.parquet(data_dir("sf0.001") + "/quote_downloads.parquet").withColumnRenamed("symbol", "ticker")
    df = history.slice_history(quotes, ["TRIVANTA.NS"], "2023-01-01", "2023-12-31").select("ticker", "date", "close")
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(date" in pushed and "LessThanOrEqual(date" in pushed
    assert "symbol" in pushed
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "open" not in schema and "close" in schema


def test_last_rows_limit_before_shuffle(spark):
    plan = _plan(history.trailing_bars(load_bars(spark, data_dir("sf0.001")), 60))
    assert "WindowGroupLimit" in plan


def test_training_accuracy_of_fixed_drift_matches_closed_form(spark):
    from barcast.models.arima import training_accuracy
    from barcast.models.series import model_series

    bars = load_bars(spark, data_dir("odd"))
    series = model_series(bars, 30)
    models = fit_arima(series, 7, order=(0, 1, 0), constant=True)
    got = {r.ticker: r for r in training_accuracy(series, models, 7).collect()}
    ref = {r.ticker: r for r in drift.training_accuracy_drift(bars).collect()}
    assert set(got) == set(ref) and got
    for t, r in ref.items():
        for col in ("me", "rmse", "mae", "mpe", "mape", "mase", "acf1"):
            a, b = getattr(got[t], col), getattr(r, col)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-5, abs=1e-6), (t, col, a, b)
