"""Small worked cases of the formulas and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barcast.functions.dates import parse_day_first, parse_year_first
from barcast.functions.numbers import plain_number
from barcast.models import drift, summaries
from barcast.models.arima import fit_arima, forecast_arima
from barcast.models.series import model_series
from barcast.operators import history, invest, padding, screen, stats
from barcast.sources.exchange import quarantine_rows, typed_bars
from tests.helpers import bars_df, daily

RAW_COLUMNS = ["ticker", "series", "date_text", "prev_close", "open", "high", "low", "last_price",
               "close", "avg_price", "volume", "turnover_lacs", "traded", "deliv_qty", "deliv_per"]

# A made-up, deliberately dirty exchange extract.
DIRTY_ROWS = [
    ("AAA", "EQ", "08-Jan-2024", "110", "110", "111", "97", "99", "99", "104", "3000", "3.12", "30", "1500", "50"),
    ("AAA", "EQ", "04-Jan-2024", "98", "99", "102", "98", "100", "100", "100", "1000", "1.00", "10", "600", "60"),
    ("AAA", "EQ", "05-01-2024", "100", "101", "112", "100", "110", "110", "106", "2000", "2.12", "20", "800", "40"),
    ("BBB", "BE", "4/1/2024", "50", "50", "52", "49", "51", "51", "50", "500", "0.25", "5", "-", "-"),
    ("BBB", "BE", " 05-JAN-2024", "51", "51", "53", "50", "-", "-", "52", "700", "0.36", "7", "-", "-"),
    ("CCC", "EQ", "05-Jan-2024", "6000", "6000", "6100", "5900", "6050", "6050", "6000", "10", "0.60", "2", "10", "100"),
    ("CCC", "EQ", "31-02-2024", "6050", "6050", "6200", "6000", "6100", "6100", "6100", "20", "1.22", "3", "20", "100"),
]


def test_dirty_exchange_file(spark):
    raw = spark.createDataFrame(DIRTY_ROWS, RAW_COLUMNS)
    bars = typed_bars(raw)
    assert bars.count() == 7
    assert bars.where(F.col("date").isNull()).count() == 1
    jan = history.slice_history(bars, start="2024-01-01", end="2024-01-31")
    assert jan.count() == 6
    got = {r["ticker"]: r for r in stats.describe_tickers(bars, "2024-01-01", "2024-01-31").collect()}
    a = got["AAA"]
    assert (a.latest_close, a.mean_close, a.max_high, a.min_low, a.mean_volume) == (99, 103, 112, 97, 2000)
    assert a.change_pct == pytest.approx(-10.0)
    assert a.direction == "down"
    assert a.volatility_pct == pytest.approx(5.9056, abs=1e-4)
    b = got["BBB"]
    assert b.latest_close is None and b.change_pct is None and b.volatility_pct is None
    assert (b.mean_close, b.max_high, b.min_low, b.mean_volume) == (51, 53, 49, 600)
    c = got["CCC"]
    assert (c.latest_close, c.mean_close, c.max_high, c.min_low, c.mean_volume) == (6050, 6050, 6100, 5900, 10)
    assert c.change_pct is None and c.volatility_pct is None


def test_date_and_number_parsing(spark):
    texts = ["05-Jan-2024", "05-01-2024", "5/1/2024", " 05-JAN-2024", "05012024", "05-Jan-24",
             "05-January-2024", "31-02-2024", "NA", "", None, "01.02.99", "5 Mar 70", "05-Sept-2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_first("t").alias("d")).collect()
    got = [r.d for r in rows]
    jan5 = dt.date(2024, 1, 5)
    assert got[:7] == [jan5] * 7
    assert got[7:11] == [None] * 4
    assert got[11] == dt.date(1999, 2, 1) and got[12] == dt.date(1970, 3, 5) and got[13] is None
    ymd = spark.createDataFrame([("2024-01-05",), ("2024/1/5",), ("2024-02-30",), ("05-01-2024",)], "t string")
    assert [r.d for r in ymd.select(parse_year_first("t").alias("d")).collect()] == [jan5, jan5, None, None]
    nums = spark.createDataFrame([(" 12.5 ",), ("1,234",), ("-",), ("",), (None,), ("1d",), ("-3",), ("Infinity",)], "t string")
    assert [r.v for r in nums.select(plain_number("t").alias("v")).collect()] == [12.5, None, None, None, None, None, -3.0, None]


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(DIRTY_ROWS + [
        ("DDD", "EQ", "05-Jan-2024", "1,234.50", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1"),
    ], RAW_COLUMNS)
    got = sorted((r.ticker, r.reason) for r in quarantine_rows(raw).collect())
    assert got == [("CCC", "bad_date"), ("DDD", "bad_number")]


FORECAST_CLOSES = [100.0, 102.0, 101.0, 105.0, 108.0]


def test_drift_forecast_and_investment(spark):
    bars = bars_df(spark, daily("AAA", FORECAST_CLOSES))
    fc = drift.predict_prices_drift(bars, horizon=4, min_rows=0).orderBy("step").collect()
    assert fc[0].date == dt.date(2024, 1, 6) and fc[0].predicted == pytest.approx(110)
    assert (fc[0].lower_95, fc[0].upper_95) == (pytest.approx(105.7660, abs=1e-4), pytest.approx(114.2340, abs=1e-4))
    assert fc[3].date == dt.date(2024, 1, 9) and fc[3].predicted == pytest.approx(116)
    assert (fc[3].lower_95, fc[3].upper_95) == (pytest.approx(107.5320, abs=1e-4), pytest.approx(124.4680, abs=1e-4))
    forecasts = drift.predict_prices_drift(bars, horizon=4, min_rows=0)
    s = summaries.forecast_summary(forecasts).collect()[0]
    assert s.change_pct == pytest.approx(7.4074, abs=1e-4) and s.half_width_pct == pytest.approx(7.3, abs=1e-4)
    end = invest.investment_outcome(invest.investment_path(forecasts, 1000), 1000).collect()[0]
    assert (end.shares, end.investment_value, end.return_pct) == (9, pytest.approx(1044), pytest.approx(4.4))
    small = invest.investment_outcome(invest.investment_path(forecasts, 100), 100).collect()[0]
    assert (small.shares, small.investment_value, small.return_pct) == (0, 0, -100)
    frac = invest.fractional_investment(forecasts, 1000).collect()[0]
    assert (frac.shares, frac.future_value, frac.return_pct) == (9.26, 1074.07, 7.41)


def test_arima_with_fixed_order_matches_drift_model(spark):
    bars = bars_df(spark, daily("AAA", FORECAST_CLOSES))
    models = fit_arima(model_series(bars, 0), period=1, order=(0, 1, 0), constant=True)
    m = models.collect()[0]
    assert m.status == "ok" and m.coefs[0].term == "drift"
    assert m.coefs[0].estimate == pytest.approx(2.0) and m.sigma2 == pytest.approx(4.6667, abs=1e-4)
    fc = forecast_arima(models, 4).orderBy("step").collect()
    assert fc[0].predicted == pytest.approx(110) and fc[0].lower_95 == pytest.approx(105.7660, abs=1e-4)
    assert fc[3].upper_95 == pytest.approx(124.4680, abs=1e-4)
    ref = drift.fit_arima_drift(bars, min_rows=0).collect()[0]
    assert (m.loglik, m.aic, m.bic) == (pytest.approx(ref.loglik), pytest.approx(ref.aic), pytest.approx(ref.bic))


@pytest.mark.parametrize("n,added", [(1, 30), (29, 2), (30, 0), (31, 0)])
def test_padding_counts(spark, n, added):
    bars = bars_df(spark, daily("AAA", [50.0 + i for i in range(n)]))
    out = padding.pad_short_history(bars)
    assert out.where(F.col("is_synthetic")).count() == added
    assert out.count() == n + added


def test_padding_dates_and_bounds(spark):
    bars = bars_df(spark, [{"ticker": "AAA", "series": "EQ", "date": dt.date(2024, 1, 30),
                            "open": 10.0, "high": 11.0, "low": 9.0, "close": 10.5, "volume": 1000.0}])
    out = padding.pad_short_history(bars)
    synth = out.where(F.col("is_synthetic")).collect()
    assert sorted(r.date for r in synth) == [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    for r in synth:
        assert abs(r.open - 10.0) <= 0.02 + 1e-9 and abs(r.close - 10.5) <= 0.021 + 1e-9
        assert r.high >= max(r.open, r.close) and r.low <= min(r.open, r.close)
        assert 800 <= r.volume <= 1200 and r.volume == int(r.volume) and r.series == "EQ"
    last = history.latest_bar(out).collect()[0]
    assert last.date == dt.date(2024, 1, 30)
    again = padding.pad_short_history(bars).where(F.col("is_synthetic")).orderBy("date").collect()
    assert [r.close for r in again] == [r.close for r in sorted(synth, key=lambda r: r.date)]


def test_screen_minimum_and_nulls(spark):
    rows = daily("A30", [100.0 + i for i in range(30)])
    rows += daily("A31", [100.0 + i for i in range(31)])
    rows += daily("A61", [100.0 + (i % 5) for i in range(61)])
    rows += daily("N31", [None if i in (3, 9, 15, 21, 27) else 200.0 + i for i in range(31)])
    scores = {r.ticker: r for r in screen.score_tickers_drift(bars_df(spark, rows)).collect()}
    assert set(scores) == {"A31", "A61", "N31"}
    assert scores["A31"].predicted_price == pytest.approx(130 + 30)
    last60 = [100.0 + (i % 5) for i in range(61)][-60:]
    assert scores["A61"].predicted_price == pytest.approx(last60[-1] + 30 * (last60[-1] - last60[0]) / 59)
    kept = [200.0 + i for i in range(31) if i not in (3, 9, 15, 21, 27)]
    assert len(kept) == 26
    assert scores["N31"].predicted_price == pytest.approx(kept[-1] + 30 * (kept[-1] - kept[0]) / 25)


def test_price_band_keeps_whole_history(spark):
    rows = daily("HIGH", [4000.0] + [6000.0] * 40)
    rows += daily("NEVER", [6000.0] * 40)
    out = history.histories_in_price_band(bars_df(spark, rows), 0, 5000)
    assert out.select("ticker").distinct().collect()[0].ticker == "HIGH" and out.count() == 41


def test_screen_summary_counts_only_shown_rows(spark):
    scores = spark.createDataFrame(
        [(f"T{i:02d}", 100.0, 100.0 + i, float(i), 1.0, 1.0) for i in range(1, 13)],
        "ticker string, current_price double, predicted_price double, predicted_return double, volatility double, volume double",
    )
    top = screen.top_by_return(scores, 10)
    s = screen.screen_summary(top).collect()[0]
    assert (s.n_tickers, s.mean_return, s.best_return, s.best_ticker) == (10, 7.5, 12.0, "T12")
    empty = screen.screen_summary(top.limit(0)).collect()[0]
    assert empty.n_tickers == 0 and empty.best_ticker is None


def test_ties_rank_lower_ticker_first(spark):
    scores = spark.createDataFrame([("BBB", 5.0), ("AAA", 5.0), ("CCC", None)], "ticker string, predicted_return double")
    assert [r.ticker for r in screen.top_by_return(scores, 10).orderBy("rank").collect()] == ["AAA", "BBB", "CCC"]


@pytest.mark.parametrize("horizon,expected", [
    (10, [(1, 1), (7, 7), (14, 10), (30, 10), (10, 10)]),
    (30, [(1, 1), (7, 7), (14, 14), (30, 30)]),
    (45, [(1, 1), (7, 7), (14, 14), (30, 30), (45, 45)]),
])
def test_milestones(spark, horizon, expected):
    bars = bars_df(spark, daily("AAA", FORECAST_CLOSES))
    scen = invest.investment_path(drift.predict_prices_drift(bars, horizon=horizon, min_rows=0), 1000)
    got = [(r.period_days, r.step) for r in invest.investment_milestones(scen).orderBy("position").collect()]
    assert got == expected


def test_daily_change_zero_and_flat(spark):
    rows = daily("ZERO", [0.0, 5.0]) + daily("FLAT", [5.0, 5.0])
    got = {r.ticker: r for r in stats.daily_change(bars_df(spark, rows)).collect()}
    assert got["ZERO"].change_pct is None and got["ZERO"].direction is None
    assert got["FLAT"].change_pct == 0 and got["FLAT"].direction == "up"


def test_repair_ohlc(spark):
    out = history.repair_ohlc(bars_df(spark, [{"ticker": "A", "date": dt.date(2024, 1, 1), "open": 10.0,
                                                "high": 9.0, "low": 11.0, "close": 12.0}])).collect()[0]
    assert (out.high, out.low, out.close) == (12, 10, 12)


def test_failed_fit_leaves_others(spark):
    rows = daily("GOOD", [100.0 + (i % 7) + 0.1 * i for i in range(40)]) + daily("NULLS", [None] * 40)
    models = fit_arima(model_series(bars_df(spark, rows), 30), 7)
    tickers = {r.ticker for r in forecast_arima(models, 5).select("ticker").distinct().collect()}
    assert tickers == {"GOOD"}


def test_empty_input_keeps_schema(spark):
    empty = bars_df(spark, [])
    for df in [stats.price_stats(empty), stats.daily_change(empty), drift.predict_prices_drift(empty),
               screen.screen_top_stocks_drift(empty), history.latest_bar(empty)]:
        assert df.count() == 0 and len(df.columns) > 1


def test_sort_history_and_projection(spark):
    rows = daily("BBB", [3.0, 1.0, 2.0]) + daily("AAA", [5.0, 4.0])
    out = history.sort_history(bars_df(spark, list(reversed(rows))), 2)
    parts = out.rdd.glom().map(lambda p: [(r.ticker, r.date) for r in p]).collect()
    for part in parts:
        assert part == sorted(part)
    proj = history.project_ohlcv(bars_df(spark, daily("X", [1.0])).drop("ticker"), "ABC")
    assert proj.columns == ["date", "ticker", "open", "high", "low", "close", "volume"]
    assert proj.collect()[0].ticker == "ABC"


def test_calendar_days(spark):
    from barcast.functions.dates import calendar_days

    row = spark.createDataFrame([(dt.date(2024, 1, 30),)], "d date").select(
        calendar_days("d", -2, 0).alias("back"), calendar_days("d", 1, 3).alias("ahead"),
        calendar_days("d", 1, 0).alias("none"),
    ).collect()[0]
    assert row.back == [dt.date(2024, 1, 28), dt.date(2024, 1, 29), dt.date(2024, 1, 30)]
    assert row.ahead == [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)] and row.none == []


def test_range_fits_match_direct_fits(spark):
    from barcast.models.drift import drift_stats
    from barcast.operators.range_fits import range_drift_fits
    from barcast.operators.requests import request_bars

    closes = [100.0 + ((i * 7) % 11) - (None if i % 9 == 0 else 0) if i % 9 else None for i in range(80)]
    rows = daily("AAA", closes) + daily("AAA", [150.0, None, 151.0], start="2024-01-20")
    rows += daily("BBB", [50.0 + 0.3 * i for i in range(45)], start="2024-01-10")
    bars = bars_df(spark, rows)
    d = dt.date
    reqs = spark.createDataFrame([
        (1, "AAA", d(2024, 1, 1), None, 30, 1000.0),
        (2, "AAA", d(2024, 1, 9), d(2024, 2, 20), 5, 1000.0),
        (3, "AAA", d(2024, 1, 19), d(2024, 2, 25), 5, 1000.0),
        (4, "AAA", d(2024, 2, 1), d(2024, 2, 3), 5, 1000.0),
        (5, "BBB", d(2023, 1, 1), d(2024, 2, 20), 10, 1000.0),
        (6, "CCC", d(2024, 1, 1), None, 10, 1000.0),
    ], "request_id long, ticker_norm string, start date, end date, horizon int, amount double")
    fast = {r.request_id: r for r in range_drift_fits(
        reqs.withColumnRenamed("ticker_norm", "ticker"), bars, 30, ["horizon", "amount"]).collect()}
    slow_rows = request_bars(reqs, bars).drop("start", "end")
    slow = {r.request_id: r for r in drift_stats(slow_rows, 30, ["request_id", "ticker", "horizon", "amount"]).collect()}
    assert set(fast) == set(slow) and {1, 2, 5} <= set(fast)
    for k, r in slow.items():
        f = fast[k]
        assert (f.n, f.last_price, f.last_date, f.m) == (r.n, r.last_price, r.last_date, r.m)
        for col in ("drift", "sd", "var_pop"):
            a, b = getattr(f, col), getattr(r, col)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_closed_form_models_with_copies_and_one_close(spark):
    one = daily("ONE", [None] * 29 + [5.0])
    base = daily("DUP", [10.0 + (i % 4) for i in range(35)])
    # The same made-up file re-sent four times: every row appears four times.
    copies = base * 4
    bars = bars_df(spark, one + copies)
    ar1 = {r.ticker: r for r in drift.fit_ar1_css(bars).collect()}
    assert ar1["ONE"].phi is None and ar1["ONE"].n_pairs == 0
    mean = drift.forecast_mean_model(bars).where(F.col("ticker") == "DUP").collect()
    expanded = [c for r in copies for c in [r["close"]]]
    assert mean[0].predicted == pytest.approx(sum(expanded) / len(expanded))
    fc = drift.predict_prices_drift(bars).where(F.col("ticker") == "DUP").orderBy("step").collect()
    ordered = sorted(expanded)
    assert fc[0].last_price == ordered[-1] or fc[0].last_price in expanded
    fit = drift.fit_arima_drift(bars).where(F.col("ticker") == "DUP").collect()[0]
    assert fit.n_obs == 140 and fit.status == "ok"
