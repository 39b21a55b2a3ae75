"""Hand-worked cases of splits, trading gaps, calibration, the fixed screen and the request log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barcast.models.calibration import forecast_calibration_drift
from barcast.operators.gaps import trading_gaps
from barcast.operators.request_log import answer_request_log
from barcast.operators.screen_fixed import continued_steps, score_tickers_ar_steps
from barcast.sources.actions import adjust_bars, adjusted_quotes
from tests.helpers import bars_df, daily

ACTIONS = "action_id long, ticker string, kind string, ex_date date, ratio double, amount double"


def day(n, month=1):
    return dt.date(2024, month, n)


def test_bars_before_a_split_are_restated(spark):
    bars = bars_df(spark, daily("ABC", [200.0, 101.0, 103.0]) + daily("abc ", [200.0]) + daily("XYZ", [9.0, None]) + [{"ticker": "ABC", "close": 5.0}])
    actions = spark.createDataFrame([
        (1, "abc ", "split", day(2), 2.0, None), (2, "ABC", "split", day(2), 2.0, None),  # announced twice
        (3, "ABC", "bonus", day(3), 1.5, None), (4, "ABC", "split", day(4), 10.0, None),  # not in force yet
        (5, "ABC", "dividend", day(3), 7.0, 7.0), (6, "ABC", "split", None, 5.0, None), (7, "XYZ", "split", day(2), 0.0, None), (8, "XYZ", "split", day(2), None, None),
    ], ACTIONS)
    found = {(r.ticker, r.date.day): (r.close, r.volume, r.factor) for r in adjust_bars(bars, actions).collect()}
    third = pytest.approx((200.0 / 3, 300.0, 3.0))
    assert found == {("ABC", 1): third, ("abc ", 1): third, ("ABC", 2): pytest.approx((101 / 1.5, 150.0, 1.5)), ("ABC", 3): (103.0, 100.0, 1.0), ("XYZ", 1): (9.0, 100.0, 1.0), ("XYZ", 2): (None, 100.0, 1.0)}


def test_downloads_are_restated_only_for_splits_after_them(spark):
    def row(download, bar, adjusted, downloaded):
        return ("ABC.NS", download, day(bar), 1.0, 1.0, 1.0, 1.0, 1.0, adjusted, dt.datetime(2024, 1, downloaded, 12))

    rows = [row(1, 1, 80.0, 2), row(1, 2, 88.0, 2), row(2, 2, 44.0, 5), row(2, 3, 40.0, 5), row(2, 5, 50.0, 5), row(3, 6, float("nan"), 6), row(3, 7, 26.0, 7)]
    schema = "symbol string, download_id long, date date, open double, high double, low double, close double, volume double, adjusted double, downloaded_at timestamp"
    actions = spark.createDataFrame([(1, "ABC", "split", day(4), 2.0, None), (2, "ABC", "split", day(7), 2.0, None), (3, "ABC", "bonus", day(7), 3.0, None), (4, "ABC", "split", day(8), 9.0, None)], ACTIONS)
    found = {r.date.day: r.close for r in adjusted_quotes(spark.createDataFrame(rows, schema), actions).collect()}
    assert found == {1: 20.0, 2: 22.0, 3: 20.0, 5: 25.0, 7: 26.0}


def test_gaps_lie_between_a_tickers_own_days(spark):
    market = daily("MKT", [1.0] * 7)
    some = [r for r in daily("abc", [1.0, None, 2.0, 2.0, 2.0, 2.0, 2.0]) if r["date"].day in (2, 5)] + [r for r in daily("ABC ", [2.0] * 7) if r["date"].day in (5, 6)]
    found = trading_gaps(bars_df(spark, [r for r in market if r["date"].day != 4] + some + [{"ticker": "NONE", "close": 1.0}])).collect()
    # Nobody trades on the fourth, so only the third is missing.
    assert [tuple(r) for r in found] == [("ABC", day(3), day(3), 1)]


def test_calibration_equals_a_loop(spark):
    closes = {"A": [100.0 + (i * i) % 11 + i / 7 for i in range(75)], "B": [50.0 - (i * 7) % 5 for i in range(33)], "FLAT": [5.0] * 40, "SHORT": [1.0] * 29}
    found = {r.step: r for r in forecast_calibration_drift(bars_df(spark, sum((daily(t, c) for t, c in closes.items()), []))).collect()}
    errors = {}
    for y in closes.values():
        for t in range(30, len(y)):
            steps = [b - a for a, b in zip(y[:t], y[1:t])]
            mean = sum(steps) / len(steps)
            sd = (sum((s - mean) ** 2 for s in steps) / (len(steps) - 1)) ** 0.5
            for k in range(1, min(30, len(y) - t) + 1):
                miss = abs(y[t - 1 + k] - y[t - 1] - k * mean)
                errors.setdefault(k, []).append((100 * miss / y[t - 1 + k], 100 * abs(y[t - 1 + k] - y[t - 1]) / y[t - 1 + k], miss <= 1.959963984540054 * sd * k**0.5 + 1e-7))
    assert set(found) == set(errors)
    for k, rows in errors.items():
        mape, naive, inside = (sum(c) / len(rows) for c in zip(*rows))
        assert (found[k].n_forecasts, found[k].mape, found[k].naive_mape, found[k].coverage_95) == (len(rows), pytest.approx(mape), pytest.approx(naive), pytest.approx(inside))


def test_fixed_screen_by_hand(spark):
    steps = continued_steps(F.lit(-0.5), F.lit(2.25), F.lit(-1.0), 2)
    assert spark.range(1).select(steps).first()[0] == pytest.approx(2.75 + 0.875)
    rows = daily("ABC", [100.0, 102.0, None, 101.0, 105.0, 108.0, 107.0]) + daily("LINE", [1.0, 2.0, 3.0, 4.0, 5.0]) + daily("FEW", [1.0, 2.0, 4.0, 3.0]) + daily("WILD", [1.0, 2.0, 4.0, 8.0, 16.0, 32.0])
    found = {r.ticker: r.predicted_price for r in score_tickers_ar_steps(bars_df(spark, rows), horizon=2, min_window=4).collect()}
    assert found == {"ABC": pytest.approx(110.625), "LINE": pytest.approx(7.0)}


def test_every_request_has_one_outcome_and_equal_questions_one_answer(spark, tmp_path):
    bars = bars_df(spark, daily("ABC", [100.0 + i for i in range(40)]) + daily("NEW", [5.0] * 3))
    schema = "request_id long, kind string, ticker string, start_date date, end_date date, horizon int, amount double, band_low double, band_high double"
    none = (None,) * 6
    rows = [
        (1, "describe", "abc ", *none), (2, "describe", "ABC", None, None, 7, 3.0, None, None), (3, "forecast", "ABC", None, None, 10, None, None, None),
        (4, "forecast", "NEW", *none), (5, "invest", "ABC", None, None, None, -1.0, None, None), (6, "screen", None, None, None, 30, None, 0.0, 500.0),
        (7, "other", "ABC", *none), (8, "describe", "GONE", *none), (9, "invest", "ABC", None, None, 10, 1390.0, None, None),
    ]
    found = {r.request_id: tuple(r)[1:] for r in answer_request_log(spark.createDataFrame(rows, schema), bars, str(tmp_path / "answers")).collect()}
    change = pytest.approx(100 / 138)
    assert found == {
        1: ("describe", "answered", None, 1, change), 2: ("describe", "answered", None, 1, change), 3: ("forecast", "answered", None, 1, pytest.approx(1000 / 139)),
        4: ("forecast", "no_result", None, 0, None), 5: ("invest", "rejected", "bad_amount", 0, None), 6: ("screen", "answered", None, 1, pytest.approx(3000 / 139)),
        7: ("other", "no_result", None, 0, None), 8: ("describe", "rejected", "unknown_ticker", 0, None), 9: ("invest", "answered", None, 1, pytest.approx(100 * (10 * 149 - 1390) / 1390)),
    }
    assert set(os.listdir(tmp_path / "answers")) == {"requests", "rejected", "describe", "forecast", "invest", "screen"}
    assert spark.read.parquet(str(tmp_path / "answers" / "describe")).count() == 1
