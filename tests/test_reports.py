"""Printed tables, and the forecasts of short histories and other price sources, on small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from barcast.plans import forecasting, reports
from barcast.sources.exchange import RAW_EXCHANGE_COLUMNS
from tests.conftest import data_dir


def test_reports_have_a_row_for_each_answer(spark):
    folder = data_dir("sf0.01")
    screen = reports.screen_report(spark, folder).collect()
    assert [r["rank"] for r in screen] == list(range(1, len(screen) + 1)) and all(r.current_price_label.startswith("₹") for r in screen)
    milestones = reports.milestone_report(spark, folder).collect()
    assert {r.period_label for r in milestones} == {"1 Days", "7 Days", "14 Days", "30 Days"}
    assert reports.describe_requests_labels(spark, folder).where("price_label is null or change_label is null").count() == 0


def exchange_file(spark, tmp_path, closes):
    """An exchange file of made-up closes, one a day from the first of January 2024."""
    rows = [{"ticker": t, "series": "EQ", "date_text": (dt.date(2024, 1, 1) + dt.timedelta(days=i)).strftime("%d-%b-%Y"), **dict.fromkeys(["open", "high", "low", "close"], c), "volume": "100"} for t, own in closes.items() for i, c in enumerate(own)]
    schema = ", ".join(f"{c} string" for c in RAW_EXCHANGE_COLUMNS)
    spark.createDataFrame([tuple(r.get(c) for c in RAW_EXCHANGE_COLUMNS) for r in rows], schema).write.parquet(str(tmp_path / "exchange_bars.parquet"))
    return str(tmp_path)


def test_short_histories_are_padded_before_the_forecast(spark, tmp_path):
    folder = exchange_file(spark, tmp_path, {"LONG": [str(100 + i) for i in range(40)], "NEW": ["50", "52"], "GONE": ["50", "52", "54", "-"], "LOST": ["5", "-"], "FLAT": ["200"] * 35, "DEAR": ["20000"] * 35})
    rows = forecasting.forecast_padded_drift(spark, folder).where("step = 2").collect()
    found = {r.ticker: r for r in rows}
    assert set(found) == {"LONG", "NEW", "GONE", "FLAT", "DEAR"}
    assert (found["LONG"].padded, found["LONG"].n_obs, found["LONG"].predicted) == (False, 40, pytest.approx(141.0))
    assert found["NEW"].padded and found["NEW"].n_obs == 31 and found["NEW"].last_price == pytest.approx(52, rel=0.0021) and found["NEW"].date == dt.date(2024, 1, 4)
    # Rows invented after a missing close have none either.
    assert found["GONE"].padded and (found["GONE"].n_obs, found["GONE"].predicted, found["GONE"].date) == (3, pytest.approx(58.0), dt.date(2024, 1, 5))
    values = {(r.ticker, r.step): r for r in forecasting.investment_scenarios_auto(spark, folder).collect()}
    assert set(values) == {(t, k) for t in found for k in range(1, 31)}
    assert values["FLAT", 30].investment_value == pytest.approx(10000.0) and (values["DEAR", 9].shares, values["DEAR", 9].return_pct) == (0.0, -100.0)


def test_close_file_and_quote_forecasts(spark, tmp_path):
    closes = [("ABC", f"2024-01-0{i + 1}", c, 1.0) for i, c in enumerate([100.0, 104.0, 108.0])] + [("FEW", "2024-01-01", 1.0, 1.0)]
    spark.createDataFrame(closes, "ticker string, date_text string, close double, volume double").write.parquet(str(tmp_path / "close_history.parquet"))
    assert [tuple(r) for r in forecasting.close_file_investment_drift(spark, str(tmp_path)).collect()] == [("ABC", 108.0, 128.0, 92.59, 11851.85, 18.52)]
    bars = [(s, 1, dt.date(2024, 1, i), 1.0, 1.0, 1.0, c, 1.0, 1.0, dt.datetime(2024, 2, 1)) for s, own in {"abc.ns": [1.0, 2.0, 3.0], "ONE": [4.0]}.items() for i, c in enumerate(own, 1)]
    schema = "symbol string, download_id long, date date, open double, high double, low double, close double, volume double, adjusted double, downloaded_at timestamp"
    spark.createDataFrame(bars, schema).write.parquet(str(tmp_path / "quote_downloads.parquet"))
    rows = forecasting.quote_overlay_drift(spark, str(tmp_path)).collect()
    assert [r.price for r in rows if r.ticker == "ONE"] == [4.0]
    own = sorted((r.date, r.kind, r.price) for r in rows if r.ticker == "ABC")
    assert len(own) == 33 and own[2:4] == [(dt.date(2024, 1, 3), "history", 3.0), (dt.date(2024, 1, 4), "forecast", 4.0)]
