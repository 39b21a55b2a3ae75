"""The drift fit's sums by month against a fit of the whole series at once."""

from __future__ import annotations

import pytest

from barcast.models import drift
from barcast.models.series import model_series
from tests.helpers import bars_df, daily


def _histories(spark):
    """Invented histories: months without a close, days with several rows, copies, and a single close."""
    closes = [None if 31 <= i < 60 or i % 9 == 0 else 100.0 + (i * 7) % 11 for i in range(130)]
    several = daily("AAA", [150.0, None, 151.0, 90.0], start="2024-01-30", series="BE")
    late = daily("BBB", [20.0 + i % 5 for i in range(40)], start="2023-12-20") + daily("BBB", [None] * 3, start="2024-06-01")
    return bars_df(spark, daily("AAA", closes) + several * 3 + late * 2 + daily("ONE", [None] * 40 + [5.0]) + daily("FEW", [1.0, 2.0, 4.0]))


@pytest.mark.parametrize("min_rows", [0, 30])
def test_drift_fit_by_month_equals_whole_series(spark, min_rows):
    bars = _histories(spark)
    found = {r.ticker: r for r in drift.drift_stats(bars, min_rows).collect()}
    expected = {r.ticker: r for r in drift.drift_fit(model_series(bars, min_rows)).collect()}
    assert set(found) == set(expected) == ({"AAA", "BBB", "ONE", "FEW"} if min_rows == 0 else {"AAA", "BBB", "ONE"})
    for ticker, e in expected.items():
        f = found[ticker]
        assert (f.n, f.last_price, f.last_date, f.m) == (e.n, e.last_price, e.last_date, e.m)
        assert [f.drift, f.sd] == [None if x is None else pytest.approx(x, rel=1e-9, abs=1e-12) for x in (e.drift, e.sd)]


def test_drift_fit_deals_whole_rows_by_month(spark, capsys):
    """Whole rows are dealt once, by ticker and month, and a number of tasks is stated, so that none grows with the table."""
    drift.drift_stats(_histories(spark)).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_NUM" in line and "_month" in line for line in dealt) == 1
    assert not any("volume" in line for line in dealt)
