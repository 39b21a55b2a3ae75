"""The best tickers of many price bands, against a plain scan of every pair."""

from __future__ import annotations

import random

from barcast.operators.band_screen import best_per_band


def test_each_band_gets_its_best_tickers_and_no_more(spark):
    rng = random.Random(5)
    closes = [(f"T{i:02d}", float(rng.randint(1, 60))) for i in range(40) for _ in range(4)]
    scores = [(f"T{i:02d}", None if i == 7 else float(rng.randint(-3, 3))) for i in range(40)]
    bands = [(float(low), float(low + rng.choice([0, 1, 5, 40]))) for low in range(-2, 62)] + [(0.0, 5000.0)]
    found = best_per_band(
        spark.createDataFrame(bands, "band_low double, band_high double"), spark.createDataFrame(closes, "ticker string, close double"),
        spark.createDataFrame(scores, "ticker string, score double"), 3,
    ).collect()
    expected = set()
    for low, high in bands:
        inside = {t for t, c in closes if low <= c <= high}
        best = sorted((s is None, -(s or 0.0), t) for t, s in scores if t in inside)[:3]
        expected |= {(low, high, t) for _, _, t in best}
    assert {(r.band_low, r.band_high, r.ticker) for r in found} == expected and len(found) == len(expected)
