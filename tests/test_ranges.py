"""Statistics of date ranges put together from blocks of days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barcast.operators import range_stats
from barcast.operators.range_stats import covering_blocks, describe_ranges
from barcast.operators.stats import describe_rows
from tests.conftest import assert_frames_match
from tests.helpers import bars_df, daily


def test_blocks_cover_every_range_once(spark, monkeypatch):
    monkeypatch.setattr(range_stats, "LARGEST_BLOCK", 4)
    ranges = [(l, r) for l in range(0, 70, 3) for r in range(l, 70, 2)]
    found = spark.createDataFrame(ranges, "l long, r long").select("l", "r", covering_blocks(F.col("l"), F.col("r")).alias("blocks")).collect()
    for row in found:
        places = [p for b in row.blocks for p in range(b.block << b.size, b.block + 1 << b.size)]
        assert sorted(places) == list(range(row.l, row.r)) and len(row.blocks) <= 2 * 4 + 4


def test_ranges_equal_the_rows_within_them(spark):
    rng = random.Random(6)
    closes = {"A": [rng.choice([None, 7.5, 123.456789, 900.1]) for _ in range(90)], "FLAT": [1234.56] * 90, "NONE": [None] * 5}
    rows = [r for t, own in closes.items() for r in daily(t, own) if rng.random() < 0.8 for _ in range(rng.choice([1, 1, 2]))]
    bars = bars_df(spark, rows + [{"ticker": "A", "close": 1.0}])
    day = lambda: dt.date(2023, 12, 25) + dt.timedelta(days=rng.randrange(120))
    asked = [(i, rng.choice(["A", "FLAT", "NONE", "GONE"]), day(), rng.choice([None, day()])) for i in range(150)]
    ranges = spark.createDataFrame(asked, "request_id long, ticker string, start date, end date")
    direct = bars.join(ranges, "ticker").where("date >= start and (end is null or date <= end)").drop("start", "end")
    assert_frames_match(describe_ranges(ranges, bars).toPandas(), describe_rows(direct, ["request_id", "ticker"]).toPandas())
