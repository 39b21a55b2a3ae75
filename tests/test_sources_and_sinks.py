"""Readers, writers and approximate reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barcast.operators import stats
from barcast.plans.inputs import load_bars
from barcast.sources import export, listing
from barcast.sources.exchange import read_exchange_csv, typed_bars
from barcast.sources.tables import read_table
from tests.conftest import assert_frames_match, data_dir
from tests.test_worked_cases import DIRTY_ROWS

EXCHANGE_HEADER = "Ticker,SERIES,Date,PREV_CLOSE,Open,High,Low,LAST_PRICE,Close,AVG_PRICE,Volume,TURNOVER_LACS,Traded,DELIV_QTY,DELIV_PER"


def test_exchange_csv_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    header = EXCHANGE_HEADER.split(",")
    order = list(reversed(range(len(header))))
    with open(os.path.join(folder, "day.csv"), "w") as fh:
        fh.write(",".join(header[i] for i in order) + "\n")
        for row in DIRTY_ROWS:
            fh.write(",".join(f'"{row[i]}"' for i in order) + "\n")
    got = typed_bars(read_exchange_csv(spark, folder))
    assert got.count() == 7
    aaa = got.where((F.col("ticker") == "AAA") & (F.col("close") == 110)).collect()[0]
    assert aaa.volume == 2000 and aaa.last_trade_price == 110 and aaa.deliv_per == 40


def test_exchange_csv_missing_column_raises(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "day.csv"), "w") as fh:
        fh.write("Ticker,Date,Close\nAAA,05-Jan-2024,10\n")
    with pytest.raises(ValueError):
        read_exchange_csv(spark, folder)


def test_write_bars_by_year_round_trip(spark):
    bars = load_bars(spark, data_dir("odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="years-", dir="/tmp"), "bars")
    counts = export.write_bars_by_year(bars, path)
    assert counts.agg(F.sum("n_rows")).collect()[0][0] == bars.count()
    back = spark.read.parquet(path)
    assert back.drop("year").exceptAll(bars).count() == 0 and bars.exceptAll(back.drop("year")).count() == 0
    assert counts.where(F.col("year").isNull()).count() == 1


def test_write_bars_by_year_csv(spark):
    bars = load_bars(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="years-", dir="/tmp"), "bars")
    counts = export.write_bars_by_year(bars, path, fmt="csv")
    assert counts.agg(F.sum("n_rows")).collect()[0][0] == bars.count()


def test_approx_percentiles_within_rank_error(spark):
    bars = load_bars(spark, data_dir("sf0.01"))
    approx = {r.ticker: r for r in stats.approx_close_percentiles(bars).collect()}
    closes = bars.where(F.col("close").isNotNull()).select("ticker", "close").toPandas()
    for ticker, group in closes.groupby("ticker"):
        values = sorted(group["close"])
        n = len(values)
        row = approx[ticker]
        assert row.n == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_daily_symbol_counts_close_to_exact(spark):
    raw = read_table(spark, data_dir("sf0.1"), "quote_downloads")
    got = {r.day: r for r in stats.approx_daily_symbol_counts(raw).collect()}
    pdf = raw.select(
        stats.utc_date(F.col("downloaded_at")).alias("day"), "download_id",
        F.regexp_replace(F.upper(F.trim("symbol")), r"\.NS$", "").alias("ticker"),
    ).toPandas()
    for day, g in pdf.groupby("day"):
        exact = g["ticker"].nunique()
        assert got[day].n_downloads == g["download_id"].nunique()
        assert abs(got[day].approx_tickers - exact) <= 0.1 * exact


def test_listing_and_report(spark):
    listing_df = read_table(spark, data_dir("odd"), "symbol_listing")
    universe = listing.symbol_universe(listing_df)
    firsts = listing.first_symbols(universe, 3).orderBy("rank").collect()
    assert [r.rank for r in firsts] == [1, 2, 3]
    assert [r.ticker for r in firsts] == sorted(r.ticker for r in universe.collect())[:3]
    hist = spark.createDataFrame([("BABABA", 1)], "ticker string, x int")
    report = {r.ticker: r for r in listing.ingest_report(universe, hist).collect()}
    assert report["BABABA"].status == "loaded" and report["BABABA"].n_rows == 1
    assert all(r.status == "missing" for t, r in report.items() if t != "BABABA")
    assert listing.missing_symbols(universe, hist).count() == universe.count() - 1


def test_results_do_not_depend_on_partitioning(spark):
    from barcast.models import drift

    bars = load_bars(spark, data_dir("odd"))
    a = drift.predict_prices_drift(bars).toPandas()
    b = drift.predict_prices_drift(bars.repartition(13)).toPandas()
    assert_frames_match(a, b, rtol=1e-9, atol=1e-9)


def test_symbol_listing_csv(spark):
    folder = tempfile.mkdtemp(prefix="listing-", dir="/tmp")
    with open(os.path.join(folder, "listing.csv"), "w") as fh:
        # Made-up listing rows: a repeat, a padded symbol and a missing one.
        fh.write("SYMBOL,NAME OF COMPANY,SERIES\nAAA,Aaa Ltd,EQ\nAAA,Aaa Ltd,EQ\n BBB ,Bbb Ltd,EQ\n,Nameless,EQ\n")
    universe = listing.symbol_universe(listing.read_symbol_listing(spark, folder))
    assert sorted(r.ticker for r in universe.collect()) == [" BBB ", "AAA"]
