"""Screening jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import screen, screen_fixed
from barcast.plans.inputs import load_bars


def screen_top_stocks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.screen_top_stocks_drift(load_bars(spark, data_dir))


def score_tickers_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.score_tickers_drift(load_bars(spark, data_dir))


def screen_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.screen_summary(screen.screen_top_stocks_drift(load_bars(spark, data_dir)))


def monthly_screen_backtest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.monthly_screen_backtest_drift(load_bars(spark, data_dir))


def screen_top_stocks_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen with ARIMA(1,1,0) with drift for every candidate."""
    return screen_fixed.screen_top_stocks_fixed(load_bars(spark, data_dir))
