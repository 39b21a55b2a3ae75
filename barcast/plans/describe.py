"""Describing tickers: slices, windows, statistics and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.labels import count_label, money_label, percent_label, signed_percent_label
from barcast.operators import gaps, history, stats
from barcast.operators.risk import ticker_risk
from barcast.plans.inputs import load_bars, load_quote_bars
from barcast.sources.actions import adjust_bars
from barcast.sources.tables import read_table


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_bar(load_bars(spark, data_dir))


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.daily_change(load_bars(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_stats(load_bars(spark, data_dir))


def describe_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_tickers(load_bars(spark, data_dir), "2020-01-01", "2024-12-31")


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.list_tickers(load_bars(spark, data_dir))


def slice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.slice_history(load_bars(spark, data_dir), start="2023-01-01", end="2023-12-31")


def filter_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.filter_price_band(load_bars(spark, data_dir), 0.0, 5000.0)


def drop_missing_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.drop_missing_close(load_bars(spark, data_dir))


def price_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_volume_series(load_bars(spark, data_dir))


def repair_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repair_ohlc(load_bars(spark, data_dir))


def histories_in_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.histories_in_price_band(load_bars(spark, data_dir), 0.0, 5000.0)


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.history_profile(load_bars(spark, data_dir))


def trailing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trailing_bars(load_bars(spark, data_dir), 60)


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.index_series(load_bars(spark, data_dir))


def require_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.require_history(load_bars(spark, data_dir), 30)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = stats.describe_tickers(load_bars(spark, data_dir), "2020-01-01", "2024-12-31")
    return d.select(
        "ticker",
        money_label("latest_close").alias("price_label"),
        signed_percent_label("change_pct").alias("change_label"),
        count_label("mean_volume").alias("volume_label"),
        percent_label("volatility_pct").alias("volatility_label"),
    )


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.duplicate_bar_report(load_bars(spark, data_dir))


def source_close_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.source_close_mismatch(load_bars(spark, data_dir), load_quote_bars(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of market days that a ticker skips, such as suspensions."""
    return gaps.trading_gaps(load_bars(spark, data_dir))


def adjust_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated bars restated for later splits and bonus issues."""
    return adjust_bars(load_bars(spark, data_dir), read_table(spark, data_dir, "corporate_actions"))


def ticker_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, worst day, deepest fall and sensitivity to the market, free of splits."""
    return ticker_risk(adjust_exchange_bars(spark, data_dir))


def approx_close_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_close_percentiles(load_bars(spark, data_dir))


def approx_daily_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_daily_symbol_counts(read_table(spark, data_dir, "quote_downloads"))


def _format_report_sql() -> str:
    from barcast.operators.stats import DESCRIBE_TICKERS_CTE

    def fixed(x: str, decimals: int) -> str:
        return f"format('{{:,.{decimals}f}}', round({x}, {decimals}))"

    return (
        DESCRIBE_TICKERS_CTE
        + " SELECT ticker, "
        f"coalesce('₹' || {fixed('latest_close', 2)}, 'N/A') AS price_label, "
        f"coalesce(CASE WHEN change_pct >= 0 THEN '+' ELSE '-' END || {fixed('abs(change_pct)', 2)} || '%', 'N/A') AS change_label, "
        f"coalesce({fixed('mean_volume', 0)}, 'N/A') AS volume_label, "
        f"coalesce({fixed('volatility_pct', 2)} || '%', 'N/A') AS volatility_label FROM described"
    )


# Reference SQL (DuckDB) of the printable labels.
FORMAT_REPORT_SQL = _format_report_sql()
