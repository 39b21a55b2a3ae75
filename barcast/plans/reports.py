"""Tables as the dashboard prints them: every cell a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.labels import RUPEE, change_label, number_label
from barcast.plans import forecasting, requests, screening


def _money(column: str) -> Column:
    return number_label(column, RUPEE, grouped=True)


def screen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best tickers of the drift screen."""
    return screening.screen_top_stocks_drift(spark, data_dir).select(
        "rank", "ticker", _money("current_price").alias("current_price_label"), _money("predicted_price").alias("predicted_price_label"),
        number_label("predicted_return", after="%").alias("return_label"), number_label("volatility", after="%").alias("volatility_label"),
        number_label("volume", decimals=0, grouped=True).alias("volume_label"),
    )


def milestone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's investment after 1, 7, 14 and 30 days."""
    return forecasting.investment_milestones_drift(spark, data_dir).select(
        "ticker", "position", F.concat("period_days", F.lit(" Days")).alias("period_label"), number_label("predicted_price").alias("price_label"),
        _money("investment_value").alias("value_label"), number_label("return_pct", after="%").alias("return_label"),
    )


def describe_requests_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers to describe requests, as shown to those who asked."""
    money = {"price_label": "latest_close", "mean_close_label": "mean_close", "high_label": "max_high", "low_label": "min_low"}
    labels = {name: _money(column) for name, column in money.items()}
    labels |= {"change_label": change_label("change_pct"), "volume_label": number_label("mean_volume", decimals=0, grouped=True), "volatility_label": number_label("volatility_pct", after="%")}
    order = ["price_label", "change_label", "mean_close_label", "high_label", "low_label", "volume_label", "volatility_label"]
    return requests.describe_requests(spark, data_dir).select("request_id", "ticker", *(labels[name].alias(name) for name in order))
