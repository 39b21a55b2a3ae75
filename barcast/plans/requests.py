"""Answering the analysis requests in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import request_log
from barcast.operators import requests as req
from barcast.plans.inputs import load_bars, stored_bars
from barcast.session import fresh_dir
from barcast.sources.tables import read_table


def _validated(spark: SparkSession, data_dir: str):
    bars = load_bars(spark, data_dir)
    return req.request_validation(read_table(spark, data_dir, "analysis_requests"), bars), bars


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request; invalid ones are also written, with their
    reason, to a quarantine folder below the checkpoint root."""
    validated, _ = _validated(spark, data_dir)
    out = validated.select(*req.VALIDATION_COLUMNS)
    out.where(~F.col("valid")).write.parquet(fresh_dir(spark, "request_quarantine"))
    return out


def describe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    validated, bars = _validated(spark, data_dir)
    return req.describe_requests(validated, bars)


def forecast_requests_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    validated, bars = _validated(spark, data_dir)
    return req.forecast_requests_drift(validated, bars).drop("ticker_norm")


def request_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    validated, bars = _validated(spark, data_dir)
    return req.request_valuations(validated, bars)


def screen_requests_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    validated, bars = _validated(spark, data_dir)
    return req.screen_requests_drift(validated, bars)


def answer_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole log; answers and rejected requests are written to a new folder below the checkpoint root."""
    requests = read_table(spark, data_dir, "analysis_requests")
    return request_log.answer_request_log(requests, stored_bars(spark, data_dir), fresh_dir(spark, "request_answers"))
