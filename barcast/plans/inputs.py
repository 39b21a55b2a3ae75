"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.close_file import close_history_bars
from barcast.sources.exchange import typed_bars
from barcast.sources.listing import symbol_universe
from barcast.sources.quotes import consolidate_quotes
from barcast.sources.tables import read_table, stored


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exchange bars (``bars``) from the raw exchange rows."""
    return typed_bars(read_table(spark, data_dir, "exchange_bars"))


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`load_bars` from a written copy, for jobs that read them
    several times: the text of the raw rows is parsed once."""
    return stored(load_bars(spark, data_dir), "typed_bars")


def load_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per ticker and day from the quote downloads."""
    return consolidate_quotes(read_table(spark, data_dir, "quote_downloads"))


def load_close_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_history_bars(read_table(spark, data_dir, "close_history"))


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_universe(read_table(spark, data_dir, "symbol_listing"))
