"""Ingestion and export jobs.

Jobs that must persist a table write it to a new folder below the
session's checkpoint root and return the table read back from there, so
downstream work starts from the written files rather than re-running the
parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barcast.plans.inputs import load_bars, load_close_bars, load_quote_bars, load_universe, stored_bars
from barcast.session import fresh_dir
from barcast.sources import exchange, export, listing, unified
from barcast.sources.tables import read_table


def ingest_exchange_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exchange rows and write the typed bars and, apart from
    them, the quarantined rows; return the typed bars as written."""
    raw = read_table(spark, data_dir, "exchange_bars")
    out = fresh_dir(spark, "exchange_ingest")
    exchange.write_exchange_ingest(raw, os.path.join(out, "bars"), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "bars"))


def quarantine_exchange_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows that fail validation apart from the bars table and
    return them as written."""
    raw = read_table(spark, data_dir, "exchange_bars")
    out = fresh_dir(spark, "exchange_ingest")
    exchange.write_exchange_ingest(raw, os.path.join(out, "bars"), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def ingest_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_close_bars(spark, data_dir)


def ingest_quote_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the downloads into quote bars, write them, read them back."""
    out = fresh_dir(spark, "quote_bars")
    load_quote_bars(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_universe(spark, data_dir)


def first_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.first_symbols(load_universe(spark, data_dir), 10)


def consolidate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024 bars of every listed symbol, written as one table without
    an index column and read back."""
    histories = listing.consolidate_histories(
        load_quote_bars(spark, data_dir), load_universe(spark, data_dir), "2024-01-01", "2024-12-31"
    )
    out = fresh_dir(spark, "consolidated_histories")
    histories.write.parquet(out)
    return spark.read.parquet(out)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = load_universe(spark, data_dir)
    histories = listing.consolidate_histories(
        load_quote_bars(spark, data_dir), universe, "2024-01-01", "2024-12-31"
    )
    return listing.ingest_report(universe, histories)


def write_bars_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.write_bars_by_year(stored_bars(spark, data_dir), fresh_dir(spark, "bars_by_year"))


def unified_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified.unified_bars({
        "exchange": load_bars(spark, data_dir),
        "close_file": load_close_bars(spark, data_dir),
        "quote": load_quote_bars(spark, data_dir),
    })
