"""Continuous ingestion of the exchange's day files.

Two streaming queries read the same landing folder: one writes typed bars
to a Parquet sink, the other the quarantined rows with their reasons.
Both use Spark's file sink, whose metadata log commits each micro-batch
exactly once, and each has its own checkpoint, so a stop and restart at
any point neither loses nor repeats rows.  Late files are appended like
any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.sources.exchange import quarantine_rows, typed_bars


def start_exchange_ingest(
    raw_stream: DataFrame,
    bars_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bars and quarantine queries on a stream of raw rows."""

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint_root, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start(path)

    return (
        start(typed_bars(raw_stream), bars_path, "bars"),
        start(quarantine_rows(raw_stream), quarantine_path, "quarantine"),
    )


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Committed rows of a file sink (uncommitted files are ignored)."""
    return spark.read.parquet(path)
