"""Streaming jobs over the quote downloads.

* :func:`start_quote_upsert` merges each micro-batch into a keyed bar
  table where the newest download wins (``foreachBatch``); each merged
  version is written to a new folder and committed under the micro-batch
  id, so a replayed batch after a restart is skipped and a stop between
  writing and committing only leaves an unread folder.
* :func:`start_latest_quotes` keeps each ticker's latest known close as a
  streaming aggregation (state: one row per ticker).
* :func:`start_download_activity` counts downloads and rows per ticker and
  UTC hour.  Late rows must never be dropped, so there is no watermark:
  the state keeps one row per (ticker, hour, download), and each batch
  rolls the complete state up to (ticker, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.operators.stats import utc_hour_start
from barcast.sources import batch_log
from barcast.sources.keyed_merge import upsert_newest
from barcast.sources.quote_batches import TARGET_KEYS, read_target
from barcast.sources.quotes import QUOTE_VALUE_COLUMNS, newest_version, normalize_symbol, quote_rows


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_quote_upsert(raw_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert streamed downloads into the keyed target in ``store``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = f"{batch_id:012d}"
        last = batch_log.last_commit(spark, store)
        if last is not None and last[0] >= key:
            return
        merged = upsert_newest(read_target(spark, store), quote_rows(batch), TARGET_KEYS, newest_version())
        path = batch_log.new_output_path(store, key)
        merged.write.parquet(path)
        batch_log.commit(spark, store, key, path)

    writer = raw_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def upserted_bars(spark: SparkSession, store: str) -> DataFrame:
    """The keyed target as of the last committed micro-batch."""
    target = read_target(spark, store)
    if target is None:
        raise RuntimeError(f"nothing committed in {store}")
    return target.select(*TARGET_KEYS, *QUOTE_VALUE_COLUMNS)


def latest_quotes(rows: DataFrame) -> DataFrame:
    """Per ticker, the eligible row with the greatest date, then the latest
    ``downloaded_at``, then the largest ``download_id`` (batch or stream)."""
    eligible = rows.where(F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))
    order = F.struct("date", "downloaded_at", "download_id")
    return (
        eligible.select(normalize_symbol("symbol").alias("ticker"), "date", "close", "downloaded_at", "download_id")
        .groupBy("ticker")
        .agg(F.max_by(F.struct("date", "close", "downloaded_at", "download_id"), order).alias("_r"))
        .select("ticker", "_r.date", "_r.close", "_r.downloaded_at", "_r.download_id")
    )


def _committed_snapshots(process, store: str):
    """foreachBatch function that writes ``process(batch)`` as a new
    committed snapshot, skipping micro-batches already committed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = f"{batch_id:012d}"
        last = batch_log.last_commit(spark, store)
        if last is not None and last[0] >= key:
            return
        path = batch_log.new_output_path(store, key)
        process(batch).write.parquet(path)
        batch_log.commit(spark, store, key, path)

    return run


def start_latest_quotes(raw_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest close per ticker; each micro-batch commits the
    complete result table."""
    writer = (
        latest_quotes(raw_stream).writeStream.outputMode("complete")
        .foreachBatch(_committed_snapshots(lambda df: df, store))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def start_download_activity(raw_stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly downloads and rows per ticker, late rows included."""
    per_download = (
        raw_stream.select(
            normalize_symbol("symbol").alias("ticker"),
            utc_hour_start(F.col("downloaded_at")).alias("hour_start"),
            "download_id",
        )
        .groupBy("ticker", "hour_start", "download_id")
        .agg(F.count("*").alias("n"))
    )

    def roll_up(df: DataFrame) -> DataFrame:
        return df.groupBy("ticker", "hour_start").agg(
            F.count("*").alias("n_downloads"), F.sum("n").cast("bigint").alias("n_rows")
        )

    writer = (
        per_download.writeStream.outputMode("complete")
        .foreachBatch(_committed_snapshots(roll_up, store))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def latest_snapshot(spark: SparkSession, store: str) -> DataFrame:
    last = batch_log.last_commit(spark, store)
    if last is None:
        raise RuntimeError(f"nothing committed in {store}")
    return spark.read.parquet(last[1])


# Reference SQL (DuckDB) of the final results of the two aggregating streams.
LATEST_QUOTES_SQL = (
    r"SELECT regexp_replace(upper(trim(symbol)), '\.NS$', '') AS ticker, "
    "arg_max(date, (date, downloaded_at, download_id)) AS date, arg_max(close, (date, downloaded_at, download_id)) AS close, "
    "arg_max(downloaded_at, (date, downloaded_at, download_id)) AS downloaded_at, "
    "arg_max(download_id, (date, downloaded_at, download_id)) AS download_id "
    "FROM quote_downloads WHERE date IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) GROUP BY 1"
)

DOWNLOAD_ACTIVITY_SQL = (
    r"SELECT regexp_replace(upper(trim(symbol)), '\.NS$', '') AS ticker, "
    "time_bucket(INTERVAL 1 HOUR, downloaded_at) AS hour_start, count(DISTINCT download_id) AS n_downloads, "
    "count(*) AS n_rows FROM quote_downloads GROUP BY 1, 2"
)
