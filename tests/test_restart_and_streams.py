"""Restartable batch jobs and streams: stopping and resuming gives the
same result as one uninterrupted run, and re-applied batches change
nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from barcast.models import drift
from barcast.sources.exchange import quarantine_rows, typed_bars
from barcast.sources.tables import read_table
from barcast.streaming import exchange as exchange_stream
from barcast.streaming import quotes as quote_stream
from barcast.streaming.sources import stream_files
from tests.conftest import assert_frames_match, data_dir


def _same(a, b):
    assert_frames_match(a.toPandas(), b.toPandas())


def _landing(spark, table: str, parts: int):
    """Split a table into ``parts`` files in a new landing folder, in order."""
    df = read_table(spark, data_dir("odd"), table).withColumn("_i", F.monotonically_increasing_id())
    folder = tempfile.mkdtemp(prefix=f"land-{table}-", dir="/tmp")
    pdf = df.toPandas()
    size = -(-len(pdf) // parts)
    schema = df.drop("_i").schema
    for k in range(parts):
        chunk = pdf.iloc[k * size:(k + 1) * size].drop(columns="_i")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"stage-{k:03d}"))
    return folder, schema


def _stage_files(folder: str, upto: int) -> str:
    """A folder holding the first ``upto`` staged files, as they would land."""
    target = os.path.join(folder, "landing")
    os.makedirs(target, exist_ok=True)
    for k in range(upto):
        src = os.path.join(folder, f"stage-{k:03d}")
        for name in os.listdir(src):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(target, f"{k:03d}-{name}")):
                os.link(os.path.join(src, name), os.path.join(target, f"{k:03d}-{name}"))
    return target


def test_exchange_stream_exactly_once(spark):
    folder, schema = _landing(spark, "exchange_bars", 4)
    out = tempfile.mkdtemp(prefix="xstream-", dir="/tmp")
    bars_path, q_path, ck = (os.path.join(out, x) for x in ("bars", "quarantine", "ck"))
    for upto in (2, 4, 4):
        landing = _stage_files(folder, upto)
        stream = stream_files(spark, landing, "*.parquet", schema, max_files_per_trigger=1)
        for q in exchange_stream.start_exchange_ingest(stream, bars_path, q_path, ck):
            q.awaitTermination()
    raw = read_table(spark, data_dir("odd"), "exchange_bars")
    _same(spark.read.parquet(bars_path), typed_bars(raw))
    _same(spark.read.parquet(q_path), quarantine_rows(raw))


def test_latest_quotes_and_activity_streams(spark):
    folder, schema = _landing(spark, "quote_downloads", 3)
    out = tempfile.mkdtemp(prefix="lstream-", dir="/tmp")
    for upto in (1, 3):
        landing = _stage_files(folder, upto)
        s1 = stream_files(spark, landing, "*.parquet", schema, max_files_per_trigger=1)
        quote_stream.start_latest_quotes(s1, os.path.join(out, "latest"), os.path.join(out, "ck1")).awaitTermination()
        s2 = stream_files(spark, landing, "*.parquet", schema, max_files_per_trigger=1)
        quote_stream.start_download_activity(s2, os.path.join(out, "act"), os.path.join(out, "ck2")).awaitTermination()
    raw = read_table(spark, data_dir("odd"), "quote_downloads")
    _same(quote_stream.latest_snapshot(spark, os.path.join(out, "latest")), quote_stream.latest_quotes(raw))
    activity = quote_stream.latest_snapshot(spark, os.path.join(out, "act"))
    assert activity.agg(F.sum("n_rows")).collect()[0][0] == raw.count()
