"""Streaming readers for landing folders of Parquet files and for stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``,
    oldest first (one file per trigger when ``max_files_per_trigger`` is 1)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Stream the rows of ``{data_dir}/{name}.parquet``, a single file or a
    folder of part files, oldest file first.

    The name stands in braces because Spark takes a plain path for a folder;
    a pattern finds files and the files of folders alike.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    return reader.parquet(os.path.join(data_dir, f"{{{name}.parquet}}"))
