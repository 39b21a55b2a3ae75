"""Access to the standard tables of a data folder (one Parquet per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barcast.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table in the cluster's shared folder.

    For tables that several passes read: it is computed once, and a lost
    executor costs no more than its own tasks.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
