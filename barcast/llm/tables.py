"""Reading of the corpus tables, and tables written on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``, which may be any path Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table in the cluster's shared folder.

    Cuts the lineage: a lost executor costs no more than its own tasks.
    """
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
