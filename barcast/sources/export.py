"""Sinks for the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.schema import bar_columns


def _multiset_fingerprint(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per-year row count and an order-free sum of 64-bit row hashes.

    Hashes skip nulls, so each column's null mark is hashed beside it.

    The sum is taken as a decimal so it cannot overflow; equal multisets
    always give equal fingerprints, and unequal ones collide only with
    negligible probability.
    """
    row_hash = F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())]).cast("decimal(38,0)")
    return df.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("fingerprint")
    )


def write_bars_by_year(bars: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write bars to ``path`` partitioned by calendar year and check the result.

    Rows are range-partitioned on (year, ticker, date) and sorted within
    each task, so every file holds one contiguous, sorted run of tickers
    and dates; a large year is spread over many tasks rather than one.
    Rows with a null date go to the null-year partition.  No index column
    is written.

    The folder is then read back and compared with the input by per-year
    row counts and hash fingerprints; a mismatch raises.  Returns rows
    written per year, ``(year int, n_rows bigint)``.
    """
    cols = bar_columns(bars)
    with_year = bars.select(*cols, F.year("date").cast("int").alias("year"))
    writer = (
        with_year.repartitionByRange("year", "ticker", "date")
        .sortWithinPartitions("year", "ticker", "date")
        .write.mode("errorifexists")
        .partitionBy("year")
        .format(fmt)
    )
    if fmt == "csv":
        # Keep padded ticker text exactly as it is (the CSV writer trims by default).
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.save(path)
    spark: SparkSession = bars.sparkSession
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    back = reader.load(path)
    back = back.select(*[F.col(c).cast(with_year.schema[c].dataType) for c in cols],
                       F.col("year").cast("int").alias("year"))
    expected = _multiset_fingerprint(with_year, cols).alias("e")
    actual = _multiset_fingerprint(back, cols).alias("a")
    cmp = expected.join(actual, F.col("e.year").eqNullSafe(F.col("a.year")), "full_outer")
    mismatches = cmp.where(
        ~F.col("e.n_rows").eqNullSafe(F.col("a.n_rows"))
        | ~F.col("e.fingerprint").eqNullSafe(F.col("a.fingerprint"))
    ).limit(1).count()
    if mismatches:
        raise RuntimeError(f"read-back of {path} differs from the rows written")
    return back.groupBy("year").agg(F.count("*").alias("n_rows"))


def _rows_per_year_sql() -> str:
    from barcast.sources.exchange import TYPED_BARS_SQL

    return f"SELECT CAST(year(date) AS INT) AS year, count(*) AS n_rows FROM ({TYPED_BARS_SQL}) GROUP BY 1"


# Reference SQL (DuckDB) of the rows written per year.
ROWS_PER_YEAR_SQL = _rows_per_year_sql()
