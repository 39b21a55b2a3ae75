"""Padding short histories with invented bars so a model can be fitted.

A ticker with ``0 < n < min_rows`` dated rows gains ``min_rows + 1 - n``
rows on consecutive days ending on its last date, so it reaches
``min_rows + 1`` rows.  Prices stay within ``PRICE_JITTER`` of the last
bar's and volume within ``VOLUME_BAND``; the noise is drawn from a hash
of (seed, ticker, date, column), so results do not depend on partitioning
or task order.  The anchor (last row in row order) is found with a
``max_by`` aggregate, so padding costs one map-side-combined aggregate and
an explode over the short tickers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.history import dated
from barcast.schema import bar_columns, row_order_struct

PRICE_JITTER = 0.0019
VOLUME_BAND = (0.8, 1.2)
PAD_COLUMNS = ["ticker", "series", "date", "open", "high", "low", "close", "volume"]


def hash_uniform(seed: int, *parts: Column) -> Column:
    """A uniform number in [0, 1) from the first 32 bits of an MD5 digest."""
    key = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def pad_short_history(bars: DataFrame, min_rows: int = 30, seed: int = 123, keep_columns: bool = False) -> DataFrame:
    """All dated rows (``is_synthetic`` false) plus invented rows for short
    tickers (``is_synthetic`` true).

    Synthetic rows copy ticker and series; open, high, low and close lie
    within 0.2% of the anchor's, then high and low are widened to enclose
    open and close; volume is a whole number within 0.8-1.2 times the
    anchor's, at least 1.  A null anchor value gives null.
    """
    rows = dated(bars)
    anchors = (
        rows.groupBy("ticker")
        .agg(
            F.count("*").alias("_n"),
            F.max_by(F.struct(*[F.col(c) for c in PAD_COLUMNS if c != "ticker"]), row_order_struct()).alias("_a"),
        )
        .where((F.col("_n") > 0) & (F.col("_n") < min_rows))
    )
    offsets = F.sequence(F.lit(0), (F.lit(min_rows) - F.col("_n")).cast("int"))
    synth = anchors.select("ticker", "_a", F.explode(offsets).alias("_k")).withColumn(
        "date", F.date_sub(F.col("_a.date"), F.col("_k"))
    )

    def jitter(name: str) -> Column:
        u = hash_uniform(seed, F.col("ticker"), F.col("date"), F.lit(name))
        return F.col(f"_a.{name}") * (F.lit(1.0) + F.lit(PRICE_JITTER) * (F.lit(2.0) * u - F.lit(1.0)))

    lo_v, hi_v = VOLUME_BAND
    u_vol = hash_uniform(seed, F.col("ticker"), F.col("date"), F.lit("volume"))
    volume = F.greatest(F.round(F.col("_a.volume") * (F.lit(lo_v) + F.lit(hi_v - lo_v) * u_vol)), F.lit(1.0))
    synth = synth.select(
        "ticker", F.col("_a.series").alias("series"), "date",
        jitter("open").alias("open"), jitter("high").alias("high"),
        jitter("low").alias("low"), jitter("close").alias("close"),
        F.when(F.col("_a.volume").isNotNull(), volume).alias("volume"),
    )
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    synth = synth.select(
        "ticker", "series", "date", "open",
        F.when(o.isNotNull() & c.isNotNull() & h.isNotNull(), F.greatest(o, c, h)).alias("high"),
        F.when(o.isNotNull() & c.isNotNull() & lo.isNotNull(), F.least(o, c, lo)).alias("low"),
        "close", "volume", F.lit(True).alias("is_synthetic"),
    )
    kept = bar_columns(rows) if keep_columns else PAD_COLUMNS
    real = rows.select(*kept, F.lit(False).alias("is_synthetic"))
    return real.unionByName(synth, allowMissingColumns=True)
