"""Drift fits over many date ranges of the same tickers, from prefix sums.

A request for the drift fit of one ticker between two dates needs only: the
number of dated rows in the range, the first and last close in it, and the
sum of squared close-to-close differences inside it.  All are differences
of running totals over the ticker's history, so instead of joining every
request to every row of its ticker, the running totals are computed once per
ticker-day and each request looks up three states:

* the last day before its start (rows before the range),
* the first close on or after its start (the first value of the series),
* the last day on or before its end (rows and closes up to the range end).

The lookups are an as-of join written as one union and window per ticker:
request boundaries are placed among the ticker-days, and ``last``/``first``
with ``ignorenulls`` pick the neighbouring state.  Work and shuffle grow with
rows plus requests, not with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.history import dated
from barcast.schema import order_columns, row_order

FAR_FUTURE = "9999-12-31"
STATE = ["_c", "_t", "_y", "_s2", "_ld"]
FIRST = ["_t_first", "_y_first", "_s2_first"]


def _day_states(bars: DataFrame) -> DataFrame:
    """Running totals at the end of each ticker-day, and at the day's first
    close: dated rows ``_c``, closes ``_t``, last close ``_y``, its date
    ``_ld``, and the running sum of squared differences ``_s2``."""
    rows = dated(bars)
    w = Window.partitionBy("ticker").orderBy(*row_order(columns=order_columns(rows)))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    close = F.col("close")
    d = close - F.last(close, ignorenulls=True).over(before)
    r = rows.withColumn("_d2", F.coalesce(d * d, F.lit(0.0))).select(
        "ticker", "date", close.alias("close"),
        F.count("*").over(upto).alias("_c"),
        F.count(close).over(upto).alias("_t"),
        F.last(close, ignorenulls=True).over(upto).alias("_y"),
        F.last(F.when(close.isNotNull(), F.col("date")), ignorenulls=True).over(upto).alias("_ld"),
        F.sum("_d2").over(upto).alias("_s2"),
    )
    end = F.struct(*[F.col(c) for c in ["_c"] + STATE[1:]])
    first = F.struct(F.col("_t"), F.col("close"), F.col("_s2"))
    return r.groupBy("ticker", "date").agg(
        F.max_by(end, F.col("_c")).alias("_end"),
        F.min_by(first, F.when(close.isNotNull(), F.col("_c"))).alias("_first"),
    ).select(
        "ticker", "date", *[F.col(f"_end.{c}").alias(c) for c in STATE],
        F.col("_first._t").alias("_t_first"), F.col("_first.close").alias("_y_first"),
        F.col("_first._s2").alias("_s2_first"),
    )


def range_drift_fits(requests: DataFrame, bars: DataFrame, min_rows: int = 30, keys: list[str] | None = None) -> DataFrame:
    """Drift fit of each request's ticker over ``[start, end]`` (null end is
    open), as :func:`barcast.models.drift.drift_stats` would compute it on
    the request's rows.  ``requests`` has ``request_id, ticker, start, end``
    and any further ``keys`` carried to the output.

    Both boundaries of a request come from one ``explode`` and carry the
    request's columns, so the requests are read twice (here and for the
    ticker filter) and never joined back.
    """
    keys = keys or []
    days = _day_states(bars.join(requests.select("ticker").distinct(), "ticker", "left_semi"))
    carried = ["request_id", *keys]
    data = days.select(
        "ticker", "date", F.lit(1).alias("_kind"),
        *[F.lit(None).cast(requests.schema[c].dataType).alias(c) for c in carried],
        *[F.col(c) for c in STATE + FIRST],
    )
    bounds = F.array(
        F.struct(F.col("start").alias("d"), F.lit(0).alias("k")),
        F.struct(F.coalesce(F.col("end"), F.lit(FAR_FUTURE).cast("date")).alias("d"), F.lit(2).alias("k")),
    )
    marks = requests.select("ticker", *carried, F.explode(bounds).alias("_b")).select(
        "ticker", F.col("_b.d").alias("date"), F.col("_b.k").alias("_kind"), *carried,
        *[F.lit(None).cast(days.schema[c].dataType).alias(c) for c in STATE + FIRST],
    )
    events = data.unionByName(marks)
    w = Window.partitionBy("ticker").orderBy("date", "_kind")
    back = w.rowsBetween(Window.unboundedPreceding, -1)
    ahead = w.rowsBetween(1, Window.unboundedFollowing)
    looked = events.select(
        "ticker", "_kind", *carried,
        *[F.last(c, ignorenulls=True).over(back).alias(f"b{c}") for c in STATE],
        *[F.first(c, ignorenulls=True).over(ahead).alias(f"f{c}") for c in FIRST],
    ).where(F.col("_kind") != 1)
    per_request = looked.groupBy("request_id", "ticker", *keys).agg(
        F.max(F.when(F.col("_kind") == 0, F.col("b_c"))).alias("c0"),
        F.max(F.when(F.col("_kind") == 0, F.col("f_t_first"))).alias("ta"),
        F.max(F.when(F.col("_kind") == 0, F.col("f_y_first"))).alias("ya"),
        F.max(F.when(F.col("_kind") == 0, F.col("f_s2_first"))).alias("s2a"),
        F.max(F.when(F.col("_kind") == 2, F.col("b_c"))).alias("c1"),
        F.max(F.when(F.col("_kind") == 2, F.col("b_t"))).alias("tb"),
        F.max(F.when(F.col("_kind") == 2, F.col("b_y"))).alias("yb"),
        F.max(F.when(F.col("_kind") == 2, F.col("b_s2"))).alias("s2b"),
        F.max(F.when(F.col("_kind") == 2, F.col("b_ld"))).alias("last_date"),
    )
    n_dated = F.coalesce(F.col("c1"), F.lit(0)) - F.coalesce(F.col("c0"), F.lit(0))
    n = F.when(F.col("ta") <= F.col("tb"), F.col("tb") - F.col("ta") + 1).otherwise(F.lit(0))
    fits = per_request.where(n_dated >= min_rows).withColumn("n", n.cast("int")).where(F.col("n") > 0)
    m = (F.col("n") - 1).cast("double")
    drift = F.when(m > 0, (F.col("yb") - F.col("ya")) / m)
    ss = (F.col("s2b") - F.col("s2a")) - m * F.col("drift") * F.col("drift")
    return fits.withColumn("drift", drift).select(
        "request_id", "ticker", *keys, "n", F.col("yb").alias("last_price"), "last_date", "drift",
        F.when(m > 1, F.sqrt(F.greatest(ss, F.lit(0.0)) / (m - 1))).alias("sd"),
        (F.col("n") - 1).alias("m"),
        F.when(m > 0, F.greatest(ss, F.lit(0.0)) / m).alias("var_pop"),
    )
