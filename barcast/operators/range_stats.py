"""Statistics of many date ranges of the same tickers.

Each ticker's days are numbered, and blocks of 1, 2, 4, ... days are summed up
once.  Any range is put together from at most two blocks of each size, so a
request costs a few dozen blocks, however long the history, and a popular ticker
costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import direction, pct_change
from barcast.schema import order_columns, row_order

#: Sizes of blocks are powers of two up to this exponent; a longer range takes more of the largest.
LARGEST_BLOCK = 12
_OPEN_END = "9999-12-31"


def numbered_bars(bars: DataFrame) -> DataFrame:
    """Dated bars with ``place``, the number of their ticker's day from 0 on."""
    order = Window.partitionBy("ticker").orderBy("date")
    return bars.where(F.col("date").isNotNull()).withColumn("place", F.dense_rank().over(order).cast("long") - 1)


def last_closes(rows: DataFrame) -> DataFrame:
    """``ticker, place, rows, close, close_before, day_before``: a day's last close, that of the row before it if on the same day, and the day before's last."""
    order = order_columns(rows)
    latest = Window.partitionBy("ticker", "place").orderBy(*row_order(False, order))
    ends = rows.withColumn("from_end", F.row_number().over(latest)).where("from_end <= 2").groupBy("ticker", "place")
    days = ends.agg(F.count("*").alias("rows"), *(F.max(F.when(F.col("from_end") == i, F.col("close"))).alias(name) for i, name in ((1, "close"), (2, "close_before"))))
    return days.withColumn("day_before", F.lag("close").over(Window.partitionBy("ticker").orderBy("place")))


def day_blocks(rows: DataFrame) -> DataFrame:
    """``ticker, size, block`` and statistics: block ``b`` of size ``k`` holds the places from ``b * 2^k`` to before ``(b + 1) * 2^k``."""
    sized = rows.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(LARGEST_BLOCK)))).withColumn("block", F.expr("shiftright(place, size)"))
    return sized.groupBy("ticker", "size", "block").agg(
        F.count("*").alias("n_rows"), F.count("close").alias("closes"), F.avg("close").alias("mean"), F.var_pop("close").alias("variance"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.count("volume").alias("volumes"), F.sum("volume").alias("volume"),
    )


def covering_blocks(first: Column, end: Column, largest: int = LARGEST_BLOCK) -> Column:
    """The blocks (``size, block``) that together hold the places from ``first`` to before ``end``;
    no size is above ``largest``."""
    nothing = F.array().cast("array<struct<size:int,block:bigint>>")

    def taken(condition: Column, size: Column, block: Column) -> Column:
        return F.when(condition, F.array(F.struct(size.alias("size"), block.alias("block")))).otherwise(nothing)

    def doubled(state: Column, size: Column) -> Column:
        # A block that is the second or, at the end, the first of a pair fits into no larger one.
        left, right = (state.l < state.r) & (state.l % 2 == 1), (state.l < state.r) & (state.r % 2 == 1)
        found = F.concat(state.found, taken(left, size, state.l), taken(right, size, state.r - 1))
        return F.struct(F.shiftright(state.l + left.cast("long"), 1).alias("l"), F.shiftright(state.r, 1).alias("r"), found.alias("found"))

    def finished(state: Column) -> Column:
        rest = F.when(state.l < state.r, F.sequence(state.l, state.r - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.concat(state.found, F.transform(rest, lambda b: F.struct(F.lit(largest).alias("size"), b.alias("block"))))

    start = F.struct(first.cast("long").alias("l"), end.cast("long").alias("r"), nothing.alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(largest - 1)), start, doubled, finished)


def places_of_ranges(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``ranges`` (``ticker, start, end``) that hold days of their ticker, with the places ``first`` to before ``stop``.

    Each distinct date is looked up once for its ticker, among the ticker's days before it.
    """
    asked = ranges.withColumns({"before": F.date_sub("start", 1), "until": F.coalesce("end", F.lit(_OPEN_END).cast("date"))})
    dates = asked.select("ticker", F.explode(F.array("before", "until")).alias("date")).distinct()
    points = dates.withColumn("day", F.lit(0)).union(rows.select("ticker", "date", F.lit(1)).distinct())
    known = points.withColumn("days", F.sum("day").over(Window.partitionBy("ticker").orderBy("date"))).where("day = 0")
    first, stop = (known.select("ticker", F.col("date").alias(date), F.col("days").alias(name)) for date, name in (("before", "first"), ("until", "stop")))
    return asked.join(first, ["ticker", "before"]).join(stop, ["ticker", "until"]).where("first < stop").drop("before", "until")


def describe_ranges(ranges: DataFrame, bars: DataFrame, key: str = "request_id") -> DataFrame:
    """The ticker description for every range of dates, both ends included, that holds rows.

    ``ranges`` has ``key, ticker, start, end``; a null end is open.
    """
    rows = numbered_bars(bars)
    located = places_of_ranges(ranges.select(key, "ticker", "start", "end"), rows)
    ends = located.join(last_closes(rows).withColumn("stop", F.col("place") + 1), ["ticker", "stop"])
    earlier = F.when(F.col("rows") > 1, F.col("close_before")).when(F.col("stop") - F.col("first") > 1, F.col("day_before"))
    parts = ends.select(key, "ticker", F.col("close").alias("latest_close"), earlier.alias("earlier"), F.inline(covering_blocks(F.col("first"), F.col("stop"))))
    # Means are measured from the latest close, so that even closes keep a deviation of 0.
    n, off = F.col("closes"), F.col("mean") - F.coalesce("latest_close", F.lit(0.0))
    sums = parts.join(day_blocks(rows), ["ticker", "size", "block"]).groupBy(key, "ticker", "latest_close", "earlier").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(n).alias("n"), F.sum(n * off).alias("off"), F.sum(n * (F.col("variance") + off * off)).alias("squares"),
        F.max("high").alias("max_high"), F.min("low").alias("min_low"), F.try_divide(F.sum("volume"), F.sum("volumes")).alias("mean_volume"),
    )
    mean = F.coalesce("latest_close", F.lit(0.0)) + F.try_divide("off", "n")
    deviation = F.when(F.col("n") > 1, F.sqrt(F.greatest((F.col("squares") - F.col("off") * F.col("off") / F.col("n")) / (F.col("n") - 1), F.lit(0.0))))
    change = pct_change("latest_close", "earlier")
    return sums.select(
        key, "ticker", "n_rows", "latest_close", change.alias("change_pct"), direction(change).alias("direction"), mean.alias("mean_close"),
        "max_high", "min_low", "mean_volume", (F.try_divide(deviation, mean) * 100).alias("volatility_pct"),
    )
