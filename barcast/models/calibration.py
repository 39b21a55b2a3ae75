"""How far drift forecasts could be trusted in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.models.drift import DRIFT_FIT_CTE
from barcast.models.series import model_series
from barcast.schema import Z80, Z95


def forecast_calibration_drift(bars: DataFrame, horizon: int = 30, first_origin: int = 30) -> DataFrame:
    """``step, n_forecasts, mape, naive_mape, coverage_80, coverage_95`` over every ticker and starting day.

    Every close from the ``first_origin``-th on starts a forecast from the closes
    up to it.  Running sums give each of these fits without fitting again, and a
    window brings the next closes, so the work grows with the closes alone.
    Errors are in percent of the actual close, ``naive_mape`` is that of no
    change at all, and coverage is the share of closes within the bounds.
    """
    series = model_series(bars, 30).withColumn("d", F.col("price") - F.col("prev"))
    order = Window.partitionBy("ticker").orderBy("t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = series.select(
        "t", "price", F.avg("d").over(so_far).alias("drift"), F.stddev_samp("d").over(so_far).alias("sd"),
        F.collect_list("price").over(order.rowsBetween(1, horizon)).alias("next"),
    ).where(F.col("t") >= first_origin)
    step, actual = F.col("i") + 1, F.col("actual")
    pairs = fits.select("price", "drift", "sd", F.posexplode("next").alias("i", "actual"))
    miss = F.abs(actual - (F.col("price") + step * F.col("drift")))
    tolerance = F.abs(actual) * 1e-9

    def covered(z: float) -> Column:
        return F.avg((miss <= z * F.col("sd") * F.sqrt(step.cast("double")) + tolerance).cast("double"))

    def mean_error(error: Column) -> Column:
        return F.avg(F.when(actual != 0, 100 * error / F.abs(actual)))

    return pairs.groupBy(step.cast("int").alias("step")).agg(
        F.count("*").alias("n_forecasts"), mean_error(miss).alias("mape"), mean_error(F.abs(actual - F.col("price"))).alias("naive_mape"),
        covered(Z80).alias("coverage_80"), covered(Z95).alias("coverage_95"),
    )


# Reference SQL (DuckDB): fits anew for every starting day.
FORECAST_CALIBRATION_DRIFT_SQL = (
    f"{DRIFT_FIT_CTE}, origins AS (SELECT o.ticker, o.t, any_value(o.price) AS y, avg(p.d) AS drift, stddev_samp(p.d) AS sd "
    "FROM diffs o JOIN diffs p ON p.ticker = o.ticker AND p.t <= o.t WHERE o.t >= 30 GROUP BY o.ticker, o.t), "
    "pairs AS (SELECT CAST(a.t - o.t AS INT) AS step, a.price AS a, y, y + (a.t - o.t) * drift AS p, sd * sqrt(a.t - o.t) AS se "
    "FROM origins o JOIN series a ON a.ticker = o.ticker AND a.t BETWEEN o.t + 1 AND o.t + 30) "
    "SELECT step, count(*) AS n_forecasts, avg(100 * abs(a - p) / nullif(abs(a), 0)) AS mape, avg(100 * abs(a - y) / nullif(abs(a), 0)) AS naive_mape, "
    f"avg(CAST(abs(a - p) <= {Z80} * se + 1e-9 * abs(a) AS INT)) AS coverage_80, avg(CAST(abs(a - p) <= {Z95} * se + 1e-9 * abs(a) AS INT)) AS coverage_95 "
    "FROM pairs GROUP BY step"
)
