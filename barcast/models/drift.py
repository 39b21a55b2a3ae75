"""Closed-form models: random walk with drift, mean-only, and AR(1) by CSS.

These fixed-order models need only sums over each series and over its
first differences, so they are fitted with one window pass (for the
previous close) and one ``groupBy`` - no Python, whole-stage codegen
throughout - and their forecasts are an ``explode(sequence(1, h))``.

Random walk with drift, for closes ``y_1..y_n`` and differences
``d_i = y_{i+1} - y_i`` (``m = n - 1`` of them): ``drift = mean(d)``,
``s = sd(d)`` with divisor ``m - 1``; step ``k`` forecasts
``y_n + k * drift`` with standard error ``s * sqrt(k)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.models.series import eligible_keys, model_series
from barcast.schema import ROW_ORDER_SQL as _ASC
from barcast.schema import Z80, Z95
from barcast.sources.exchange import BARS_CTE as _BARS

DRIFT_MODEL_LABEL = "ARIMA(0,1,0) with drift"


def _diff() -> Column:
    return F.col("price") - F.col("prev")


def drift_fit(series: DataFrame, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Per key: ``n, last_price, last_date, drift, sd, m, var_pop``."""
    keys = list(keys)
    d = _diff()
    return series.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n"),
        F.max_by("price", "t").alias("last_price"),
        F.max("date").alias("last_date"),
        F.avg(d).alias("drift"),
        F.stddev_samp(d).alias("sd"),
        F.count(d).alias("m"),
        F.var_pop(d).alias("var_pop"),
    )


def collapsed_closes(bars: DataFrame, min_rows: int = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Distinct dated rows with a close, each with its number of exact copies
    ``_c`` and the previous distinct close ``_prev`` in row order, for keys
    with at least ``min_rows`` dated rows (copies counted).

    Copies are collapsed by a ``groupBy`` over every column, combined
    map-side, so the per-key window sees each distinct row once however
    often a file was re-sent; copies are adjacent in row order.
    """
    from pyspark.sql import Window

    from barcast.operators.history import dated
    from barcast.schema import order_columns, row_order

    keys = list(keys)
    rows = dated(bars)
    cols = [c for c in rows.columns if c not in keys]
    copies = rows.groupBy(*keys, *cols).agg(F.count("*").alias("_c"))
    if min_rows > 0:
        copies = copies.withColumn("_n_dated", F.sum("_c").over(Window.partitionBy(*keys)))
        copies = copies.where(F.col("_n_dated") >= min_rows).drop("_n_dated")
    kept = copies.where(F.col("close").isNotNull())
    w = Window.partitionBy(*keys).orderBy(*row_order(columns=order_columns(kept)))
    return kept.withColumn("_prev", F.lag("close").over(w))


def drift_stats(bars: DataFrame, min_rows: int = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """The drift fit of :func:`drift_fit`, computed month by month.

    The rows are dealt by key and month, into as many tasks as the session
    has shuffle partitions, so a task holds a small share of the table
    however large it is.  There, exact copies of a row are collapsed to one
    row with a count.  Copies are adjacent in row order, so each extra copy
    adds one zero difference: the sums need only the previous distinct close.
    Each month then leaves one short row, and the step from one month's last
    close to the next one's first completes the sums.
    """
    from pyspark.sql import Window

    from barcast.operators.history import dated
    from barcast.schema import order_columns, row_order

    keys = list(keys)
    months = [*keys, "_month"]
    rows = dated(bars).withColumn("_month", F.trunc("date", "month"))
    cols = [c for c in rows.columns if c not in months]
    # A stated number of partitions is not merged into fewer, larger ones.
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = rows.repartition(tasks, *months).groupBy(*months, *cols).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*months).orderBy(*row_order(columns=order_columns(rows)))
    before = Window.unboundedPreceding, -1
    has = F.col("close").isNotNull()
    step = F.col("close") - F.last("close", ignorenulls=True).over(w.rowsBetween(*before))
    place = F.when(has, F.col("_t"))
    by_month = copies.withColumns({"_d": step, "_t": F.row_number().over(w)}).groupBy(*months).agg(
        F.sum("_c").alias("_n_dated"),
        F.sum(F.when(has, F.col("_c"))).alias("_n"),
        F.min_by("close", place).alias("_first"),
        F.max_by("close", place).alias("_last"),
        F.max(F.when(has, F.col("date"))).alias("_last_date"),
        F.sum("_d").alias("_sd"),
        F.sum(F.col("_d") * F.col("_d")).alias("_sd2"),
    )
    w = Window.partitionBy(*keys).orderBy("_month").rowsBetween(*before)
    gap = F.col("_first") - F.last("_last", ignorenulls=True).over(w)
    zero = F.lit(0.0)
    sums = by_month.withColumn("_gap", gap).groupBy(*keys).agg(
        F.sum("_n_dated").alias("_n_dated"),
        F.sum("_n").cast("int").alias("n"),
        F.max_by("_last", F.when(F.col("_n") > 0, F.col("_month"))).alias("last_price"),
        F.max("_last_date").alias("last_date"),
        F.sum(F.coalesce("_sd", zero) + F.coalesce("_gap", zero)).alias("_sum_d"),
        F.sum(F.coalesce("_sd2", zero) + F.coalesce(F.col("_gap") * F.col("_gap"), zero)).alias("_sum_d2"),
    ).where((F.col("_n_dated") >= min_rows) & (F.col("n") > 0))
    m = (F.col("n") - 1).cast("double")
    drift = F.when(m > 0, F.coalesce(F.col("_sum_d"), F.lit(0.0)) / m)
    ss = F.coalesce(F.col("_sum_d2"), F.lit(0.0)) - m * F.col("drift") * F.col("drift")
    return sums.withColumn("drift", drift).select(
        *keys, "n", "last_price", "last_date", "drift",
        F.when(m > 1, F.sqrt(F.greatest(ss, F.lit(0.0)) / (m - 1))).alias("sd"),
        F.col("n").cast("long").alias("_m_plus_1"),
        F.when(m > 0, F.greatest(ss, F.lit(0.0)) / m).alias("var_pop"),
    ).withColumn("m", (F.col("_m_plus_1") - 1)).drop("_m_plus_1")


def forecast_steps(
    fit: DataFrame,
    horizon: int | Column,
    mean: Column,
    se_at_step,
    keys: Iterable[str] = ("ticker",),
) -> DataFrame:
    """Explode a per-key fit into steps ``1..horizon`` with 80%/95% bounds.

    ``mean`` and ``se_at_step(step)`` are column expressions over the fit;
    the horizon may be a column (one per request).
    """
    keys = list(keys)
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    stepped = fit.select("*", F.explode(F.sequence(F.lit(1), h)).alias("step"))
    step = F.col("step")
    predicted = mean(step) if callable(mean) else mean
    se = se_at_step(step)
    return stepped.select(
        *keys,
        step.cast("int").alias("step"),
        F.date_add(F.col("last_date"), step).alias("date"),
        predicted.alias("predicted"),
        (predicted - F.lit(Z80) * se).alias("lower_80"),
        (predicted + F.lit(Z80) * se).alias("upper_80"),
        (predicted - F.lit(Z95) * se).alias("lower_95"),
        (predicted + F.lit(Z95) * se).alias("upper_95"),
        F.col("last_price"),
    )


def drift_forecast(fit: DataFrame, horizon: int | Column = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Forecast rows of a drift fit; keys with ``n < 3`` give no rows."""
    usable = fit.where(F.col("n") >= 3)
    return forecast_steps(
        usable,
        horizon,
        lambda k: F.col("last_price") + k * F.col("drift"),
        lambda k: F.col("sd") * F.sqrt(k.cast("double")),
        keys,
    )


def predict_prices_drift(
    bars: DataFrame, horizon: int = 30, min_rows: int = 30, keys: Iterable[str] = ("ticker",)
) -> DataFrame:
    """Random walk with drift for every ticker, dated by calendar day
    (weekends included) from the day after the last kept date."""
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = list(keys)
    return drift_forecast(drift_stats(bars, min_rows, keys), horizon, keys)


def fit_arima_drift(bars: DataFrame, min_rows: int = 30) -> DataFrame:
    """The random walk with drift as a model row per ticker.

    ``status`` is 'ok' with at least three closes, else 'insufficient_data'
    with null estimates.  The Gaussian log-likelihood uses the maximum
    likelihood variance ``v = sum((d - drift)^2) / m``; a constant series
    (``v = 0``) has no likelihood or information criteria.
    """
    fit = drift_stats(bars, min_rows)
    tickers = eligible_keys(bars, min_rows)
    fit = tickers.join(fit, "ticker", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    ok = n >= 3
    m = F.col("m").cast("double")
    v = F.col("var_pop")
    loglik = F.when(ok & (v > 0), -m / 2 * (F.log(F.lit(2 * 3.141592653589793) * v) + 1))
    aic = -2 * loglik + 4
    sigma2 = F.when(ok, F.col("sd") * F.col("sd"))
    return fit.select(
        "ticker",
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient_data")).alias("status"),
        n.cast("int").alias("n_obs"),
        F.lit(0).alias("p"),
        F.lit(1).alias("d"),
        F.lit(0).alias("q"),
        F.when(ok, F.col("drift")).alias("drift"),
        F.when(ok, F.sqrt(sigma2 / m)).alias("drift_se"),
        sigma2.alias("sigma2"),
        loglik.alias("loglik"),
        aic.alias("aic"),
        F.when(m > 3, aic + F.lit(12.0) / (m - 3)).alias("aicc"),
        (-2 * loglik + 2 * F.log(m)).alias("bic"),
        "last_price",
        "last_date",
    )


def forecast_mean_model(bars: DataFrame, horizon: int = 30, min_rows: int = 30) -> DataFrame:
    """Mean-only model: a flat forecast at the mean close, with constant
    bounds of ``z`` sample standard deviations; needs two closes.  Computed
    from weighted sums over collapsed copies, shifted by the smallest close
    so the variance keeps its precision."""
    from pyspark.sql import Window

    from barcast.schema import order_columns

    rows = collapsed_closes(bars, min_rows)
    rows = rows.withColumn("_k", F.min("close").over(Window.partitionBy("ticker")))
    c = F.col("_c").cast("double")
    y = F.col("close") - F.col("_k")
    order = order_columns(rows)
    fit = rows.groupBy("ticker").agg(
        F.sum("_c").alias("n"),
        F.sum(c * y).alias("_sy"),
        F.sum(c * y * y).alias("_syy"),
        F.first("_k").alias("_k"),
        F.max_by("close", F.struct(*[F.col(x) for x in order])).alias("last_price"),
        F.max("date").alias("last_date"),
    ).where(F.col("n") >= 2)
    n = F.col("n").cast("double")
    mean_shifted = F.col("_sy") / n
    var = (F.col("_syy") - n * mean_shifted * mean_shifted) / (n - 1)
    fit = fit.select(
        "ticker", "n", "last_price", "last_date",
        (mean_shifted + F.col("_k")).alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
    )
    return forecast_steps(fit, horizon, F.col("mean"), lambda k: F.col("sd"))


def fit_ar1_css(bars: DataFrame, min_rows: int = 30) -> DataFrame:
    """AR(1) of each close on the previous one by conditional least squares.

    ``phi`` and ``intercept`` are the OLS slope and intercept over the
    pairs ``(y_{i-1}, y_i)``; ``sigma2`` is the residual sum of squares over
    ``n - 3``.  Estimates are null below four closes or when the lagged
    closes have no variance.  The pairs are summed over collapsed copies:
    a row with ``c`` copies contributes its pair with the previous distinct
    close once and ``c - 1`` pairs with itself.
    """
    from pyspark.sql import Window

    rows = collapsed_closes(bars, min_rows)
    rows = rows.withColumn("_k", F.min("close").over(Window.partitionBy("ticker")))
    y = F.col("close") - F.col("_k")
    x = F.col("_prev") - F.col("_k")
    self_w = (F.col("_c") - 1).cast("double")
    has = F.col("_prev").isNotNull()
    repeated = F.when(F.col("_c") > 1, F.col("close"))

    def pair_sum(tr: Column, own: Column) -> Column:
        return F.sum(F.when(has, tr).otherwise(F.lit(0.0)) + self_w * own)

    fit = rows.groupBy("ticker").agg(
        F.sum("_c").alias("n"),
        F.first("_k").alias("_k"),
        pair_sum(x, y).alias("sx"),
        pair_sum(y, y).alias("sy"),
        pair_sum(x * x, y * y).alias("sxx"),
        pair_sum(y * y, y * y).alias("syy"),
        pair_sum(x * y, y * y).alias("sxy"),
        F.min(F.least("_prev", repeated)).alias("lowest"),
        F.max(F.greatest("_prev", repeated)).alias("highest"),
    )
    pairs = (F.col("n") - 1).cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / pairs
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / pairs
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / pairs
    ok = (F.col("n") >= 4) & (F.col("lowest") < F.col("highest")) & (cxx > 0)
    slope = cxy / cxx
    intercept = (F.col("sy") / pairs + F.col("_k")) - slope * (F.col("sx") / pairs + F.col("_k"))
    rss = F.greatest(cyy - cxy * cxy / cxx, F.lit(0.0))
    return fit.select(
        "ticker",
        (F.col("n") - 1).cast("int").alias("n_pairs"),
        F.when(ok, slope).alias("phi"),
        F.when(ok, intercept).alias("intercept"),
        F.when(ok, rss / (F.col("n") - 3)).alias("sigma2"),
    )


def training_accuracy_drift(bars: DataFrame, min_rows: int = 30, period: int = 7) -> DataFrame:
    """In-sample errors of the drift model per ticker.

    Residuals are ``e_i = y_i - y_{i-1} - drift`` for ``i = 2..n``.  MASE
    scales MAE by the mean absolute seasonal naive error at lag ``period``;
    ``acf1`` is the lag-1 autocorrelation of the residuals.  All lags come
    from windows over the already partitioned series (no extra shuffle).
    """
    from pyspark.sql import Window

    series = model_series(bars, min_rows)
    w_all = Window.partitionBy("ticker")
    w_t = Window.partitionBy("ticker").orderBy("t")
    s = series.withColumns({
        "_n": F.count("*").over(w_all),
        "_drift": F.avg(_diff()).over(w_all),
        "_lag_p": F.lag("price", period).over(w_t),
    }).where(F.col("_n") >= 3)
    s = s.withColumn("e", _diff() - F.col("_drift"))
    s = s.withColumn("_me", F.avg("e").over(w_all))
    s = s.withColumn("c", F.col("e") - F.col("_me"))
    s = s.withColumn("c_prev", F.lag("c").over(w_t))
    y = F.col("price")
    e = F.col("e")
    ratio = F.when((y != 0) & e.isNotNull(), F.lit(100.0) * e / y)
    agg = s.groupBy("ticker").agg(
        F.avg(e).alias("me"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(ratio).alias("mpe"),
        F.avg(F.abs(ratio)).alias("mape"),
        F.avg(F.abs(y - F.col("_lag_p"))).alias("_scale"),
        F.sum(F.col("c") * F.col("c_prev")).alias("_num"),
        F.sum(F.col("c") * F.col("c")).alias("_den"),
    )
    return agg.select(
        "ticker", "me", "rmse", "mae", "mpe", "mape",
        F.when(F.col("_scale") > 0, F.col("mae") / F.col("_scale")).alias("mase"),
        F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("acf1"),
    )


def holdout_accuracy_drift(bars: DataFrame, holdout: int = 30, min_rows: int = 30) -> DataFrame:
    """Out-of-sample accuracy: train the drift model on all but the last
    ``holdout`` closes, forecast them, and score the errors and the share of
    actuals inside the 95% bounds.  Series shorter than ``holdout + 3`` give
    no row."""
    from pyspark.sql import Window

    series = model_series(bars, min_rows).withColumn(
        "_n", F.count("*").over(Window.partitionBy("ticker"))
    ).where(F.col("_n") >= holdout + 3)
    cut = F.col("_n") - holdout
    train = series.where(F.col("t") <= cut)
    test = series.where(F.col("t") > cut).select(
        "ticker", (F.col("t") - cut).alias("k"), F.col("price").alias("actual")
    )
    fit = drift_fit(train).select("ticker", "n", "last_price", "drift", "sd")
    k = F.col("k").cast("double")
    pred = F.col("last_price") + k * F.col("drift")
    half = F.lit(Z95) * F.col("sd") * F.sqrt(k)
    err = F.col("actual") - pred
    a = F.col("actual")
    scored = test.join(fit, "ticker", "inner").select(
        "ticker", "n", err.alias("err"), a.alias("a"),
        ((a >= pred - half) & (a <= pred + half)).alias("inside"),
    )
    return scored.groupBy("ticker").agg(
        F.first("n").cast("int").alias("n_train"),
        F.avg(F.abs("err")).alias("mae"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg(F.when(F.col("a") != 0, F.lit(100.0) * F.abs(F.col("err")) / F.abs(F.col("a")))).alias("mape"),
        F.avg(F.col("inside").cast("double")).alias("coverage_95"),
    )


def model_summary_drift(fit: DataFrame) -> DataFrame:
    """One row per ticker and coefficient of the drift model (term 'drift')."""
    return fit.where(F.col("status") == "ok").select(
        "ticker",
        F.lit("drift").alias("term"),
        F.lit(DRIFT_MODEL_LABEL).alias("model"),
        F.col("drift").alias("estimate"),
        F.col("drift_se").alias("std_error"),
        "sigma2", "loglik", "aic", "aicc", "bic",
    )


# Reference SQL (DuckDB) of the jobs above over the typed bars.

# Model series (30 dated rows required, null closes removed), their
# differences and the drift fit.
DRIFT_FIT_CTE = f"""{_BARS},
series AS (
  SELECT ticker, date, close AS price, row_number() OVER (PARTITION BY ticker ORDER BY {_ASC}) AS t
  FROM bars WHERE date IS NOT NULL AND close IS NOT NULL
    AND ticker IN (SELECT ticker FROM bars WHERE date IS NOT NULL GROUP BY ticker HAVING count(*) >= 30)),
diffs AS (SELECT *, price - lag(price) OVER (PARTITION BY ticker ORDER BY t) AS d FROM series),
fit AS (SELECT ticker, count(*) AS n, arg_max(price, t) AS last_price, max(date) AS last_date,
        avg(d) AS drift, stddev_samp(d) AS sd, count(d) AS m, var_pop(d) AS v FROM diffs GROUP BY ticker)"""


def _bounds_sql(se: str) -> str:
    return (
        f"predicted - {Z80} * {se} AS lower_80, predicted + {Z80} * {se} AS upper_80, "
        f"predicted - {Z95} * {se} AS lower_95, predicted + {Z95} * {se} AS upper_95"
    )


# Drift forecasts for steps 1..30 (``forecasts``).
DRIFT_FORECASTS_CTE = (
    DRIFT_FIT_CTE
    + ", steps AS (SELECT ticker, CAST(k AS INT) AS step, last_date + CAST(k AS INT) AS date, "
    "last_price + k * drift AS predicted, sd * sqrt(k) AS se, last_price "
    "FROM (SELECT *, unnest(generate_series(1, 30)) AS k FROM fit WHERE n >= 3)), "
    f"forecasts AS (SELECT ticker, step, date, predicted, {_bounds_sql('se')}, last_price FROM steps)"
)

PREDICT_PRICES_DRIFT_SQL = DRIFT_FORECASTS_CTE + " SELECT * FROM forecasts"

FIT_ARIMA_DRIFT_CTE = (
    DRIFT_FIT_CTE
    + ", elig AS (SELECT ticker FROM bars WHERE date IS NOT NULL GROUP BY ticker HAVING count(*) >= 30), "
    "f2 AS (SELECT e.ticker, coalesce(f.n, 0) AS n, f.* EXCLUDE (ticker, n), "
    "CASE WHEN coalesce(f.n, 0) >= 3 AND f.v > 0 THEN -f.m / 2.0 * (ln(2 * pi() * f.v) + 1) END AS ll "
    "FROM elig e LEFT JOIN fit f ON e.ticker = f.ticker), "
    "models AS (SELECT ticker, CASE WHEN n >= 3 THEN 'ok' ELSE 'insufficient_data' END AS status, "
    "CAST(n AS INT) AS n_obs, 0 AS p, 1 AS d, 0 AS q, "
    "CASE WHEN n >= 3 THEN drift END AS drift, CASE WHEN n >= 3 THEN sqrt(sd * sd / m) END AS drift_se, "
    "CASE WHEN n >= 3 THEN sd * sd END AS sigma2, ll AS loglik, -2 * ll + 4 AS aic, "
    "CASE WHEN m > 3 THEN -2 * ll + 4 + 12.0 / (m - 3) END AS aicc, -2 * ll + 2 * ln(m) AS bic, "
    "last_price, last_date FROM f2)"
)

FIT_ARIMA_DRIFT_SQL = FIT_ARIMA_DRIFT_CTE + " SELECT * FROM models"

MODEL_SUMMARY_DRIFT_SQL = (
    FIT_ARIMA_DRIFT_CTE
    + f" SELECT ticker, 'drift' AS term, '{DRIFT_MODEL_LABEL}' AS model, drift AS estimate, "
    "drift_se AS std_error, sigma2, loglik, aic, aicc, bic FROM models WHERE status = 'ok'"
)

FORECAST_MEAN_MODEL_SQL = (
    DRIFT_FIT_CTE
    + ", mf AS (SELECT ticker, count(*) AS n, avg(price) AS mean, stddev_samp(price) AS sd, "
    "arg_max(price, t) AS last_price, max(date) AS last_date FROM series GROUP BY ticker HAVING count(*) >= 2), "
    "steps AS (SELECT ticker, CAST(k AS INT) AS step, last_date + CAST(k AS INT) AS date, mean AS predicted, sd AS se, last_price "
    "FROM (SELECT *, unnest(generate_series(1, 30)) AS k FROM mf)) "
    f"SELECT ticker, step, date, predicted, {_bounds_sql('se')}, last_price FROM steps"
)

FIT_AR1_CSS_SQL = (
    DRIFT_FIT_CTE
    + ", p AS (SELECT ticker, price AS y, lag(price) OVER (PARTITION BY ticker ORDER BY t) AS x FROM series), "
    "a AS (SELECT ticker, count(*) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS c, "
    "regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM p GROUP BY ticker) "
    "SELECT ticker, CAST(n - 1 AS INT) AS n_pairs, CASE WHEN n >= 4 AND sxx > 0 THEN b END AS phi, "
    "CASE WHEN n >= 4 AND sxx > 0 THEN c END AS intercept, "
    "CASE WHEN n >= 4 AND sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0) / (n - 3) END AS sigma2 FROM a"
)

TRAINING_ACCURACY_DRIFT_SQL = (
    DRIFT_FIT_CTE
    + ", e1 AS (SELECT d.ticker, d.t, d.price, d.d - f.drift AS e, "
    "lag(d.price, 7) OVER (PARTITION BY d.ticker ORDER BY d.t) AS lag7 FROM diffs d JOIN fit f USING (ticker) WHERE f.n >= 3), "
    "e2 AS (SELECT *, e - avg(e) OVER (PARTITION BY ticker) AS c FROM e1), "
    "e3 AS (SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY t) AS c_prev FROM e2) "
    "SELECT ticker, avg(e) AS me, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, "
    "avg(CASE WHEN price <> 0 AND e IS NOT NULL THEN 100 * e / price END) AS mpe, "
    "avg(abs(CASE WHEN price <> 0 AND e IS NOT NULL THEN 100 * e / price END)) AS mape, "
    "CASE WHEN avg(abs(price - lag7)) > 0 THEN avg(abs(e)) / avg(abs(price - lag7)) END AS mase, "
    "CASE WHEN sum(c * c) > 0 THEN sum(c * c_prev) / sum(c * c) END AS acf1 FROM e3 GROUP BY ticker"
)

HOLDOUT_ACCURACY_DRIFT_SQL = (
    DRIFT_FIT_CTE
    + ", sn AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n_all FROM series), "
    "tr AS (SELECT *, price - lag(price) OVER (PARTITION BY ticker ORDER BY t) AS d FROM sn WHERE n_all >= 33 AND t <= n_all - 30), "
    "tf AS (SELECT ticker, count(*) AS n, arg_max(price, t) AS last_price, avg(d) AS drift, stddev_samp(d) AS sd FROM tr GROUP BY ticker), "
    "te AS (SELECT ticker, t - (n_all - 30) AS k, price AS a FROM sn WHERE n_all >= 33 AND t > n_all - 30), "
    "sc AS (SELECT te.ticker, tf.n, te.a, te.a - (last_price + k * drift) AS err, "
    f"abs(te.a - (last_price + k * drift)) <= {Z95} * sd * sqrt(k) AS inside FROM te JOIN tf USING (ticker)) "
    "SELECT ticker, CAST(max(n) AS INT) AS n_train, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, "
    "avg(CASE WHEN a <> 0 THEN 100 * abs(err) / abs(a) END) AS mape, avg(CAST(inside AS DOUBLE)) AS coverage_95 "
    "FROM sc GROUP BY ticker"
)
