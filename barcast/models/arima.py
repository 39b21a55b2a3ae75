"""Seasonal ARIMA as Spark jobs over many series.

All series are fitted together in three passes of windows and aggregates:

1. the seasonal strength of each series decides on a seasonal difference;
2. sums of products of lagged values give a unit-root test, which decides on
   ordinary differences, and a long autoregression, which estimates the
   innovations;
3. sums of products of lagged differences and innovations give every
   candidate order by least squares, and AICc chooses among them.

Python only solves the small systems, for a batch of series at a time.  The
same estimator serves all lengths.  Seasonal terms are added to the ordinary
ones rather than multiplied with them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barcast.models.lagged_sums import corrected_aic, product_sums, regress, stable
from barcast.schema import Z80, Z95
from barcast.sources.tables import stored

#: Largest ordinary and seasonal orders, and most terms of an automatically chosen model.
MAX_ORDER, MAX_SEASONAL_ORDER, MAX_TERMS = 5, 1, 5
#: Longest autoregression that estimates the innovations.
INNOVATION_LAGS = 8
#: Seasonal strength above which the seasonal difference is taken.
SEASONAL_STRENGTH = 0.64
#: 5 % point of the Dickey-Fuller t statistic with a constant; a series below it has no unit root.
UNIT_ROOT_5_PERCENT = -2.86
#: Penalties of a given order's coefficients, tried in turn until the model is stable.
PENALTIES = [0.0, *(10.0**x for x in range(-4, 5))]

_DECISIONS = "n int, seasonal_strength double, sd int, level double, unit_root_stat double, d int, innovation_weights array<double>"
_MODEL = (
    "status string, n_obs int, n_synthetic int, period int, p int, d int, q int, sp int, sd int, sq int, constant boolean, model string, "
    "coefs array<struct<term:string,estimate:double,std_error:double>>, sigma2 double, loglik double, aic double, aicc double, bic double, "
    "last_price double, last_date date, level double, weights array<double>, recent_prices array<double>, recent_innovations array<double>, innovation_weights array<double>"
)
_FORECAST = "step int, date date, predicted double, lower_80 double, upper_80 double, lower_95 double, upper_95 double, last_price double"


def _keyed(frame: DataFrame, keys: list[str], ddl: str) -> StructType:
    return StructType([StructField(k, frame.schema[k].dataType) for k in keys] + StructType.fromDDL(ddl).fields)


def seasonal_strength(series: DataFrame, period: int, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """``keys, n, level, seasonal_strength``: the share of variance around a moving average that the season explains.

    0 without a season or with fewer than three of them.  ``level`` is the lowest price.
    """
    keys = list(keys)
    half = period // 2
    order = Window.partitionBy(*keys).orderBy("t")
    trend = (F.avg("price").over(order.rowsBetween(-half, period - half - 1)) + F.avg("price").over(order.rowsBetween(half - period + 1, half))) / 2
    full = (F.col("t") > half) & F.lead("t", half).over(order).isNotNull() if half else F.lit(True)
    rest = series.select(*keys, "price", (F.col("t") % period).alias("phase"), F.when(full, F.col("price") - trend).alias("rest"))
    r = F.col("rest")
    phases = rest.groupBy(*keys, "phase").agg(
        F.count("*").alias("n"), F.min("price").alias("level"), F.count(r).alias("m"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")
    )
    sums = phases.groupBy(*keys).agg(
        F.sum("n").cast("int").alias("n"), F.min("level").alias("level"), F.sum("m").alias("m"),
        F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("m")).alias("within"),
        (F.sum("ss") - F.sum("s") * F.sum("s") / F.sum("m")).alias("total"),
    )
    strength = 1 - (F.col("within") / (F.col("m") - period)) / (F.col("total") / (F.col("m") - 1))
    usable = (F.lit(period) > 1) & (F.col("n") >= 3 * period) & (F.col("m") > period) & (F.col("total") > 0)
    return sums.select(*keys, "n", "level", F.when(usable, F.greatest(strength, F.lit(0.0))).otherwise(0.0).alias("seasonal_strength"))


def _lag(name: str, k: int, keys: list[str]) -> Column:
    return F.lag(name, k).over(Window.partitionBy(*keys).orderBy("t")) if k else F.col(name)


def _innovation_lags(period: int) -> list[int]:
    return [*range(1, INNOVATION_LAGS + 1), *([period] if period > INNOVATION_LAGS else [])]


def _deseasonalised(series: DataFrame, decisions: DataFrame, period: int, keys: list[str]) -> DataFrame:
    """The series beside their decisions, with ``x``, the price after the seasonal difference, and its lags."""
    joined = series.join(decisions, keys)
    x = F.when(F.col("sd") == 1, F.col("price") - _lag("price", period, keys)).otherwise(F.col("price") - F.col("level"))
    joined = joined.withColumn("x", x)
    return joined.withColumns({f"x{k}": _lag("x", k, keys) for k in _innovation_lags(period)})


def _decide(gram: np.ndarray, n_lags: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit-root statistic, ordinary differences and innovation weights from sums over ``1, x, lags of x``."""
    n, terms = gram[:, 0, 0], gram.shape[1] - 2
    differences = np.zeros(len(gram), dtype=np.int32)
    first = np.full(len(gram), np.nan)
    for d in (0, 1):
        # Rows: the constant, the next difference, the present level, and two more lagged differences.
        rows = np.zeros((5, gram.shape[1]))
        rows[0, 0] = 1
        for row, (lag, order) in enumerate([(0, d + 1), (1, d), (1, d + 1), (2, d + 1)], start=1):
            for j, c in enumerate([[1], [1, -1], [1, -2, 1]][order]):
                rows[row, 1 + lag + j] = c
        own = rows @ gram @ rows.T
        slope, rss, inverse = regress(own, 1, [0, 2, 3, 4])
        spare = np.maximum(n - 4, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            statistic = slope[:, 1] / np.sqrt(rss / spare * inverse[:, 1, 1])
        first = np.where(d == 0, statistic, first)
        varies = own[:, 1, 1] > 1e-18 * (1 + gram[:, 1, 1])
        differences += ((differences == d) & (n > 4) & varies & ~(statistic < UNIT_ROOT_5_PERCENT)).astype(np.int32)
    best, weights = np.full(len(gram), np.inf), np.zeros((len(gram), terms + 1))
    for order in range(terms + 1):
        used = [0, *range(2, 2 + order)]
        found, rss, _ = regress(gram, 1, used)
        score = corrected_aic(rss, 1e-14 * (1 + gram[:, 1, 1]), n, len(used))
        better = score < best
        best[better] = score[better]
        weights[better] = np.pad(found, ((0, 0), (0, terms - order)))[better]
    return first, differences, weights


def choose_differencing(series: DataFrame, period: int = 7, keys: Iterable[str] = ("ticker",), given: tuple[int, int] | None = None) -> DataFrame:
    """How each series is differenced: ``keys, n, seasonal_strength, sd, level, unit_root_stat, d, innovation_weights``.

    ``sd`` is 1 for a strong season and ``d`` counts the differences until a
    Dickey-Fuller test finds no unit root, two at most; ``given`` sets both.
    """
    keys = list(keys)
    profile = seasonal_strength(series, period, keys)
    strong = F.lit(given[1]) if given else (F.col("seasonal_strength") > SEASONAL_STRENGTH).cast("int")
    lags = _innovation_lags(period)
    rows = _deseasonalised(series, profile.withColumn("sd", strong), period, keys)
    values = [F.lit(1.0), F.col("x"), *(F.col(f"x{k}") for k in lags)]
    valid = F.col(f"x{min(INNOVATION_LAGS, 4)}").isNotNull()
    sums = product_sums(rows, values, valid, [*keys, "n", "seasonal_strength", "sd", "level"])
    schema = _keyed(series, keys, _DECISIONS)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gram = np.array(batch.column("sums").to_pylist())
                statistic, d, weights = _decide(gram, len(lags))
                d = np.full(len(gram), given[0], dtype=np.int32) if given else d
                columns = [*batch.drop_columns("sums").columns, pa.array(statistic, mask=~np.isfinite(statistic)), pa.array(d), pa.array(weights.tolist())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return sums.mapInArrow(decide, schema)


def _regressors(series: DataFrame, decisions: DataFrame, period: int, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """The series with the differenced value ``w``, the ``innovation`` and the lags of both that a model may use.

    The names of the lags come in the order of a model's weights after the constant.
    """
    rows = _deseasonalised(series, decisions, period, keys)
    expected = F.element_at("innovation_weights", 1)
    for i, k in enumerate(_innovation_lags(period)):
        expected = expected + F.element_at("innovation_weights", i + 2) * F.coalesce(f"x{k}", F.lit(0.0))
    w = F.when(F.col("d") == 0, F.col("x")).when(F.col("d") == 1, F.col("x") - F.col("x1")).otherwise(F.col("x") - 2 * F.col("x1") + F.col("x2"))
    early = F.col("x1").isNull()
    rows = rows.withColumns({"w": w, "innovation": F.when(~early, F.col("x") - expected)})
    lags = [*range(1, MAX_ORDER + 1), *([period] if period > 1 else [])]
    own, shocks = {f"w{k}": _lag("w", k, keys) for k in lags}, {f"e{k}": F.coalesce(_lag("innovation", k, keys), F.lit(0.0)) for k in lags}
    return rows.drop(*(f"x{k}" for k in _innovation_lags(period))).withColumns(own | shocks), [*own, *shocks]


def _orders(period: int, order: tuple[int, int, int] | None, seasonal: tuple[int, int, int], constant: bool | None) -> list[tuple[int, int, int, int, bool]]:
    """The candidates ``p, q, sp, sq, constant``, fewest terms first."""
    if order is not None:
        if max(order[0], order[2]) > MAX_ORDER or max(seasonal) > MAX_SEASONAL_ORDER or order[1] > 2 or (max(seasonal) and period < 2):
            raise ValueError(f"orders go up to ({MAX_ORDER},2,{MAX_ORDER})({MAX_SEASONAL_ORDER},1,{MAX_SEASONAL_ORDER}), seasonal ones with a period above 1")
        with_constant = order[1] + seasonal[1] <= 1 if constant is None else constant
        return [(order[0], order[2], seasonal[0], seasonal[2], with_constant)]
    ordinary = range(min(MAX_ORDER, period - 1 if period > 1 else MAX_ORDER) + 1)
    season = range(MAX_SEASONAL_ORDER + 1 if period > 1 else 1)
    every = [(p, q, sp, sq, c) for p in ordinary for q in ordinary for sp in season for sq in season for c in ((True, False) if constant is None else (constant,)) if p + q + sp + sq <= MAX_TERMS]
    return sorted(every, key=lambda x: sum(x))


def _terms(candidate: tuple[int, int, int, int, bool], period: int) -> list[int]:
    """Positions of a candidate's terms among ``1, lags of w, lags of the innovation``."""
    p, q, sp, sq, constant = candidate
    seasonal = MAX_ORDER + (period > 1)
    return [*([0] if constant else []), *range(1, p + 1), *([seasonal] if sp else []), *range(seasonal + 1, seasonal + q + 1), *([2 * seasonal] if sq else [])]


def _polynomial(weights: np.ndarray, period: int) -> np.ndarray:
    """Weights of lags ``1..MAX_ORDER`` and the season spread over all lags up to the season."""
    out = np.zeros((len(weights), max(MAX_ORDER, period)))
    out[:, :MAX_ORDER] = weights[:, :MAX_ORDER]
    if period > 1:
        out[:, period - 1] += weights[:, MAX_ORDER]
    return out


def _select(gram: np.ndarray, d: np.ndarray, seasonal: np.ndarray, period: int, candidates: list[tuple[int, int, int, int, bool]], given: bool) -> dict[str, np.ndarray]:
    """The candidate with the least AICc for each series; ``gram`` holds sums over ``1, lags, w``.

    Unstable candidates are passed over; a ``given`` one is estimated again under
    growing penalties until it is stable.
    """
    n, target = gram[:, 0, 0], gram.shape[1] - 1
    least = 1e-14 * (1 + gram[:, target, target])
    out = {"choice": np.full(len(gram), -1), "aicc": np.full(len(gram), np.inf), "rss": np.zeros(len(gram)), "weights": np.zeros((len(gram), target)), "errors": np.zeros((len(gram), target))}
    half = (target - 1) // 2
    for i, penalty in [(i, x) for i in range(len(candidates)) for x in (PENALTIES if given else PENALTIES[:1])]:
        p, q, sp, sq, constant = candidates[i]
        terms = _terms(candidates[i], period)
        found, rss, inverse = regress(gram, target, terms, penalty)
        score = corrected_aic(rss, least, n, len(terms))
        weights = np.zeros((len(gram), target))
        weights[:, terms] = found
        margin = 1.0 if given else 1.01
        longest = period if sp or sq else 1
        allowed = stable(_polynomial(weights[:, 1 : half + 1], longest), margin) & stable(-_polynomial(weights[:, half + 1 :], longest), margin)
        if not given:
            allowed &= (seasonal | (not sp and not sq)) & ((d <= 1) | (not constant))
        better = allowed & (score < out["aicc"] - 1e-9)
        errors = np.zeros((len(gram), target))
        errors[:, terms] = np.sqrt(np.maximum(np.einsum("bii->bi", inverse), 0) * (rss / np.maximum(n - len(terms), 1))[:, None])
        for name, value in {"choice": np.full(len(gram), i), "aicc": score, "rss": rss, "weights": weights, "errors": errors}.items():
            out[name][better] = value[better]
    return out


def fit_arima(
    series: DataFrame,
    period: int = 1,
    order: tuple[int, int, int] | None = None,
    seasonal_order: tuple[int, int, int] = (0, 0, 0),
    constant: bool | None = None,
    keys: Iterable[str] = ("ticker",),
) -> DataFrame:
    """Selects (or, with ``order``, only estimates) a seasonal ARIMA for each key of ``series`` (``keys..., t, date, price[, is_synthetic]``).

    ``status`` is 'ok', 'insufficient_data' (too few values for any candidate)
    or 'fit_failed' (no stable model).  Information criteria
    are over the rows that all candidates share.  ``weights`` and the recent
    prices and innovations are what :func:`forecast_arima` continues from.
    """
    keys = list(keys)
    synthetic = F.coalesce("is_synthetic", F.lit(False)).cast("int") if "is_synthetic" in series.columns else F.lit(0)
    series = stored(series.select(*keys, "t", "date", "price", synthetic.alias("synthetic")), "series")
    candidates = _orders(period, order, seasonal_order, constant)
    ends = series.groupBy(*keys).agg(F.sum("synthetic").cast("int").alias("n_synthetic"), F.max("date").alias("last_date"))
    decisions = stored(choose_differencing(series, period, keys, (order[1], seasonal_order[1]) if order else None), "differencing")
    rows, lags = _regressors(series, decisions, period, keys)
    values = [F.lit(1.0), *(F.col(c) for c in lags), F.col("w")]
    # Rows count from where every autoregressive lag that some candidate uses exists.
    ordinary = max(c[0] for c in candidates)
    valid = F.col(f"w{ordinary}" if ordinary else "w").isNotNull()
    if any(c[2] for c in candidates):
        valid = valid & (F.col(f"w{period}").isNotNull() | (F.col("n") < 3 * period))
    last = rows.where(F.col("t") > F.col("n") - (2 * period + MAX_ORDER + 2)).select(*keys, F.struct("t", "price", F.coalesce("innovation", F.lit(0.0)).alias("innovation")).alias("row"))
    recent = last.groupBy(*keys).agg(F.sort_array(F.collect_list("row")).alias("recent"))
    recent = recent.select(*keys, F.col("recent.price").alias("recent_prices"), F.col("recent.innovation").alias("recent_innovations"))
    sums = product_sums(rows, values, valid, keys).join(recent, keys).join(decisions, keys).join(ends, keys)
    schema = _keyed(series, keys, _MODEL)
    labels = ["constant", *(f"ar{i}" for i in range(1, MAX_ORDER + 1)), *(["sar1"] if period > 1 else []), *(f"ma{i}" for i in range(1, MAX_ORDER + 1)), *(["sma1"] if period > 1 else [])]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = np.array(batch.column("sums").to_pylist())
            n_obs, d, sd = (batch.column(c).to_numpy() for c in ("n", "d", "sd"))
            best = _select(gram, d + sd, n_obs >= 3 * period, period, candidates, order is not None)
            n, found = gram[:, 0, 0], best["choice"] >= 0
            chosen = [candidates[c] if c >= 0 else None for c in best["choice"]]
            terms = [_terms(c, period) if c else [] for c in chosen]
            k = np.array([len(t) + 1 for t in terms])
            with np.errstate(divide="ignore", invalid="ignore"):
                exact = best["rss"] <= 1e-14 * (1 + gram[:, -1, -1])
                sigma2 = np.where(exact, 0, best["rss"] / np.maximum(n - k + 1, 1))
                loglik = np.where(exact, np.nan, -n / 2 * (np.log(2 * np.pi * best["rss"] / n) + 1))
            enough = n > max(len(_terms(c, period)) for c in candidates) + 2 if order else np.zeros(len(n), dtype=bool)

            def real(x: np.ndarray) -> pa.Array:
                return pa.array(np.where(np.isfinite(x), x, 0), mask=~(np.isfinite(x) & found))

            def whole(part: int) -> pa.Array:
                return pa.array([int(c[part]) if c else None for c in chosen], pa.int32())

            def term(t: int, differences: int) -> str:
                """The name of a term; a constant in differences once taken is the series' drift."""
                return "drift" if t == 0 and differences == 1 else labels[t]

            def label(c: tuple[int, int, int, int, bool] | None, d: int, sd: int) -> str | None:
                season = f"({c[2]},{sd},{c[3]})[{period}]" if c and (c[2] or sd or c[3]) else ""
                return c and f"ARIMA({c[0]},{d},{c[1]}){season}" + (" with constant" if c[4] else "")

            own = dict(zip(batch.schema.names, batch.columns))
            own |= {
                "status": pa.array(np.where(found, "ok", np.where(enough, "fit_failed", "insufficient_data"))), "n_obs": own["n"], "period": pa.array(np.full(len(n), period), pa.int32()),
                "p": whole(0), "q": whole(1), "sp": whole(2), "sq": whole(3), "constant": pa.array([c[4] if c else None for c in chosen], pa.bool_()),
                "model": pa.array([label(*x) for x in zip(chosen, d, sd)], pa.string()),
                "coefs": pa.array([[{"term": term(t, times), "estimate": w[t], "std_error": e[t]} for t in own_terms] if c else None for c, own_terms, w, e, times in zip(chosen, terms, best["weights"], best["errors"], d + sd)], schema_of_coefs),
                "sigma2": real(sigma2), "loglik": real(loglik), "aic": real(2 * k - 2 * loglik), "aicc": real(2 * k - 2 * loglik + 2 * k * (k + 1) / np.maximum(n - k - 1, 1)), "bic": real(k * np.log(np.maximum(n, 1)) - 2 * loglik),
                "weights": pa.array([w.tolist() if f else None for w, f in zip(best["weights"], found)], pa.list_(pa.float64())),
                "last_price": pa.array([p[-1] for p in own["recent_prices"].to_pylist()]),
            }
            yield pa.RecordBatch.from_arrays([own[name] for name in schema.names], schema.names)

    schema_of_coefs = pa.list_(pa.struct([("term", pa.string()), ("estimate", pa.float64()), ("std_error", pa.float64())]))
    return stored(sums.mapInArrow(solve, schema), "models")


def _continued(prices: np.ndarray, innovations: np.ndarray, constant: np.ndarray, ar: np.ndarray, ma: np.ndarray, horizon: int) -> np.ndarray:
    """``horizon`` further values of each series; the last columns of the given arrays are the latest values."""
    for _ in range(horizon):
        following = constant + np.einsum("bi,bi->b", ar, prices[:, : -ar.shape[1] - 1 : -1]) + np.einsum("bi,bi->b", ma, innovations[:, : -ma.shape[1] - 1 : -1])
        prices = np.concatenate([prices, following[:, None]], axis=1)
        innovations = np.concatenate([innovations, np.zeros((len(prices), 1))], axis=1)
    return prices[:, -horizon:]


def forecast_arima(models: DataFrame, horizon: int = 30, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """Mean and 80 % and 95 % bounds for steps ``1..horizon`` of every 'ok' model.

    Steps are dated by calendar day from the day after ``last_date``.  Bounds are
    Gaussian, ignore parameter uncertainty and are not clipped at zero.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    keys = list(keys)
    facts = ["period", "d", "sd", "level", "sigma2", "weights", "recent_prices", "recent_innovations"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            period = int(batch.column("period")[0].as_py())
            d, sd, level, sigma2 = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("d", "sd", "level", "sigma2"))
            weights = np.array(batch.column("weights").to_pylist())
            half = (weights.shape[1] - 1) // 2
            ar, ma = _polynomial(weights[:, 1 : half + 1], period), _polynomial(weights[:, half + 1 :], period)
            # The polynomial of prices: that of the differenced values times every difference taken.
            full = np.concatenate([np.ones((len(ar), 1)), -ar, np.zeros((len(ar), period + 2))], axis=1)
            for times, lag in ((d >= 1, 1), (d >= 2, 1), (sd >= 1, period)):
                full[:, lag:] -= times[:, None] * full[:, :-lag].copy()
            length = full.shape[1] + 1

            def aligned(name: str, shift: np.ndarray) -> np.ndarray:
                out = np.zeros((len(ar), length))
                for row, values in enumerate(batch.column(name).to_pylist()):
                    values = values[-length:]
                    out[row, length - len(values) :] = values - shift[row]
                return out

            mean = _continued(aligned("recent_prices", level), aligned("recent_innovations", np.zeros(len(ar))), weights[:, 0], -full[:, 1:], ma, horizon) + level[:, None]
            shock = np.zeros((len(ar), length))
            shock[:, -1] = 1
            effects = np.concatenate([np.ones((len(ar), 1)), _continued(shock, shock, np.zeros(len(ar)), -full[:, 1:], ma, horizon)[:, :-1]], axis=1)
            spread = np.sqrt(sigma2[:, None] * (effects**2).cumsum(axis=1))
            lists = [pa.array(x.tolist(), pa.list_(pa.float64())) for x in (mean, spread)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), batch.column("last_date"), batch.column("last_price"), *lists], [*keys, "last_date", "last_price", "mean", "spread"])

    ok = models.where("status = 'ok'").select(*keys, "last_date", "last_price", *facts)
    paths = ok.mapInArrow(run, _keyed(models, keys, "last_date date, last_price double, mean array<double>, spread array<double>"))
    steps = paths.select("*", F.posexplode(F.arrays_zip("mean", "spread")).alias("i", "at"))
    mean, spread = F.col("at.mean"), F.col("at.spread")
    bounds = [(mean + sign * z * spread).alias(f"{side}_{share}") for share, z in ((80, Z80), (95, Z95)) for side, sign in (("lower", -1), ("upper", 1))]
    return steps.select(*keys, (F.col("i") + 1).alias("step"), F.date_add("last_date", F.col("i") + 1).alias("date"), mean.alias("predicted"), *bounds, "last_price")


def model_summary(models: DataFrame, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """One row per key and coefficient: order, estimate, standard error and
    fit statistics."""
    keys = list(keys)
    return models.where(F.col("status") == "ok").select(
        *keys, "model", "sigma2", "loglik", "aic", "aicc", "bic", F.inline_outer("coefs")
    ).select(*keys, "term", "model", "estimate", "std_error", "sigma2", "loglik", "aic", "aicc", "bic")


def training_accuracy(series: DataFrame, models: DataFrame, period: int, keys: Iterable[str] = ("ticker",)) -> DataFrame:
    """In-sample error measures of the ``models`` fitted to ``series`` with ``period``.

    ME, RMSE, MAE, MPE, MAPE, MASE (scaled by the mean absolute naive error at
    lag ``period``) and lag-1 autocorrelation of the one-step errors, all from
    windows and aggregates.
    """
    keys = list(keys)
    fits = models.where("status = 'ok'").select(*keys, F.col("n_obs").alias("n"), "sd", "level", "d", "innovation_weights", "weights")
    rows, lags = _regressors(series.select(*keys, "t", "price"), fits, period, keys)
    expected = F.element_at("weights", 1)
    for i, name in enumerate(lags):
        used = F.element_at("weights", i + 2)
        expected = expected + F.when(used == 0, 0.0).otherwise(used * F.col(name))
    rows = rows.withColumn("e", F.col("w") - expected).withColumns({"before": _lag("e", 1, keys), "naive": F.col("price") - _lag("price", period, keys)})
    e, before, ratio = F.col("e"), F.col("before"), F.when(F.col("price") != 0, 100 * F.col("e") / F.col("price"))
    sums = rows.groupBy(*keys).agg(
        F.avg(e).alias("me"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.avg(ratio).alias("mpe"), F.avg(F.abs(ratio)).alias("mape"), F.avg(F.abs("naive")).alias("scale"),
        F.var_pop(e).alias("variance"), F.count(e).alias("m"), F.sum(e * before).alias("cross"), F.sum(F.when(before.isNotNull(), e + before)).alias("ends"), F.count(before).alias("pairs"),
    )
    covariance = F.col("cross") - F.col("me") * F.col("ends") + F.col("pairs") * F.col("me") * F.col("me")
    return sums.select(
        *keys, "me", "rmse", "mae", "mpe", "mape", F.when(F.col("scale") > 0, F.col("mae") / F.col("scale")).alias("mase"),
        F.when(F.col("variance") > 1e-18, covariance / (F.col("variance") * F.col("m"))).alias("acf1"),
    )
