"""Per-series model fits, backtests and forecasts as grouped pandas functions.

Rows of a series are expanded over the (bounded, validated) list of candidate models and
grouped by ``(*keys, config_name)``: every series-model pair is one task holding a few
hundred weekly rows, so work spreads over all executors whatever the skew of the sales
underneath. Inside a task NumPy fits each fold (see :mod:`tidecast.operators.kernels`).
"""

from __future__ import annotations

import datetime as dt
import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import broadcast_if_small, days_since_epoch
from tidecast.operators import kernels as K
from tidecast.operators.folds import HORIZON, MAX_SPLITS, MIN_TRAIN, STEP

EPOCH = dt.date(1970, 1, 1)


def _to_date(days: int) -> dt.date:
    return EPOCH + dt.timedelta(days=int(days))


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def model_input(masked: DataFrame, keys: Sequence[str], weekly_events: DataFrame | None,
                value_col: str = "y") -> DataFrame:
    """Series rows with their event names and day number, ready for grouped fits."""
    x = masked.select(*keys, "week_end", F.col(value_col).cast("double").alias("y"))
    if weekly_events is not None:
        x = x.join(broadcast_if_small(weekly_events), "week_end", "left")
    else:
        x = x.withColumn("events", F.lit(None).cast("array<string>"))
    return x.withColumn("day", days_since_epoch(F.col("week_end")))


def expand_models(rows: DataFrame, spec_rows: Sequence[dict]) -> DataFrame:
    """Copy each series row once per candidate model (a bounded literal list)."""
    names = F.array(*[F.lit(s["config_name"]) for s in spec_rows])
    return rows.withColumn("config_name", F.explode(names))


def changepoint_signature(spec: dict) -> str:
    cp = spec.get("changepoints")
    return "none" if not cp else repr(sorted(cp.items()))


def task_groups(spec_rows: Sequence[dict]) -> dict[str, list[dict]]:
    """Models grouped by changepoint settings: models sharing them share one changepoint
    search per series and fold, so they run in one task."""
    groups: dict[str, list[dict]] = {}
    for s in spec_rows:
        groups.setdefault(changepoint_signature(s), []).append(s)
    return {f"task{i}": specs for i, (_, specs) in enumerate(sorted(groups.items()))}


def expand_tasks(rows: DataFrame, groups: dict[str, list[dict]]) -> DataFrame:
    return rows.withColumn("task", F.explode(F.array(*[F.lit(k) for k in groups])))


def spread(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Hash-partition fit tasks explicitly. Fit input is small in bytes but heavy in CPU;
    an explicit partition count keeps adaptive execution from coalescing all tasks into
    a few partitions, and the grouped function reuses this partitioning (no second
    shuffle). Four partitions per core keep the last wave of uneven fit tasks short."""
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(n, *cols)


# ---------------------------------------------------------------- design per spec

class Design:
    """Terms of one spec on one series: base terms, events, hinges, seasonal blocks, lag."""

    def __init__(self, spec: dict, days: np.ndarray, events, first_day: int,
                 yearly_order: int | None = None, lag_values: np.ndarray | None = None,
                 cache: dict | None = None):
        self.spec = spec
        self.cache = {} if cache is None else cache
        self.days = days
        self.events = events
        self.first_day = first_day
        self.yearly_order = spec["yearly_order"] if yearly_order is None else yearly_order
        self.lag_values = lag_values

    def matrix(self, train: np.ndarray, changepoints=(), n_segments: int = 0):
        spec, days = self.spec, self.days
        t = (days - self.first_day) / K.DAYS_PER_YEAR
        cols = [np.ones((len(days), 1)), t[:, None]]
        names = ["intercept", "t"]
        for order, period, prefix in ((self.yearly_order, K.DAYS_PER_YEAR, ""),
                                      (spec.get("quarterly_order") or 0, K.DAYS_PER_YEAR / 4, "q"),
                                      (spec.get("monthly_order") or 0, K.DAYS_PER_YEAR / 12, "m")):
            memo = ("fourier", order, period)
            if memo not in self.cache:
                self.cache[memo] = K.fourier_block(days, order, period)
            block, bnames = self.cache[memo]
            cols.append(block)
            names += [prefix + n for n in bnames]
        if spec.get("use_events"):
            seen = sorted({e for i in np.where(train)[0] for e in (self.events[i] or [])})
            cols.append(K.event_block(self.events, seen))
            names += seen
        if len(changepoints):
            tc = (np.asarray(changepoints) - self.first_day) / K.DAYS_PER_YEAR
            cols.append(K.hinge_block(t, tc))
            names += [f"cp_{_to_date(c).isoformat()}" for c in changepoints]
        cp = spec.get("changepoints")
        if cp and cp.get("change_days") and n_segments > 0:
            seg_days = np.minimum(days, self.first_day + n_segments * cp["change_days"] - 1)
            block, bnames = K.segment_block(days, self.first_day, cp["change_days"],
                                            cp.get("yearly_order") or 15, n_segments)
            seg = np.floor((seg_days - self.first_day) / cp["change_days"]).astype(int)
            base, _ = K.fourier_block(days, cp.get("yearly_order") or 15)
            width = base.shape[1]
            block = np.zeros((len(days), width * n_segments))
            for s in range(n_segments):
                block[seg == s, s * width:(s + 1) * width] = base[seg == s]
            cols.append(block)
            names += bnames
        if spec.get("lag_orders"):
            cols.append(self.lag_values[:, None])
            names.append("lag_mean")
        return np.hstack(cols), names


def _solve(algorithm: str, X: np.ndarray, y: np.ndarray):
    """(coef, status, alpha, deviance) of one fit on training rows."""
    n = len(y)
    if n == 0:
        return None, "too_few", None, None
    if algorithm == "ols":
        coef = K.ols(X, y)
        return coef, ("too_few" if n < X.shape[1] else "ok"), None, None
    if algorithm == "ridge":
        if n < 3:
            return None, "too_few", None, None
        coef, alpha = K.ridge(X, y)
        return coef, "ok", alpha, None
    if algorithm == "gamma_glm":
        coef, dev, status = K.gamma_glm(X, y)
        return coef, status, None, dev
    raise ValueError(f"unknown algorithm {algorithm}")


def _link(algorithm: str, eta: np.ndarray) -> np.ndarray:
    if algorithm == "gamma_glm":
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(eta > 0, 1.0 / eta, np.nan)
    return eta


def fit_span(spec: dict, days: np.ndarray, y: np.ndarray, events, first_day: int,
             n_train: int, yearly_order: int | None = None, detect: bool = True,
             found: dict | None = None):
    """Fit ``spec`` on the first ``n_train`` rows; returns a dict with the design, kept
    columns, coefficients and status. ``found`` is a per-task cache (one series, so one
    ``days``): changepoint searches by settings and training length, for models that
    share them, and seasonal blocks, which every fold and model reuses."""
    orders = spec.get("lag_orders")
    lag_vals = K.lag_means(np.where(np.arange(len(y)) < n_train, y, np.nan), orders) \
        if orders else None
    design = Design(spec, days, events, first_day, yearly_order, lag_vals, found)
    train = np.zeros(len(days), dtype=bool)
    train[:n_train] = True
    usable = train & ~np.isnan(y)
    if orders:
        usable &= ~np.isnan(lag_vals)
    cps = np.array([], dtype=int)
    cp = spec.get("changepoints")
    n_seg = 0
    if cp and detect and usable.any():
        last_day = int(days[n_train - 1])
        memo = (changepoint_signature(spec), n_train, bool(orders))
        if found is not None and memo in found:
            cps = found[memo]
        else:
            ytr = np.where(usable, y, np.nan)[:n_train]
            cps = K.detect_changepoints(days[:n_train], ytr, first_day, last_day,
                                        cp["strength"], cp["every_days"], cp["end_gap_days"],
                                        cp.get("yearly_order") or 15, cp.get("change_days"))
            if found is not None:
                found[memo] = cps
        if cp.get("change_days"):
            n_seg = int((last_day - first_day) // cp["change_days"]) + 1
    X, names = design.matrix(train, cps, n_seg)
    keep = K.keep_varying(X, names, usable)
    Xk = X[:, keep]
    coef, status, alpha, dev = _solve(spec["algorithm"], Xk[usable], y[usable])
    return dict(design=design, X=X, names=names, keep=keep, coef=coef, status=status,
                alpha=alpha, deviance=dev, n_train=int(usable.sum()), changepoints=cps,
                lag_values=lag_vals, usable=usable)


def predict_span(fit: dict, spec: dict, y: np.ndarray, start: int, steps: int) -> np.ndarray:
    """Forecasts for rows start..start+steps-1; lagged models feed forecasts back."""
    out = np.full(steps, np.nan)
    if fit["coef"] is None:
        return out
    X = fit["X"][:, fit["keep"]]
    names = [fit["names"][j] for j in fit["keep"]]
    orders = spec.get("lag_orders")
    if not orders:
        rows = np.arange(start, min(start + steps, len(X)))
        out[: len(rows)] = _link(spec["algorithm"], X[rows] @ fit["coef"])
        return out
    history = list(y[:start])
    observed = [v for v in history if not math.isnan(v)]
    last_obs = observed[-1] if observed else float("nan")
    lag_j = names.index("lag_mean") if "lag_mean" in names else None
    for s in range(steps):
        row = start + s
        if row >= len(X):
            break
        x = X[row].copy()
        if lag_j is not None:
            lm = K.lag_mean(history, orders)
            x[lag_j] = last_obs if math.isnan(lm) else lm
        f = float(_link(spec["algorithm"], np.array([x @ fit["coef"]]))[0])
        out[s] = f
        history.append(f)
    return out


# ---------------------------------------------------------------- grouped tasks

def _sorted_group(pdf: pd.DataFrame):
    pdf = pdf.sort_values("day").reset_index(drop=True)
    days = pdf["day"].to_numpy(dtype=np.int64)
    y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
    events = [list(e) if e is not None else [] for e in pdf["events"]]
    return pdf, days, y, events


def backtest_schema(key_fields) -> T.StructType:
    return T.StructType(list(key_fields) + [
        T.StructField("config_name", T.StringType()),
        T.StructField("split_num", T.IntegerType()),
        T.StructField("train_end_date", T.DateType()),
        T.StructField("forecast_step", T.IntegerType()),
        T.StructField("ts", T.DateType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_changepoints", T.IntegerType()),
    ])


def backtest(rows: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict],
             horizon: int = HORIZON, step: int = STEP, min_train: int = MIN_TRAIN,
             max_splits: int = MAX_SPLITS) -> DataFrame:
    """Rolling-origin backtest of every model on every series.

    ``rows`` comes from :func:`model_input` (masked values on a regular grid). Each fold is
    fitted on its own training rows only (changepoints, standardisation, penalty and lags
    included) and forecasts its test weeks, floored at the spec's lower bound."""
    keys = list(keys)
    groups = task_groups(spec_rows)
    key_fields = [rows.schema[k] for k in keys]
    schema = backtest_schema(key_fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, events = _sorted_group(pdf)
        n = len(pdf)
        n_folds = 0 if n - horizon < min_train else min(max_splits,
                                                        (n - horizon - min_train) // step + 1)
        out = []
        key_vals = [pdf[k].iloc[0] for k in keys]
        found: dict = {}
        for spec in groups[pdf["task"].iloc[0]]:
            lower = spec.get("lower_bound")
            for split in range(n_folds):
                j = n_folds - 1 - split
                n_tr = n - horizon - step * j
                try:
                    fit = fit_span(spec, days, y, events, int(days[0]), n_tr, found=found)
                    fc = predict_span(fit, spec, y, n_tr, horizon)
                    status, ncp = fit["status"], len(fit["changepoints"])
                except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                    fc, status, ncp = np.full(horizon, np.nan), "failed", 0
                if status != "ok":
                    fc = np.full(horizon, np.nan)
                for s in range(horizon):
                    f = fc[s]
                    if lower is not None and not math.isnan(f) and f < lower:
                        f = float(lower)
                    out.append(key_vals + [spec["config_name"], split,
                                           _to_date(days[n_tr - 1]), s + 1,
                                           _to_date(days[n_tr + s]), _nan_to_none(y[n_tr + s]),
                                           _nan_to_none(f), status, ncp])
        return pd.DataFrame(out, columns=schema.fieldNames())

    expanded = spread(expand_tasks(rows, groups), [*keys, "task"])
    return expanded.groupBy(*keys, "task").applyInPandas(run, schema)


def fit_schema(key_fields) -> T.StructType:
    return T.StructType(list(key_fields) + [
        T.StructField("config_name", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("deviance", T.DoubleType()),
        T.StructField("changepoints", T.ArrayType(T.DateType())),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_week", T.DateType()),
        T.StructField("last_week", T.DateType()),
    ])


def fit_models(rows: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict]) -> DataFrame:
    """Fit every model on each series' whole history; one row per series and model."""
    keys = list(keys)
    specs = {s["config_name"]: s for s in spec_rows}
    schema = fit_schema([rows.schema[k] for k in keys])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, events = _sorted_group(pdf)
        spec = specs[pdf["config_name"].iloc[0]]
        fit = fit_span(spec, days, y, events, int(days[0]), len(pdf))
        names = [fit["names"][j] for j in fit["keep"]]
        coef = None if fit["coef"] is None else [float(c) for c in fit["coef"]]
        row = [pdf[k].iloc[0] for k in keys] + [
            spec["config_name"], spec["algorithm"], names if coef is not None else None, coef,
            fit["alpha"], fit["deviance"], [_to_date(c) for c in fit["changepoints"]],
            fit["n_train"], fit["status"], _to_date(days[0]), _to_date(days[-1])]
        return pd.DataFrame([row], columns=schema.fieldNames())

    expanded = spread(expand_models(rows, spec_rows), [*keys, "config_name"])
    return expanded.groupBy(*keys, "config_name").applyInPandas(run, schema)


def refit_forecasts(masked: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict],
                    weekly_events: DataFrame | None, horizon: int = HORIZON) -> DataFrame:
    """Fit each series' chosen model on its whole history and forecast the next weeks.

    ``masked`` names the model of each series in ``config_name``. Future weeks join the series
    as rows without a value before the design is built, so seasons, segments, events,
    changepoints and lags count there just as in a backtest fold. One row per series: the fit's
    ``status`` and an array of forecasts, NULL unless the status is ``ok``."""
    keys = list(keys)
    specs = {s["config_name"]: s for s in spec_rows}
    future = masked.groupBy(*keys, "config_name").agg(F.max("week_end").alias("last_week")).select(
        *keys, "config_name", F.lit(None).cast("double").alias("y"),
        F.explode(F.expr(f"transform(sequence(1, {int(horizon)}), k -> date_add(last_week, 7 * k))"))
        .alias("week_end"))
    rows = masked.select(*keys, "config_name", F.col("y").cast("double").alias("y"), "week_end")
    rows = model_input(rows.unionByName(future), [*keys, "config_name"], weekly_events)
    schema = T.StructType([rows.schema[k] for k in [*keys, "config_name"]] + [
        T.StructField("status", T.StringType()), T.StructField("last_week", T.DateType()),
        T.StructField("forecasts", T.ArrayType(T.DoubleType()))])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, events = _sorted_group(pdf)
        spec, n = specs[pdf["config_name"].iloc[0]], len(pdf) - horizon
        try:
            fit = fit_span(spec, days, y, events, int(days[0]), n)
            status = fit["status"]
            forecasts = predict_span(fit, spec, y, n, horizon) if status == "ok" else None
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            status, forecasts = "failed", None
        values = None if forecasts is None else [_nan_to_none(float(f)) for f in forecasts]
        row = [pdf[k].iloc[0] for k in keys] + [spec["config_name"], status, _to_date(days[n - 1]), values]
        return pd.DataFrame([row], columns=schema.fieldNames())

    return spread(rows, keys).groupBy(*keys, "config_name").applyInPandas(run, schema)


# ---------------------------------------------------------------- forecasts from fits

def _term_value(term, t, day, events) -> F.Column:
    """Value of a named term at a future week (Spark expression)."""
    two_pi = 2.0 * math.pi

    def harmonic(prefix: str, period: float, fn):
        k = F.substring(term, len(prefix) + 4, 10).cast("double")
        return fn(F.lit(two_pi) * k * day / F.lit(period))

    return (F.when(term == "intercept", F.lit(1.0))
            .when(term == "t", t)
            .when(term.rlike("^sin[0-9]+$"), harmonic("", K.DAYS_PER_YEAR, F.sin))
            .when(term.rlike("^cos[0-9]+$"), harmonic("", K.DAYS_PER_YEAR, F.cos))
            .when(term.rlike("^qsin[0-9]+$"), harmonic("q", K.DAYS_PER_YEAR / 4, F.sin))
            .when(term.rlike("^qcos[0-9]+$"), harmonic("q", K.DAYS_PER_YEAR / 4, F.cos))
            .when(term.rlike("^msin[0-9]+$"), harmonic("m", K.DAYS_PER_YEAR / 12, F.sin))
            .when(term.rlike("^mcos[0-9]+$"), harmonic("m", K.DAYS_PER_YEAR / 12, F.cos))
            .when(term.startswith("cp_"), F.greatest(
                t - F.datediff(F.to_date(F.substring(term, 4, 10)), F.col("first_week"))
                / F.lit(K.DAYS_PER_YEAR), F.lit(0.0)))
            .otherwise(F.array_contains(events, term).cast("double")))


def model_direct_forecast(fits: DataFrame, keys: Sequence[str], weekly_events: DataFrame,
                          horizon: int = HORIZON) -> DataFrame:
    """Future weeks from fitted linear-predictor models (no lag terms): ``eta = coef·x``
    with each term evaluated at the future week, then the model's link."""
    ok = fits.filter(F.col("status") == "ok")
    x = ok.withColumn("forecast_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = x.withColumn("ts", F.date_add("last_week", F.col("forecast_step") * 7))
    ev = weekly_events.withColumnRenamed("week_end", "ts")
    x = x.join(broadcast_if_small(ev), "ts", "left")
    x = x.withColumn("events", F.coalesce("events", F.array().cast("array<string>")))
    t = F.datediff("ts", "first_week").cast("double") / F.lit(K.DAYS_PER_YEAR)
    day = days_since_epoch(F.col("ts")).cast("double")
    eta = F.aggregate(F.arrays_zip("terms", "coef"), F.lit(0.0),
                      lambda acc, tc: acc + tc["coef"] * _term_value(tc["terms"], t, day,
                                                                     F.col("events")))
    forecast = F.when(F.col("algorithm") == "gamma_glm",
                      F.when(eta > 0, F.lit(1.0) / eta)).otherwise(eta)
    return x.select(*keys, "config_name", "algorithm",
                    F.col("forecast_step").cast("int").alias("forecast_step"), "ts",
                    forecast.alias("forecast"))


# ---------------------------------------------------------------- lagged straight line

LAG_SPEC = {"config_name": "lagged_line", "algorithm": "ols", "yearly_order": 0,
            "use_events": False, "changepoints": None, "lag_orders": [1, 2, 3, 4],
            "lower_bound": None}


def _lag_fit(pdf: pd.DataFrame, orders):
    pdf, days, y, events = _sorted_group(pdf)
    lag = K.lag_means(y, orders)
    t = (days - days[0]) / K.DAYS_PER_YEAR
    use = ~np.isnan(y) & ~np.isnan(lag)
    if use.sum() < 3:
        return None
    X = np.column_stack([np.ones(len(y)), t, lag])
    coef = K.ols(X[use], y[use])
    resid = y[use] - X[use] @ coef
    return dict(days=days, y=y, t=t, coef=coef, resid=resid)


def _lag_path(fit, orders, horizon, noise=None):
    """Recursive forecasts; ``noise`` (paths x horizon) gives simulated paths instead."""
    y, days, coef = fit["y"], fit["days"], fit["coef"]
    observed = y[~np.isnan(y)]
    last_obs = observed[-1] if len(observed) else np.nan
    paths = 1 if noise is None else noise.shape[0]
    hist = np.tile(y, (paths, 1))
    out = np.zeros((paths, horizon))
    for s in range(horizon):
        t = (days[-1] + 7 * (s + 1) - days[0]) / K.DAYS_PER_YEAR
        lags = np.stack([hist[:, -k] if k <= hist.shape[1] else np.full(paths, np.nan)
                         for k in orders], axis=1)
        cnt = (~np.isnan(lags)).sum(axis=1)
        mean = np.where(cnt > 0, np.nansum(lags, axis=1) / np.maximum(cnt, 1), last_obs)
        value = coef[0] + coef[1] * t + coef[2] * mean
        if noise is not None:
            value = value + noise[:, s]
        out[:, s] = value
        hist = np.column_stack([hist, value])
    return out


def recursive_lag_forecast(rows: DataFrame, keys: Sequence[str],
                           orders: Sequence[int] = (1, 2, 3, 4), horizon: int = HORIZON,
                           coverage: float | None = None, n_paths: int = 20000) -> DataFrame:
    """``y = a + b·t + w·L`` by least squares, then step-by-step forecasts feeding each
    forecast back as a lag. With ``coverage``, bands are quantiles of simulated paths that
    add residuals drawn with replacement (seeded from the series key) at every step."""
    keys = list(keys)
    fields = [rows.schema[k] for k in keys] + [
        T.StructField("forecast_step", T.IntegerType()), T.StructField("ts", T.DateType()),
        T.StructField("forecast", T.DoubleType())]
    if coverage is not None:
        fields += [T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType())]
    schema = T.StructType(fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fit = _lag_fit(pdf, list(orders))
        if fit is None:
            return pd.DataFrame([], columns=schema.fieldNames())
        key_vals = [pdf[k].iloc[0] for k in keys]
        mean_path = _lag_path(fit, list(orders), horizon)[0]
        bands = None
        if coverage is not None:
            seed = zlib.crc32("|".join(str(v) for v in key_vals).encode("utf-8"))
            rng = np.random.default_rng(seed)
            noise = rng.choice(fit["resid"], size=(n_paths, horizon), replace=True)
            paths = _lag_path(fit, list(orders), horizon, noise)
            lo = np.quantile(paths, (1 - coverage) / 2, axis=0)
            hi = np.quantile(paths, (1 + coverage) / 2, axis=0)
            bands = (np.maximum(lo, 0.0), np.maximum(hi, 0.0))
        out = []
        for s in range(horizon):
            row = key_vals + [s + 1, _to_date(fit["days"][-1] + 7 * (s + 1)),
                              float(mean_path[s])]
            if bands is not None:
                row += [float(bands[0][s]), float(bands[1][s])]
            out.append(row)
        return pd.DataFrame(out, columns=schema.fieldNames())

    return spread(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def changepoints_by_fold(rows: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict],
                         horizon: int = HORIZON, step: int = STEP, min_train: int = MIN_TRAIN,
                         max_splits: int = MAX_SPLITS) -> DataFrame:
    """Changepoint dates per series, changepoint preset and fold, searched on each fold's
    training rows only. Presets with equal changepoint settings share one search."""
    keys = list(keys)
    groups = task_groups([s for s in spec_rows if s.get("changepoints")])
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("config_name", T.StringType()),
        T.StructField("split_num", T.IntegerType()),
        T.StructField("train_end_date", T.DateType()),
        T.StructField("changepoints", T.ArrayType(T.DateType())),
        T.StructField("n_changepoints", T.IntegerType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, _ = _sorted_group(pdf)
        n = len(pdf)
        n_folds = 0 if n - horizon < min_train else min(max_splits,
                                                        (n - horizon - min_train) // step + 1)
        key_vals = [pdf[k].iloc[0] for k in keys]
        out = []
        members = groups[pdf["task"].iloc[0]]
        cp = members[0]["changepoints"]
        for split in range(n_folds):
            n_tr = n - horizon - step * (n_folds - 1 - split)
            found = K.detect_changepoints(days[:n_tr], y[:n_tr], int(days[0]),
                                          int(days[n_tr - 1]), cp["strength"],
                                          cp["every_days"], cp["end_gap_days"],
                                          cp.get("yearly_order") or 15, cp.get("change_days"))
            dates = [_to_date(d) for d in found]
            for spec in members:
                out.append(key_vals + [spec["config_name"], split, _to_date(days[n_tr - 1]),
                                       dates, len(dates)])
        return pd.DataFrame(out, columns=schema.fieldNames())

    expanded = spread(expand_tasks(rows, groups), [*keys, "task"])
    return expanded.groupBy(*keys, "task").applyInPandas(run, schema)
