"""What a fitted model is worth: standard errors of its coefficients and bands around its forecasts.

Both work for any model specification, with or without a link function. Series are spread over
the cluster, one small fit per series (see :mod:`tidecast.operators.fitting`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.operators import fitting
from tidecast.operators.folds import HORIZON, MAX_SPLITS, MIN_TRAIN, STEP

FIT_ERRORS = (np.linalg.LinAlgError, ValueError, FloatingPointError)


def coefficient_statistics(X: np.ndarray, y: np.ndarray, coef: np.ndarray, fitted: np.ndarray, gamma: bool):
    """(coefficients, standard errors, r2) of a least-squares or Gamma fit on design ``X``.

    Collinear columns share the coefficient of minimum norm, and the pseudo-inverse of the
    weighted normal matrix gives their errors. A Gamma fit weighs rows by the squared fitted
    value and takes its spread from relative residuals. Errors are NaN where no row is left
    over to estimate the spread, r2 where ``y`` is constant.
    """
    n, p = X.shape
    rank = int(np.linalg.matrix_rank(X)) if n and p else 0
    if rank < p:
        coef = np.linalg.lstsq(X, X @ coef, rcond=None)[0]
    residual = (y - fitted) / fitted if gamma else y - fitted
    spread = float(residual @ residual) / (n - rank) if n > rank else math.nan
    _, sizes, axes = np.linalg.svd(X * fitted[:, None] if gamma else X, full_matrices=False)
    variance = ((axes[:rank].T / sizes[:rank]) ** 2).sum(axis=1)
    total = float(((y - y.mean()) ** 2).sum()) if n else 0.0
    r2 = 1.0 - float(((y - fitted) ** 2).sum()) / total if total > 0 else math.nan
    return coef, np.sqrt(spread * variance), r2


def _fit(spec: dict, days: np.ndarray, y: np.ndarray, events, n_train: int):
    """The fit of the first ``n_train`` rows with its training design, values and fitted values, or None."""
    try:
        fit = fitting.fit_span(spec, days, y, events, int(days[0]), n_train)
    except FIT_ERRORS:
        return None
    if fit["status"] != "ok":
        return None
    X = fit["X"][fit["usable"]][:, fit["keep"]]
    return fit, X, y[fit["usable"]], fitting._link(spec["algorithm"], X @ fit["coef"])


def model_coefficients(rows: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict], split_num: int = 12,
                       horizon: int = HORIZON) -> DataFrame:
    """Coefficient table of each series' model, fitted on the training rows of one backtest fold.

    ``rows`` come from :func:`fitting.model_input` and name the series' model in ``config_name``.
    One row per series and term; series without that fold, or whose fit fails, have none.
    """
    keys, specs = list(keys), {s["config_name"]: s for s in spec_rows}
    doubles = ("estimate", "std_error", "t_value", "r2")
    schema = T.StructType([rows.schema[k] for k in [*keys, "config_name"]] + [
        T.StructField("split_num", T.IntegerType()), T.StructField("term", T.StringType()),
        *[T.StructField(name, T.DoubleType()) for name in doubles], T.StructField("n_train", T.IntegerType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, events = fitting._sorted_group(pdf)
        spec, spare = specs[pdf["config_name"].iloc[0]], len(pdf) - horizon - MIN_TRAIN
        n_folds = min(MAX_SPLITS, spare // STEP + 1) if spare >= 0 else 0
        n_train = len(pdf) - horizon - STEP * (n_folds - 1 - split_num)
        found = _fit(spec, days, y, events, n_train) if split_num < n_folds else None
        if found is None:
            return pd.DataFrame([], columns=schema.fieldNames())
        fit, X, values, fitted = found
        coef, errors, r2 = coefficient_statistics(X, values, fit["coef"], fitted, spec["algorithm"] == "gamma_glm")
        head = [pdf[k].iloc[0] for k in [*keys, "config_name"]]
        out = [[*head, split_num, fit["names"][j], c, e, c / e if e > 0 else math.nan, r2, len(values)]
               for j, c, e in zip(fit["keep"], coef, errors, strict=True)]
        return pd.DataFrame(out, columns=schema.fieldNames())

    found = fitting.spread(rows, keys).groupBy(*keys, "config_name").applyInPandas(run, schema)
    return found.withColumns({name: F.nanvl(name, F.lit(None)) for name in doubles})


def forecast_intervals(rows: DataFrame, keys: Sequence[str], spec_rows: Sequence[dict], coverage: float = 0.95,
                       horizon: int = HORIZON, lower: float = 0.0) -> DataFrame:
    """Forecasts of the last ``horizon`` rows of each series, with bands that hold a share ``coverage``.

    ``rows`` come from :func:`fitting.model_input`, name the series' model in ``config_name`` and end in
    ``horizon`` future weeks without a value (:func:`with_future_weeks`). Bands add quantiles of the
    training residuals to the forecast; with a link function they scale it by quantiles of the
    relative residuals. All three are floored at ``lower``. Series whose fit fails have no rows.
    """
    keys, specs = list(keys), {s["config_name"]: s for s in spec_rows}
    schema = T.StructType([rows.schema[k] for k in [*keys, "config_name"]] + [
        T.StructField("forecast_step", T.IntegerType()), T.StructField("ts", T.DateType()),
        *[T.StructField(name, T.DoubleType()) for name in ("forecast", "lower", "upper")]])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, days, y, events = fitting._sorted_group(pdf)
        spec, n_train = specs[pdf["config_name"].iloc[0]], len(pdf) - horizon
        found = _fit(spec, days, y, events, n_train)
        if found is None:
            return pd.DataFrame([], columns=schema.fieldNames())
        fit, _, values, fitted = found
        forecast = fitting.predict_span(fit, spec, y, n_train, horizon)
        relative = spec["algorithm"] == "gamma_glm"
        residual = (values - fitted) / fitted if relative else values - fitted
        low, high = np.quantile(residual, [(1 - coverage) / 2, (1 + coverage) / 2])
        bands = [forecast, forecast * (1 + low), forecast * (1 + high)] if relative else [forecast, forecast + low, forecast + high]
        head = {k: pdf[k].iloc[0] for k in [*keys, "config_name"]}
        return pd.DataFrame({**head, "forecast_step": np.arange(1, horizon + 1), "ts": list(map(fitting._to_date, days[n_train:])),
                             **dict(zip(("forecast", "lower", "upper"), (np.maximum(b, lower) for b in bands), strict=True))})

    found = fitting.spread(rows, keys).groupBy(*keys, "config_name").applyInPandas(run, schema)
    return found.withColumns({name: F.nanvl(name, F.lit(None)) for name in ("forecast", "lower", "upper")})


def with_future_weeks(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """The series (``week_end``, ``y``) followed by ``horizon`` weeks without a value."""
    weeks = F.expr(f"transform(sequence(1, {int(horizon)}), k -> date_add(last_week, 7 * k))")
    future = series.groupBy(*keys).agg(F.max("week_end").alias("last_week")).select(
        *keys, F.explode(weeks).alias("week_end"), F.lit(None).cast("double").alias("y"))
    return series.select(*keys, "week_end", F.col("y").cast("double").alias("y")).unionByName(future)
