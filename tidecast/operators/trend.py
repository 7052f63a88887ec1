"""The straight-line model, entirely in Spark SQL aggregates.

The selection run's only model is ``y = intercept + slope * t`` with ``t`` in years from the
series' first week. Fits use Spark's numerically stable regression aggregates. The rolling
backtest uses them as running window aggregates: on a regular grid, the training set of
every fold is a prefix of the series, so one ordered pass per series yields the fit of
every fold (O(n) instead of O(n x folds)), and the test actuals are the next rows
(``lead``). The whole backtest is one shuffle by series key and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import floor_at, years_between
from tidecast.operators.folds import HORIZON, MAX_SPLITS, MIN_TRAIN, STEP
from tidecast.operators.series import fold_count

TREND_CONFIG = "poc_0"


def with_time(masked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_week`` and ``t`` (years since the series' first grid week)."""
    first = F.min("week_end").over(Window.partitionBy(*keys))
    out = masked.withColumn("first_week", first)
    return out.withColumn("t", years_between(F.col("week_end"), F.col("first_week")))


def _r2(y: str = "y", t: str = "t") -> Column:
    """1 - RSS/TSS of the straight line (Sxy²/(Sxx·Syy)), NULL when y is constant or the
    fit is undefined. try_divide keeps a zero variance from raising under ANSI mode."""
    sxx, syy, sxy = F.regr_sxx(y, t), F.regr_syy(y, t), F.regr_sxy(y, t)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy * sxy, sxx * syy))


def trend_fit(masked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Intercept and slope per series on all non-NULL weeks, with first and last week."""
    x = with_time(masked, keys).withColumn("t", F.when(F.col("y").isNotNull(), F.col("t")))
    fit = (x.groupBy(*keys)
           .agg(F.regr_intercept("y", "t").alias("intercept"),
                F.regr_slope("y", "t").alias("slope"),
                F.regr_count("y", "t").cast("int").alias("n_train"),
                _r2().alias("r2"),
                F.min("first_week").alias("first_week"),
                F.max("week_end").alias("last_week")))
    ok = F.col("slope").isNotNull() & (F.col("n_train") >= 2)
    return fit.select(
        *keys, F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("slope")).alias("slope"), "n_train",
        F.when(ok, F.col("r2")).alias("r2"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_few")).alias("status"),
        "first_week", "last_week")


def direct_forecast(fits: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """``horizon`` weeks after each series' last week from its straight line (unfloored)."""
    ok = fits.filter(F.col("status") == "ok")
    x = ok.withColumn("forecast_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    x = x.withColumn("ts", F.date_add("last_week", F.col("forecast_step") * 7))
    t = years_between(F.col("ts"), F.col("first_week"))
    return x.select(*keys, F.col("forecast_step").cast("int").alias("forecast_step"), "ts",
                    (F.col("intercept") + F.col("slope") * t).alias("forecast"))


def forecast_floor(forecasts: DataFrame, lower: float = 0.0,
                   col: str = "forecast") -> DataFrame:
    """Raise forecasts below ``lower`` to it; NULL stays NULL; flags raised rows."""
    floored = F.coalesce(F.col(col) < F.lit(float(lower)), F.lit(False))
    return forecasts.withColumn("floored", floored).withColumn(col, floor_at(F.col(col), lower))


def fold_positions(masked: DataFrame, keys: Sequence[str], horizon: int = HORIZON,
                   step: int = STEP, min_train: int = MIN_TRAIN,
                   max_splits: int = MAX_SPLITS) -> DataFrame:
    """Per grid row: series length ``n_weeks``, 0-based ``pos``, ``n_folds``, and the
    ``split_num`` whose training set ends on this row (NULL if none)."""
    part = Window.partitionBy(*keys)
    ordered = part.orderBy("week_end")
    x = with_time(masked, keys)
    x = x.withColumn("n_weeks", F.count(F.lit(1)).over(part))
    x = x.withColumn("pos", F.row_number().over(ordered) - 1)
    x = x.withColumn("n_folds", fold_count(F.col("n_weeks"), horizon, step, min_train,
                                           max_splits))
    back = F.col("n_weeks") - horizon - 1 - F.col("pos")
    j = F.floor(back / step).cast("int")
    is_end = (back >= 0) & (back % step == 0) & (j < F.col("n_folds"))
    return x.withColumn("split_num", F.when(is_end, F.col("n_folds") - 1 - j))


def rolling_trend_forecasts(masked: DataFrame, keys: Sequence[str], horizon: int = HORIZON,
                            step: int = STEP, min_train: int = MIN_TRAIN,
                            max_splits: int = MAX_SPLITS, lower: float = 0.0,
                            config_name: str = TREND_CONFIG) -> DataFrame:
    """Rolling backtest forecasts of the straight line, one row per series, fold and step.

    Each fold is fitted on its own training rows only; forecasts are floored at ``lower``
    and NULL when the fold's fit fails. ``actual`` is the masked value of the test week."""
    ordered = Window.partitionBy(*keys).orderBy("week_end")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = fold_positions(masked, keys, horizon, step, min_train, max_splits)
    x = (x.withColumn("_ty", F.when(F.col("y").isNotNull(), F.col("t")))
         .withColumn("_b", F.regr_slope("y", "_ty").over(running))
         .withColumn("_a", F.regr_intercept("y", "_ty").over(running))
         .withColumn("_n", F.regr_count("y", "_ty").over(running))
         .withColumn("_ahead", F.array(*[F.lead("y", s).over(ordered)
                                         for s in range(1, horizon + 1)])))
    ends = x.filter(F.col("split_num").isNotNull())
    ends = ends.select(*keys, "split_num", "first_week", F.col("week_end").alias("train_end"),
                       "_a", "_b", "_n", F.posexplode("_ahead").alias("_i", "actual"))
    step_no = F.col("_i") + 1
    ts = F.date_add("train_end", step_no * 7)
    ok = (F.col("_n") >= 2) & F.col("_b").isNotNull()
    line = F.when(ok, F.col("_a") + F.col("_b") * years_between(ts, F.col("first_week")))
    return ends.select(
        *keys, F.lit(config_name).alias("config_name"),
        F.col("split_num").cast("int").alias("split_num"),
        F.col("train_end").alias("train_end_date"),
        step_no.cast("int").alias("forecast_step"), ts.alias("ts"),
        F.col("actual").cast("double").alias("actual"),
        floor_at(line, lower).alias("forecast"))


def fold_training_rows(masked: DataFrame, keys: Sequence[str], split_num: int,
                       horizon: int = HORIZON, step: int = STEP,
                       min_train: int = MIN_TRAIN, max_splits: int = MAX_SPLITS) -> DataFrame:
    """Grid rows in the training set of fold ``split_num`` (series without it drop out)."""
    x = fold_positions(masked, keys, horizon, step, min_train, max_splits)
    j = F.col("n_folds") - 1 - F.lit(split_num)
    n_train = F.col("n_weeks") - horizon - j * step
    return x.filter((F.lit(split_num) < F.col("n_folds")) & (F.col("pos") < n_train))


def coefficient_summary(masked: DataFrame, keys: Sequence[str], split_num: int = 12,
                        horizon: int = HORIZON) -> DataFrame:
    """Estimate, standard error, t value and fit quality of the straight line fitted on one
    fold's training rows; one row per series and term."""
    rows = fold_training_rows(masked, keys, split_num, horizon)
    rows = rows.withColumn("t", F.when(F.col("y").isNotNull(), F.col("t")))
    s = (rows.groupBy(*keys)
         .agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"),
              F.regr_count("y", "t").alias("n"), F.regr_sxx("y", "t").alias("sxx"),
              F.regr_syy("y", "t").alias("syy"), F.regr_sxy("y", "t").alias("sxy"),
              F.regr_avgx("y", "t").alias("mean_t"), _r2().alias("r2")))
    rss = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")),
                     F.lit(0.0))
    s2 = F.when(F.col("n") > 2, F.try_divide(rss, F.col("n") - 2))
    se_b = F.sqrt(F.try_divide(s2, F.col("sxx")))
    se_a = F.sqrt(s2 * (F.try_divide(F.lit(1.0), F.col("n"))
                        + F.try_divide(F.col("mean_t") * F.col("mean_t"), F.col("sxx"))))
    s = s.select(*keys, "r2", F.col("n").cast("int").alias("n_train"), F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("a").alias("estimate"),
                 se_a.alias("std_error")),
        F.struct(F.lit("t").alias("term"), F.col("b").alias("estimate"),
                 se_b.alias("std_error")))).alias("c"))
    return s.select(
        *keys, F.lit(split_num).cast("int").alias("split_num"), "c.term", "c.estimate",
        "c.std_error",
        F.when(F.col("c.std_error") != 0, F.col("c.estimate") / F.col("c.std_error"))
        .alias("t_value"), "r2", "n_train")


def residual_prediction_intervals(masked: DataFrame, keys: Sequence[str],
                                  coverage: float = 0.95, horizon: int = HORIZON,
                                  lower: float = 0.0) -> DataFrame:
    """Straight-line forecasts with bands from the quantiles of the training residuals."""
    fits = trend_fit(masked, keys)
    x = with_time(masked, keys).join(fits.select(*keys, "intercept", "slope"), list(keys))
    x = x.withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t")))
    lo_p, hi_p = (1 - coverage) / 2, (1 + coverage) / 2
    q = x.groupBy(*keys).agg(F.percentile("r", F.lit(lo_p)).alias("q_lo"),
                             F.percentile("r", F.lit(hi_p)).alias("q_hi"))
    fc = direct_forecast(fits, keys, horizon).join(q, list(keys))
    return fc.select(*keys, "forecast_step", "ts",
                     floor_at(F.col("forecast"), lower).alias("forecast"),
                     floor_at(F.col("forecast") + F.col("q_lo"), lower).alias("lower"),
                     floor_at(F.col("forecast") + F.col("q_hi"), lower).alias("upper"))
