"""Error reports on backtest forecasts: per step, per four-week period and per horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD_KEYS = ("train_end_date", "split_num")


def forecast_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Signed error ``e = actual - forecast`` and signed fraction ``pe = e / actual``."""
    e = F.col("actual") - F.col("forecast")
    return forecasts.select(
        *keys, "split_num", "train_end_date", "forecast_step", "actual", "forecast",
        e.alias("e"), F.when(F.col("actual") != 0, e / F.col("actual")).alias("pe"))


def weekly_error_pivot(errors: DataFrame, keys: Sequence[str], horizon: int = 12) -> DataFrame:
    """One row per fold with e_k and pe_k side by side; a repeated step raises an error."""
    steps = list(range(1, horizon + 1))
    checked = errors.groupBy(*keys, *FOLD_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("forecast_step").alias("_steps"),
        *[F.max(F.when(F.col("forecast_step") == k, F.col("e"))).alias(f"e_{k}")
          for k in steps],
        *[F.max(F.when(F.col("forecast_step") == k, F.col("pe"))).alias(f"pe_{k}")
          for k in steps])
    checked = checked.filter(F.assert_true(F.col("_rows") == F.col("_steps"),
                                           F.lit("fold has a repeated forecast step")).isNull())
    return checked.select(*keys, *FOLD_KEYS, *[f"e_{k}" for k in steps],
                          *[f"pe_{k}" for k in steps])


def _summed_errors(df: DataFrame) -> DataFrame:
    e = F.col("actual_sum") - F.col("forecast_sum")
    return (df.withColumn("e", e)
            .withColumn("pe", F.when((F.col("n_steps") > 0) & (F.col("actual_sum") != 0),
                                     e / F.col("actual_sum"))))


def _sums():
    both = F.col("actual").isNotNull() & F.col("forecast").isNotNull()
    return [F.sum(F.when(both, F.col("actual"))).alias("actual_sum"),
            F.sum(F.when(both, F.col("forecast"))).alias("forecast_sum"),
            F.count_if(both).cast("int").alias("n_steps")]


def period_errors(errors: DataFrame, keys: Sequence[str], weeks: int = 4,
                  horizon: int = 12) -> DataFrame:
    """Errors recomputed from summed actuals and forecasts per period of ``weeks`` steps,
    one column per period number."""
    periods = list(range(1, (horizon - 1) // weeks + 2))
    p = (F.floor((F.col("forecast_step") - 1) / weeks) + 1).cast("int")
    sums = _summed_errors(errors.groupBy(*keys, *FOLD_KEYS, p.alias("period")).agg(*_sums()))
    wide = sums.groupBy(*keys, *FOLD_KEYS).agg(
        *[F.max(F.when(F.col("period") == k, F.col("e"))).alias(f"e_{k}") for k in periods],
        *[F.max(F.when(F.col("period") == k, F.col("pe"))).alias(f"pe_{k}") for k in periods])
    return wide.select(*keys, *FOLD_KEYS, *[f"e_{k}" for k in periods],
                       *[f"pe_{k}" for k in periods])


def horizon_errors(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Error of each fold's whole horizon from summed actuals and forecasts."""
    sums = _summed_errors(errors.groupBy(*keys, *FOLD_KEYS).agg(*_sums()))
    return sums.select(*keys, *FOLD_KEYS, "actual_sum", "forecast_sum", "n_steps", "e", "pe")


def forecast_bias(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean signed fractional error per forecast step; errors of opposite sign cancel."""
    return errors.groupBy(*keys, "forecast_step").agg(
        F.avg("pe").alias("bias"), F.count("pe").cast("int").alias("n_folds"))
