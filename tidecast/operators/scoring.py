"""Fold metrics, their means over folds, best-model choice and the winner's forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import as_date
from tidecast.functions.metrics import FOLD_METRICS, zero_actuals


def fold_error_metrics(forecasts: DataFrame, keys: Sequence[str],
                       metrics: Sequence[str] = tuple(FOLD_METRICS)) -> DataFrame:
    """Chosen metrics per series, model and fold from a rolling forecast table."""
    aggs = [FOLD_METRICS[m]().alias(m) for m in metrics]
    return (forecasts.groupBy(*keys, "config_name", "split_num")
            .agg(*aggs, zero_actuals().cast("int").alias("n_zero_actual")))


def fold_completeness(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, model and fold: whether every step has a forecast."""
    return (forecasts.groupBy(*keys, "config_name", "split_num")
            .agg((F.count("forecast") == F.count(F.lit(1))).alias("complete")))


def mean_fold_metrics(forecasts: DataFrame, keys: Sequence[str],
                      metrics: Sequence[str] = tuple(FOLD_METRICS)) -> DataFrame:
    """Unweighted mean of each fold metric per series and model, with fold counts.

    Fold metrics and completeness come from one aggregation of the forecast table, then a
    second, tiny aggregation over folds (both keyed by series, so one shuffle feeds both)."""
    per_fold = (forecasts.groupBy(*keys, "config_name", "split_num")
                .agg(*[FOLD_METRICS[m]().alias(m) for m in metrics],
                     (F.count("forecast") == F.count(F.lit(1))).alias("complete")))
    return (per_fold.groupBy(*keys, "config_name")
            .agg(*[F.avg(m).alias(m) for m in metrics],
                 F.count(F.lit(1)).cast("int").alias("n_folds"),
                 F.count_if("complete").cast("int").alias("n_complete")))


def best_model_choice(means: DataFrame, keys: Sequence[str], metric: str = "test_MAPE",
                      as_of=dt.date(2022, 1, 16)) -> DataFrame:
    """Lowest mean metric among models that forecast every step of every fold; ties go to
    the first config_name in code-point order."""
    eligible = means.filter((F.col("n_folds") > 0) & (F.col("n_complete") == F.col("n_folds"))
                            & F.col(metric).isNotNull())
    rank = F.row_number().over(Window.partitionBy(*keys)
                               .orderBy(F.col(metric).asc(), F.col("config_name").asc()))
    best = eligible.withColumn("_rank", rank).filter(F.col("_rank") == 1)
    return best.select(*keys, "config_name", F.lit(metric).alias("metric"),
                       F.col(metric).alias("score"),
                       F.lit(as_date(as_of)).alias("selected_on"))


def winner_rolling_forecasts(forecasts: DataFrame, winners: DataFrame,
                             keys: Sequence[str]) -> DataFrame:
    """Rolling forecasts of each series' winning model only."""
    return forecasts.join(winners.select(*keys, "config_name"), [*keys, "config_name"],
                          "left_semi")
