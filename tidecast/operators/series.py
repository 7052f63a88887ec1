"""Series preparation: regular weekly grid, anomaly masks and adjustments, scaling,
fixed-bucket resampling, coverage status and hold-out roles.

A series is a long DataFrame ``(*keys, week_end, value)``. Per-series work partitions by
the series keys; one series holds one row per week, so no series is ever large however
skewed the underlying sales are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import broadcast_if_small, saturday_on_or_after


def week_interval():
    return F.expr("INTERVAL 7 DAYS")


def regular_weekly_grid(series: DataFrame, keys: Sequence[str], value_col: str = "sales",
                        time_col: str = "week_end") -> DataFrame:
    """One row per Saturday from each series' first to last week, gaps as NULL.

    ``is_gap`` marks weeks absent from the input. Repeated or non-Saturday weeks raise an
    error when the plan runs instead of being merged."""
    keys = list(keys)
    bounds = (series.groupBy(*keys)
              .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                   F.count(F.lit(1)).alias("_rows"),
                   F.count_distinct(time_col).alias("_weeks"),
                   F.sum((F.dayofweek(time_col) != 7).cast("int")).alias("_off")))
    checked = bounds.filter(F.assert_true(
        (F.col("_rows") == F.col("_weeks")) & (F.col("_off") == 0),
        F.lit("series has a repeated or non-Saturday week")).isNull())
    grid = checked.select(*keys, F.explode(F.sequence("_first", "_last", week_interval())).alias(time_col))
    values = series.select(*keys, time_col, F.col(value_col), F.lit(False).alias("_present"))
    out = grid.join(values, [*keys, time_col], "left")
    return out.select(*keys, time_col, F.col(value_col),
                      F.col("_present").isNull().alias("is_gap"))


def _window_weeks(windows: DataFrame) -> DataFrame:
    """Every Saturday inside each window, both ends included; none for a window without one."""
    first = saturday_on_or_after(F.col("start_date"))
    weeks = F.when(first <= F.col("end_date"), F.sequence(first, F.col("end_date"), week_interval()))
    return windows.select("*", F.explode(weeks).alias("week_end"))


def _metric_windows(windows: DataFrame, metric: str) -> DataFrame:
    return windows.filter(F.col("end_date") >= F.col("start_date")).filter(
        F.col("metric").isNull() | (F.col("metric") == F.lit(metric)))


def masked_weeks(windows: DataFrame, metric: str = "sales") -> DataFrame:
    """Distinct week ends covered by a masking window (NULL delta) of ``metric``."""
    masks = _metric_windows(windows, metric).filter(F.col("delta").isNull())
    return _window_weeks(masks).select("week_end").distinct()


def anomaly_masking(grid: DataFrame, windows: DataFrame, keys: Sequence[str],
                    value_col: str = "sales", metric: str = "sales") -> DataFrame:
    """``y`` is NULL inside masking windows, else the value; rows are kept, nothing imputed.

    Windows are expanded to their Saturdays, so the interval test becomes an equi-join
    against a small broadcast week list instead of a range join."""
    weeks = masked_weeks(windows, metric).withColumn("masked", F.lit(True))
    out = grid.join(broadcast_if_small(weeks), "week_end", "left")
    masked = F.coalesce(F.col("masked"), F.lit(False))
    return out.select(*keys, "week_end",
                      F.when(masked, F.lit(None).cast("double"))
                      .otherwise(F.col(value_col)).alias("y"),
                      masked.alias("masked"))


def anomaly_adjustment(grid: DataFrame, windows: DataFrame, keys: Sequence[str],
                       value_col: str = "sales", metric: str = "sales") -> DataFrame:
    """Add the covering windows' deltas; any covering window without a delta masks."""
    per_week = (_window_weeks(_metric_windows(windows, metric))
                .groupBy("week_end")
                .agg(F.count(F.lit(1)).alias("n_windows"),
                     F.max(F.col("delta").isNull().cast("int")).alias("_mask"),
                     F.sum("delta").alias("_delta")))
    out = grid.join(broadcast_if_small(per_week), "week_end", "left")
    y = (F.when(F.col("_mask") == 1, F.lit(None).cast("double"))
         .when(F.col("_delta").isNotNull(), F.col(value_col) + F.col("_delta"))
         .otherwise(F.col(value_col)))
    return out.select(*keys, "week_end", y.alias("y"),
                      F.coalesce("n_windows", F.lit(0)).cast("int").alias("n_windows"))


def scale_by_series_max(grid: DataFrame, keys: Sequence[str],
                        value_col: str = "sales") -> DataFrame:
    """Divide by the series maximum over all weeks and keep the scale to undo it."""
    scale = F.max(value_col).over(Window.partitionBy(*keys))
    out = grid.withColumn("scale", scale)
    return out.select(*keys, "week_end",
                      F.try_divide(F.col(value_col), F.col("scale")).alias("y_scaled"),
                      "scale")


def scale_column(df: DataFrame, keys: Sequence[str], value_col: str = "y",
                 out_col: str = "y") -> DataFrame:
    """Replace ``value_col`` by value / series maximum, keeping ``scale``."""
    out = df.withColumn("scale", F.max(value_col).over(Window.partitionBy(*keys)))
    return out.withColumn(out_col, F.try_divide(F.col(value_col), F.col("scale")))


BUCKET_ORIGIN = dt.date(1970, 1, 3)


def fixed_bucket_resample(df: DataFrame, keys: Sequence[str], days: int = 7,
                          value_col: str = "y") -> DataFrame:
    """Mean of non-NULL values per fixed bucket of ``days`` days starting on Saturdays from
    1970-01-03."""
    origin = F.lit(BUCKET_ORIGIN)
    start = F.date_add(origin, (F.floor(F.datediff("week_end", origin) / days) * days)
                       .cast("int"))
    return (df.groupBy(*keys, start.alias("bucket_start"))
            .agg(F.avg(value_col).alias("y_mean"), F.count(value_col).alias("n_values")))


def fold_count(n_rows, horizon: int = 12, step: int = 3, min_train: int = 128,
               max_splits: int = 18):
    """Number of expanding folds a grid of ``n_rows`` rows gives (Column in, Column out)."""
    usable = n_rows - horizon - min_train
    return F.when(usable < 0, F.lit(0)).otherwise(
        F.least(F.lit(max_splits), F.floor(usable / step).cast("int") + 1)).cast("int")


def series_coverage_status(masked: DataFrame, grid: DataFrame, keys: Sequence[str],
                           horizon: int = 12) -> DataFrame:
    """Length, gaps, masked and observed weeks and fold count per series."""
    keys = list(keys)
    joined = masked.join(grid.select(*keys, "week_end", "is_gap"), [*keys, "week_end"])
    out = (joined.groupBy(*keys)
           .agg(F.min("week_end").alias("first_week"), F.max("week_end").alias("last_week"),
                F.count(F.lit(1)).cast("int").alias("n_weeks"),
                F.count_if("is_gap").cast("int").alias("n_gaps"),
                F.count_if("masked").cast("int").alias("n_masked"),
                F.count("y").cast("int").alias("n_observed")))
    out = out.withColumn("n_folds", fold_count(F.col("n_weeks"), horizon))
    status = (F.when(F.col("n_folds") == 0, "too_short")
              .when(F.col("n_folds") < 18, "partial").otherwise("full"))
    return out.withColumn("status", status)


def holdout_split(grid: DataFrame, keys: Sequence[str], test_horizon: int = 0,
                  gap: int = 0) -> DataFrame:
    """Mark each week 'train', 'gap' or 'test', counting test weeks back from the end."""
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("week_end").desc()))
    role = (F.when(back <= test_horizon, "test").when(back <= test_horizon + gap, "gap")
            .otherwise("train"))
    return grid.select(*keys, "week_end", role.alias("role"))
