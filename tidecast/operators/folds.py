"""Rolling-origin backtest folds and single hold-out cuts.

Folds are anchored at each series' most recent week: candidate ``j`` trains on the first
``n - horizon - step*j`` grid rows and tests on the next ``horizon``. On a regular grid the
bounding weeks follow from the first week and the row count, so folds are computed from one
aggregate per series without touching the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.series import fold_count

HORIZON = 12
STEP = 3
MIN_TRAIN = 128
MAX_SPLITS = 18


def fold_table(bounds: DataFrame, keys: Sequence[str], horizon: int = HORIZON,
               step: int = STEP, min_train: int = MIN_TRAIN,
               max_splits: int = MAX_SPLITS) -> DataFrame:
    """Folds from per-series ``first_week`` and ``n_weeks`` columns."""
    n_folds = fold_count(F.col("n_weeks"), horizon, step, min_train, max_splits)
    x = bounds.withColumn("_n_folds", n_folds)
    x = x.withColumn("split_num", F.explode(
        F.when(F.col("_n_folds") > 0, F.sequence(F.lit(0), F.col("_n_folds") - 1))))
    j = F.col("_n_folds") - 1 - F.col("split_num")
    n_train = F.col("n_weeks") - horizon - j * step
    x = x.withColumn("_n_train", n_train.cast("int"))
    return x.select(
        *keys, F.col("split_num").cast("int").alias("split_num"),
        F.col("first_week").alias("train_start"),
        F.date_add("first_week", (F.col("_n_train") - 1) * 7).alias("train_end"),
        F.date_add("first_week", F.col("_n_train") * 7).alias("test_start"),
        F.date_add("first_week", (F.col("_n_train") + horizon - 1) * 7).alias("test_end"))


def rolling_origin_folds(grid: DataFrame, keys: Sequence[str], horizon: int = HORIZON,
                         step: int = STEP, min_train: int = MIN_TRAIN,
                         max_splits: int = MAX_SPLITS) -> DataFrame:
    """Expanding-window folds per series of a regular grid (gaps and masked weeks count)."""
    bounds = grid.groupBy(*keys).agg(F.min("week_end").alias("first_week"),
                                     F.count(F.lit(1)).alias("n_weeks"))
    return fold_table(bounds, keys, horizon, step, min_train, max_splits)
