"""Forecast error aggregates as Spark Column expressions (e = actual - forecast).

All metrics skip rows where actual or forecast is NULL; percent metrics also skip zero
actuals. A metric over no rows is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 0.01


def _both() -> Column:
    return F.col("actual").isNotNull() & F.col("forecast").isNotNull()


def error() -> Column:
    return F.when(_both(), F.col("actual") - F.col("forecast"))


def abs_pct_error() -> Column:
    """|e / actual| on rows usable for percent metrics."""
    return F.when(_both() & (F.col("actual") != 0),
                  F.abs((F.col("actual") - F.col("forecast")) / F.col("actual")))


def mape() -> Column:
    return F.lit(100.0) * F.avg(abs_pct_error())


def median_ape() -> Column:
    return F.lit(100.0) * F.median(abs_pct_error())


def rmse() -> Column:
    return F.sqrt(F.avg(F.pow(error(), 2)))


def mae() -> Column:
    return F.avg(F.abs(error()))


def median_ae() -> Column:
    return F.median(F.abs(error()))


def outside_tolerance(tol: float = TOLERANCE) -> Column:
    return F.avg((abs_pct_error() > F.lit(tol)).cast("double"))


def zero_actuals() -> Column:
    return F.count_if(_both() & (F.col("actual") == 0))


# Metric name -> aggregate, in report order.
FOLD_METRICS = {
    "test_MAPE": mape,
    "test_MedAPE": median_ape,
    "test_RMSE": rmse,
    "test_MAE": mae,
    "test_MedAE": median_ae,
    "test_outside_tol": outside_tolerance,
}
