"""Grouped Spark fits against NumPy run directly on the same rows."""

import datetime as dt
import math

import numpy as np
import pytest

from tidecast.operators import fitting, kernels as K, trend
from tidecast.plans import model_jobs

START = dt.date(2018, 1, 6)


def planted_rows(spark, n=200):
    rows = []
    for store, level in (("a", 100.0), ("b", 50.0)):
        for i in range(n):
            day = START + dt.timedelta(days=7 * i)
            t = 7 * i / 365.25
            d = (day - dt.date(1970, 1, 1)).days
            y = level + 10 * t + 20 * math.sin(2 * math.pi * d / 365.25)
            rows.append((store, day, None if i in (5, 6) else y))
    return spark.createDataFrame(rows, "site_num string, week_end date, y double")


def test_grouped_ols_recovers_planted_terms(spark):
    rows = fitting.model_input(planted_rows(spark), ["site_num"], None)
    spec = {**model_jobs.OLS_SPEC, "use_events": False}
    fits = {r.site_num: r for r in fitting.fit_models(rows, ["site_num"], [spec]).collect()}
    for store, level in (("a", 100.0), ("b", 50.0)):
        f = fits[store]
        coef = dict(zip(f.terms, f.coef))
        assert f.status == "ok" and f.n_train == 198
        assert coef["intercept"] == pytest.approx(level, abs=1e-6)
        assert coef["t"] == pytest.approx(10.0, abs=1e-6)
        assert coef["sin1"] == pytest.approx(20.0, abs=1e-6)


def test_grouped_straight_line_equals_sql_backtest(spark):
    masked = planted_rows(spark)
    masked = masked.withColumn("masked", masked.y.isNull())
    sql_fc = trend.rolling_trend_forecasts(masked, ["site_num"]).collect()
    spec = {"config_name": "poc_0", "algorithm": "ols", "yearly_order": 0, "quarterly_order": 0,
            "monthly_order": 0, "use_events": False, "changepoints": None, "lag_orders": None,
            "lower_bound": 0.0}
    rows = fitting.model_input(masked, ["site_num"], None)
    grouped = fitting.backtest(rows, ["site_num"], [spec]).collect()
    key = lambda r: (r.site_num, r.split_num, r.forecast_step)
    a = {key(r): r.forecast for r in sql_fc}
    b = {key(r): r.forecast for r in grouped}
    assert a.keys() == b.keys() and len(a) == 2 * 12 * 18
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-7, abs=1e-7)


def test_test_weeks_never_change_a_folds_forecast(spark):
    base = planted_rows(spark)
    rows1 = fitting.model_input(base, ["site_num"], None)
    spec = {**model_jobs.RIDGE_SPEC, "use_events": False, "config_name": "r"}
    f1 = fitting.backtest(rows1, ["site_num"], [spec]).filter("split_num = 0").collect()
    from pyspark.sql import functions as F
    cut = f1[0].train_end_date
    changed = base.withColumn("y", F.when(F.col("week_end") > F.lit(cut), F.col("y") * 3)
                              .otherwise(F.col("y")))
    rows2 = fitting.model_input(changed, ["site_num"], None)
    f2 = fitting.backtest(rows2, ["site_num"], [spec]).filter("split_num = 0").collect()
    a = {(r.site_num, r.forecast_step): r.forecast for r in f1}
    b = {(r.site_num, r.forecast_step): r.forecast for r in f2}
    assert a == pytest.approx(b)
