"""Refits of winning models, and stored series that follow the data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidecast.operators import specs
from tidecast.plans import data_jobs, selection_jobs
from tidecast.session import new_run_dir
from tidecast.sources.tables import load_tables

START = dt.date(2018, 1, 6)
HORIZON = 12


def seasonal_rows(names, n=190):
    """Made-up weekly sales with a trend, a bend, two seasons and two missing weeks, one series per name."""
    rows = []
    for k, name in enumerate(names):
        for i in range(n):
            t = 7 * i / 365.25
            y = 200 + 5 * k + 12 * t + 20 * max(0.0, t - 1.5) + 30 * math.sin(2 * math.pi * t) + 8 * math.cos(8 * math.pi * t)
            rows.append((name, START + dt.timedelta(days=7 * i), None if i in (40, 41) else y + (i * 37 % 11)))
    return rows


def test_refit_forecasts_what_the_models_backtest_fold_forecasts(spark, sf0001):
    tables = load_tables(spark, sf0001)
    spec_rows = specs.collect_specs(tables.model_specs)
    names = [s["config_name"] for s in spec_rows]
    rows = spark.createDataFrame(seasonal_rows(names), "series string, week_end date, y double")
    last = rows.agg(F.max("week_end")).first()[0] - dt.timedelta(days=7 * HORIZON)
    folds = selection_jobs.backtest_presets(tables, rows.withColumn("masked", F.col("y").isNull()), ["series"], spec_rows)
    expected = {(r.series, r.ts): r.forecast for r in folds.filter(
        (F.col("train_end_date") == F.lit(last)) & (F.col("series") == F.col("config_name"))).collect()}

    winners = spark.createDataFrame([(n, n) for n in names], "series string, config_name string")
    found = selection_jobs.run_refit_forecast(
        spark, tables, winners, rows.filter(F.col("week_end") <= F.lit(last)), new_run_dir(spark, "refit_test"),
        dt.date(2022, 1, 16), ["series"])
    found = {(r.series, r.ts): r.forecast for r in found.collect()}
    expected = {k: v for k, v in expected.items() if v is not None}
    assert len({name for name, _ in expected}) >= 10
    assert found == pytest.approx(expected, rel=1e-6)


def test_a_segment_without_sales_replaces_its_stored_series(spark, sf0001):
    tables, out = load_tables(spark, sf0001), new_run_dir(spark, "extract_test")
    assert data_jobs.run_weekly_sales_extract(spark, tables, out).count() > 0
    tables.sites = tables.sites.filter("customer_group <> 'Market'")
    assert data_jobs.run_weekly_sales_extract(spark, tables, out).count() == 0
    assert data_jobs.run_weekly_sales_extract(spark, tables, new_run_dir(spark, "extract_test")).count() == 0
