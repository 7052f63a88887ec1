"""Coefficient statistics and forecast bands of least-squares and Gamma models."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import features, fitting, inference, trend
from tidecast.plans import model_jobs, selection_jobs, winner_jobs
from tidecast.sources.tables import load_tables

LINE = {"config_name": "line", "algorithm": "ols", "yearly_order": 0, "use_events": False, "lower_bound": 0.0}
SEASONAL = {**LINE, "config_name": "seasonal", "yearly_order": 2}
GAMMA = {**LINE, "config_name": "gamma", "algorithm": "gamma_glm"}
SPECS = [LINE, SEASONAL, GAMMA]


@pytest.fixture(scope="module")
def series(spark):
    """Made-up weekly sales with a missing week; one series per model and one that is too short."""
    rng = np.random.default_rng(3)
    rows = [(s["config_name"], s["config_name"], dt.date(2018, 1, 6) + dt.timedelta(days=7 * i),
             None if i == 9 else float(100 + i / 4 + 10 * math.sin(i / 8) + rng.normal()))
            for s in SPECS for i in range(180)]
    rows += [("short", "line", dt.date(2018, 1, 6) + dt.timedelta(days=7 * i), 1.0) for i in range(100)]
    return spark.createDataFrame(rows, "site_num string, config_name string, week_end date, y double")


def _design(name, days):
    t = (days - days[0]) / 365.25
    columns = [np.ones(len(days)), t]
    if name == "seasonal":
        columns += [f(2 * math.pi * k * days / 365.25) for f in (np.sin, np.cos) for k in (1, 2)]
    return np.column_stack(columns)


def test_coefficients_match_the_normal_equations(series):
    rows = fitting.model_input(series, ["site_num", "config_name"], None)
    found = inference.model_coefficients(rows, ["site_num"], SPECS, split_num=3).toPandas()
    assert set(found["site_num"]) == {"line", "seasonal", "gamma"}
    values = series.toPandas()
    for name in ("line", "seasonal", "gamma"):
        table = found[found["site_num"] == name]
        own = values[values["site_num"] == name].sort_values("week_end")
        # 180 weeks give 14 folds; fold 3 trains on 180 - 12 - 3 * 10 of them.
        days = np.array([(d - dt.date(1970, 1, 1)).days for d in own["week_end"]], float)[:138]
        y, X = own["y"].to_numpy()[:138], _design(name, days)
        X, y = X[~np.isnan(y)], y[~np.isnan(y)]
        estimate = table["estimate"].to_numpy()
        fitted = 1 / (X @ estimate) if name == "gamma" else X @ estimate
        weight = fitted ** 2 if name == "gamma" else np.ones(len(y))
        residual = (y - fitted) / fitted if name == "gamma" else y - fitted
        gradient = X.T @ (y - fitted)
        np.testing.assert_allclose(gradient, 0, atol=1e-3 * np.abs(X).sum())
        spread = residual @ residual / (len(y) - X.shape[1])
        errors = np.sqrt(np.diag(spread * np.linalg.inv(X.T @ (X * weight[:, None]))))
        np.testing.assert_allclose(table["std_error"], errors, rtol=1e-6)
        np.testing.assert_allclose(table["t_value"], estimate / errors, rtol=1e-6)
        np.testing.assert_allclose(table["r2"], 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rtol=1e-9)
        assert set(table["n_train"]) == {137}


def test_the_straight_line_agrees_with_its_sql_summary(series):
    line = series.where("site_num = 'line'")
    rows = fitting.model_input(line, ["site_num", "config_name"], None)
    found = inference.model_coefficients(rows, ["site_num"], SPECS, split_num=3)
    expected = {r["term"]: r for r in trend.coefficient_summary(line, ["site_num"], split_num=3).collect()}
    for row in found.collect():
        for column in ("estimate", "std_error", "t_value", "r2"):
            assert row[column] == pytest.approx(expected[row["term"]][column], rel=1e-6)


def test_collinear_columns_share_their_coefficient():
    x = np.array([0.0, 1.0, 2.0, 3.0])
    X, y = np.column_stack([np.ones(4), x, x]), np.array([1.0, 2.0, 4.0, 5.0])
    fitted = 0.9 + 1.4 * x
    # Worked by hand: residual sum of squares 0.2 on 4 - 2 rows; x alone would have an error of sqrt(0.1 / 5).
    coef, errors, r2 = inference.coefficient_statistics(X, y, np.array([0.9, 1.4, 0.0]), fitted, False)
    np.testing.assert_allclose(coef, [0.9, 0.7, 0.7])
    np.testing.assert_allclose(errors, [math.sqrt(0.1 * 0.7), math.sqrt(0.02) / 2, math.sqrt(0.02) / 2])
    assert r2 == pytest.approx(0.98)


def test_statistics_without_spare_rows_are_missing():
    coef, errors, r2 = inference.coefficient_statistics(np.ones((1, 1)), np.array([4.0]), np.array([4.0]), np.array([4.0]), False)
    assert coef == [4.0] and np.isnan(errors).all() and math.isnan(r2)
    # Gamma with an intercept only, by hand: mean 2, relative residuals -1/2 and 1/2, so 0.5 / (2 * 2 ** 2).
    _, errors, _ = inference.coefficient_statistics(np.ones((2, 1)), np.array([1.0, 3.0]), np.array([0.5]), np.full(2, 2.0), True)
    assert errors == pytest.approx([0.25])


def test_bands_follow_the_residuals(series):
    keys = ["site_num", "config_name"]
    rows = fitting.model_input(inference.with_future_weeks(series, keys), keys, None)
    found = {c: inference.forecast_intervals(rows, ["site_num"], SPECS, c).toPandas() for c in (0.5, 0.95)}
    assert len(found[0.5]) == 4 * 12
    both = found[0.5].merge(found[0.95], on=["site_num", "forecast_step"])
    assert (both["lower_y"] <= both["lower_x"]).all() and (both["upper_y"] >= both["upper_x"]).all()
    expected = {(r["site_num"], r["forecast_step"]): r for r in trend.residual_prediction_intervals(series, ["site_num"]).collect()}
    for row in found[0.95].query("site_num in ('line', 'short')").itertuples():
        want = expected[row.site_num, row.forecast_step]
        assert (row.ts, row.forecast, row.lower, row.upper) == (
            want["ts"], *(pytest.approx(want[c], rel=1e-6) for c in ("forecast", "lower", "upper")))
    gamma = found[0.95].query("site_num == 'gamma'")
    low, high = gamma["lower"] / gamma["forecast"], gamma["upper"] / gamma["forecast"]
    assert low.std() < 1e-9 and high.std() < 1e-9 and 0.8 < low.iloc[0] < 1 < high.iloc[0] < 1.2


def test_winners_of_a_selection_run(spark, sf001):
    summary = winner_jobs.winner_model_summary(spark, sf001).toPandas()
    bands = winner_jobs.winner_forecast_intervals(spark, sf001).toPandas()
    winners = selection_jobs.model_selection_run(spark, sf001, presets=model_jobs.CHANGEPOINT_FREE_PRESETS).toPandas()
    keys = ["level3", "customer_group"]
    assert not summary.duplicated([*keys, "term"]).any() and len(set(summary["config_name"])) > 1
    assert not bands.duplicated([*keys, "forecast_step"]).any()
    chosen = {tuple(r) for r in winners[[*keys, "config_name"]].itertuples(index=False)}
    for table in (summary, bands):
        assert {tuple(r) for r in table[[*keys, "config_name"]].itertuples(index=False)} <= chosen
    known = bands.dropna()
    assert len(known) > 0.9 * len(bands) and bands.loc[bands["forecast"].isna(), ["lower", "upper"]].isna().all(axis=None)
    assert ((known["lower"] <= known["upper"]) & (known["lower"] >= 0)).all()
    events = features.model_events(load_tables(spark, sf001).event_days)
    names = {e for row in events.select(F.explode("events").alias("e")).collect() for e in row}
    assert set(summary["term"]) - names <= {"intercept", "t", *(f"{f}{k}" for f in ("sin", "cos") for k in range(1, 16))}
