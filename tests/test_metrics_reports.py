"""Metrics, reports and floors on small rows built here."""

import datetime as dt

import pytest

from tidecast.operators import reports, scoring, trend


@pytest.fixture()
def fold(spark):
    rows = [("s", "m", 0, dt.date(2021, 1, 2), k + 1, a, f)
            for k, (a, f) in enumerate([(100.0, 90.0), (200.0, 220.0), (100.0, 100.0),
                                        (100.0, 80.0)])]
    return spark.createDataFrame(rows, "site_num string, config_name string, split_num int, "
                                 "train_end_date date, forecast_step int, actual double, "
                                 "forecast double")


def test_fold_metrics_example(fold):
    r = scoring.fold_error_metrics(fold, ["site_num"]).first()
    assert r.test_MAPE == pytest.approx(10.0)
    assert r.test_RMSE == pytest.approx(15.0)
    assert r.test_MAE == pytest.approx(12.5)
    assert r.test_MedAE == pytest.approx(15.0)
    assert r.n_zero_actual == 0


def test_period_error_from_sums(fold):
    errs = reports.forecast_errors(fold, ["site_num"])
    r = reports.period_errors(errs, ["site_num"]).first()
    assert r.e_1 == pytest.approx(10.0) and r.pe_1 == pytest.approx(0.02)
    h = reports.horizon_errors(errs, ["site_num"]).first()
    assert h.e == pytest.approx(10.0) and h.n_steps == 4


def test_zero_actual_skipped_and_counted(spark):
    df = spark.createDataFrame([("s", "m", 0, 0.0, 5.0), ("s", "m", 0, 10.0, 5.0)],
                               "site_num string, config_name string, split_num int, "
                               "actual double, forecast double")
    r = scoring.fold_error_metrics(df, ["site_num"]).first()
    assert r.test_MAPE == pytest.approx(50.0) and r.n_zero_actual == 1


def test_tie_goes_to_first_name_and_incomplete_models_lose(spark):
    df = spark.createDataFrame(
        [("s", "b", 1.0, 1, 1), ("s", "a", 1.0, 1, 1), ("s", "0", 0.5, 2, 1)],
        "site_num string, config_name string, test_MAPE double, n_folds int, n_complete int")
    r = scoring.best_model_choice(df, ["site_num"]).first()
    assert r.config_name == "a"


def test_floor_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, -3.0), (2, None), (3, 4.0)], "forecast_step int, forecast double")
    once = trend.forecast_floor(df)
    rows = {r.forecast_step: (r.forecast, r.floored) for r in once.collect()}
    assert rows == {1: (0.0, True), 2: (None, False), 3: (4.0, False)}
    twice = trend.forecast_floor(once.drop("floored"))
    again = {r.forecast_step: (r.forecast, r.floored) for r in twice.collect()}
    assert again == {1: (0.0, False), 2: (None, False), 3: (4.0, False)}


def test_opposite_errors_give_no_bias(spark):
    rows = [("s", 1, 0.1), ("s", 1, -0.1), ("s", 2, 0.2), ("s", 2, None), ("s", 3, None)]
    errors = spark.createDataFrame(rows, "site_num string, forecast_step int, pe double")
    found = {r.forecast_step: (r.bias, r.n_folds) for r in reports.forecast_bias(errors, ["site_num"]).collect()}
    assert found == {1: (0.0, 2), 2: (0.2, 1), 3: (None, 0)}
