"""Store-level feature, fit and forecast jobs, and model specification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import features, fitting, scoring, specs
from tidecast.plans.store_jobs import KEYS, store_grid, store_masked, store_series
from tidecast.sources.tables import load_tables
from tidecast.sources.sinks import staged

# Whole-history fits of the three model families on growth, yearly seasonality and events.
OLS_SPEC = {"config_name": "ols", "algorithm": "ols", "yearly_order": 15,
            "quarterly_order": 0, "monthly_order": 0, "use_events": True,
            "changepoints": None, "lag_orders": None, "lower_bound": 0.0}
RIDGE_SPEC = {**OLS_SPEC, "config_name": "ridge", "algorithm": "ridge", "yearly_order": 25}
GAMMA_SPEC = {**OLS_SPEC, "config_name": "gamma_glm", "algorithm": "gamma_glm"}

# Presets without changepoints: straight line, seasonal least squares, Gamma regression.
CHANGEPOINT_FREE_PRESETS = ("poc_0", "poc_1", "poc_5")


def weekly_events(tables) -> DataFrame:
    return features.model_events(tables.event_days)


def store_model_input(tables) -> DataFrame:
    return fitting.model_input(store_masked(tables), KEYS, weekly_events(tables))


def _fits(tables, spec) -> DataFrame:
    return fitting.fit_models(store_model_input(tables), KEYS, [spec])


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _fits(load_tables(spark, data_dir), OLS_SPEC)
    return fit.select(*KEYS, "terms", "coef", "n_train", "status")


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _fits(load_tables(spark, data_dir), RIDGE_SPEC)
    return fit.select(*KEYS, "terms", "coef", "alpha", "n_train", "status")


def gamma_glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _fits(load_tables(spark, data_dir), GAMMA_SPEC)
    return fit.select(*KEYS, "terms", "coef", "deviance", "n_train", "status")


def model_direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    fits = fitting.fit_models(store_model_input(t), KEYS, [OLS_SPEC, GAMMA_SPEC])
    fc = fitting.model_direct_forecast(fits, KEYS, weekly_events(t))
    return fc.select(*KEYS, "algorithm", "forecast_step", "ts", "forecast")


def recursive_lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fitting.model_input(store_masked(load_tables(spark, data_dir)), KEYS, None)
    return fitting.recursive_lag_forecast(rows, KEYS)


def lagged_interval_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fitting.model_input(store_masked(load_tables(spark, data_dir)), KEYS, None)
    return fitting.recursive_lag_forecast(rows, KEYS, coverage=0.95)


def changepoint_free_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    from tidecast.plans.selection_jobs import backtest_presets

    spec_rows = specs.refuse_invalid(t.model_specs, CHANGEPOINT_FREE_PRESETS)
    masked = staged(store_masked(t), "changepoint_free_backtest")
    fc = backtest_presets(t, masked, KEYS, spec_rows)
    means = scoring.mean_fold_metrics(fc, KEYS, metrics=("test_MAPE", "test_RMSE"))
    return means.select(*KEYS, "config_name", "test_MAPE", "test_RMSE", "n_folds", "n_complete")


def model_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return specs.spec_checks(load_tables(spark, data_dir).model_specs)


def series_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    spec_rows = specs.collect_specs(specs.chosen_specs(t.model_specs))
    stores = store_series(t).select(*KEYS).distinct()
    return specs.series_model_grid(stores, spec_rows)


def event_calendar_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.event_calendar_normalize(load_tables(spark, data_dir).event_days)


def holiday_week_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.holiday_week_events(load_tables(spark, data_dir).holiday_dates)


def event_week_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = features.event_calendar_normalize(load_tables(spark, data_dir).event_days)
    return features.event_week_offsets(norm)


def event_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return features.event_indicator_features(store_grid(t), KEYS, weekly_events(t))


def trend_fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trend_fourier_features(store_grid(load_tables(spark, data_dir)), KEYS)


def lagged_mean_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lagged_mean_feature(store_masked(load_tables(spark, data_dir)), KEYS)


def changepoint_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.changepoint_candidates(store_grid(load_tables(spark, data_dir)), KEYS)


def changepoint_hinge_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = store_grid(load_tables(spark, data_dir))
    feats = features.trend_fourier_features(grid, KEYS)
    cands = features.changepoint_candidates(grid, KEYS)
    return features.changepoint_hinge_terms(feats, cands, KEYS)


def seasonality_change_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features.trend_fourier_features(store_grid(load_tables(spark, data_dir)), KEYS)
    return features.seasonality_change_terms(feats, KEYS)


def changepoint_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changepoint dates per store, changepoint preset and fold (horizon 12 folds),
    searched net of growth and yearly seasonality on the fold's masked training weeks."""
    t = load_tables(spark, data_dir)
    chosen = specs.chosen_specs(t.model_specs).filter(F.col("changepoints").isNotNull())
    spec_rows = specs.collect_specs(chosen)
    rows = fitting.model_input(store_masked(t), KEYS, None)
    return fitting.changepoints_by_fold(rows, KEYS, spec_rows)
