"""Store-level jobs: the many-series input (one weekly series per store) and the series,
fold, straight-line backtest and report operators applied to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import extract, folds, reports, scoring, series, trend
from tidecast.sources.tables import load_tables

KEYS = ["site_num"]


def store_series(tables) -> DataFrame:
    return extract.weekly_site_sales(tables.daily_sales, tables.fiscal_calendar)


def store_grid(tables) -> DataFrame:
    return series.regular_weekly_grid(store_series(tables), KEYS)


def store_masked(tables) -> DataFrame:
    return series.anomaly_masking(store_grid(tables), tables.anomaly_windows, KEYS)


def store_trend_forecasts(tables) -> DataFrame:
    return trend.rolling_trend_forecasts(store_masked(tables), KEYS)


def weekly_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_series(load_tables(spark, data_dir))


def weekly_sales_as_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return extract.weekly_sales_as_posted(t.daily_sales, t.fiscal_calendar)


def regular_weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_grid(load_tables(spark, data_dir))


def anomaly_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_masked(load_tables(spark, data_dir))


def anomaly_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return series.anomaly_adjustment(store_grid(t), t.anomaly_windows, KEYS)


def scale_by_series_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.scale_by_series_max(store_grid(load_tables(spark, data_dir)), KEYS)


def fixed_bucket_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fixed_bucket_resample(store_masked(load_tables(spark, data_dir)), KEYS)


def series_coverage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    grid = store_grid(t)
    masked = series.anomaly_masking(grid, t.anomaly_windows, KEYS)
    return series.series_coverage_status(masked, grid, KEYS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.holdout_split(store_grid(load_tables(spark, data_dir)), KEYS)


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.rolling_origin_folds(store_grid(load_tables(spark, data_dir)), KEYS)


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = trend.trend_fit(store_masked(load_tables(spark, data_dir)), KEYS)
    return fit.select(*KEYS, "intercept", "slope", "n_train", "r2", "status")


def direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = trend.trend_fit(store_masked(load_tables(spark, data_dir)), KEYS)
    return trend.direct_forecast(fit, KEYS)


def forecast_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = direct_forecast(spark, data_dir)
    return trend.forecast_floor(fc).select(*KEYS, "forecast_step", "ts", "forecast", "floored")


def residual_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.residual_prediction_intervals(store_masked(load_tables(spark, data_dir)), KEYS)


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.coefficient_summary(store_masked(load_tables(spark, data_dir)), KEYS)


def rolling_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_trend_forecasts(load_tables(spark, data_dir))


def fold_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.fold_error_metrics(store_trend_forecasts(load_tables(spark, data_dir)), KEYS)


def mean_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.mean_fold_metrics(store_trend_forecasts(load_tables(spark, data_dir)), KEYS)


def _trend_winners(tables):
    fc = store_trend_forecasts(tables)
    return fc, scoring.best_model_choice(scoring.mean_fold_metrics(fc, KEYS), KEYS)


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend_winners(load_tables(spark, data_dir))[1]


def winner_rolling_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    fc, winners = _trend_winners(load_tables(spark, data_dir))
    return scoring.winner_rolling_forecasts(fc, winners, KEYS)


def _winner_errors(spark, data_dir):
    return reports.forecast_errors(winner_rolling_forecasts(spark, data_dir), KEYS)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _winner_errors(spark, data_dir)


def weekly_error_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_error_pivot(_winner_errors(spark, data_dir), KEYS)


def period_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_errors(_winner_errors(spark, data_dir), KEYS)


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.horizon_errors(_winner_errors(spark, data_dir), KEYS)


def fiscal_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.fiscal_fractions(load_tables(spark, data_dir).fiscal_calendar)


def current_week_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.current_week_cutoff(load_tables(spark, data_dir).fiscal_calendar)


def active_eligible_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.active_eligible_sites(load_tables(spark, data_dir).sites)


def scan_code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return extract.scan_code_normalize(t.daily_sales, t.articles)


def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.sales_star_join(load_tables(spark, data_dir))


def trend_backtest_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line backtest of each customer group's weekly sales: mean fold MAPE and
    RMSE over up to eighteen folds, twelve weeks ahead."""
    t = load_tables(spark, data_dir)
    keys = ["customer_group"]
    weekly = extract.weekly_group_series(t, "customer_group")
    grid = series.regular_weekly_grid(weekly, keys)
    masked = series.anomaly_masking(grid, t.anomaly_windows, keys)
    fc = trend.rolling_trend_forecasts(masked, keys)
    means = scoring.mean_fold_metrics(fc, keys, metrics=("test_MAPE", "test_RMSE"))
    return means.select(*keys, "test_MAPE", "test_RMSE", "n_folds")


def late_posting_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return extract.late_posting_restatements(t.daily_sales, t.fiscal_calendar)
