"""Store-level jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from tests.oracle import assert_matches
from tidecast.plans import data_jobs, store_jobs, store_sql

STORE_QUERIES = [
    "weekly_site_sales", "weekly_sales_as_posted", "regular_weekly_grid", "anomaly_masking",
    "anomaly_adjustment", "scale_by_series_max", "fixed_bucket_resample",
    "series_coverage_status", "holdout_split", "rolling_origin_folds", "trend_fit",
    "direct_forecast", "forecast_floor", "residual_prediction_intervals",
    "coefficient_summary", "rolling_forecast_table", "fold_error_metrics",
    "mean_fold_metrics", "best_model_choice", "winner_rolling_forecasts", "forecast_errors",
    "weekly_error_pivot", "period_errors", "horizon_errors", "fiscal_fractions",
    "current_week_cutoff", "active_eligible_sites", "scan_code_normalize", "sales_star_join",
    "late_posting_restatements",
]

ODD_QUERIES = ["weekly_site_sales", "regular_weekly_grid", "anomaly_masking",
               "rolling_forecast_table", "mean_fold_metrics", "scan_code_normalize",
               "sales_star_join"]


@pytest.mark.parametrize("name", STORE_QUERIES)
def test_store_query_matches_sql(spark, sf001, name):
    df = getattr(store_jobs, name)(spark, sf001)
    assert_matches(df, getattr(store_sql, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_store_query_on_odd_rows(spark, odd, name):
    df = getattr(store_jobs, name)(spark, odd)
    assert_matches(df, getattr(store_sql, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", ["weekly_sales_extract", "weekly_segment_series"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segment_extract_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(data_jobs, name)(spark, data_dir)
    assert_matches(df, getattr(store_sql, name.upper() + "_SQL"), data_dir)


def test_repeated_week_is_an_error(spark):
    from tidecast.operators import series
    import datetime as dt
    df = spark.createDataFrame(
        [("a", dt.date(2021, 1, 2), 1.0), ("a", dt.date(2021, 1, 2), 2.0)],
        "site_num string, week_end date, sales double")
    with pytest.raises(Exception, match="repeated or non-Saturday"):
        series.regular_weekly_grid(df, ["site_num"]).collect()


@pytest.mark.parametrize("name", ["sales_input_validation", "csv_series_load"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_data_jobs_match_sql(spark, request, name, folder):
    from tidecast.plans import data_sql
    data_dir = request.getfixturevalue(folder)
    df = getattr(data_jobs, name)(spark, data_dir)
    assert_matches(df, getattr(data_sql, name.upper() + "_SQL"), data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_backtest_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = store_jobs.trend_backtest_by_group(spark, data_dir)
    assert_matches(df, store_sql.TREND_BACKTEST_BY_GROUP_SQL, data_dir)
