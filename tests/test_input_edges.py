"""Edge cases of inputs: tables stored as folders, windows, codes and times."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidecast.functions.columns import scan_code_value
from tidecast.operators import kernels, series
from tidecast.sources.tables import read_table
from tidecast.sources.uploads import parse_date_text
from tidecast.streaming import weekly


def test_stream_reads_a_table_stored_as_part_files(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "daily_sales").repartition(5).write.parquet(f"{tmp_path}/daily_sales.parquet")
    calendar = read_table(spark, sf0001, "fiscal_calendar")
    parts = weekly.weekly_store_stream(spark, str(tmp_path), calendar, f"{tmp_path}/parts", files_per_batch=3)
    whole = weekly.weekly_store_stream(spark, sf0001, calendar, f"{tmp_path}/whole")
    assert parts.count() == whole.count() > 0
    columns = ["site_num", "week_end", F.round("sales", 4), "n_lines"]
    assert parts.select(*columns).exceptAll(whole.select(*columns)).count() == 0


def test_stream_without_input_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        weekly.read_sales_stream(spark, str(tmp_path))


def test_window_without_a_saturday_covers_nothing(spark):
    windows = spark.createDataFrame(
        [(dt.date(2020, 3, 2), dt.date(2020, 3, 4), None, None), (dt.date(2020, 3, 6), dt.date(2020, 3, 14), None, None)],
        "start_date date, end_date date, delta double, metric string")
    weeks = {r["week_end"] for r in series.masked_weeks(windows).collect()}
    assert weeks == {dt.date(2020, 3, 7), dt.date(2020, 3, 14)}


def test_scan_code_with_a_newline_is_no_number(spark):
    codes = spark.createDataFrame([("4011\n",), ("004011",), ("1.5",)], "code string")
    assert [r[0] for r in codes.select(scan_code_value(F.col("code"))).collect()] == [None, 4011, None]


def test_times_do_not_pass_through_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = spark.createDataFrame([("2019-03-10 02:30:00",), ("03/10/2019",), ("2019-02-30",), ("2019-03-10\n",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in texts.select(parse_date_text(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2019-03-10 02:30:00", "2019-03-10 00:00:00", None, None]


def test_least_squares_of_a_short_series_matches_the_svd():
    week = np.arange(40) / 52.18
    X = np.column_stack([np.ones(40), week] + [f(2 * np.pi * k * week) for k in range(1, 11) for f in (np.sin, np.cos)])
    y = 50 + 3 * week + np.random.default_rng(3).normal(size=40)
    np.testing.assert_allclose(kernels.ols(X, y), np.linalg.pinv(X) @ y, rtol=1e-5, atol=1e-6)


def test_gamma_fit_is_ok_only_at_the_maximum():
    rng = np.random.default_rng(5)
    X = np.column_stack([np.ones(60), np.linspace(0, 1, 60)])
    y = rng.gamma(5.0, 1 / (0.02 + 0.01 * X[:, 1]) / 5.0)
    beta, _, status = kernels.gamma_glm(X, y)
    assert status == "ok"
    assert np.all(np.abs(X.T @ (1 / (X @ beta) - y)) <= 1e-5 * (np.abs(X).T @ y))
