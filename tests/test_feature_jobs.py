"""Feature, task-list and partitioned-write jobs against the same values worked out row by row."""

import datetime as dt
import math

import pytest

from tidecast.plans import data_jobs, model_jobs, store_jobs

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module")
def masked(spark, sf0001):
    return {(r["site_num"], r["week_end"]): r["y"] for r in store_jobs.anomaly_masking(spark, sf0001).collect()}


def test_lagged_means(spark, sf0001, masked):
    rows = model_jobs.lagged_mean_feature(spark, sf0001).collect()
    assert len(rows) == len(masked)
    for r in rows:
        lags = [v for k in range(1, 5) if (v := masked.get((r["site_num"], r["week_end"] - k * WEEK))) is not None]
        assert r["n_lags"] == len(lags)
        assert r["lag_mean"] == (pytest.approx(sum(lags) / len(lags)) if lags else None)


def test_changepoint_candidates_stop_before_the_end(spark, sf0001, masked):
    expected = set()
    for site in {s for s, _ in masked}:
        weeks = [w for s, w in masked if s == site]
        day, k = min(weeks), 0
        while day <= max(weeks) - dt.timedelta(days=180):
            expected.add((site, day, k))
            day, k = day + 2 * WEEK, k + 1
    assert {tuple(r) for r in model_jobs.changepoint_candidates(spark, sf0001).collect()} == expected


def test_growth_and_seasonal_terms(spark, sf0001, masked):
    first = {}
    for site, week in masked:
        first[site] = min(week, first.get(site, week))
    rows = model_jobs.trend_fourier_features(spark, sf0001).collect()
    assert len(rows) == len(masked)
    for r in rows[::50]:
        day = (r["week_end"] - dt.date(1970, 1, 1)).days
        assert r["t"] == pytest.approx((r["week_end"] - first[r["site_num"]]).days / 365.25)
        assert r["fourier"] == pytest.approx([f(2 * math.pi * k * day / 365.25) for k in range(1, 16) for f in (math.sin, math.cos)], abs=1e-9)


def test_every_store_meets_every_model(spark, sf0001, masked):
    rows = model_jobs.series_model_grid(spark, sf0001).collect()
    models = {(r["config_name"], r["algorithm"]) for r in rows}
    assert len(models) == 12 and len(rows) == len({tuple(r) for r in rows}) == 12 * len({s for s, _ in masked})


def test_a_rewritten_year_leaves_the_others(spark, sf0001):
    full = {tuple(r) for r in store_jobs.weekly_site_sales(spark, sf0001).select("site_num", "week_end", "sales").collect()}
    posted = {tuple(r) for r in store_jobs.weekly_sales_as_posted(spark, sf0001).select("site_num", "week_end", "sales").collect()}
    rows = data_jobs.partitioned_result_write(spark, sf0001).collect()
    assert all(r["year"] == r["week_end"].year for r in rows)
    assert {tuple(r)[:3] for r in rows} == {r for r in full if r[1].year != 2020} | {r for r in posted if r[1].year == 2020}
