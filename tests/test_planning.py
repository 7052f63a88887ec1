"""Reconciliation, granularity and cadence jobs against reference SQL and the laws they keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidecast.operators import extract, reconciliation, replays
from tidecast.plans import planning_jobs, planning_sql
from tidecast.sources.tables import load_tables

JOBS = [
    (planning_jobs.extract_sales_reconciliation, planning_sql.EXTRACT_SALES_RECONCILIATION_SQL),
    (planning_jobs.granularity_comparison, planning_sql.GRANULARITY_COMPARISON_SQL),
    (planning_jobs.forecast_cadence_replay, planning_sql.FORECAST_CADENCE_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_reference_sql(spark, job, sql, folder, sf001, odd):
    data_dir = {"sf0.01": sf001, "odd": odd}[folder]
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_every_line_is_accounted_for(spark, sf001):
    tables = load_tables(spark, sf001)
    found = planning_jobs.extract_sales_reconciliation(spark, sf001).toPandas()
    assert found.loc[found["reason"] != "listed_again", "n_lines"].sum() == tables.daily_sales.select("post_id").distinct().count()
    counted = found[found["reason"].isin(["kept", "listed_again"])].groupby("week_end")["amount"].sum()
    sales = {r["week_end"]: r["sales"] or 0.0 for r in extract.weekly_sales_extract(tables).collect()}
    assert {k: float(v) for k, v in counted.items()} == pytest.approx(sales)
    assert len(set(found["reason"])) >= 11


def test_reasons_come_in_order(spark, sf0001):
    tables = load_tables(spark, sf0001)
    kept = reconciliation.line_outcomes(tables).where("reason = 'kept'").select("post_id").limit(1)
    line = tables.daily_sales.join(kept, "post_id", "left_semi").distinct()
    changes = {  # made-up defects, each added to those after it
        "ineligible_site": {}, "unknown_site": {"site_num": F.lit("none")}, "unknown_article": {"scan_code": F.lit("7")},
        "bad_scan_code": {"scan_code": F.lit("1.5")}, "open_week": {"sale_date": F.lit(dt.date(2022, 1, 16))},
        "too_old": {"sale_date": F.lit(dt.date(2017, 12, 31))}, "not_in_calendar": {"sale_date": F.lit(dt.date(2035, 1, 1))}}
    site = line.first()["site_num"]
    for reason, change in changes.items():
        line = line.withColumns({k: v.cast(line.schema[k].dataType) for k, v in change.items()})
        tables.daily_sales = line
        assert [r["reason"] for r in reconciliation.line_outcomes(tables, excluded=[site]).collect()] == [reason]


def test_the_total_has_one_error(spark, sf001):
    rows = {r["granularity"]: r for r in planning_jobs.granularity_comparison(spark, sf001).collect()}
    assert set(rows) == set(replays.GRANULARITIES) and rows["total"]["n_series"] == 1
    assert rows["total"]["own_wape"] == pytest.approx(rows["total"]["total_wape"]) and rows["site"]["own_wape"] > 0


def test_short_histories_have_no_folds(spark, sf0001):
    tables = load_tables(spark, sf0001)
    tables.daily_sales = tables.daily_sales.where("sale_date > date '2021-01-01'")
    rows = replays.granularity_errors(replays.granularity_series(tables), tables.anomaly_windows).collect()
    assert len(rows) == 6 and {(r["own_wape"], r["total_wape"]) for r in rows} == {(None, None)}


def test_later_postings_never_change_a_forecast(spark, sf0001):
    tables = load_tables(spark, sf0001)
    before = replays.sales_by_first_run(tables, n_runs=2).where("from_run < 2")
    late = tables.daily_sales.withColumns({  # made-up lines, posted after the last run
        "post_id": -F.col("post_id"), "posted_at": F.lit(dt.datetime(2021, 1, 24, 6)).cast("timestamp_ntz")})
    tables.daily_sales = tables.daily_sales.unionByName(late)
    assert sorted(replays.sales_by_first_run(tables, n_runs=2).where("from_run < 2").collect()) == sorted(before.collect())
