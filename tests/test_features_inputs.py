"""Event calendars, folds, specs and uploaded-text parsing on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidecast.operators import features, folds, specs
from tidecast.sources import uploads


def test_event_names_collapse_and_offsets(spark):
    ev = spark.createDataFrame(
        [("Harvest_Promo ", dt.date(2018, 10, 6), "x"), ("harvest_promo", dt.date(2018, 10, 6), "x"),
         ("harvest_promo", dt.date(2018, 10, 4), "y")], "event string, event_date date, label string")
    norm = features.event_calendar_normalize(ev)
    rows = {(r.event, r.event_date): (r.on_grid, r.label) for r in norm.collect()}
    assert rows == {("harvest_promo", dt.date(2018, 10, 6)): (True, "x"),
                    ("harvest_promo", dt.date(2018, 10, 4)): (False, "y")}
    shifted = features.event_week_offsets(norm, (0, 1, -1))
    names = {(r.event, r.event_date) for r in shifted.collect()}
    assert names == {("harvest_promo", dt.date(2018, 10, 6)),
                     ("harvest_promo_plus1", dt.date(2018, 10, 13)),
                     ("harvest_promo_minus1", dt.date(2018, 9, 29))}


def test_holidays_snap_to_saturday(spark):
    hol = spark.createDataFrame(
        [("ca", "Harvest Monday", dt.date(2016, 10, 10)), ("CA", "harvest monday ", dt.date(2016, 10, 10)),
         ("US", "Other", dt.date(2016, 10, 10))], "country string, holiday string, holiday_date date")
    rows = features.holiday_week_events(hol).collect()
    assert [(r.event, r.week_end) for r in rows] == [("harvest monday", dt.date(2016, 10, 15))]


@pytest.mark.parametrize("n,expected", [(139, 0), (140, 1), (190, 17), (191, 18)])
def test_fold_counts(spark, n, expected):
    start = dt.date(2018, 1, 6)
    grid = spark.createDataFrame([("s", start + dt.timedelta(days=7 * i)) for i in range(n)],
                                 "site_num string, week_end date")
    f = folds.rolling_origin_folds(grid, ["site_num"]).orderBy("split_num").collect()
    assert len(f) == expected
    if expected:
        last = f[-1]
        assert last.test_end == start + dt.timedelta(days=7 * (n - 1))
        assert (last.test_start - last.train_end).days == 7


def test_spec_validation_reasons(spark, sf0001):
    from tidecast.sources.tables import read_table
    given = read_table(spark, sf0001, "model_specs")
    assert specs.spec_checks(given).filter("NOT valid").count() == 0
    bad = given.limit(1).withColumn("algorithm", F.lit("arima"))
    assert specs.spec_checks(bad).first().reason == "algorithm"
    with pytest.raises(ValueError):
        specs.refuse_invalid(given, ["poc_0", "no_such_model"])


def test_upload_text_parsing(spark):
    # made-up upload rows for the test, including malformed dates and values
    rows = [(1, "s", 1, "2019-02-01", " 1,200 "), (2, "s", 2, "2019-02-30", "5"),
            (3, "s", 3, " 2019-02-01", "5"), (4, "s", 4, "02/01/2019", "NaN"),
            (5, "s", 5, "2019-03-01 00:00:00", " -2.5 "), (6, "s", 6, None, "1"),
            (7, "s", 1, "2019-02-01", "7")]
    df = spark.createDataFrame(rows, "upload_id bigint, series_name string, row_num int, "
                               "date_text string, value_text string")
    lenient = {r.upload_id: r.ok for r in uploads.parse_series_dates(df).collect()}
    assert lenient == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False, 7: True}
    clean = uploads.clean_series(uploads.parsed_uploads(df)).orderBy("ts").collect()
    assert [(r.ts, r.y, r.upload_id) for r in clean] == [
        (dt.datetime(2019, 2, 1), 7.0, 7), (dt.datetime(2019, 3, 1), -2.5, 5)]
    with pytest.raises(Exception, match="unparsable"):
        uploads.parse_series_dates(df, strict=True).collect()
    ok_only = df.filter(F.col("upload_id").isin(1, 4, 6))
    assert uploads.parse_series_dates(ok_only, strict=True).count() == 3
