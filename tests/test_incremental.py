"""Run-by-run merges equal one full merge, and repeats and restarts change nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidecast.sources.sinks import staged
from tidecast.sources.tables import read_table
from tidecast.streaming import incremental


def test_runs_restart_and_full_recompute_agree(spark, sf0001):
    sales = read_table(spark, sf0001, "daily_sales")
    cal = read_table(spark, sf0001, "fiscal_calendar")
    cutoffs = [dt.datetime(2019, 1, 1, 6), dt.datetime(2020, 6, 1, 6),
               dt.datetime(2021, 3, 1, 6), dt.datetime(2023, 2, 4, 6)]
    step_dir = tempfile.mkdtemp(prefix="tidecast-merge-")
    incremental.run_incremental_merge(spark, sales, cal, step_dir, cutoffs, now=cutoffs[1],
                                      catch_up=False)
    # a repeat of the same call after a stop changes nothing
    incremental.run_incremental_merge(spark, sales, cal, step_dir, cutoffs, now=cutoffs[1],
                                      catch_up=False)
    stepwise = incremental.run_incremental_merge(spark, sales, cal, step_dir, cutoffs,
                                                 catch_up=False)
    assert incremental.last_commit(spark, step_dir)[0] == 4
    one_dir = tempfile.mkdtemp(prefix="tidecast-merge-")
    once = incremental.run_incremental_merge(spark, sales, cal, one_dir, cutoffs)

    lines = sales.dropDuplicates(["post_id"])
    c = cal.filter("cal_year > 2017")
    full = (lines.join(c, lines.sale_date == c.cal_date).groupBy("site_num", "week_end")
            .agg(F.sum("amount").cast("double").alias("f_sales"),
                 F.count(F.lit(1)).alias("f_lines"), F.max("posted_at").alias("f_last")))
    for got in (stepwise, once):
        j = got.join(full, ["site_num", "week_end"], "full")
        assert j.count() == full.count() == got.count()
        bad = j.filter((F.abs(F.col("sales") - F.col("f_sales")) > 1e-9)
                       | (F.col("n_lines") != F.col("f_lines"))
                       | (F.col("last_posted") != F.col("f_last")))
        assert bad.count() == 0


def test_schedule_follows_the_latest_posted_line(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tidecast-late-")
    read_table(spark, sf0001, "fiscal_calendar").write.parquet(f"{folder}/fiscal_calendar.parquet")
    late = dt.datetime(2023, 5, 1, 6)
    # a made-up line, posted exactly at a cutoff long after the others
    sales = read_table(spark, sf0001, "daily_sales").limit(1).withColumns({
        "sale_date": F.lit(dt.date(2022, 1, 6)), "posted_at": F.lit(late).cast("timestamp_ntz")})
    sales.write.parquet(f"{folder}/daily_sales.parquet")
    rows = incremental.incremental_weekly_merge(spark, folder).collect()
    assert [(r["n_lines"], r["last_posted"]) for r in rows] == [(1, late)]
    assert incremental.daily_cutoffs(None) == incremental.daily_cutoffs(dt.datetime(2017, 7, 3, 5))


def _made_up_sales(spark, sf0001, posted):
    """Made-up lines of one store and day, each posted at the given time."""
    line = read_table(spark, sf0001, "daily_sales").where("amount is not null").limit(1)
    times = spark.createDataFrame(list(enumerate(posted)), "k int, at timestamp_ntz")
    return line.crossJoin(times).withColumns({
        "post_id": F.col("k").cast("long"), "sale_date": F.lit(dt.date(2022, 1, 6)), "posted_at": F.col("at"),
        "amount": F.lit(2).cast("decimal(18,4)")}).drop("k", "at")


def test_days_without_sales(spark, sf0001):
    cal = read_table(spark, sf0001, "fiscal_calendar")
    days = [dt.datetime(2022, 1, d, 6) for d in range(7, 13)]
    sales = staged(_made_up_sales(spark, sf0001, [dt.datetime(2022, 1, 9, 6), dt.datetime(2022, 1, 11, 6)]), "test")
    folder = tempfile.mkdtemp(prefix="tidecast-merge-")
    counts = [[(r["n_lines"], r["sales"]) for r in incremental.run_incremental_merge(
        spark, sales, cal, folder, days, now=day, catch_up=False).collect()] for day in days]
    # lines posted exactly at a cutoff belong to the next run
    assert counts == [[], [], [], [(1, 2.0)], [(1, 2.0)], [(2, 4.0)]]
    empty = tempfile.mkdtemp(prefix="tidecast-merge-")
    assert incremental.run_incremental_merge(spark, sales.limit(0), cal, empty, days, single_runs=2).collect() == []
    assert incremental.last_commit(spark, empty) == (6, days[-1])


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_a_stop_between_writes_changes_nothing(spark, sf0001, monkeypatch, writes):
    cal = read_table(spark, sf0001, "fiscal_calendar")
    posted = [dt.datetime(2022, 1, 8), dt.datetime(2022, 1, 9), dt.datetime(2022, 1, 9, 1)]
    sales = staged(_made_up_sales(spark, sf0001, posted), "test")
    sales = sales.unionByName(sales.where("post_id = 0").withColumn("posted_at", F.lit(posted[1]).cast("timestamp_ntz")))
    days = [dt.datetime(2022, 1, d, 6) for d in (8, 9)]
    folder = tempfile.mkdtemp(prefix="tidecast-merge-")
    incremental.run_incremental_merge(spark, sales, cal, folder, days, now=days[0])
    real, left = incremental.write_partitions, [writes]

    def stopping(*args):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        real(*args)

    monkeypatch.setattr(incremental, "write_partitions", stopping)
    try:
        incremental.run_incremental_merge(spark, sales, cal, folder, days)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(incremental, "write_partitions", real)
    for _ in range(2):
        rows = incremental.run_incremental_merge(spark, sales, cal, folder, days).collect()
        assert [(r["n_lines"], r["sales"], r["last_posted"]) for r in rows] == [(3, 6.0, posted[2])]
