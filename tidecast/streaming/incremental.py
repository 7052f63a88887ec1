"""Daily merge of newly posted lines into a stored weekly store table.

Run ``k`` reads only lines with ``c(k-1) <= posted_at < c(k)`` (a pushed-down range on the
fact) and merges them into the weekly table. State lives below ``store_dir``:

* ``seen``: post_ids merged so far, partitioned by run and sale month. A resent line is an
  exact copy, so it has the same sale month; the anti-join against ``seen`` joins on
  (post_id, sale_month), so matching is per month and the month partitions let the reader
  skip months the new lines do not touch.
* ``weekly``: one version of the weekly table per run.
* ``commits``: the cutoff each finished run committed, written last.

A run that stops before committing is simply redone: it ignores its own earlier partial
output (it reads state of committed runs only) and overwrites its own partitions, so a
repeat leaves the same table. Cutoffs already passed when the job starts are merged in one
catch-up run, which gives the same table as running them one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.functions.columns import as_timestamp, broadcast_if_small
from tidecast.operators.extract import FIRST_YEAR_AFTER
from tidecast.sources.sinks import staged, write_partitions
from tidecast.streaming.weekly import read_if_written

KEYS = ["site_num", "week_end"]
# Schemas of the stored tables; a table may lack files after runs without any line.
SEEN = "post_id bigint, run_id int, sale_month date"
WEEKLY = "site_num string, week_end date, sales double, n_lines bigint, last_posted timestamp_ntz, run_id int"
COMMITS = "cutoff timestamp_ntz, run_id int"


def daily_cutoffs(latest: dt.datetime | None, first=dt.datetime(2017, 7, 3, 6)):
    """Every day at the time of ``first``, up to the first one after ``latest``."""
    out = [as_timestamp(first)]
    while latest is not None and out[-1] <= as_timestamp(latest):
        out.append(out[-1] + dt.timedelta(days=1))
    return out


def read_declared(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if nothing was written there yet."""
    found = read_if_written(spark, path, schema)
    if found is not None:
        return found
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def last_commit(spark: SparkSession, store_dir: str):
    """(run_id, cutoff) of the newest committed run, or (None, None)."""
    row = read_declared(spark, f"{store_dir}/commits", COMMITS).orderBy(F.col("run_id").desc()).first()
    return (None, None) if row is None else (row["run_id"], row["cutoff"])


def merge_run(spark: SparkSession, sales: DataFrame, calendar: DataFrame, store_dir: str,
              run_id: int, lower, upper, after_year: int = FIRST_YEAR_AFTER) -> None:
    """Merge lines posted in [lower, upper) into the weekly table as run ``run_id``."""
    prev_run, _ = last_commit(spark, store_dir)
    committed = F.col("run_id") <= F.lit(-1 if prev_run is None else prev_run)
    window = F.col("posted_at") < F.lit(as_timestamp(upper)).cast("timestamp_ntz")
    if lower is not None:
        window = window & (F.col("posted_at") >= F.lit(as_timestamp(lower)).cast("timestamp_ntz"))
    posted = staged(sales.filter(window).select("post_id", "sale_date", "site_num", "amount", "posted_at").distinct()
                    .withColumn("sale_month", F.trunc("sale_date", "month")), "posted_lines")
    # Only the months of the new lines are read back: a literal list prunes the other partitions.
    months = [r[0] for r in posted.select("sale_month").distinct().collect()]
    seen = read_declared(spark, f"{store_dir}/seen", SEEN).filter(committed & F.col("sale_month").isin(months))
    lines = staged(posted.join(seen.select("post_id", "sale_month"), ["post_id", "sale_month"], "left_anti"), "new_lines")
    write_partitions(lines.select("post_id", F.lit(run_id).alias("run_id"), "sale_month"),
                     f"{store_dir}/seen", ["run_id", "sale_month"])

    cal = calendar.filter(F.col("cal_year") > after_year).select("cal_date", "week_end")
    delta = (lines.join(broadcast_if_small(cal), lines["sale_date"] == cal["cal_date"])
             .groupBy(*KEYS)
             .agg(F.sum("amount").cast("double").alias("d_sales"),
                  F.count(F.lit(1)).alias("d_lines"), F.max("posted_at").alias("d_last")))
    base = read_declared(spark, f"{store_dir}/weekly", WEEKLY).filter(
        F.col("run_id") == F.lit(-1 if prev_run is None else prev_run)).drop("run_id")
    total = F.when(F.col("sales").isNotNull() | F.col("d_sales").isNotNull(),
                   F.coalesce("sales", F.lit(0.0)) + F.coalesce("d_sales", F.lit(0.0)))
    merged = base.join(delta, KEYS, "full").select(
        *KEYS, total.alias("sales"), (F.coalesce("n_lines", F.lit(0)) + F.coalesce("d_lines", F.lit(0))).alias("n_lines"),
        F.greatest("last_posted", "d_last").alias("last_posted"), F.lit(run_id).alias("run_id"))
    write_partitions(merged, f"{store_dir}/weekly", "run_id")
    commit = spark.range(1).select(F.lit(as_timestamp(upper)).cast("timestamp_ntz").alias("cutoff"), F.lit(run_id).alias("run_id"))
    write_partitions(commit, f"{store_dir}/commits", "run_id")


def run_incremental_merge(spark: SparkSession, sales: DataFrame, calendar: DataFrame,
                          store_dir: str, cutoffs: Sequence, now=None,
                          catch_up: bool = True, single_runs: int = 0) -> DataFrame:
    """Bring the weekly table up to the latest cutoff not after ``now`` (default: the last
    cutoff), restarting after the last committed cutoff. Returns the stored table.

    With ``catch_up``, cutoffs already passed are merged in one run, but for the last
    ``single_runs``, which are merged one by one."""
    schedule = sorted(as_timestamp(c) for c in cutoffs)
    limit = schedule[-1] if now is None else as_timestamp(now)
    due = [(i + 1, c) for i, c in enumerate(schedule) if c <= limit]
    done_run, done_cut = last_commit(spark, store_dir)
    pending = [(i, c) for i, c in due if done_run is None or i > done_run]
    if catch_up:
        pending = pending[-1 - single_runs:]
    lower = done_cut
    for run_id, cut in pending:
        merge_run(spark, sales, calendar, store_dir, run_id, lower, cut)
        lower = cut
    last_run, _ = last_commit(spark, store_dir)
    weekly = read_declared(spark, f"{store_dir}/weekly", WEEKLY)
    return weekly.filter(F.col("run_id") == F.lit(-1 if last_run is None else last_run)).drop("run_id")


def incremental_weekly_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The weekly store table after the daily run that follows the latest posted line: one run
    catches up with all earlier days, and the last three days are merged into it one by one."""
    from tidecast.session import new_run_dir
    from tidecast.sources.tables import read_table

    store_dir = store_dir or new_run_dir(spark, "incremental_weekly_merge")
    sales = read_table(spark, data_dir, "daily_sales")
    latest = sales.agg(F.max("posted_at")).first()[0]
    return run_incremental_merge(spark, sales, read_table(spark, data_dir, "fiscal_calendar"),
                                 store_dir, daily_cutoffs(latest), single_runs=3)
