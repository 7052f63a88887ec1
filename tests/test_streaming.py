"""The weekly stream counts each post_id once across batches and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidecast.sources.tables import read_table
from tidecast.streaming import weekly


def test_stream_matches_batch_across_restart(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "daily_sales.parquet"))
    n = table.num_rows
    folder = tempfile.mkdtemp(prefix="tidecast-stream-")
    run_dir = tempfile.mkdtemp(prefix="tidecast-run-")
    thirds = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    # a resend of early lines arriving in the last file
    resend = table.slice(0, 50)
    pq.write_table(thirds[0], os.path.join(folder, "daily_sales_1.parquet"))
    pq.write_table(thirds[1], os.path.join(folder, "daily_sales_2.parquet"))
    calendar = read_table(spark, sf0001, "fiscal_calendar")
    first = weekly.weekly_store_stream(spark, folder, calendar, run_dir).count()
    assert first > 0
    import pyarrow as pa
    pq.write_table(pa.concat_tables([thirds[2], resend]),
                   os.path.join(folder, "daily_sales_3.parquet"))
    result = weekly.weekly_store_stream(spark, folder, calendar, run_dir)

    sales = read_table(spark, sf0001, "daily_sales").dropDuplicates(["post_id"])
    cal = calendar.filter("cal_year > 2017")
    expected = (sales.join(cal, sales.sale_date == cal.cal_date)
                .groupBy("site_num", "week_end")
                .agg(F.sum("amount").cast("double").alias("e_sales"),
                     F.count(F.lit(1)).alias("e_lines")))
    joined = result.join(expected, ["site_num", "week_end"], "full")
    assert joined.count() == expected.count() == result.count()
    bad = joined.filter((F.abs(F.col("sales") - F.col("e_sales")) > 1e-9)
                        | (F.col("n_lines") != F.col("e_lines")))
    assert bad.count() == 0
