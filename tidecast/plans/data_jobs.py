"""Jobs that store tables: the segment extract, input validation, uploaded series and the
partitioned weekly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import extract
from tidecast.session import new_run_dir
from tidecast.sources import uploads
from tidecast.sources.sinks import results_root, write_partitions, write_table
from tidecast.sources.tables import load_tables


def require_unique(df: DataFrame, key: str, table: str) -> None:
    """Refuse a dimension whose key repeats (a repeat would multiply sales in joins)."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{table}.{key} is not unique, e.g. {dup[0][key]!r}")


def run_weekly_sales_extract(spark: SparkSession, tables, out_dir: str, as_of=dt.date(2022, 1, 16),
                             level2: str = "Grocery", customer_group: str = "Market",
                             **kwargs) -> DataFrame:
    """Extract one segment's weekly series and store it in the weekly table partitioned
    by segment, replacing that segment. Dimension keys are checked first.

    A stored segment also has one row without a week, so that a run without any sale still
    replaces what an earlier run stored."""
    require_unique(tables.fiscal_calendar, "cal_date", "fiscal_calendar")
    require_unique(tables.merch_hierarchy, "leaf_code", "merch_hierarchy")
    require_unique(tables.sites, "site_num", "sites")
    weekly = extract.weekly_sales_extract(tables, as_of, level2, customer_group, **kwargs)
    segment = f"{level2}|{customer_group}"
    no_week = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in weekly.schema])
    rows = weekly.unionByName(no_week).withColumn("segment", F.lit(segment))
    write_partitions(rows, f"{out_dir}/weekly_series", "segment")
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/weekly_series")
    return (stored.filter((F.col("segment") == segment) & F.col("week_end").isNotNull())
            .select("week_end", "sales", "year_period", "year_quarter"))


def weekly_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir)
    return run_weekly_sales_extract(spark, tables, results_root(spark, data_dir))


def weekly_segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment's weekly series, stored partitioned by customer group.

    Each run writes its own folder, so groups that no longer sell leave no rows behind."""
    weekly = extract.weekly_segment_series(load_tables(spark, data_dir))
    out = new_run_dir(spark, "segment_series")
    write_partitions(weekly, out, "customer_group")
    return spark.read.schema(weekly.schema).parquet(out).select("level3", "customer_group", "week_end", "sales")


def sales_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per check. Writes quarantined lines with their first failing check
    and the clean fact (one row per post_id) partitioned by sale month."""
    tables = load_tables(spark, data_dir)
    run = new_run_dir(spark, "sales_input_validation")
    write_table(extract.flag_sales_defects(tables), f"{run}/flagged")
    flagged = spark.read.parquet(f"{run}/flagged")
    cols = [c for c in tables.daily_sales.columns]
    write_table(flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason"),
                f"{run}/quarantine")
    clean = flagged.filter(F.col("reason").isNull()).select(
        *cols, F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
    # A month goes to a few tasks, not to all: else every task would write a file per month.
    clean = clean.repartition("sale_month", F.pmod("post_id", F.lit(8)))
    write_partitions(clean, f"{run}/clean_sales", "sale_month")
    return extract.sales_check_counts(flagged, tables)


def csv_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploads table into one clean row per series and time."""
    return load_series(spark, load_tables(spark, data_dir).uploaded_series)


def load_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse uploaded CSV files below ``path`` into one clean row per series and time."""
    return load_series(spark, uploads.file_uploads(spark, path))


def load_series(spark: SparkSession, uploaded: DataFrame) -> DataFrame:
    """Parse uploaded series text into one clean row per series and time. Rows whose date
    does not parse are quarantined with their upload_id; the table and a 100-row preview
    are written."""
    run = new_run_dir(spark, "csv_series_load")
    parsed = uploads.parsed_uploads(uploaded)
    write_table(parsed.filter(F.col("ts").isNull()).select("upload_id", "series_name",
                                                           "date_text"), f"{run}/quarantine")
    write_table(uploads.clean_series(parsed), f"{run}/series")
    table = spark.read.parquet(f"{run}/series")
    write_table(uploads.preview(table, ["series_name", "ts"]), f"{run}/preview")
    return table.select("series_name", "ts", "y", "upload_id")


def parse_series_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_series_dates(load_tables(spark, data_dir).uploaded_series)


def partitioned_result_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly store sales stored by year, then the 2020 partition replaced by the sales
    as posted by 2021-06-01; other years stay as written."""
    tables = load_tables(spark, data_dir)
    out = f"{new_run_dir(spark, 'partitioned_result_write')}/weekly"
    full = extract.weekly_site_sales(tables.daily_sales, tables.fiscal_calendar)
    write_partitions(full.withColumn("year", F.year("week_end")), out, "year")
    posted = extract.weekly_sales_as_posted(tables.daily_sales, tables.fiscal_calendar,
                                            "2021-06-01 00:00:00")
    posted = posted.filter(F.year("week_end") == 2020).withColumn("year", F.year("week_end"))
    write_partitions(posted, out, "year")
    return spark.read.parquet(out).select("site_num", "week_end", "sales",
                                          F.col("year").cast("int").alias("year"))
