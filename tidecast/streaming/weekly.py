"""Weekly sales kept current from a stream of posting lines.

Resent lines repeat their ``post_id``; Spark's streaming deduplication keeps the seen ids
in the state store (partitioned by id across executors and saved with the checkpoint), so
a repeat counts once however late it arrives, across batches and restarts. The weekly
aggregate runs in update mode; each micro-batch upserts the store-weeks it changed into a
table with one version per week and batch id, so a replayed batch rewrites its own versions
and the result never depends on how the stream is cut or restarted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import broadcast_if_small, python_week_end, scan_code_value
from tidecast.operators import extract
from tidecast.session import new_run_dir
from tidecast.sources.tables import SCHEMAS

VERSION_COL = "batch_version"
PERIOD_COL = "week_end"


def read_sales_stream(spark: SparkSession, folder: str, file_glob: str = "daily_sales*.parquet",
                      files_per_batch: int = 100) -> DataFrame:
    """Posting lines as a stream, in arrival order, ``files_per_batch`` files per micro-batch.

    ``file_glob`` names single files in ``folder`` or tables stored as folders of part files.
    Fails if nothing matches, so a wrong path can't pass for an empty table."""
    path = f"{folder}/{file_glob}"
    spark.read.schema(SCHEMAS["daily_sales"]).parquet(path)
    return (spark.readStream.schema(SCHEMAS["daily_sales"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Any other fault of
    the storage fails the job: taking it for an empty table would lose what is stored."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_rows(spark: SparkSession, table_dir: str, before: int | None = None,
                periods: Sequence | None = None) -> DataFrame | None:
    """Rows of the newest version of every period (or of ``periods``), or None if nothing is stored.

    ``before`` leaves out the versions of that batch and later ones. Finding the versions reads
    partition names only, and the join prunes all other versions from the scan."""
    table = read_if_written(spark, table_dir)
    if table is None:
        return None
    if before is not None:
        table = table.filter(F.col(VERSION_COL) < before)
    if periods is not None:
        table = table.filter(F.col(PERIOD_COL).isin(list(periods)))
    newest = table.groupBy(PERIOD_COL).agg(F.max(VERSION_COL).alias(VERSION_COL))
    return table.join(newest, [PERIOD_COL, VERSION_COL]).drop(VERSION_COL)


def upsert_by_batch(table_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: replaces the batch's keys by the batch's rows (full running values
    in update mode). Only weeks that the batch touches get a new version, so what is written
    follows the changed weeks and not the table."""
    keys = list(keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            periods = [r[0] for r in batch.select(PERIOD_COL).distinct().collect()]
            stored = latest_rows(batch.sparkSession, table_dir, batch_id, periods)
            merged = batch if stored is None else stored.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
            (merged.withColumn(VERSION_COL, F.lit(batch_id)).repartition(PERIOD_COL).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD_COL, VERSION_COL).parquet(table_dir))
        finally:
            batch.unpersist()

    return handle


def run_upsert_stream(spark: SparkSession, updates: DataFrame, keys: Sequence[str],
                      run_dir: str) -> DataFrame:
    """Run an update-mode aggregate stream to the end of its input and return the table.

    State is kept on the executors' disks: the ids seen grow with the lines and would fill their memory."""
    table_dir, provider = f"{run_dir}/table", "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (updates.writeStream.outputMode("update")
                 .option("checkpointLocation", f"{run_dir}/checkpoint")
                 .foreachBatch(upsert_by_batch(table_dir, keys))
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(provider, before)
    query.awaitTermination()
    table = latest_rows(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], updates.schema)
    return table.select(*updates.columns)


def weekly_updates(lines: DataFrame, calendar: DataFrame, keys: Sequence[str],
                   after_year: int = extract.FIRST_YEAR_AFTER,
                   dedupe: Sequence[str] = ("post_id",)) -> DataFrame:
    """Streaming weekly aggregate over deduplicated lines (open week kept)."""
    cal = calendar.filter(F.col("cal_year") > after_year).select("cal_date", "week_end")
    joined = lines.join(broadcast_if_small(cal), lines["sale_date"] == cal["cal_date"]).drop("cal_date")
    unique = joined.dropDuplicates(list(dedupe))
    return (unique.groupBy(*keys, "week_end")
            .agg(F.sum("amount").cast("double").alias("sales"),
                 F.count(F.lit(1)).alias("n_lines")))


def weekly_store_stream(spark: SparkSession, sales_folder: str, calendar: DataFrame,
                        run_dir: str, file_glob: str = "daily_sales*.parquet",
                        files_per_batch: int = 100) -> DataFrame:
    """Run the weekly store table forward over whatever posting files have arrived in
    ``sales_folder``; rerunning with the same ``run_dir`` resumes from its checkpoint."""
    stream = read_sales_stream(spark, sales_folder, file_glob, files_per_batch)
    lines = stream.select("post_id", "sale_date", "site_num", "amount")
    updates = weekly_updates(lines, calendar, ["site_num"])
    return run_upsert_stream(spark, updates, ["site_num", "week_end"], run_dir)


def streaming_weekly_sales(spark: SparkSession, data_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Weekly store sales kept current from the posting stream (open week kept)."""
    from tidecast.sources.tables import read_table

    run_dir = run_dir or new_run_dir(spark, "streaming_weekly_sales")
    return weekly_store_stream(spark, data_dir, read_table(spark, data_dir, "fiscal_calendar"),
                               run_dir)


def stream_segment_actuals(spark: SparkSession, tables, data_dir: str,
                           as_of=dt.date(2022, 1, 16), run_dir: str | None = None) -> DataFrame:
    """Weekly segment sales under the extract rules at ``as_of``, kept current from the
    posting stream; each (post_id, leaf) counted once."""
    run_dir = run_dir or new_run_dir(spark, "segment_actuals")
    leaves = extract.article_leaves(tables.articles, tables.merch_hierarchy,
                                    F.col("level3").isNotNull(), ("level3",))
    stores = extract.active_eligible_sites(tables.sites, as_of).select("site_num",
                                                                       "customer_group")
    cutoff = python_week_end(extract.as_of_date(as_of))
    cal = tables.fiscal_calendar.filter(F.col("week_end") < F.lit(cutoff))
    stream = read_sales_stream(spark, data_dir)
    lines = stream.select("post_id", "sale_date", "site_num", "scan_code", "amount")
    lines = lines.withColumn("code_value", scan_code_value(F.col("scan_code")))
    lines = lines.join(broadcast_if_small(leaves), lines["code_value"] == leaves["scan_code"]).drop(
        leaves["scan_code"])
    lines = lines.join(broadcast_if_small(stores), "site_num")
    updates = weekly_updates(lines, cal, ["level3", "customer_group"],
                             dedupe=("post_id", "leaf_code"))
    table = run_upsert_stream(spark, updates, ["level3", "customer_group", "week_end"], run_dir)
    return table.select("level3", "customer_group", "week_end",
                        F.col("sales").alias("actual"))
