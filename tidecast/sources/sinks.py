"""Result tables: Parquet partitioned by a column, replacing only the partitions written."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidecast.session import new_run_dir, shared_dir


def write_partitions(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Write ``df`` below ``path`` partitioned by ``partition_by``; a rerun replaces only
    the partitions present in ``df`` (dynamic partition overwrite), so reruns are
    idempotent and other partitions stay untouched."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def results_root(spark: SparkSession, data_dir: str) -> str:
    """Stable result folder for jobs over ``data_dir`` below the shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidecast/results/{tag}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Used where one input feeds several plans (so the sales lines are scanned once) and to
    cut lineage before long fit stages, so a lost executor never reaches back to the scan."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/data"
    write_table(df, path)
    return spark.read.parquet(path)
