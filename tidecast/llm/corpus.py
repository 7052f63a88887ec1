"""Helpers shared by the corpus operators: table reading, folds and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import new_run_dir


# Texts vary from a word to a book, so batches sent to Python are bounded by bytes, not rows.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's text modulo ``modulus``: a stable fold number, NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def in_fold(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether the document belongs to the held-out fold; a NULL id never does."""
    return F.coalesce(id_remainder(doc_id, modulus) == remainder, F.lit(False))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    What follows depends on files that every executor can read, so losing an executor
    never repeats the work before this point. The session's own batch size holds again afterwards.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{job}")
    name, size = BATCH_BYTES
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(name, before)
    return spark.read.schema(df.schema).parquet(path)
