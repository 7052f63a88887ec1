"""Partitioned JDBC reads and small literal tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 1,
              options: dict | None = None) -> DataFrame:
    """Run ``query`` in the database and load its result.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in
    parallel instead of pulling the whole result through one connection. Sort in Spark, not
    in ``query``: a trailing ORDER BY outside the subquery breaks the schema probe."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table from literal rows, e.g. anomaly windows or event dates typed by hand."""
    return spark.createDataFrame(list(rows), schema)
