"""Readers and writers: Parquet tables, uploaded CSV text, JDBC, partitioned result tables."""
