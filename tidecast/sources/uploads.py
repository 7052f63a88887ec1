"""Uploaded series: CSV files with a header, and typed date and value text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Accepted date forms; the second is month, day, year.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
MONTH_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


UPLOAD_FILE = "upload_id bigint, series_name string, DATE string, Value string"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV files with a header each, in UTF-8. Fields keep their spaces, quotes and line breaks.

    Quotes are doubled inside quoted fields. An unquoted empty field is NULL, a quoted one is empty
    text. A file whose header differs from ``schema`` fails the job. Quoted line breaks keep a file
    from being split, so large uploads should come as many files."""
    # With its default, the empty string, the reader would take quoted empty text for NULL too.
    return (spark.read.schema(schema).option("nullValue", "\0").option("header", True).option("enforceSchema", False)
            .option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("mode", "FAILFAST").csv(path))


def file_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Rows of uploaded files below ``path`` under the names of the uploads table."""
    rows = read_csv(spark, path, UPLOAD_FILE)
    return rows.select("upload_id", F.coalesce("series_name", F.lit("")).alias("series_name"),
                       F.col("DATE").alias("date_text"), F.col("Value").alias("value_text"))


def parse_date_text(text: Column) -> Column:
    """Timestamp (no zone) of text in one of the accepted forms naming a real date and
    time, else NULL. Surrounding spaces make text unparsable."""
    iso = F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2")
    return F.when(iso.rlike(ISO_TIME), iso.try_cast("timestamp_ntz"))


def parse_value_text(text: Column) -> Column:
    """Number of text that is, after trimming spaces, an optional sign, digits and an
    optional decimal part; NULL otherwise (NaN, '-', thousands separators, empty)."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.cast("double"))


def parse_series_dates(uploads: DataFrame, strict: bool = False) -> DataFrame:
    """Parsed time per uploaded row; strict mode fails the job on unparsable text."""
    ts = parse_date_text(F.col("date_text"))
    out = uploads.select("upload_id", "date_text", ts.alias("ts"))
    if strict:
        out = out.filter(F.assert_true(F.col("date_text").isNull() | F.col("ts").isNotNull(),
                                       F.lit("unparsable date text")).isNull())
    return out.select("upload_id", "ts", F.col("ts").isNotNull().alias("ok"))


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", "series_name", "date_text",
                          parse_date_text(F.col("date_text")).alias("ts"),
                          parse_value_text(F.col("value_text")).alias("y"))


def clean_series(parsed: DataFrame) -> DataFrame:
    """One row per (series_name, ts): the row with the largest upload_id wins. Partial
    aggregation (max_by) keeps a hot series from landing whole in one task."""
    ok = parsed.filter(F.col("ts").isNotNull())
    return (ok.groupBy("series_name", "ts")
            .agg(F.max_by("y", "upload_id").alias("y"), F.max("upload_id").alias("upload_id")))


def preview(df: DataFrame, order: list[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n report)."""
    return df.orderBy(*order).limit(n)
