"""Declared schemas of the retail tables and a loader that reads them with those schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, in DDL form, of the input tables.
SCHEMAS = {
    "daily_sales": "post_id bigint, sale_date date, site_num string, scan_code string, "
                   "amount decimal(18,4), units int, txn_ref string, posted_at timestamp_ntz",
    "uploaded_series": "upload_id bigint, series_name string, row_num int, date_text string, "
                       "value_text string",
    "fiscal_calendar": "cal_date date, week_end date, cal_year int, fiscal_year int, "
                       "fiscal_quarter int, fiscal_period int, fiscal_week int",
    "articles": "scan_code bigint, leaf_code string, article_desc string, pack_size string",
    "merch_hierarchy": "leaf_code string, level2 string, level3 string",
    "sites": "site_num string, site_name string, banner string, profile_code string, "
             "customer_group string, open_date date, close_date date",
    "anomaly_windows": "window_id bigint, start_date date, end_date date, delta double, "
                       "metric string",
    "event_days": "event string, event_date date, label string",
    "holiday_dates": "country string, holiday string, holiday_date date",
    "model_specs": "config_name string, algorithm string, growth string, yearly_order int, "
                   "quarterly_order int, monthly_order int, use_events boolean, "
                   "changepoints struct<strength:double, resample_days:int, every_days:int, "
                   "end_gap_days:int, yearly_order:int, change_days:int>, "
                   "lag_orders array<int>, lower_bound double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so a drifted file fails instead of coercing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazily read tables of one data folder."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
