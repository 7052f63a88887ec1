"""Jobs that account for posted sales and help to plan the forecasts: at which level, and how often."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import reconciliation, replays
from tidecast.sources.tables import load_tables


def extract_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, how much of the posted sales the extract keeps and how much each rule leaves out."""
    return reconciliation.extract_reconciliation(reconciliation.line_outcomes(load_tables(spark, data_dir)))


def granularity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest errors of the same sales as one total, by group, category, segment and store."""
    tables = load_tables(spark, data_dir)
    return replays.granularity_errors(replays.granularity_series(tables), tables.anomaly_windows)


def forecast_cadence_replay(spark: SparkSession, data_dir: str, cadences: Sequence[int] = (1, 4, 12)) -> DataFrame:
    """Errors over a year of forecasting every week, every four and every twelve, on the sales posted by each run."""
    tables = load_tables(spark, data_dir)
    known = replays.staged(replays.sales_by_first_run(tables), "sales_by_first_run")
    return replays.cadence_errors(known, tables.anomaly_windows, cadences)
