"""Jobs on the models that a selection run chose: their coefficients and their forecast bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import features, fitting, inference, specs
from tidecast.plans.model_jobs import CHANGEPOINT_FREE_PRESETS
from tidecast.plans.selection_jobs import DEFAULT_AS_OF, SEGMENT_KEYS, run_model_selection_with_dir, selection_dir
from tidecast.sources.tables import load_tables


def _winning_series(spark: SparkSession, data_dir: str, as_of, presets: Sequence[str]):
    """Masked series with the name of their winning model, the events by week and the specifications."""
    tables = load_tables(spark, data_dir)
    winners, run = run_model_selection_with_dir(
        spark, tables, selection_dir(spark, data_dir, presets), as_of, presets)
    series = spark.read.parquet(f"{run}/series").join(winners.select(*SEGMENT_KEYS, "config_name"), SEGMENT_KEYS)
    return series, features.model_events(tables.event_days), specs.collect_specs(specs.chosen_specs(tables.model_specs, presets))


def winner_model_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, split_num: int = 12,
                         presets: Sequence[str] = CHANGEPOINT_FREE_PRESETS) -> DataFrame:
    """Estimate, standard error, t value and fit quality per term of each segment's winning model."""
    series, events, spec_rows = _winning_series(spark, data_dir, as_of, presets)
    keys = [*SEGMENT_KEYS, "config_name"]
    return inference.model_coefficients(fitting.model_input(series, keys, events), SEGMENT_KEYS, spec_rows, split_num)


def winner_forecast_intervals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, coverage: float = 0.95,
                              presets: Sequence[str] = CHANGEPOINT_FREE_PRESETS) -> DataFrame:
    """The next twelve weeks of each segment, with bands from its winning model's own residuals."""
    series, events, spec_rows = _winning_series(spark, data_dir, as_of, presets)
    keys = [*SEGMENT_KEYS, "config_name"]
    rows = fitting.model_input(inference.with_future_weeks(series, keys), keys, events)
    return inference.forecast_intervals(rows, SEGMENT_KEYS, spec_rows, coverage)
