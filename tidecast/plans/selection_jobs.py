"""The yearly selection run, the refit-and-forecast run, monitoring, re-selection and
reporting, on segment series (level3 category by customer group).

Each job writes its tables below a result folder and returns what it stored, read back,
so callers never recompute a backtest. Backtest forecasts are written once and metrics,
winners and reports are computed from the written table; that also cuts lineage, so a
lost executor late in the job never sends Spark back to the fact scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import as_date
from tidecast.operators import extract, features, fitting, reports, scoring, series, specs, trend
from tidecast.session import new_run_dir
from tidecast.sources.sinks import results_root, staged, write_partitions, write_table
from tidecast.sources.tables import load_tables
from tidecast.streaming import weekly as streaming_weekly
import uuid

SEGMENT_KEYS = ["level3", "customer_group"]
DEFAULT_AS_OF = dt.date(2022, 1, 16)
DEFAULT_PRESETS = ("poc_0",)
SELECTION_PRESETS = ("poc_0", "poc_1", "poc_2", "poc_3", "poc_4", "poc_5", "poc_6")
COMPARISON_PRESETS = ("demo_1", "demo_2", "demo_3", "demo_4", "demo_5")


def segment_masked(tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    weekly = extract.weekly_segment_series(tables, as_of=as_of)
    grid = series.regular_weekly_grid(weekly, SEGMENT_KEYS)
    return series.anomaly_masking(grid, tables.anomaly_windows, SEGMENT_KEYS)


def is_straight_line(spec: dict) -> bool:
    """Whether a specification is the plain straight line, which runs as SQL aggregates."""
    return spec["algorithm"] == "ols" and not any(spec[term] for term in (
        "yearly_order", "quarterly_order", "monthly_order", "use_events", "changepoints", "lag_orders"))


def backtest_presets(tables, masked: DataFrame, keys: Sequence[str],
                     spec_rows: Sequence[dict], horizon: int = 12) -> DataFrame:
    """Rolling forecasts of the given presets. The straight line without events runs as
    SQL window aggregates; the others run as grouped NumPy fits."""
    line = [s for s in spec_rows if is_straight_line(s)]
    rest = [s for s in spec_rows if s not in line]
    cols = [*keys, "config_name", "split_num", "train_end_date", "forecast_step", "ts",
            "actual", "forecast"]
    parts = [trend.rolling_trend_forecasts(masked, keys, horizon=horizon,
                                           lower=s["lower_bound"], config_name=s["config_name"])
             .select(*cols) for s in line]
    if rest:
        rows = fitting.model_input(masked, keys, features.model_events(tables.event_days))
        parts.append(fitting.backtest(rows, keys, rest, horizon=horizon).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_model_selection(spark: SparkSession, tables, out_dir: str, as_of=DEFAULT_AS_OF,
                        presets: Sequence[str] = DEFAULT_PRESETS,
                        metric: str = "test_MAPE", keys: Sequence[str] = SEGMENT_KEYS,
                        masked: DataFrame | None = None, horizon: int = 12) -> DataFrame:
    """Phase one: backtest the presets on every series and store each series' winner.

    Writes the masked ``series``, ``status`` (every series, short ones included),
    ``rolling_forecasts``,
    ``fold_metrics`` and a winners snapshot into a fresh run folder, and the winners into
    ``winners`` partitioned by selection year (a rerun replaces that year). Returns the
    winners of this run; their folder is in the ``run_dir`` attribute-free second value
    of :func:`run_model_selection_with_dir`."""
    return run_model_selection_with_dir(spark, tables, out_dir, as_of, presets, metric, keys,
                                        masked, horizon)[0]


def run_model_selection_with_dir(spark: SparkSession, tables, out_dir: str,
                                 as_of=DEFAULT_AS_OF,
                                 presets: Sequence[str] = DEFAULT_PRESETS,
                                 metric: str = "test_MAPE",
                                 keys: Sequence[str] = SEGMENT_KEYS,
                                 masked: DataFrame | None = None, horizon: int = 12):
    """As :func:`run_model_selection`, returning (winners, run folder)."""
    keys = list(keys)
    day = as_date(as_of)
    spec_rows = specs.refuse_invalid(tables.model_specs, presets)
    if masked is None:
        masked = segment_masked(tables, day)
    run = f"{out_dir}/runs/{day.isoformat()}-{uuid.uuid4().hex}"
    # The masked series is written once: the status, the backtest and a later refit read it
    # instead of scanning the sales lines again.
    write_table(masked, f"{run}/series")
    masked = spark.read.parquet(f"{run}/series")
    status = series.series_coverage_status(
        masked, masked.select(*keys, "week_end", F.col("y").isNull().alias("is_gap")), keys,
        horizon)
    write_table(status.drop("n_gaps"), f"{run}/status")
    fc = backtest_presets(tables, masked, keys, spec_rows, horizon)
    write_table(fc, f"{run}/rolling_forecasts")
    fc = spark.read.parquet(f"{run}/rolling_forecasts")
    write_table(scoring.fold_error_metrics(fc, keys), f"{run}/fold_metrics")
    means = scoring.mean_fold_metrics(fc, keys)
    winners = scoring.best_model_choice(means, keys, metric, day)
    write_table(winners, f"{run}/winners")
    stored = spark.read.parquet(f"{run}/winners")
    write_partitions(stored.withColumn("selection_year", F.lit(day.year)), f"{out_dir}/winners",
                     "selection_year")
    return stored.select(*keys, "config_name", "metric", "score", "selected_on"), run


def selection_dir(spark: SparkSession, data_dir: str, presets: Sequence[str]) -> str:
    return f"{results_root(spark, data_dir)}/selection_{'_'.join(sorted(presets))}"


def model_selection_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        presets: Sequence[str] = DEFAULT_PRESETS) -> DataFrame:
    tables = load_tables(spark, data_dir)
    return run_model_selection(spark, tables, selection_dir(spark, data_dir, presets), as_of,
                               presets)


def run_refit_forecast(spark: SparkSession, tables, winners: DataFrame, masked: DataFrame,
                       out_dir: str, run_date, keys: Sequence[str] = SEGMENT_KEYS,
                       horizon: int = 12) -> DataFrame:
    """Phases two and three: refit each stored winner on its whole masked history and
    publish ``horizon`` future weeks, floored at the spec's lower bound.

    Writes ``refit_status`` per series and ``forecasts`` partitioned by run_date (a rerun
    replaces that partition), each also as a snapshot in a fresh run folder. Returns the
    forecasts of this run."""
    keys = list(keys)
    day = as_date(run_date)
    spec_rows = specs.collect_specs(tables.model_specs)
    line = [s["config_name"] for s in spec_rows if is_straight_line(s)]
    lower = F.create_map(*[F.lit(v) for s in spec_rows for v in (s["config_name"], s["lower_bound"])])
    mine = masked.join(winners.select(*keys, "config_name"), keys)
    run = f"{out_dir}/runs/{day.isoformat()}-{uuid.uuid4().hex}"

    # Both kinds of fit give one row per series, stored once; status and forecasts read it.
    straight = trend.trend_fit(mine.filter(F.col("config_name").isin(line)), [*keys, "config_name"])
    weeks = trend.direct_forecast(straight, [*keys, "config_name"], horizon)
    weeks = weeks.groupBy(*keys, "config_name").agg(
        F.sort_array(F.collect_list(F.struct("forecast_step", "forecast"))).getField("forecast").alias("forecasts"),
        F.date_sub(F.min("ts"), 7).alias("last_week"))
    fits = straight.select(*keys, "config_name", "status").join(weeks, [*keys, "config_name"], "left")
    rest = [s for s in spec_rows if s["config_name"] not in line]
    if rest:
        fits = fits.unionByName(fitting.refit_forecasts(
            mine.filter(~F.col("config_name").isin(line)), keys, rest,
            features.model_events(tables.event_days), horizon))
    write_table(fits, f"{run}/fits")
    fits = spark.read.parquet(f"{run}/fits")
    fc = fits.select(*keys, "config_name", "last_week", F.posexplode("forecasts").alias("at", "value")).select(
        *keys, "config_name", (F.col("at") + 1).alias("forecast_step"),
        F.date_add("last_week", 7 * (F.col("at") + 1)).alias("ts"),
        F.greatest("value", F.when(F.col("value").isNotNull(), lower[F.col("config_name")])).alias("forecast"))
    write_table(fits.select(*keys, "config_name", "status", F.lit(day).alias("run_date")), f"{run}/refit_status")
    write_table(fc.withColumn("run_date", F.lit(day)), f"{run}/forecasts")
    write_partitions(spark.read.parquet(f"{run}/refit_status"), f"{out_dir}/refit_status",
                     "run_date")
    stored = spark.read.parquet(f"{run}/forecasts")
    write_partitions(stored, f"{out_dir}/forecasts", "run_date")
    return stored.select(*keys, "config_name", "run_date", "forecast_step", "ts", "forecast")


def refit_forecast_run(spark: SparkSession, data_dir: str, run_date=DEFAULT_AS_OF,
                       presets: Sequence[str] = DEFAULT_PRESETS) -> DataFrame:
    tables = load_tables(spark, data_dir)
    day = as_date(run_date)
    winners, run = run_model_selection_with_dir(
        spark, tables, selection_dir(spark, data_dir, presets), day, presets)
    out = f"{results_root(spark, data_dir)}/refit_{'_'.join(sorted(presets))}"
    return run_refit_forecast(spark, tables, winners, spark.read.parquet(f"{run}/series"), out,
                              day)


def winner_error_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         presets: Sequence[str] = DEFAULT_PRESETS) -> DataFrame:
    """Weekly, four-week and whole-horizon errors of each segment's winning model per
    fold; writes the weekly pivot and the period and horizon tables."""
    keys = SEGMENT_KEYS
    tables = load_tables(spark, data_dir)
    winners, run = run_model_selection_with_dir(
        spark, tables, selection_dir(spark, data_dir, presets), as_of, presets)
    fc = spark.read.parquet(f"{run}/rolling_forecasts")
    errors = reports.forecast_errors(scoring.winner_rolling_forecasts(fc, winners, keys), keys)
    out = f"{run}/reports"
    write_table(reports.weekly_error_pivot(errors, keys), f"{out}/weekly_error_pivot")
    write_table(reports.period_errors(errors, keys), f"{out}/period_errors")
    write_table(reports.horizon_errors(errors, keys), f"{out}/horizon_errors")
    periods = spark.read.parquet(f"{out}/period_errors")
    horizon = spark.read.parquet(f"{out}/horizon_errors").select(
        *keys, "split_num", "e", "pe")
    return periods.join(horizon, [*keys, "split_num"]).select(
        *keys, "split_num", "train_end_date", "e_1", "e_2", "e_3", "pe_1", "pe_2", "pe_3",
        "e", "pe")


def forecast_bias_by_step(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          presets: Sequence[str] = DEFAULT_PRESETS) -> DataFrame:
    """Whether each segment's winning model forecasts too low (positive bias) or too high,
    per forecast step over all its folds."""
    keys = SEGMENT_KEYS
    winners, run = run_model_selection_with_dir(
        spark, load_tables(spark, data_dir), selection_dir(spark, data_dir, presets), as_of, presets)
    fc = scoring.winner_rolling_forecasts(spark.read.parquet(f"{run}/rolling_forecasts"), winners, keys)
    bias = reports.forecast_bias(reports.forecast_errors(fc, keys), keys)
    return winners.select(*keys, "config_name").join(bias, keys)


def segment_coverage_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Length, gaps, masked weeks and fold count of each segment series, to be read before a
    selection run: a series that is too short gets no winner."""
    tables = load_tables(spark, data_dir)
    weekly = extract.weekly_segment_series(tables, as_of=as_of)
    grid = staged(series.regular_weekly_grid(weekly, SEGMENT_KEYS), "segment_coverage_status")
    masked = series.anomaly_masking(grid, tables.anomaly_windows, SEGMENT_KEYS)
    return series.series_coverage_status(masked, grid, SEGMENT_KEYS)


MONITOR_RUN_DATE = dt.date(2021, 1, 17)


def forecast_accuracy_monitor(spark: SparkSession, data_dir: str,
                              run_date=MONITOR_RUN_DATE, as_of=DEFAULT_AS_OF,
                              forecasts: DataFrame | None = None, run_dir: str | None = None) -> DataFrame:
    """Published forecasts against actual weekly segment sales as lines stream in.

    With a ``run_dir``, the next call resumes from its checkpoint and reads new files only."""
    if forecasts is None:
        forecasts = refit_forecast_run(spark, data_dir, run_date)
    tables = load_tables(spark, data_dir)
    actuals = streaming_weekly.stream_segment_actuals(spark, tables, data_dir, as_of, run_dir)
    x = forecasts.join(actuals.withColumnRenamed("week_end", "ts"), [*SEGMENT_KEYS, "ts"],
                       "left")
    ape = F.when(F.col("actual") != 0,
                 F.abs(F.col("actual") - F.col("forecast")) / F.abs(F.col("actual")))
    return x.select(*SEGMENT_KEYS, "ts", "forecast", "actual", ape.alias("ape"))


def reselection_flags(winners: DataFrame, monitor: DataFrame, check_date, keys,
                      max_age_days: int = 365, ratio: float = 1.5) -> DataFrame:
    recent = monitor.groupBy(*keys).agg((F.lit(100.0) * F.avg("ape")).alias("recent_MAPE"))
    x = winners.join(recent, list(keys), "left")
    too_old = F.datediff(F.lit(as_date(check_date)), F.col("selected_on")) > max_age_days
    degraded = F.coalesce(F.col("recent_MAPE") > F.lit(ratio) * F.col("score"), F.lit(False))
    return x.select(*keys, "config_name", "score", "recent_MAPE", too_old.alias("too_old"),
                    degraded.alias("degraded"), (too_old | degraded).alias("reselect"))


def stored_winners(spark: SparkSession, store: str, selected_on) -> DataFrame | None:
    """Winners kept in ``store`` for the selection year of ``selected_on``, or None."""
    found = streaming_weekly.read_if_written(spark, f"{store}/winners")
    if found is None:
        return None
    found = found.filter(F.col("selection_year") == as_date(selected_on).year)
    return None if found.isEmpty() else found.select(*SEGMENT_KEYS, "config_name", "metric", "score", "selected_on")


def reselection_check(spark: SparkSession, data_dir: str, check_date=DEFAULT_AS_OF,
                      selected_on=MONITOR_RUN_DATE, store: str | None = None) -> DataFrame:
    """Flag series whose choice is over a year old or whose recent MAPE exceeds 1.5 times
    the backtest score.

    ``store`` is the folder of a selection run. Its winners are read and left as they are; a
    selection runs only if it has none (by default in a new folder)."""
    tables, day = load_tables(spark, data_dir), as_date(selected_on)
    store = store or new_run_dir(spark, "reselection_check")
    winners = stored_winners(spark, store, day)
    if winners is None:
        winners, run = run_model_selection_with_dir(spark, tables, store, day)
        masked = spark.read.parquet(f"{run}/series")
    else:
        masked = staged(segment_masked(tables, day), "reselection_check")
    forecasts = run_refit_forecast(spark, tables, winners, masked, f"{store}/refit", day)
    monitor = forecast_accuracy_monitor(spark, data_dir, day, check_date, forecasts,
                                        f"{store}/monitor/{as_date(check_date).isoformat()}")
    return reselection_flags(winners, monitor, check_date, SEGMENT_KEYS)


def partial_reselection_merge(spark: SparkSession, data_dir: str, stored_on=MONITOR_RUN_DATE,
                              as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Re-select only flagged series and upsert their winners into those of ``store``
    (see :func:`reselection_check`); series that now have no winner keep their old one."""
    keys, tables = SEGMENT_KEYS, load_tables(spark, data_dir)
    store = store or new_run_dir(spark, "partial_reselection_merge")
    flags = reselection_check(spark, data_dir, as_of, stored_on, store)
    stored = stored_winners(spark, store, stored_on)
    if stored is None:  # no series was long enough for a winner
        return flags.select(*keys, "config_name", F.lit(None).cast("string").alias("metric"), "score",
                            F.lit(None).cast("date").alias("selected_on"))
    flagged = flags.filter("reselect").select(*keys)
    masked = segment_masked(tables, as_of).join(flagged, keys, "left_semi")
    fresh = run_model_selection(spark, tables, f"{store}/reselection", as_of, DEFAULT_PRESETS, masked=masked)
    fresh = fresh.join(stored.select(*keys), keys, "left_semi")
    # Stored apart first: the table that it replaces is also read.
    merged = staged(stored.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh), "merged_winners")
    write_partitions(merged.withColumn("selection_year", F.lit(as_date(stored_on).year)), f"{store}/winners", "selection_year")
    return merged


def all_presets_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven selection presets on every category-by-customer-group series: mean fold
    metrics per series and preset."""
    tables = load_tables(spark, data_dir)
    spec_rows = specs.refuse_invalid(tables.model_specs, SELECTION_PRESETS)
    masked = staged(segment_masked(tables), "all_presets_backtest")
    fc = backtest_presets(tables, masked, SEGMENT_KEYS, spec_rows)
    return scoring.mean_fold_metrics(fc, SEGMENT_KEYS)


def backtest_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid preset on every fold of every segment series: forecasts with the fit
    status and number of changepoints of each fold."""
    tables = load_tables(spark, data_dir)
    spec_rows = specs.collect_specs(specs.chosen_specs(tables.model_specs))
    rows = fitting.model_input(segment_masked(tables), SEGMENT_KEYS,
                               features.model_events(tables.event_days))
    return fitting.backtest(rows, SEGMENT_KEYS, spec_rows)


def demo_model_comparison(spark: SparkSession, data_dir: str, level2: str = "Grocery",
                          customer_group: str = "Market") -> DataFrame:
    """One scaled segment series, the five comparison presets at an eight-week horizon,
    lowest mean RMSE wins; returns the winner's coefficient table with its score."""
    tables = load_tables(spark, data_dir)
    keys = ["segment"]
    weekly = extract.weekly_sales_extract(tables, level2=level2, customer_group=customer_group)
    weekly = weekly.select(F.lit(f"{level2}|{customer_group}").alias("segment"), "week_end",
                           "sales")
    grid = series.regular_weekly_grid(weekly, keys)
    masked = series.anomaly_masking(grid, tables.anomaly_windows, keys)
    masked = series.scale_column(masked, keys, "y", "y")
    spec_rows = specs.refuse_invalid(tables.model_specs, COMPARISON_PRESETS)
    out = f"{results_root(spark, data_dir)}/comparison"
    winners = run_model_selection(spark, tables, out, DEFAULT_AS_OF, COMPARISON_PRESETS,
                                  metric="test_RMSE", keys=keys, masked=masked, horizon=8)
    events = features.model_events(tables.event_days)
    fits = fitting.fit_models(fitting.model_input(masked, keys, events), keys, spec_rows)
    fits = fits.join(winners.select(*keys, "config_name", "score"), [*keys, "config_name"])
    return fits.select(*keys, "config_name", "score", "status",
                       F.posexplode("terms").alias("term_index", "term"), "coef").select(
        *keys, "config_name", "score", "status", "term",
        F.element_at("coef", F.col("term_index") + 1).alias("estimate"))
