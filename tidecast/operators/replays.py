"""Two planning questions answered from past sales: at which granularity to model, and how often to forecast.

Both read the sales lines once. Lines are first summed by the dimensions that matter, which are
bounded by stores, categories and weeks however many lines there are; every series, fold and run is
then derived from those sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions import metrics
from tidecast.functions.columns import floor_at, python_week_end, years_between
from tidecast.operators import extract, folds, series, trend
from tidecast.sources.sinks import staged

# Columns that tell the series of each granularity apart.
GRANULARITIES = {
    "total": (),
    "customer_group": ("customer_group",),
    "level3": ("level3",),
    "segment": ("level3", "customer_group"),
    "site": ("site_num",),
    "site_level3": ("site_num", "level3"),
}
SEGMENT = ["level3", "customer_group"]


def granularity_series(tables, as_of=extract.DEFAULT_AS_OF) -> DataFrame:
    """Weekly sales of the same qualifying lines at every granularity, from one scan of the lines.

    ``series`` names a series within its granularity."""
    lines = extract._segment_lines(
        tables, as_of, extract.DEFAULT_RULES, (), hierarchy_filter=F.col("level3").isNotNull(), hierarchy_columns=("level3",),
        site_filter=None, site_columns=("customer_group",), calendar_columns=("week_end",), after_year=extract.FIRST_YEAR_AFTER)
    finest = staged(lines.groupBy("level3", "customer_group", "site_num", "week_end").agg(F.sum("amount").alias("amount")),
                    "granularity_comparison")
    levels = F.array(*[F.struct(F.lit(name).alias("granularity"), F.to_json(F.array(*map(F.col, columns))).alias("series"))
                       if columns else F.struct(F.lit(name).alias("granularity"), F.lit("[]").alias("series"))
                       for name, columns in GRANULARITIES.items()])
    return finest.select("week_end", "amount", F.explode(levels).alias("level")).groupBy(
        "level.granularity", "level.series", "week_end").agg(F.sum("amount").cast("double").alias("sales"))


def granularity_errors(weekly: DataFrame, windows: DataFrame, horizon: int = folds.HORIZON,
                       min_train: int = folds.MIN_TRAIN) -> DataFrame:
    """Backtest errors per granularity of straight-line forecasts, for the series themselves and for their total.

    All series share the folds of the total. A fold's fit is a running aggregate at the series' last week
    in training. A series with less than ``min_train`` weeks by then, or without a fit, is forecast at 0."""
    keys = ["granularity", "series"]
    weekly = staged(weekly, "granularity_series")
    total = series.regular_weekly_grid(weekly.where("granularity = 'total'"), ["granularity"])
    cuts = [r["train_end"] for r in folds.rolling_origin_folds(total, ["granularity"], horizon, min_train=min_train).collect()]
    listed = weekly.groupBy("granularity").agg(F.count_distinct("series").alias("n_series"))
    if not cuts:
        nothing = F.lit(None).cast("double")
        return listed.select("granularity", "n_series", nothing.alias("own_wape"), nothing.alias("total_wape"))

    cut_list = F.array(*map(F.lit, cuts))
    masked = series.anomaly_masking(series.regular_weekly_grid(weekly, keys), windows, keys)
    running = Window.partitionBy(*keys).orderBy("week_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = trend.with_time(masked, keys).withColumn("known_t", F.when(F.col("y").isNotNull(), F.col("t")))
    last = F.max("week_end").over(Window.partitionBy(*keys))
    fits = timed.select(
        *keys, "week_end", "first_week", last.alias("last_week"), F.count("*").over(running).alias("n_weeks"),
        F.regr_intercept("y", "known_t").over(running).alias("a"), F.regr_slope("y", "known_t").over(running).alias("b"))
    fits = fits.select(*keys, "first_week", "n_weeks", "a", "b", F.explode(F.filter(
        cut_list, lambda cut: F.col("week_end") == F.least(cut, "last_week"))).alias("cut"))

    steps = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda k: 7 * k)
    tested = weekly.select(*keys).distinct().select(*keys, F.explode(cut_list).alias("cut")).select(
        *keys, "cut", F.explode(steps).alias("days")).select(*keys, "cut", F.date_add("cut", F.col("days")).alias("week_end"))
    tested = tested.join(F.broadcast(series.masked_weeks(windows)), "week_end", "left_anti")
    line = F.when(F.col("n_weeks") >= min_train, F.col("a") + F.col("b") * years_between(F.col("week_end"), F.col("first_week")))
    found = tested.join(fits, [*keys, "cut"], "left").join(weekly, [*keys, "week_end"], "left").select(
        *keys, "cut", "week_end", F.coalesce(floor_at(line, 0.0), F.lit(0.0)).alias("forecast"),
        F.coalesce("sales", F.lit(0.0)).alias("actual"))

    def wape(error: Column, actual: Column) -> Column:
        return F.try_divide(F.sum(error), F.sum(actual))

    weeks = found.groupBy("granularity", "cut", "week_end").agg(
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("own_error"), F.sum(F.abs("actual")).alias("own_actual"),
        F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
    errors = weeks.groupBy("granularity").agg(
        wape(F.col("own_error"), F.col("own_actual")).alias("own_wape"),
        wape(F.abs(F.col("actual") - F.col("forecast")), F.abs("actual")).alias("total_wape"))
    return listed.join(errors, "granularity", "left").select("granularity", "n_series", "own_wape", "total_wape")


FIRST_RUN = dt.datetime(2021, 1, 17, 6)
REPLAY_WEEKS = 48


def _runs_until(day: Column, first: dt.date) -> Column:
    """How many weekly runs, the first on ``first``, take place on ``day`` or before."""
    return F.greatest(F.floor(F.datediff(day, F.lit(first)) / 7).cast("int") + 1, F.lit(0))


def sales_by_first_run(tables, first_run: dt.datetime = FIRST_RUN, n_runs: int = REPLAY_WEEKS,
                       final_as_of=extract.DEFAULT_AS_OF) -> DataFrame:
    """Segment sales per week, split by the weekly runs that know of them: ``from_run`` up to but without ``to_run``.

    A run knows the lines posted before it, of weeks closed by then and stores active on its day.
    ``in_final`` marks stores active on ``final_as_of``. One scan serves every run."""
    day, final = first_run.date(), extract.as_of_date(final_as_of)
    stores = tables.sites.withColumns({
        "opened": _runs_until(F.col("open_date"), day),
        "closed": F.when(F.col("close_date").isNull(), n_runs).otherwise(_runs_until(F.date_sub("close_date", 1), day)),
        "in_final": (F.col("open_date") < F.lit(final)) & (F.col("close_date").isNull() | (F.col("close_date") > F.lit(final)))})
    eligible = F.lit(False)
    for banners, profiles in extract.DEFAULT_RULES:
        eligible = eligible | (F.col("banner").isin(list(banners)) & F.col("profile_code").isin(list(profiles)))
    stores = stores.where(eligible & F.col("open_date").isNotNull()).select(
        F.col("site_num").alias("store"), "customer_group", "opened", "closed", "in_final")
    leaves = extract.article_leaves(tables.articles, tables.merch_hierarchy, F.col("level3").isNotNull(), ("level3",)).select(
        F.col("scan_code").alias("code"), "leaf_code", "level3")
    lines = extract.calendar_lines(tables.daily_sales, tables.fiscal_calendar, final,
                                   columns=("post_id", "site_num", "scan_code", "amount", "posted_at"))
    # A line posted at or after a run's time of day is known from the next run on.
    posted = F.to_date(F.col("posted_at") - F.make_dt_interval(hours=F.lit(first_run.hour), mins=F.lit(first_run.minute)))
    lines = lines.withColumn("posted_run", _runs_until(posted, day)).withColumn(
        "value", extract.scan_code_value(F.col("scan_code")))
    lines = lines.join(extract.broadcast_if_small(leaves), F.col("value") == F.col("code")).join(
        extract.broadcast_if_small(stores), F.col("site_num") == F.col("store"))
    closed_run = _runs_until(F.date_sub("week_end", python_week_end(day).toordinal() - day.toordinal()), day)
    lines = lines.select("post_id", "leaf_code", *SEGMENT, "week_end", "amount", "in_final", F.col("closed").alias("to_run"),
                         F.greatest("posted_run", "opened", closed_run).alias("from_run")).distinct()
    return lines.groupBy(*SEGMENT, "week_end", "from_run", "to_run", "in_final").agg(F.sum("amount").alias("amount"))


def cadence_errors(known: DataFrame, windows: DataFrame, cadences: Sequence[int] = (1, 4, 12),
                   first_run: dt.datetime = FIRST_RUN, n_runs: int = REPLAY_WEEKS) -> DataFrame:
    """Errors of straight-line forecasts made every so many weeks, each run on what was known then.

    ``known`` comes from :func:`sales_by_first_run`. Each run's model serves all cadences that have a run
    on that day; it forecasts the weeks up to the cadence's next run. Scored against final sales."""
    day, keys = first_run.date(), [*SEGMENT, "run"]
    runs = F.when(F.col("from_run") < F.least("to_run", F.lit(n_runs)),
                  F.sequence("from_run", F.least("to_run", F.lit(n_runs)) - 1))
    weekly = known.select(*SEGMENT, "week_end", "amount", F.explode(runs).alias("run")).groupBy(*keys, "week_end").agg(
        F.sum("amount").cast("double").alias("sales"))
    weekly = staged(weekly, "forecast_cadence_replay")
    fits = trend.trend_fit(series.anomaly_masking(series.regular_weekly_grid(weekly, keys), windows, keys), keys)
    steps = F.array(*[F.struct(F.lit(c).alias("cadence"), F.lit(k).alias("step")) for c in cadences for k in range(c)])
    ahead = fits.where("status = 'ok'").select("*", F.explode(steps).alias("at")).where(
        (F.col("run") % F.col("at.cadence") == 0) & (F.col("run") + F.col("at.step") < n_runs))
    week = F.date_add(F.lit(python_week_end(day)), 7 * (F.col("run") + F.col("at.step")))
    line = F.col("intercept") + F.col("slope") * years_between(F.col("week_end"), F.col("first_week"))
    ahead = ahead.withColumn("week_end", week).select(*SEGMENT, "at.cadence", "week_end", floor_at(line, 0.0).alias("forecast"))
    final = known.where("in_final").groupBy(*SEGMENT, "week_end").agg(F.sum("amount").cast("double").alias("actual"))
    return ahead.join(final, [*SEGMENT, "week_end"], "left").groupBy(*SEGMENT, "cadence").agg(
        F.count("*").cast("int").alias("n_forecasts"), F.count("actual").cast("int").alias("n_scored"),
        metrics.mape().alias("test_MAPE"), metrics.rmse().alias("test_RMSE"))
