"""Model terms: growth and Fourier seasonality, event calendars and indicators, lag means,
changepoint candidates, hinge terms and seasonality-change blocks.

All are built-in column expressions. Event tables are small and bounded by the calendar, so
they are joined by broadcast after a row count; per-series work uses windows partitioned
by the series keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import (
    DAYS_PER_YEAR,
    broadcast_if_small,
    days_since_epoch,
    saturday_on_or_after,
    years_between,
)

YEARLY_PERIOD = DAYS_PER_YEAR
QUARTERLY_PERIOD = DAYS_PER_YEAR / 4
MONTHLY_PERIOD = DAYS_PER_YEAR / 12


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def fourier_terms(day: Column, order: int, period: float = YEARLY_PERIOD) -> Column:
    """[sin(2πkd/P), cos(2πkd/P)] for k = 1..order, d = days since 1970-01-01."""
    d = days_since_epoch(day).cast("double")
    terms = []
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * d
        terms += [F.sin(angle), F.cos(angle)]
    return F.array(*terms) if terms else F.array().cast("array<double>")


def trend_fourier_features(grid: DataFrame, keys: Sequence[str], order: int = 15,
                           period: float = YEARLY_PERIOD) -> DataFrame:
    """Growth ``t`` (years since the series' first week) and the Fourier array."""
    first = F.min("week_end").over(Window.partitionBy(*keys))
    return grid.select(*keys, "week_end",
                       years_between(F.col("week_end"), first).alias("t"),
                       fourier_terms(F.col("week_end"), order, period).alias("fourier"))


def event_calendar_normalize(event_days: DataFrame) -> DataFrame:
    """Trimmed, lower-cased event names; one row per (event, date); off-grid dates flagged."""
    x = event_days.withColumn("event", F.lower(_strip(F.col("event"))))
    return (x.groupBy("event", "event_date")
            .agg(F.count_distinct("label").alias("_labels"), F.min("label").alias("_label"))
            .select("event", "event_date",
                    (F.dayofweek("event_date") == 7).alias("on_grid"),
                    F.when(F.col("_labels") == 1, F.col("_label")).alias("label")))


def holiday_week_events(holidays: DataFrame, countries: Sequence[str] = ("CA",)) -> DataFrame:
    """Holidays of the chosen countries snapped to their Saturday week end."""
    wanted = [c.strip().upper() for c in countries]
    x = holidays.filter(F.upper(_strip(F.col("country"))).isin(wanted))
    return x.select(F.lower(_strip(F.col("holiday"))).alias("event"),
                    saturday_on_or_after(F.col("holiday_date")).alias("week_end")).distinct()


def event_week_offsets(normalized: DataFrame, offsets: Sequence[int] = (0, 1)) -> DataFrame:
    """Copies of each on-grid event shifted by whole weeks, named with _plusK / _minusK."""
    x = normalized.filter(F.col("on_grid")).select("event", "event_date")
    x = x.withColumn("offset_weeks", F.explode(F.array(*[F.lit(int(k)) for k in offsets])))
    k = F.col("offset_weeks")
    name = (F.when(k == 0, F.col("event"))
            .when(k > 0, F.concat(F.col("event"), F.lit("_plus"), k.cast("string")))
            .otherwise(F.concat(F.col("event"), F.lit("_minus"), F.abs(k).cast("string"))))
    return x.select(name.alias("event"), F.date_add("event_date", k * 7).alias("event_date"),
                    k.cast("int").alias("offset_weeks")).distinct()


def events_by_week(shifted: DataFrame) -> DataFrame:
    """Sorted distinct event names per week-end date."""
    return (shifted.groupBy(F.col("event_date").alias("week_end"))
            .agg(F.array_sort(F.collect_set("event")).alias("events")))


def model_events(event_days: DataFrame, offsets: Sequence[int] = (0, 1)) -> DataFrame:
    """Per week end, the event regressors the presets use (on-grid events and offsets)."""
    return events_by_week(event_week_offsets(event_calendar_normalize(event_days), offsets))


def event_indicator_features(grid: DataFrame, keys: Sequence[str],
                             weekly_events: DataFrame) -> DataFrame:
    """Sorted event names falling exactly on each series week, and their count."""
    x = grid.select(*keys, "week_end").join(broadcast_if_small(weekly_events), "week_end",
                                            "left")
    events = F.coalesce(F.col("events"), F.array().cast("array<string>"))
    return x.select(*keys, "week_end", events.alias("events"), F.size(events).alias("n_events"))


def lagged_mean_feature(masked: DataFrame, keys: Sequence[str],
                        orders: Sequence[int] = (1, 2, 3, 4), value_col: str = "y") -> DataFrame:
    """Mean of the non-NULL values ``k`` weeks back for each ``k`` in ``orders``.

    On a regular grid the row ``k`` positions back is the week ``7k`` days back."""
    w = Window.partitionBy(*keys).orderBy("week_end")
    lags = [F.lag(value_col, int(k)).over(w) for k in orders]
    present = sum((lag.isNotNull().cast("int") for lag in lags), F.lit(0))
    total = sum((F.coalesce(lag, F.lit(0.0)) for lag in lags), F.lit(0.0))
    x = masked.select(*keys, "week_end", present.alias("n_lags"), total.alias("_sum"))
    return x.select(*keys, "week_end",
                    F.when(F.col("n_lags") > 0, F.col("_sum") / F.col("n_lags")).alias("lag_mean"),
                    F.col("n_lags").cast("int").alias("n_lags"))


def changepoint_candidates(grid: DataFrame, keys: Sequence[str], every_days: int = 14,
                           end_gap_days: int = 180) -> DataFrame:
    """Candidate dates first + every_days*j up to last - end_gap_days, per series."""
    b = grid.groupBy(*keys).agg(F.min("week_end").alias("_f"), F.max("week_end").alias("_l"))
    stop = F.date_sub("_l", end_gap_days)
    seq = F.when(stop >= F.col("_f"),
                 F.sequence("_f", stop, F.expr(f"INTERVAL {int(every_days)} DAYS")))
    return b.select(*keys, F.posexplode(seq).alias("cp_index", "cp_date")).select(
        *keys, "cp_date", F.col("cp_index").cast("int"))


def changepoint_hinge_terms(features: DataFrame, changepoints: DataFrame,
                            keys: Sequence[str]) -> DataFrame:
    """hinges = [max(0, t - tc)] per changepoint in cp_index order, tc in years from the
    series' first week."""
    first = features.groupBy(*keys).agg(F.min("week_end").alias("_f"))
    cps = changepoints.join(first, list(keys))
    per = (cps.groupBy(*keys)
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("cp_index"), years_between(F.col("cp_date"), F.col("_f")).alias("tc"))))
               .alias("_cps")))
    x = features.join(per, list(keys), "left")
    hinges = F.transform(F.coalesce(F.col("_cps.tc"), F.array().cast("array<double>")),
                         lambda tc: F.greatest(F.col("t") - tc, F.lit(0.0)))
    return x.select(*keys, "week_end", hinges.alias("hinges"))


def seasonality_change_terms(features: DataFrame, keys: Sequence[str],
                             change_days: int = 365) -> DataFrame:
    """Fourier terms split into yearly segments: the row's own segment block carries its
    Fourier values, the others are zero."""
    part = Window.partitionBy(*keys)
    seg = F.floor(F.datediff("week_end", F.min("week_end").over(part)) / change_days)
    x = features.withColumn("segment", seg.cast("int"))
    x = x.withColumn("n_segments", (F.max("segment").over(part) + 1).cast("int"))
    zeros = F.array_repeat(F.lit(0.0), F.size("fourier"))
    blocks = F.transform(F.sequence(F.lit(0), F.col("n_segments") - 1),
                         lambda s: F.when(s == F.col("segment"), F.col("fourier"))
                         .otherwise(zeros))
    return x.select(*keys, "week_end", "segment", "n_segments",
                    F.flatten(blocks).alias("seasonal"))
