"""Date, code and arithmetic column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
SCAN_CODE_DIGITS = r"^[0-9]{1,38}\z"


def scan_code_value(code: Column) -> Column:
    """Numeric value of a scan code given as 1 to 38 ASCII digits, else NULL.

    Leading zeros do not matter. The digit test comes first so that text such as '1.5'
    or ' 42' never reaches the cast.
    """
    return F.when(code.rlike(SCAN_CODE_DIGITS), code.try_cast("decimal(38,0)"))


def saturday_on_or_after(day: Column) -> Column:
    """The Saturday that ends the Sunday-to-Saturday week holding ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sat")


def python_week_end(day: dt.date) -> dt.date:
    """Driver-side twin of :func:`saturday_on_or_after` for parameters."""
    return day + dt.timedelta(days=(5 - day.weekday()) % 7)


def years_between(later: Column, earlier: Column) -> Column:
    """Elapsed days divided by 365.25, the growth-term time unit."""
    return F.datediff(later, earlier).cast("double") / F.lit(DAYS_PER_YEAR)


def days_since_epoch(day: Column) -> Column:
    return F.datediff(day, F.lit(dt.date(1970, 1, 1)))


def floor_at(value: Column, lower: float | Column) -> Column:
    """``lower`` where ``value`` is below it; NULL stays NULL (unlike greatest())."""
    lower_col = lower if isinstance(lower, Column) else F.lit(float(lower))
    return F.when(value < lower_col, lower_col).otherwise(value)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast only after counting the side; beyond ``max_rows`` leave the
    choice (sort-merge or AQE's runtime broadcast) to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df
