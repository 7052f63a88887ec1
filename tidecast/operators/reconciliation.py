"""Where every posted sale went: kept by the extract, or left out by which of its rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import broadcast_if_small, python_week_end, scan_code_value
from tidecast.operators.extract import DEFAULT_AS_OF, DEFAULT_RULES, FIRST_YEAR_AFTER, as_of_date

KEPT, LISTED_AGAIN = "kept", "listed_again"


def _site_rule(as_of: dt.date, customer_group: str, rules, excluded: Iterable[str]) -> Column:
    """The first rule a known store fails, NULL if it passes all."""
    day, eligible = F.lit(as_of), F.lit(False)
    for banners, profiles in rules:
        eligible = eligible | (F.col("banner").isin(list(banners)) & F.col("profile_code").isin(list(profiles)))
    active = (F.col("open_date") < day) & (F.col("close_date").isNull() | (F.col("close_date") > day))
    return (F.when(F.col("customer_group") != customer_group, "other_group")
            .when(~F.coalesce(active, F.lit(False)), "inactive_site")
            .when(~eligible | F.col("site_num").isin(list(excluded)), "ineligible_site"))


def line_outcomes(tables, as_of=DEFAULT_AS_OF, level2: str = "Grocery", customer_group: str = "Market",
                  rules=DEFAULT_RULES, excluded: Iterable[str] = (), after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """One row per posted line: its week, amount, ``reason`` (the first rule it fails, else 'kept')
    and ``listings``, how many article listings of the segment its scan code has.

    Dimensions are reduced to what the rules ask of them and joined by broadcast, so no rule drops
    a line; one shuffle then removes resent copies, carrying five narrow columns."""
    day = as_of_date(as_of)
    days = tables.fiscal_calendar.select("cal_date", "week_end", "cal_year")
    leaves = tables.merch_hierarchy.select("leaf_code", F.col("level2").eqNullSafe(level2).alias("chosen"))
    codes = tables.articles.select("scan_code", "leaf_code").distinct().join(leaves, "leaf_code", "left").groupBy(
        F.col("scan_code").cast("decimal(38,0)").alias("code")).agg(
        F.count("chosen").alias("leaves"), F.count_if("chosen").alias("listings"))
    stores = tables.sites.select(F.col("site_num").alias("store"), F.struct(
        _site_rule(day, customer_group, rules, excluded).alias("fails")).alias("site"))
    lines = tables.daily_sales.select("post_id", "sale_date", "site_num", "amount", F.col("scan_code").alias("code_text"),
                                      scan_code_value(F.col("scan_code")).alias("value"))
    found = (lines.join(broadcast_if_small(days), lines["sale_date"] == days["cal_date"], "left")
             .join(broadcast_if_small(codes), F.col("value") == F.col("code"), "left")
             .join(broadcast_if_small(stores), F.col("site_num") == F.col("store"), "left"))
    reason = (F.when(F.col("cal_date").isNull(), "not_in_calendar")
              .when(F.col("cal_year") <= after_year, "too_old")
              .when(F.col("week_end") >= F.lit(python_week_end(day)), "open_week")
              .when(F.col("value").isNull(), "bad_scan_code")
              .when(F.col("code").isNull(), "unknown_article")
              .when(F.col("leaves") == 0, "unknown_leaf")
              .when(F.col("listings") == 0, "other_level2")
              .when(F.col("store").isNull(), "unknown_site")
              .otherwise(F.coalesce("site.fails", F.lit(KEPT))))
    return found.select("post_id", "week_end", "amount", reason.alias("reason"), "listings").distinct()


def extract_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Lines and amounts per week and reason.

    The extract counts a kept line once per listing of its article in the segment; what it counts
    beyond the first time stands under 'listed_again', so the other reasons add up to all lines."""
    again = F.when(F.col("reason") == KEPT, F.col("listings") - 1)
    sums = outcomes.groupBy("week_end", "reason").agg(
        F.count("*").alias("n_lines"), F.sum("amount").alias("amount"),
        F.sum(again).alias("n_again"), F.sum(F.col("amount") * again.cast("decimal(6,0)")).alias("amount_again"))

    def entry(reason: Column, n_lines: Column, amount: Column) -> Column:
        return F.struct(reason.alias("reason"), n_lines.cast("long").alias("n_lines"),
                        F.coalesce(amount.cast("decimal(28,4)"), F.lit(0).cast("decimal(28,4)")).alias("amount"))

    entries = F.array(entry(F.col("reason"), F.col("n_lines"), F.col("amount")),
                      entry(F.lit(LISTED_AGAIN), F.col("n_again"), F.col("amount_again")))
    return sums.select("week_end", F.explode(entries).alias("entry")).where("entry.n_lines > 0").select("week_end", "entry.*")
