"""The weekly sales extract: posted sales lines joined to the calendar, article, hierarchy
and store dimensions and summed by week.

Scale notes. ``daily_sales`` is the only table that grows. Every job here prunes it to the
columns it needs and pushes the date bounds implied by the calendar rules into the Parquet
scan. Dimension sides are filtered first and joined by broadcast after a row count
(:func:`broadcast_if_small`). Resent lines are exact copies, so deduplication is done
after the broadcast joins and filters, on ``post_id`` plus whatever the joins can multiply
(the article leaf): the one full shuffle of the fact then carries only qualifying rows.
Weekly sums use partial aggregation, so a hot store or article never lands whole in one
task. Because copies are identical in every column, deduplication is a ``distinct`` over
the few columns kept: a hash aggregate keyed on those columns, which also drops copies
map-side before the shuffle (``dropDuplicates`` on the id alone would need ``first`` over
string columns and fall back to sorting the fact twice).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import (
    SCAN_CODE_DIGITS,
    as_date,
    as_timestamp,
    broadcast_if_small,
    python_week_end,
    scan_code_value,
)

DEFAULT_AS_OF = dt.date(2022, 1, 16)
FIRST_YEAR_AFTER = 2017

# Default store eligibility rules of the extract: (banners, profile codes) pairs.
DEFAULT_RULES: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...] = (
    (("Fresh Lane", "Hometown Grocer", "Green Basket"), ("SP30",)),
    (("Corner Market", "Thrift Cart", "Pantry Depot", "Stockroom Club", "Prix Bas"), ("SP20",)),
)


def qualifying_calendar(calendar: DataFrame, as_of=DEFAULT_AS_OF,
                        after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Calendar days of the history window: calendar year after ``after_year`` and week end
    before the week end of ``as_of`` (the still-open week is left out)."""
    cutoff = python_week_end(as_of_date(as_of))
    return calendar.filter((F.col("cal_year") > after_year) & (F.col("week_end") < F.lit(cutoff)))


def as_of_date(as_of) -> dt.date:
    return as_date(as_of)


def _fact_date_bounds(as_of, after_year: int) -> Column:
    """The same window stated on the fact's own sale date, so it reaches the Parquet scan.

    Follows from the calendar definition: cal_year is the year of cal_date, and week_end
    is the Saturday on or after cal_date."""
    cutoff = python_week_end(as_of_date(as_of))
    return ((F.col("sale_date") >= F.lit(dt.date(after_year + 1, 1, 1)))
            & (F.col("sale_date") <= F.lit(cutoff - dt.timedelta(days=7))))


def calendar_lines(sales: DataFrame, calendar: DataFrame, as_of=DEFAULT_AS_OF,
                   after_year: int = FIRST_YEAR_AFTER,
                   columns: Sequence[str] = ("post_id", "site_num", "amount"),
                   calendar_columns: Sequence[str] = ("week_end",)) -> DataFrame:
    """Sales lines of the history window with their week end, not yet deduplicated."""
    cal = qualifying_calendar(calendar, as_of, after_year).select("cal_date", *calendar_columns)
    lines = (sales.filter(_fact_date_bounds(as_of, after_year))
             .select("sale_date", *columns))
    return (lines.join(broadcast_if_small(cal), lines["sale_date"] == cal["cal_date"])
            .drop("cal_date"))


def weekly_site_sales(sales: DataFrame, calendar: DataFrame, as_of=DEFAULT_AS_OF,
                      after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Weekly sales per store, each posting line counted once.

    No store, article or hierarchy filter: unknown store numbers form their own series.
    ``sales`` is the sum of non-NULL amounts as double, NULL when all are NULL."""
    lines = calendar_lines(sales, calendar, as_of, after_year).distinct()
    return (lines.groupBy("site_num", "week_end")
            .agg(F.sum("amount").cast("double").alias("sales")))


def weekly_sales_as_posted(sales: DataFrame, calendar: DataFrame,
                           posted_by="2021-06-01 00:00:00",
                           after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Weekly store sales as known at a posting cutoff.

    Only lines with ``posted_at < posted_by`` count; the open week is the one holding the
    last day before the cutoff."""
    cut = as_timestamp(posted_by)
    last_day = (cut - dt.timedelta(microseconds=1)).date()
    known = sales.filter(F.col("posted_at") < F.lit(cut).cast("timestamp_ntz"))
    return weekly_site_sales(known, calendar, as_of=last_day, after_year=after_year)


def active_eligible_sites(sites: DataFrame, as_of=DEFAULT_AS_OF, rules=DEFAULT_RULES,
                          excluded: Iterable[str] = ()) -> DataFrame:
    """Stores open on ``as_of`` (both bounds strict), matching a (banner, profile) rule
    exactly, and not excluded."""
    day = F.lit(as_of_date(as_of))
    open_now = ((F.col("open_date") < day)
                & (F.col("close_date").isNull() | (F.col("close_date") > day)))
    rule = F.lit(False)
    for banners, profiles in rules:
        rule = rule | (F.col("banner").isin(list(banners))
                       & F.col("profile_code").isin(list(profiles)))
    keep = open_now & rule
    excluded = list(excluded)
    if excluded:
        keep = keep & ~F.col("site_num").isin(excluded)
    return (sites.filter(keep)
            .select("site_num", "banner", "profile_code", "customer_group"))


def article_leaves(articles: DataFrame, hierarchy: DataFrame,
                   hierarchy_filter: Column | None = None,
                   hierarchy_columns: Sequence[str] = ()) -> DataFrame:
    """Articles whose leaf is in the hierarchy (optionally filtered), with hierarchy labels."""
    hier = hierarchy if hierarchy_filter is None else hierarchy.filter(hierarchy_filter)
    hier = hier.select("leaf_code", *hierarchy_columns)
    arts = articles.filter(F.col("leaf_code").isNotNull()).select("scan_code", "leaf_code")
    return arts.join(hier, "leaf_code")


def _segment_lines(tables, as_of, rules, excluded, hierarchy_filter: Column | None,
                   hierarchy_columns: Sequence[str], site_filter: Column | None,
                   site_columns: Sequence[str], calendar_columns: Sequence[str],
                   after_year: int) -> DataFrame:
    """Qualifying lines joined to their article leaves and stores, one row per
    (post_id, leaf_code)."""
    leaves = article_leaves(tables.articles, tables.merch_hierarchy, hierarchy_filter,
                            hierarchy_columns)
    stores = active_eligible_sites(tables.sites, as_of, rules, excluded)
    if site_filter is not None:
        stores = stores.filter(site_filter)
    stores = stores.select("site_num", *site_columns)
    lines = calendar_lines(tables.daily_sales, tables.fiscal_calendar, as_of, after_year,
                           columns=("post_id", "site_num", "scan_code", "amount"),
                           calendar_columns=calendar_columns)
    lines = lines.withColumn("code_value", scan_code_value(F.col("scan_code")))
    leaves = broadcast_if_small(leaves)
    joined = lines.join(leaves, lines["code_value"] == leaves["scan_code"]).drop(
        leaves["scan_code"])
    joined = joined.join(broadcast_if_small(stores), "site_num")
    return joined.drop("scan_code", "code_value").distinct()


def weekly_sales_extract(tables, as_of=DEFAULT_AS_OF, level2: str = "Grocery",
                         customer_group: str = "Market", rules=DEFAULT_RULES,
                         excluded: Iterable[str] = (),
                         after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """One segment's weekly series with the fiscal year-period and year-quarter fractions.

    A scan code listed under two qualifying leaves counts once per leaf."""
    lines = _segment_lines(
        tables, as_of, rules, excluded,
        hierarchy_filter=F.col("level2") == F.lit(level2), hierarchy_columns=(),
        site_filter=F.col("customer_group") == F.lit(customer_group), site_columns=(),
        calendar_columns=("week_end", "fiscal_year", "fiscal_period", "fiscal_quarter"),
        after_year=after_year)
    return (lines.groupBy("week_end", "fiscal_year", "fiscal_period", "fiscal_quarter")
            .agg(F.sum("amount").cast("double").alias("sales"))
            .select("week_end", "sales", *fiscal_fraction_columns()))


def weekly_segment_series(tables, as_of=DEFAULT_AS_OF, rules=DEFAULT_RULES,
                          excluded: Iterable[str] = (),
                          after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Every (level3, customer_group) segment's weekly series in one scan of the fact."""
    lines = _segment_lines(
        tables, as_of, rules, excluded,
        hierarchy_filter=F.col("level3").isNotNull(), hierarchy_columns=("level3",),
        site_filter=None, site_columns=("customer_group",), calendar_columns=("week_end",),
        after_year=after_year)
    return (lines.groupBy("level3", "customer_group", "week_end")
            .agg(F.sum("amount").cast("double").alias("sales")))


def weekly_group_series(tables, group_col: str = "customer_group", as_of=DEFAULT_AS_OF,
                        rules=DEFAULT_RULES, excluded: Iterable[str] = (),
                        after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Weekly series per store attribute (customer group by default) under the extract's
    rules, without level2 or customer-group filters; leaves missing from the hierarchy
    drop out."""
    lines = _segment_lines(
        tables, as_of, rules, excluded, hierarchy_filter=None, hierarchy_columns=(),
        site_filter=None, site_columns=(group_col,) if group_col != "site_num" else (),
        calendar_columns=("week_end",), after_year=after_year)
    return (lines.groupBy(group_col, "week_end")
            .agg(F.sum("amount").cast("double").alias("sales")))


def fiscal_fraction_columns() -> list[Column]:
    return [
        (F.col("fiscal_year") + F.col("fiscal_period").cast("double") / 13.0)
        .alias("year_period"),
        (F.col("fiscal_year") + F.col("fiscal_quarter").cast("double") / 4.0)
        .alias("year_quarter"),
    ]


def fiscal_fractions(calendar: DataFrame) -> DataFrame:
    """Year-period and year-quarter fractions per week, with the days carrying them."""
    return (calendar.groupBy("week_end", "fiscal_year", "fiscal_period", "fiscal_quarter")
            .agg(F.count(F.lit(1)).alias("n_days"))
            .select("week_end", *fiscal_fraction_columns(), "n_days"))


def current_week_cutoff(calendar: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both open-week rules per calendar day.

    ``keep_literal`` is the warehouse query's rule (calendar year or fiscal week differs
    from the as-of day's); ``keep_week_end`` keeps weeks ending before the as-of week."""
    day = as_of_date(as_of)
    today = calendar.filter(F.col("cal_date") == F.lit(day))
    week_no = today.select(F.max("fiscal_week")).scalar()
    week_end = today.select(F.max("week_end")).scalar()
    literal = (F.col("cal_year") != F.lit(day.year)) | (F.col("fiscal_week") != week_no)
    return calendar.select(
        "cal_date",
        F.coalesce(literal, F.lit(False)).alias("keep_literal"),
        F.coalesce(F.col("week_end") < week_end, F.lit(False)).alias("keep_week_end"),
    )


def sales_star_join(tables) -> DataFrame:
    """Every posted line with calendar, article, hierarchy and store attributes.

    Left joins throughout: unmatched dimensions give NULLs, and a scan code listed under
    two leaves yields two rows."""
    sales = tables.daily_sales.select("post_id", "sale_date", "site_num", "scan_code",
                                      "amount")
    cal = broadcast_if_small(tables.fiscal_calendar.select("cal_date", "week_end",
                                                           "fiscal_year"))
    arts = tables.articles.select(F.col("scan_code").alias("a_code"), "leaf_code")
    hier = tables.merch_hierarchy.select("leaf_code", "level2", "level3")
    art_hier = broadcast_if_small(arts.join(hier, "leaf_code", "left"))
    stores = broadcast_if_small(tables.sites.select("site_num", "banner", "profile_code",
                                                    "customer_group"))
    out = (sales.join(cal, sales["sale_date"] == cal["cal_date"], "left")
           .withColumn("code_value", scan_code_value(F.col("scan_code"))))
    out = out.join(art_hier, out["code_value"] == art_hier["a_code"], "left")
    out = out.join(stores, "site_num", "left")
    return out.select("post_id", "sale_date", "site_num", "scan_code", "amount", "week_end",
                      "fiscal_year", "leaf_code", "level2", "level3", "banner",
                      "profile_code", "customer_group")


def scan_code_normalize(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct scan-code texts with their numeric article key and match counts."""
    codes = (sales.filter(F.col("scan_code").isNotNull())
             .groupBy("scan_code").agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("code_value", scan_code_value(F.col("scan_code"))))
    per_code = (articles.groupBy(F.col("scan_code").cast("decimal(38,0)").alias("a_code"))
                .agg(F.count(F.lit(1)).alias("n_articles")))
    out = codes.join(broadcast_if_small(per_code), codes["code_value"] == per_code["a_code"],
                     "left")
    return out.select("scan_code", "code_value", "n_rows",
                      F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"))


# Fact checks in the order a quarantined row reports them.
FACT_CHECKS = ("null_scan_code", "non_digit_scan_code", "unknown_scan_code", "null_amount",
               "unknown_site", "outside_site_dates", "not_in_calendar")


def flag_sales_defects(tables) -> DataFrame:
    """One row per post_id with ``copies`` (rows sharing it) and the first failing check as
    ``reason`` (NULL for a clean line)."""
    sales = tables.daily_sales
    cols = [c for c in sales.columns if c != "post_id"]
    lines = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    codes = broadcast_if_small(tables.articles.select(
        F.col("scan_code").cast("decimal(38,0)").alias("a_code")).distinct())
    stores = broadcast_if_small(tables.sites.groupBy("site_num").agg(
        F.min("open_date").alias("s_open"), F.max("close_date").alias("s_close"),
        F.lit(True).alias("s_known")))
    days = broadcast_if_small(tables.fiscal_calendar.select(
        F.col("cal_date"), F.lit(True).alias("in_cal")))
    x = lines.withColumn("code_value", scan_code_value(F.col("scan_code")))
    x = x.join(codes, x["code_value"] == codes["a_code"], "left")
    x = x.join(stores, "site_num", "left")
    x = x.join(days, x["sale_date"] == days["cal_date"], "left")
    digits = F.col("scan_code").rlike(SCAN_CODE_DIGITS)
    outside = (F.col("s_known") & F.col("s_open").isNotNull()
               & ((F.col("sale_date") < F.col("s_open"))
                  | (F.col("s_close").isNotNull() & (F.col("sale_date") > F.col("s_close")))))
    conditions = {
        "null_scan_code": F.col("scan_code").isNull(),
        "non_digit_scan_code": F.col("scan_code").isNotNull() & ~digits,
        "unknown_scan_code": digits & F.col("a_code").isNull(),
        "null_amount": F.col("amount").isNull(),
        "unknown_site": F.col("s_known").isNull(),
        "outside_site_dates": F.coalesce(outside, F.lit(False)),
        "not_in_calendar": F.col("in_cal").isNull(),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(FACT_CHECKS):
        reason = F.when(conditions[name], F.lit(name)).otherwise(reason)
    flags = [conditions[name].cast("int").alias(f"f_{name}") for name in FACT_CHECKS]
    return x.select("post_id", *cols, "copies", reason.alias("reason"), *flags)


def sales_check_counts(flagged: DataFrame, tables) -> DataFrame:
    """Counts per check over flagged lines and the dimension tables; all checks always."""
    fact = flagged.agg(
        F.sum(F.col("copies") - 1).alias("repeated_post_id"),
        *[F.sum(f"f_{name}").alias(name) for name in FACT_CHECKS])
    fact_rows = fact.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit("daily_sales").alias("table_name"),
                 F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n_rows"))
        for name in ("repeated_post_id", *FACT_CHECKS)])).alias("r")).select("r.*")

    def repeated(df: DataFrame, key: str, check: str, table: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                     .cast("bigint").alias("n_rows"))
                .select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                        "n_rows"))

    arts = tables.articles
    hier_keys = tables.merch_hierarchy.select("leaf_code").distinct()
    null_leaf = arts.agg(F.count_if(F.col("leaf_code").isNull()).alias("n_rows")).select(
        F.lit("null_leaf").alias("check"), F.lit("articles").alias("table_name"),
        F.col("n_rows").cast("bigint"))
    orphan = (arts.filter(F.col("leaf_code").isNotNull())
              .join(hier_keys, "leaf_code", "left_anti")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
              .select(F.lit("orphan_leaf").alias("check"),
                      F.lit("articles").alias("table_name"), "n_rows"))
    return (fact_rows
            .unionByName(repeated(arts, "scan_code", "repeated_article_code", "articles"))
            .unionByName(null_leaf).unionByName(orphan)
            .unionByName(repeated(tables.sites, "site_num", "repeated_site", "sites"))
            .unionByName(repeated(tables.merch_hierarchy, "leaf_code", "repeated_leaf",
                                  "merch_hierarchy")))


def late_posting_restatements(sales: DataFrame, calendar: DataFrame, as_of=DEFAULT_AS_OF,
                              close_days: int = 3,
                              after_year: int = FIRST_YEAR_AFTER) -> DataFrame:
    """Store-weeks whose sales changed after the week first closed (00:00 of week end +
    ``close_days``): sales of on-time lines, final sales and the late lines."""
    lines = calendar_lines(sales, calendar, as_of, after_year,
                           columns=("post_id", "site_num", "amount", "posted_at"))
    lines = lines.distinct()
    closes = F.date_add("week_end", close_days).cast("timestamp_ntz")
    on_time = F.col("posted_at") < closes
    out = (lines.groupBy("site_num", "week_end")
           .agg(F.sum(F.when(on_time, F.col("amount"))).cast("double").alias("first_sales"),
                F.sum("amount").cast("double").alias("final_sales"),
                F.count_if(~on_time).alias("n_late"),
                F.max("posted_at").alias("last_posted")))
    return out.filter(F.col("n_late") > 0)
