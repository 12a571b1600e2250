"""Author reports over the first-version content fact.

Both reports split co-author bylines so that each co-author gets the full
views of the row; author totals can therefore exceed site totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions.dates import as_date
from newsdesk.functions.text import strip
from newsdesk.operators.staff import editor_multiplicity, split_authors
from newsdesk.plans.content import regroup

REPORT_KEYS = ("report_granularity", "platform", "report_date", "pub_date", "page_type", "item_id",
               "item_title", "vertical_name", "author_name", "tohash")


def author_report(fact_v1: DataFrame, editors: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Daily and monthly views, users and sessions per item and single co-author.

    Each row also pairs with every editor roster row of its trimmed creator
    handle (or stays alone without one); the pairing selects nothing, so it
    is applied as a view multiplier. Users and sessions are unaffected.
    Months are merged from the daily rows, so a sketch is copied once per
    co-author and no more.
    """
    mult = editor_multiplicity(editors, cfg)
    rows = (split_authors(fact_v1)
            .join(mult, strip("created_by_username") == F.col("_editor_key"), "left")
            .withColumn("total_views", F.col("total_views") * F.coalesce("_editor_rows", F.lit(1))))
    daily = rows.withColumns({
        "report_granularity": F.lit("Daily"), "report_date": F.col("event_date"), "pub_date": F.col("item_publication_date")})
    daily = regroup(daily, REPORT_KEYS)
    monthly = regroup(daily.withColumns({
        "report_granularity": F.lit("Monthly"), "report_date": F.trunc("report_date", "month"),
        "pub_date": F.trunc("pub_date", "month")}), REPORT_KEYS)
    return daily.unionByName(monthly).select(
        *REPORT_KEYS, "total_views",
        F.hll_sketch_estimate("users_sketch").alias("unique_users"),
        F.hll_sketch_estimate("sessions_sketch").alias("unique_sessions"))


def author_rolling_average(fact_v1: DataFrame, as_of, warm_up: bool = False, days: int = 7,
                           shown_days: int = 21) -> DataFrame:
    """Each author's daily views with a rolling seven-calendar-day average.

    Daily sums start 25 days back, but only the last ``shown_days`` days are
    kept *before* the rolling sum, so the first shown days see fewer days
    (missing days count as zero; the divisor is always ``days``). With
    ``warm_up`` the sums start ``shown_days + days - 1`` days back and rows are
    limited only after the rolling sum, so every shown average sees a full week.
    """
    a = as_date(as_of)
    first_shown = a - dt.timedelta(days=shown_days)
    first_read = a - dt.timedelta(days=shown_days + days - 1) if warm_up else a - dt.timedelta(days=25)
    rows = fact_v1.where((F.col("event_date") >= F.lit(first_read)) & (F.col("event_date") <= F.lit(a))
                         & F.col("item_author_provider").isNotNull())
    daily = (split_authors(rows, keep_empty=False)
             .groupBy("event_date", "author_name")
             .agg(F.sum("total_views").alias("total_daily_views")))
    if not warm_up:
        daily = daily.where(F.col("event_date") >= F.lit(first_shown))
    week = Window.partitionBy("author_name").orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    out = daily.withColumn("rolling_7_day_average",
                           F.round(F.sum("total_daily_views").over(week) / F.lit(float(days)), 2))
    if warm_up:
        out = out.where(F.col("event_date") >= F.lit(first_shown))
    return (out.select("event_date", "author_name", "total_daily_views", "rolling_7_day_average")
            .orderBy(F.col("author_name").desc(), F.col("event_date").desc()))
