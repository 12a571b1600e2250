"""The daily content fact: views and user/session sketches per page and context.

A daily run with run date ``A`` recomputes the dates ``A - lookback .. A``:
it selects web page views, main-app and sport-app screen views, gives each a
page type, counts them with sketches, attaches item metadata from a
dictionary built from that window's web views, and regroups.

``content_fact`` computes the rows that a *sequence* of daily runs
``first_run .. last_run`` leaves behind, in one Spark job: an event date
``d`` is last rewritten by the run ``min(d + lookback, last_run)``, so every
date is owned by exactly one run, and each run's dictionary is combined from
per-day partial picks of the days in its window. With ``first_run ==
last_run`` this is exactly one daily run.

Plan shape (one scan of the export):

1. one projection lifts the parameters of all three platforms;
2. rows are aggregated per (platform, date, item, section, page-type inputs,
   context) with counts, sketches, and partial dictionary picks — this is the
   only step that sees individual events, and its map-side partial
   aggregation absorbs hot items and users before any shuffle;
3. partial picks are combined per (item, day), and then over the item's days
   in the window of the run that the day keeps; the sport app's section fill
   is the same kind of pick;
4. the aggregated rows meet that dictionary in one left join (on
   aggregates, not events), web page types are finished, metadata attached,
   and rows are regrouped to the output grain by summing views and unioning
   sketches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from newsdesk.config import (DEFAULT, PLATFORM_MAIN_APP, PLATFORM_SPORT_APP, PLATFORM_WEB,
                             V2, FactVersion, SiteConfig)
from newsdesk.functions import sketches
from newsdesk.functions.dates import as_date
from newsdesk.functions.text import publication_date
from newsdesk.operators import classify
from newsdesk.operators.dictionary import EARLIEST_ATTR, LATEST_ATTRS, earliest_key, latest_key
from newsdesk.operators.extract import content_views
from newsdesk.sources.raw_events import window_events

CONTEXT = ("device_category", "device_os", "hostname", "traffic_source", "traffic_medium")


def over_run_window(picks: dict[str, Callable[[Column], Column]], last_run: dt.date, lookback: int) -> list[Column]:
    """For rows that are one per item and date: each pick over the window of the run that the date keeps.

    ``picks`` names columns and their aggregates. That window is the date and the
    ``lookback`` days after it or, for the last run's dates, all of those dates. It is read off the
    item's own dates, so no row is copied to each run that covers it.
    """
    day, last_window = F.unix_date("event_date"), F.col("event_date") >= F.lit(last_run - dt.timedelta(days=lookback))
    item = Window.partitionBy("item_id")
    ahead = item.orderBy(day).rangeBetween(0, lookback)
    return [F.when(last_window, pick(F.when(last_window, F.col(name))).over(item)).otherwise(pick(F.col(name)).over(ahead)).alias(name)
            for name, pick in picks.items()]


def classified_views(events: DataFrame, first: dt.date, last: dt.date, cfg: SiteConfig = DEFAULT,
                     version: FactVersion = V2) -> DataFrame:
    """Counted views of ``first..last`` with the event-level part of their page type.

    Main-app section fronts keep their section and lose their item; other
    main-app views lose their section.
    """
    win = window_events(events, first, last, properties=(cfg.main_property, cfg.sport_property),
                        event_names=("page_view", "screen_view"))
    views = content_views(win, cfg, version.url_pattern(cfg))
    p = F.col("platform")
    event_type = F.when(p == PLATFORM_WEB, classify.web_event_type(cfg)).otherwise(
        classify.app_type(p, version.app_rules))
    views = (views.withColumn("event_type", event_type)
             .withColumn("item_url", F.when(p == PLATFORM_WEB, classify.web_item_url())))
    main_front = (p == PLATFORM_MAIN_APP) & (F.col("event_type") == classify.SECTION_PAGE)
    main_other = (p == PLATFORM_MAIN_APP) & (F.col("event_type") != classify.SECTION_PAGE)
    return (views
            .withColumn("item_id", F.when(main_front, F.lit(None).cast("string")).otherwise(F.col("item_id")))
            .withColumn("vertical_name", F.when(main_other, F.lit(None).cast("string")).otherwise(F.col("vertical_name"))))


def _aggregate_views(views: DataFrame, version: FactVersion) -> DataFrame:
    keys = ["platform", "event_date", "item_id", "vertical_name", "event_type", "item_url"]
    if version.with_context:
        keys += list(CONTEXT)
    web_item = (F.col("platform") == PLATFORM_WEB) & F.col("item_id").isNotNull()
    picks = [F.max(F.when(web_item, latest_key("event_timestamp", a))).alias(f"d_{a}") for a in LATEST_ATTRS]
    picks.append(F.min(F.when(web_item, earliest_key("event_timestamp", EARLIEST_ATTR))).alias("d_pub"))
    return views.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_views"),
        sketches.user_sketch("user_pseudo_id").alias("users_sketch"),
        sketches.session_sketch("user_pseudo_id", "ga_session_id").alias("sessions_sketch"),
        *picks,
    )


def _item_days(groups: DataFrame, last_run: dt.date, lookback: int) -> DataFrame:
    """Per (item, date): the dictionary of the window of the date's run and the sport section fill."""
    fill = F.when(F.col("platform") == PLATFORM_SPORT_APP, F.col("vertical_name"))
    picks = {f"d_{a}": F.max for a in LATEST_ATTRS} | {"d_pub": F.min, "fill": F.max}
    daily = groups.withColumn("fill", fill).groupBy("item_id", "event_date").agg(*[pick(name).alias(name) for name, pick in picks.items()])
    return daily.select("item_id", "event_date", *over_run_window(picks, last_run, lookback)).select(
        F.col("item_id").alias("r_item"), F.col("event_date").alias("r_date"),
        *[F.col(f"d_{a}.v").alias(f"dict_{a}") for a in LATEST_ATTRS],
        F.col("d_pub.v").alias("dict_pub"), "fill")


def aggregate_views(events: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT,
                    version: FactVersion = V2) -> DataFrame:
    """Step 2 of the plan: counted views of the runs' dates aggregated with sketches and picks."""
    first_run, last_run = as_date(first_run), as_date(last_run)
    first = first_run - dt.timedelta(days=cfg.lookback_days)
    return _aggregate_views(classified_views(events, first, last_run, cfg, version), version)


def fact_from_groups(groups: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT,
                     version: FactVersion = V2, day_parts: int | None = None) -> DataFrame:
    """Steps 3 and 4 of the plan: per-run dictionaries, the join, and the regroup.

    Every event date of ``groups`` yields output rows, and no other date does.
    ``day_parts`` is that of ``dealt_by_day``.
    """
    items = _item_days(groups, as_date(last_run), cfg.lookback_days)
    joined = (groups.drop(*[name for name in groups.columns if name.startswith("d_")])
              .join(items, (F.col("event_date") == F.col("r_date")) & F.col("item_id").eqNullSafe(F.col("r_item")), "left"))
    p = F.col("platform")
    page_type = F.when(p == PLATFORM_WEB, classify.finish_web_type("event_type", "item_url", "dict_tohash")) \
        .otherwise(F.col("event_type"))
    own_section = F.when(p == PLATFORM_SPORT_APP, F.col("fill")).otherwise(F.col("vertical_name"))
    enriched = joined.select(
        "platform",
        page_type.alias("page_type"),
        "event_date",
        "item_id",
        F.coalesce(own_section, F.col("dict_vertical_name")).alias("vertical_name"),
        F.col("dict_item_title").alias("item_title"),
        F.coalesce("dict_item_author", "dict_content_provider").alias("item_author_provider"),
        F.col("dict_CategoryName").alias("CategoryName"),
        F.col("dict_created_by_username").alias("created_by_username"),
        F.col("dict_tohash").alias("tohash"),
        publication_date("dict_pub").alias("item_publication_date"),
        *(CONTEXT if version.with_context else ()),
        "total_views", "users_sketch", "sessions_sketch",
    )
    return regroup(enriched, version.dims, day_parts)


def content_fact(events: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT,
                 version: FactVersion = V2) -> DataFrame:
    """Fact rows left by the daily runs ``first_run..last_run`` run in order.

    Covers event dates ``first_run - lookback .. last_run``. ``events`` is the
    raw export read with its explicit schema.

    The aggregated rows feed both the dictionary and the output. Left lazy as
    here, the optimizer prunes each consumer's unused aggregates and scans the
    export twice; jobs that write tables instead checkpoint the result of
    ``aggregate_views`` once (in the session's checkpoint folder) and pass it
    to ``fact_from_groups``, so the export is read once and counts, sketches
    and picks come from one hash aggregation.
    """
    groups = aggregate_views(events, first_run, last_run, cfg, version)
    return fact_from_groups(groups, first_run, last_run, cfg, version)


def dealt_by_day(df: DataFrame, dims, day_parts: int | None) -> GroupedData:
    """Rows grouped by ``dims``; with ``day_parts``, each event date's groups lie in at most that many tasks.

    One shuffle then serves both the grouping and a write partitioned by event date.
    A date's rows are dealt by all keys, so a hot item does not fill one task.
    """
    if day_parts is None:
        return df.groupBy(*dims)
    part = F.pmod(F.xxhash64(*dims), F.lit(day_parts)).alias("_part")
    return df.select("*", part).repartition("event_date", "_part").groupBy(*dims, "_part")


def regroup(df: DataFrame, dims, day_parts: int | None = None) -> DataFrame:
    """Sum views and union sketches to the given grain (NULL keys group together)."""
    return dealt_by_day(df, dims, day_parts).agg(
        F.sum("total_views").alias("total_views"),
        sketches.merge("users_sketch").alias("users_sketch"),
        sketches.merge("sessions_sketch").alias("sessions_sketch"),
    ).drop("_part")
