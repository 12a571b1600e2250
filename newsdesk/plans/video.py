"""The daily video fact: plays and a viewer sketch per item and play attributes.

Like the content fact, ``video_fact`` computes what the daily runs
``first_run..last_run`` leave behind in one job. Plays are aggregated first
(the only step that sees events); the title and author dictionary, picked at
the item's latest event date within each run's window, is combined from
per-day partial picks and joined to the aggregated rows. The dictionary only
adds columns that are functions of the item and the date, so no regrouping is needed after the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, VIDEO_DIMS, SiteConfig
from newsdesk.functions import sketches
from newsdesk.functions.dates import as_date
from newsdesk.operators.dictionary import latest_key
from newsdesk.operators.extract import video_plays
from newsdesk.plans.content import over_run_window
from newsdesk.sources.raw_events import window_events

PLAY_KEYS = ("event_date", "item_id", "vertical_name", "CategoryName", "tohash", "hostname",
             "device_category", "UserPlay", "TotalAds", "VideoProviderID", "AdsProvider", "is_complete")


def windowed_plays(events: DataFrame, first: dt.date, last: dt.date, cfg: SiteConfig = DEFAULT) -> DataFrame:
    win = window_events(events, first, last, properties=(cfg.main_property,), event_names=("Video",))
    return video_plays(win, cfg)


def aggregate_plays(events: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Plays of the runs' dates aggregated with the viewer sketch and partial dictionary picks."""
    first_run, last_run = as_date(first_run), as_date(last_run)
    plays = windowed_plays(events, first_run - dt.timedelta(days=cfg.lookback_days), last_run, cfg)
    has_item = F.col("item_id").isNotNull()
    author = F.coalesce("item_author", "content_provider")
    return plays.groupBy(*PLAY_KEYS).agg(
        F.count(F.lit(1)).alias("total_video_plays"),
        sketches.user_sketch("user_pseudo_id").alias("users_sketch"),
        F.max(F.when(has_item, latest_key("event_date", "item_title"))).alias("d_title"),
        F.max(F.when(has_item, latest_key("event_date", author))).alias("d_author"),
    )


def fact_from_plays(groups: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per-run title and author dictionaries joined to the aggregated plays."""
    picks = {"d_title": F.max, "d_author": F.max}
    daily = groups.where(F.col("item_id").isNotNull()).groupBy("item_id", "event_date").agg(
        *[pick(name).alias(name) for name, pick in picks.items()])
    items = daily.select("item_id", "event_date", *over_run_window(picks, as_date(last_run), cfg.lookback_days)).select(
        F.col("item_id").alias("r_item"), F.col("event_date").alias("r_date"),
        F.col("d_title.v").alias("dict_title"), F.col("d_author.v").alias("dict_author"))
    joined = (groups.drop(*picks)
              .join(items, (F.col("event_date") == F.col("r_date")) & (F.col("item_id") == F.col("r_item")), "left"))
    return joined.select(
        "event_date", "item_id",
        F.col("dict_title").alias("item_title"),
        F.col("dict_author").alias("item_author_provider"),
        *[c for c in VIDEO_DIMS if c not in ("event_date", "item_id", "item_title", "item_author_provider")],
        "total_video_plays", "users_sketch",
    )


def video_fact(events: DataFrame, first_run, last_run, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Video fact rows left by the daily runs ``first_run..last_run`` run in order."""
    return fact_from_plays(aggregate_plays(events, first_run, last_run, cfg), first_run, last_run, cfg)
