"""Marts built from the stored facts, and the staff mapping view.

The content mart drops excluded sections (NULL sections stay), attaches
author and editor attributes, and only then relabels the brand byline's
section — so rows may share every visible key afterwards, as in the source
reports. The fact holds each combination of its dimensions once, so its rows
are one per combination and staff attributes without grouping them again.

The video mart removes the ad count from the grain and sums it. By default
the per-row ad count is summed as is (a fact row of three plays with two ads
adds two); ``weighted=True`` multiplies it by the row's plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.config import DEFAULT, SiteConfig
from newsdesk.functions import sketches
from newsdesk.operators.staff import STAFF_COLUMNS, attach_staff, attach_staff_once
from newsdesk.plans.content import dealt_by_day
from newsdesk.sources import schemas

VIDEO_RENAMES = {"UserPlay": "user_play", "VideoProviderID": "video_provider_id", "AdsProvider": "ads_provider"}
VIDEO_MART_DIMS = ("item_id", "item_title", "item_author_provider", "vertical_name", "CategoryName", "tohash",
                   "event_date", "hostname", "device_category", "user_play", "video_provider_id",
                   "ads_provider", "is_complete")


def keep_sections(df: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Drop rows of excluded sections; a NULL section stays."""
    v = F.col("vertical_name")
    return df.where(v.isNull() | ~v.isin(*cfg.excluded_verticals))


def relabel_sections(df: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Give brand bylines (matched exactly, untrimmed) a section of their own."""
    v = F.col("vertical_name")
    for author, section in cfg.author_vertical_overrides:
        v = F.when(F.col("item_author_provider") == author, F.lit(section)).otherwise(v)
    return df.withColumn("vertical_name", v)


def content_mart(fact: DataFrame, authors: DataFrame, editors: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Content mart rows from content fact rows (any subset of dates)."""
    staffed = attach_staff_once(keep_sections(fact, cfg), authors, editors, "total_views")
    return relabel_sections(staffed, cfg).select(*schemas.CONTENT_MART.fieldNames())


def section_views(fact: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Fact rows with the mart's sections but without rosters, so every view counts once."""
    return relabel_sections(keep_sections(fact, cfg), cfg)


def video_mart(fact: DataFrame, weighted: bool = False, day_parts: int | None = None) -> DataFrame:
    """Video mart rows from video fact rows (any subset of dates)."""
    ads = F.col("TotalAds") * F.col("total_video_plays") if weighted else F.col("TotalAds")
    return (dealt_by_day(fact.withColumnsRenamed(VIDEO_RENAMES), VIDEO_MART_DIMS, day_parts)
            .agg(F.sum(ads).alias("total_ads"),
                 F.sum("total_video_plays").alias("total_video_plays"),
                 sketches.merge("users_sketch").alias("users_sketch"))
            .select(*schemas.VIDEO_MART.fieldNames()))


def staff_mapping(fact: DataFrame, authors: DataFrame, editors: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Observed (byline, creator) pairs with roster attributes; unmapped people keep NULLs."""
    pairs = (fact.select("item_author_provider", "created_by_username")
             .where(F.col("item_author_provider").isNotNull() | F.col("created_by_username").isNotNull())
             .distinct())
    return attach_staff(pairs, authors, editors, cfg).select(
        "item_author_provider", "created_by_username", *STAFF_COLUMNS)
