"""Selecting counted events and lifting their parameters into typed columns.

Web page views, app screen views and video plays all come from the same raw
export. The fact jobs select all three kinds in one scan and tag each row
with its platform, so the export is read once per run; the per-kind
functions below serve the smaller jobs and the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.config import (DEFAULT, PLATFORM_MAIN_APP, PLATFORM_SPORT_APP, PLATFORM_WEB,
                             SiteConfig)
from newsdesk.functions.params import param_id, param_int, param_string

def hostname() -> Column:
    return F.col("device.web_info.hostname")


def page_location() -> Column:
    return param_string("page_location")


def production_host(cfg: SiteConfig = DEFAULT, host: Column | None = None) -> Column:
    """A NULL host, or one ending with the site domain that is not a demo or dev host."""
    h = hostname() if host is None else host
    return h.isNull() | (h.endswith(cfg.domain) & ~h.rlike(cfg.internal_host_pattern))


def allowed_url(pattern: str, url: Column | None = None) -> Column:
    """A NULL URL, or one containing none of the excluded substrings."""
    u = page_location() if url is None else url
    return ~F.coalesce(u, F.lit("")).rlike(pattern)


def web_page_views(events: DataFrame, cfg: SiteConfig = DEFAULT, url_pattern: str | None = None) -> DataFrame:
    """Counted web page views of ``events`` (already limited to a window) with typed columns."""
    pattern = url_pattern or cfg.excluded_url_pattern
    return (events
            .where((F.col("property") == cfg.main_property) & (F.col("event_name") == "page_view"))
            .where(production_host(cfg))
            .where(allowed_url(pattern))
            .select(
                F.col("event_day").alias("event_date"),
                "event_timestamp",
                "user_pseudo_id",
                hostname().alias("hostname"),
                param_int("ga_session_id").alias("ga_session_id"),
                param_id("item_id").alias("item_id"),
                param_string("item_title").alias("item_title"),
                param_string("vertical_name").alias("vertical_name"),
                param_string("createdByUsername").alias("created_by_username"),
                param_string("item_author").alias("item_author"),
                param_string("content_provider").alias("content_provider"),
                param_string("CategoryName").alias("CategoryName"),
                param_string("tohash").alias("tohash"),
                param_string("item_publication_date").alias("item_publication_date"),
                page_location().alias("page_location"),
                F.col("device.category").alias("device_category"),
                F.col("device.operating_system").alias("device_os"),
                F.col("traffic_source.source").alias("traffic_source"),
                F.col("traffic_source.medium").alias("traffic_medium"),
            ))


def app_screen_views(events: DataFrame, prop: str) -> DataFrame:
    """Screen views of one app property with typed columns."""
    return (events
            .where((F.col("property") == prop) & (F.col("event_name") == "screen_view"))
            .select(
                F.col("event_day").alias("event_date"),
                "event_timestamp",
                "user_pseudo_id",
                param_int("ga_session_id").alias("ga_session_id"),
                param_id("item_id").alias("item_id"),
                param_string("item_type").alias("item_type"),
                param_string("firebase_screen_class").alias("firebase_screen_class"),
                param_string("vertical_name").alias("vertical_name"),
                param_string("tohash").alias("tohash"),
                param_string("push").alias("push"),
                F.col("device.category").alias("device_category"),
                F.col("device.operating_system").alias("device_os"),
            ))


def video_plays(events: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Video plays (event name exactly ``Video``) on production hosts; no URL filter."""
    return (events
            .where((F.col("property") == cfg.main_property) & (F.col("event_name") == "Video"))
            .where(production_host(cfg))
            .select(
                F.col("event_day").alias("event_date"),
                "event_timestamp",
                "user_pseudo_id",
                hostname().alias("hostname"),
                F.col("device.category").alias("device_category"),
                param_id("item_id").alias("item_id"),
                param_string("item_title").alias("item_title"),
                param_string("item_author").alias("item_author"),
                param_string("content_provider").alias("content_provider"),
                param_string("vertical_name").alias("vertical_name"),
                param_string("CategoryName").alias("CategoryName"),
                param_string("tohash").alias("tohash"),
                param_string("UserPlay").alias("UserPlay"),
                param_int("TotalAds").alias("TotalAds"),
                param_string("VideoProviderID").alias("VideoProviderID"),
                param_string("AdsProvider").alias("AdsProvider"),
                param_string("is_complete").alias("is_complete"),
            ))


def platform_of(cfg: SiteConfig = DEFAULT) -> Column:
    """Platform of a counted content event, NULL for every other event."""
    prop, name = F.col("property"), F.col("event_name")
    return (F.when((prop == cfg.main_property) & (name == "page_view"), F.lit(PLATFORM_WEB))
            .when((prop == cfg.main_property) & (name == "screen_view"), F.lit(PLATFORM_MAIN_APP))
            .when((prop == cfg.sport_property) & (name == "screen_view"), F.lit(PLATFORM_SPORT_APP)))


def passes_web_rules(cfg: SiteConfig = DEFAULT, url_pattern: str | None = None) -> Column:
    """False for a web row (by ``platform``) whose host or URL is not counted."""
    return (F.col("platform") != PLATFORM_WEB) | (production_host(cfg) & allowed_url(url_pattern or cfg.excluded_url_pattern))


def content_views(events: DataFrame, cfg: SiteConfig = DEFAULT, url_pattern: str | None = None) -> DataFrame:
    """Every counted view of all three platforms, from one scan.

    Web rows pass the host and URL filters; app rows carry NULL host, source
    and medium. Parameters that a platform does not use are NULL.
    """
    is_web = F.col("platform") == PLATFORM_WEB

    def web_only(c: Column) -> Column:
        return F.when(is_web, c)

    def app_only(c: Column) -> Column:
        return F.when(~is_web, c)

    return (events
            .where(F.col("event_name").isin("page_view", "screen_view"))
            .withColumn("platform", platform_of(cfg))
            .where(F.col("platform").isNotNull())
            .where(passes_web_rules(cfg, url_pattern))
            .select(
                "platform",
                F.col("event_day").alias("event_date"),
                "event_timestamp",
                "user_pseudo_id",
                param_int("ga_session_id").alias("ga_session_id"),
                param_id("item_id").alias("item_id"),
                param_string("vertical_name").alias("vertical_name"),
                param_string("tohash").alias("tohash"),
                web_only(hostname()).alias("hostname"),
                web_only(F.col("traffic_source.source")).alias("traffic_source"),
                web_only(F.col("traffic_source.medium")).alias("traffic_medium"),
                F.col("device.category").alias("device_category"),
                F.col("device.operating_system").alias("device_os"),
                param_int("engagement_time_msec").alias("engagement_time_msec"),
                web_only(page_location()).alias("page_location"),
                web_only(param_string("CategoryName")).alias("CategoryName"),
                web_only(param_string("item_title")).alias("item_title"),
                web_only(param_string("createdByUsername")).alias("created_by_username"),
                web_only(param_string("item_author")).alias("item_author"),
                web_only(param_string("content_provider")).alias("content_provider"),
                web_only(param_string("item_publication_date")).alias("item_publication_date"),
                app_only(param_string("item_type")).alias("item_type"),
                app_only(param_string("firebase_screen_class")).alias("firebase_screen_class"),
                app_only(param_string("push")).alias("push"),
            ))
