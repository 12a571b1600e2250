"""How readers come, return and keep reading: sessions, weekly cohorts and article life spans.

All functions take counted content views (``extract.content_views``) of whole
days and reduce them to sessions, readers or (item, day) rows before anything
else, so a hot article or user is absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.config import PLATFORM_WEB
from newsdesk.functions.dates import reporting_date
from newsdesk.functions.text import strip
from newsdesk.operators.classify import event_page_type

LANDING = ("landing_date", "landing_page_type", "traffic_source", "traffic_medium")


def with_reader(views: DataFrame) -> DataFrame:
    """Views whose user is known."""
    return views.where("user_pseudo_id != ''")


def article_life_span(views: DataFrame, articles: DataFrame) -> DataFrame:
    """Per catalog article: days until half of its views, views after a week, last day with views.

    Views before the publication date and articles without one are left out.
    """
    daily = views.groupBy(strip("item_id").alias("item"), "event_date").agg(F.count("*").alias("views"))
    catalog = (articles.where("publication_timestamp IS NOT NULL")
               .select("item_id", F.col("item_id").cast("string").alias("item"), reporting_date("publication_timestamp").alias("publication_date")))
    aged = (daily.join(catalog, "item").withColumn("age", F.date_diff("event_date", "publication_date")).where("age >= 0"))
    article = Window.partitionBy("item_id", "publication_date")
    running = aged.select("*", F.sum("views").over(article.orderBy("age")).alias("until_then"), F.sum("views").over(article).alias("all_views"))
    return running.groupBy("item_id", "publication_date").agg(
        F.sum("views").alias("total_views"),
        F.min(F.when(2 * F.col("until_then") >= F.col("all_views"), F.col("age"))).alias("half_life_days"),
        F.sum(F.when(F.col("age") >= 7, F.col("views")).otherwise(0)).alias("views_after_week"),
        F.max("event_date").alias("last_view_date"))


def web_sessions(views: DataFrame) -> DataFrame:
    """One row per web session: where it began (``LANDING``), its views and its reading time in milliseconds.

    A session is a user with a session id; other users may share the id. Views
    at the same moment are ordered by date, page type, source and medium. The
    time is NULL if no view of the session reports any.
    """
    first = F.min(F.struct("event_timestamp", F.col("event_date").alias(LANDING[0]), event_page_type().alias(LANDING[1]), *LANDING[2:]))
    return (with_reader(views).where((F.col("platform") == PLATFORM_WEB) & F.col("ga_session_id").isNotNull())
            .groupBy("user_pseudo_id", "ga_session_id").agg(first.alias("first"), F.count("*").alias("views"), F.sum("engagement_time_msec").alias("msec"))
            .select(*[F.col(f"first.{name}") for name in LANDING], "views", "msec"))


def session_landing_pages(views: DataFrame) -> DataFrame:
    """Web sessions by the date, page type and traffic source of their first view."""
    return (web_sessions(views).groupBy(*LANDING)
            .agg(F.count("*").alias("sessions"), F.count_if(F.col("views") == 1).alias("one_view_sessions"), F.sum("views").alias("total_views"))
            .withColumn("views_per_session", F.col("total_views") / F.col("sessions")))


def reader_retention(views: DataFrame) -> DataFrame:
    """Readers first seen in a week on a platform, and how many of them read again in each later week."""
    weeks = (with_reader(views).groupBy("platform", "user_pseudo_id")
             .agg(F.collect_set(F.trunc("event_date", "week")).alias("weeks"))
             .select("platform", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = (weeks.groupBy("platform", "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count("*").alias("active_readers")))
    # Everyone is active in the first week, so its count is the cohort's size.
    readers = F.max("active_readers").over(Window.partitionBy("platform", "cohort_week"))
    return (active.withColumn("cohort_readers", readers)
            .select("platform", "cohort_week", "weeks_since", "cohort_readers", "active_readers",
                    (F.col("active_readers") / F.col("cohort_readers")).alias("retention")))
