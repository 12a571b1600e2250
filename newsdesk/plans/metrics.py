"""Business questions answered from the content and video marts.

Measures roll up three ways: views, plays and ads are summed; users,
sessions and viewers are estimated once per answer row from the union of
the rows' sketches (never by adding estimates); articles are counted as
distinct item ids. Period filters are literal date bounds on the mart's
partition column, so each question reads only the dates it needs.

Publishing questions (articles published, goals) filter on the publication
date and count only articles that had at least one view before the run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions import sketches
from newsdesk.functions.dates import Period, as_date, this_month, yesterday
from newsdesk.functions.text import integer_goal
from newsdesk.operators.classify import HOMEPAGE, ITEM, SECTION_PAGE


def _order(df: DataFrame, metric: str, keys) -> DataFrame:
    """Main metric descending; the keys break ties so the order is stable."""
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc_nulls_first() for k in keys])


# Named platform scopes a question can ask for.
PLATFORM_SCOPES = {
    "all": None,
    "web": ("Web",),
    "apps": ("Main_App", "Sport_App"),
    "main_app": ("Main_App",),
    "sport_app": ("Sport_App",),
}


def scope(mart: DataFrame, period: Period | None = None, page_types=None, platforms=None,
          date_col: str = "event_date", sections=None) -> DataFrame:
    """Rows of a period, page types, platforms (a list or a name in ``PLATFORM_SCOPES``) and sections.

    Sections compare exactly; a question about a section does not include a
    brand byline's own section unless that section is named too.
    """
    out = mart
    if period is not None:
        out = out.where(period.contains(date_col))
    if page_types:
        out = out.where(F.col("page_type").isin(*page_types))
    if isinstance(platforms, str):
        platforms = PLATFORM_SCOPES[platforms]
    if platforms:
        out = out.where(F.col("platform").isin(*platforms))
    if sections:
        out = out.where(F.col("vertical_name").isin(*sections))
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of an answer, for a quick look."""
    return df.limit(n)


def audience(mart: DataFrame, by, period: Period | None = None, page_types=None, platforms=None,
             order_by: str | None = "total_views", sections=None) -> DataFrame:
    """Views, unique users and sessions per ``by`` over a period of the content mart."""
    keys = list(by)
    out = (scope(mart, period, page_types, platforms, sections=sections)
           .groupBy(*keys)
           .agg(F.sum("total_views").alias("total_views"),
                sketches.estimate("users_sketch").alias("unique_users"),
                sketches.estimate("sessions_sketch").alias("sessions")))
    if order_by == "total_views":
        return _order(out, "total_views", keys)
    if order_by:
        return out.orderBy(*keys)
    return out


def monthly_audience(mart: DataFrame, as_of, by=("platform",)) -> DataFrame:
    """Views, users and sessions per month (first day) and ``by``, over every date before the run date."""
    t = as_date(as_of)
    rows = mart.where(F.col("event_date") < F.lit(t)).withColumn("month", F.trunc("event_date", "month"))
    return audience(rows, ("month", *by), order_by="keys")


def video_performance(video_mart: DataFrame, by, period: Period | None = None,
                      order_by: str | None = "total_video_plays") -> DataFrame:
    """Plays, ads and unique viewers per ``by`` over a period of the video mart."""
    keys = list(by)
    out = (scope(video_mart, period)
           .groupBy(*keys)
           .agg(F.sum("total_video_plays").alias("total_video_plays"),
                F.sum("total_ads").alias("total_ads"),
                sketches.estimate("users_sketch").alias("unique_viewers")))
    return _order(out, order_by, keys) if order_by else out


def top_k(df: DataFrame, metric: str, key: str, k: int, partition_by: str | None = None) -> DataFrame:
    """The ``k`` rows with the greatest metric (ties: least key), with a 1-based rank.

    Without a partition this is a distributed top-k (``orderBy().limit()``),
    and the rank is numbered on the at most ``k`` rows that remain. Per
    partition, Spark plans a group limit before the shuffle, so each task
    keeps only its own top rows of a large section.
    """
    order = [F.col(metric).desc(), F.col(key).asc()]
    if partition_by is None:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(partition_by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_articles(mart: DataFrame, period: Period, k: int = 10, platforms=None) -> DataFrame:
    rows = scope(mart, period, [ITEM], platforms).where(F.col("item_id").isNotNull())
    agg = rows.groupBy("item_id").agg(F.sum("total_views").alias("total_views"),
                                      sketches.estimate("users_sketch").alias("unique_users"))
    return top_k(agg, "total_views", "item_id", k).select(
        F.col("rank").cast("int").alias("rank"), "item_id", "total_views", "unique_users").orderBy("rank")


def top_articles_per_section(mart: DataFrame, period: Period, k: int = 5) -> DataFrame:
    rows = scope(mart, period, [ITEM]).where(F.col("item_id").isNotNull())
    agg = rows.groupBy("vertical_name", "item_id").agg(
        F.sum("total_views").alias("total_views"), sketches.estimate("users_sketch").alias("unique_users"))
    return top_k(agg, "total_views", "item_id", k, partition_by="vertical_name").select(
        "vertical_name", F.col("rank").cast("int").alias("rank"), "item_id", "total_views", "unique_users"
    ).orderBy(F.col("vertical_name").asc_nulls_first(), "rank")


def top_videos(video_mart: DataFrame, period: Period, k: int = 10) -> DataFrame:
    rows = scope(video_mart, period).where(F.col("item_id").isNotNull())
    agg = rows.groupBy("item_id").agg(F.sum("total_video_plays").alias("total_video_plays"),
                                      F.sum("total_ads").alias("total_ads"),
                                      sketches.estimate("users_sketch").alias("unique_viewers"))
    return top_k(agg, "total_video_plays", "item_id", k).select(
        F.col("rank").cast("int").alias("rank"), "item_id", "total_video_plays", "total_ads", "unique_viewers"
    ).orderBy("rank")


def published(mart: DataFrame, as_of, publication: Period | None) -> DataFrame:
    """Article rows viewed before the run date, published in the period (NULL dates never match)."""
    t = as_date(as_of)
    rows = mart.where((F.col("page_type") == ITEM) & (F.col("event_date") < F.lit(t)))
    if publication is not None:
        rows = rows.where(publication.contains("item_publication_date"))
    return rows


def articles_published(mart: DataFrame, as_of, by, publication: Period | None = None,
                       order_by: str = "article_count") -> DataFrame:
    keys = list(by)
    out = published(mart, as_of, publication).groupBy(*keys).agg(
        F.count_distinct("item_id").alias("article_count"))
    return _order(out, "article_count", keys) if order_by == "article_count" else out.orderBy(*keys)


def articles_published_monthly(mart: DataFrame, as_of) -> DataFrame:
    t = as_date(as_of)
    rows = published(mart, as_of, None).where(
        F.col("item_publication_date").isNotNull() & (F.col("item_publication_date") < F.lit(t)))
    return (rows.groupBy(F.trunc("item_publication_date", "month").alias("month"), "platform")
            .agg(F.count_distinct("item_id").alias("article_count"))
            .orderBy("month", "platform"))


def goal_gap(mart: DataFrame, as_of, keys, goal_col: str, publication: Period, scale_days: int | None = None) -> DataFrame:
    """Articles published against a daily goal typed as text.

    The goal subtracts once per period, however long the period is, unless
    ``scale_days`` multiplies it by the days of the period.
    """
    counts = published(mart, as_of, publication).groupBy(*keys).agg(
        F.count_distinct("item_id").alias("articles_published"))
    daily = integer_goal(goal_col)
    out = counts.withColumn("daily_goal", daily)
    target = F.col("daily_goal")
    if scale_days is not None:
        out = out.withColumn("period_goal", F.col("daily_goal") * F.lit(scale_days))
        target = F.col("period_goal")
    out = out.withColumn("goal_gap", F.col("articles_published") - target)
    cols = [*keys, "daily_goal", *(["period_goal"] if scale_days is not None else []), "articles_published", "goal_gap"]
    return _order(out.select(*cols), "articles_published", keys)


def daily_average(mart: DataFrame, period: Period, key: str) -> DataFrame:
    """Average daily article views per person over the days on which they had views."""
    per_day = (scope(mart, period, [ITEM]).groupBy(key, "event_date")
               .agg(F.sum("total_views").alias("views")))
    out = per_day.groupBy(key).agg(
        F.count(F.lit(1)).alias("days_with_views"),
        F.sum("views").alias("total_views"),
    ).withColumn("avg_daily_views", F.col("total_views").cast("double") / F.col("days_with_views"))
    return _order(out, "avg_daily_views", [key])


def compare_periods(mart: DataFrame, key: str, current: Period, previous: Period, page_types=None,
                    with_users: bool = False, labels=("this", "last")) -> DataFrame:
    """A metric for two periods side by side.

    Each period is aggregated on its own (each scan prunes to its dates) and
    the two small results are joined; a key missing from a period gets NULL.
    Sketches are never unioned across a period that holds no rows.
    """
    def one(period: Period, label: str) -> DataFrame:
        aggs = [F.sum("total_views").alias(f"views_{label}")]
        if with_users:
            aggs.append(sketches.estimate("users_sketch").alias(f"users_{label}"))
        return scope(mart, period, page_types).groupBy(key).agg(*aggs)

    a = one(current, labels[0])
    b = one(previous, labels[1]).withColumnRenamed(key, "_other_key")
    joined = a.join(b, a[key].eqNullSafe(b["_other_key"]), "full")
    measures = [c for c in a.columns if c != key] + [c for c in b.columns if c != "_other_key"]
    return joined.select(F.coalesce(a[key], b["_other_key"]).alias(key), *measures)


def staff_daily_report(mart: DataFrame, as_of, key: str) -> DataFrame:
    """Each person's morning figures in one row, keyed by ``key``.

    Yesterday's and month-to-date article views, the average over days with
    views, articles published yesterday and yesterday's top article. On the
    first of a month the month has no views yet, and no average. The pieces are
    per-person aggregates joined on the person key.
    """
    t = as_date(as_of)
    month = this_month(t)
    y = yesterday(t)
    rows = scope(mart, Period(min(month.start, y.start), t), [ITEM]).where(F.col(key).isNotNull())
    this = F.col("event_date") >= F.lit(month.start)
    per_day = rows.groupBy(key, "event_date").agg(F.sum("total_views").alias("views"))
    base = per_day.groupBy(key).agg(
        F.sum(F.when(F.col("event_date") == F.lit(y.start), F.col("views"))).alias("_vy"),
        F.sum(F.when(this, F.col("views")).otherwise(0)).alias("views_month_to_date"),
        F.count_if(this).alias("_days"))
    pubs = (published(mart, t, y).where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count_distinct("item_id").alias("_pub")))
    items = (rows.where((F.col("event_date") == F.lit(y.start)) & F.col("item_id").isNotNull())
             .groupBy(key, "item_id").agg(F.sum("total_views").alias("top_item_views")))
    top = top_k(items, "top_item_views", "item_id", 1, partition_by=key).select(
        key, F.col("item_id").alias("top_item_yesterday"), "top_item_views")
    return (base.join(pubs, key, "left").join(top, key, "left")
            .select(key,
                    F.coalesce("_vy", F.lit(0)).cast("bigint").alias("views_yesterday"),
                    "views_month_to_date",
                    F.try_divide("views_month_to_date", "_days").alias("avg_daily_views"),
                    F.coalesce("_pub", F.lit(0)).cast("bigint").alias("articles_published_yesterday"),
                    "top_item_yesterday", "top_item_views")
            .orderBy(F.col("views_month_to_date").desc(), key))


def content_with_video(content_mart: DataFrame, video_mart: DataFrame, period: Period) -> DataFrame:
    """Per item and day, views next to plays, without multiplying either measure.

    Each mart is aggregated to (item, date) before the join, so a join key
    matches one row on each side; joining the marts at their stored grain
    would repeat views once per video row and plays once per content row.
    """
    views = (scope(content_mart, period).where(F.col("item_id").isNotNull())
             .groupBy("item_id", "event_date").agg(F.sum("total_views").alias("total_views")))
    plays = (scope(video_mart, period).where(F.col("item_id").isNotNull())
             .groupBy("item_id", "event_date").agg(F.sum("total_video_plays").alias("total_video_plays")))
    return views.join(plays, ["item_id", "event_date"], "left").select(
        "item_id", "event_date", "total_views", "total_video_plays")


FRONT_PAGES = (HOMEPAGE, SECTION_PAGE)


def platform_share(mart: DataFrame, period: Period, key: str = "vertical_name") -> DataFrame:
    """Each platform's article views within a section, with its share of the section's views.

    The share's denominator is a window over the already aggregated
    (section, platform) rows, so no event-level data is windowed.
    """
    per = (scope(mart, period, [ITEM]).groupBy(key, "platform")
           .agg(F.sum("total_views").alias("total_views"),
                sketches.estimate("users_sketch").alias("unique_users")))
    section_total = F.sum("total_views").over(Window.partitionBy(key))
    return (per.withColumn("share_of_section", F.round(F.col("total_views") / section_total, 4))
            .orderBy(F.col(key).asc_nulls_first(), F.col("total_views").desc(), "platform"))


def first_day_views(mart: DataFrame, publication: Period) -> DataFrame:
    """Views and unique users of each article on its own publication date, per byline.

    Only views dated on the publication date count, so an article's first
    day is compared across authors regardless of how long it stays read.
    """
    rows = (scope(mart, publication, [ITEM]).where(F.col("item_id").isNotNull())
            .where(F.col("event_date") == F.col("item_publication_date")))
    return (rows.groupBy("item_author_provider", "item_id", "item_publication_date")
            .agg(F.sum("total_views").alias("first_day_views"),
                 sketches.estimate("users_sketch").alias("first_day_users"))
            .orderBy(F.col("first_day_views").desc(), "item_id"))


def plays_per_views(both: DataFrame) -> DataFrame:
    """Video plays per hundred page views for rows of ``content_with_video`` (no plays counts as 0)."""
    rate = F.round(F.coalesce(F.col("total_video_plays"), F.lit(0)) * F.lit(100.0) / F.col("total_views"), 2)
    return (both.withColumn("plays_per_100_views", rate)
            .orderBy(F.col("plays_per_100_views").desc(), "item_id", "event_date"))


def output_by_section(mart: DataFrame, as_of, publication: Period, person: str = "editor_full_name",
                      main_section: str = "editor_main_section") -> DataFrame:
    """Articles each person published per section, by publication date, next to their roster section.

    ``outside_main_section`` is true where the article's section differs from
    the person's roster section (sections compare exactly); unknown when
    either is NULL. Rows without a person are left out.
    """
    rows = published(mart, as_of, publication).where(F.col(person).isNotNull())
    out = (rows.groupBy(person, main_section, "vertical_name")
           .agg(F.count_distinct("item_id").alias("articles_published"))
           .withColumn("outside_main_section", F.col("vertical_name") != F.col(main_section)))
    return out.orderBy(person, F.col("articles_published").desc(), F.col("vertical_name").asc_nulls_first())


def editor_output_by_section(mart: DataFrame, as_of, publication: Period) -> DataFrame:
    return output_by_section(mart, as_of, publication, "editor_full_name", "editor_main_section")
