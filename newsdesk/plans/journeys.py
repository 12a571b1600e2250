"""What readers saw, and in which order: pages before a video, headlines at the time of a view, sections of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.config import PLATFORM_WEB
from newsdesk.functions.dates import reporting_date
from newsdesk.functions.text import strip
from newsdesk.operators.asof import SLICE_MICROS, with_latest
from newsdesk.operators.classify import event_page_type
from newsdesk.plans.readership import with_reader


def video_sources(plays: DataFrame, views: DataFrame) -> DataFrame:
    """Video plays per item and the page that their viewer opened last before the play.

    ``plays`` are video plays, ``views`` content views, of which only web views
    count as pages. Plays by unknown viewers and plays without an earlier page
    have no source.
    """
    pages = with_reader(views.where(F.col("platform") == PLATFORM_WEB)).select(
        "user_pseudo_id", "event_timestamp",
        F.struct("event_date", event_page_type().alias("page_type"), "item_id").alias("source"))
    plays = plays.select("item_id", "event_date", "user_pseudo_id", "event_timestamp")
    credited = with_latest(with_reader(plays), pages, "user_pseudo_id", "event_timestamp", "source")
    unknown = plays.where("coalesce(user_pseudo_id, '') = ''")
    # One row per viewer first: distinct viewers are then a plain count.
    keys = ["item_id", F.col("source.page_type").alias("source_page_type"), F.col("source.item_id").alias("source_item_id")]
    per_viewer = (credited.unionByName(unknown, allowMissingColumns=True).groupBy(*keys, F.nullif("user_pseudo_id", F.lit("")).alias("viewer"))
                  .agg(F.count("*").alias("plays"), F.count_if(F.col("source.event_date") == F.col("event_date")).alias("same_day_plays")))
    return per_viewer.groupBy("item_id", "source_page_type", "source_item_id").agg(
        F.sum("plays").alias("plays"), F.sum("same_day_plays").alias("same_day_plays"), F.count("viewer").alias("viewers"))


def _title_changes(titles: DataFrame) -> DataFrame:
    """The rows of ``titles`` (item_id, event_timestamp, item_title) whose title differs from the item's one before.

    Changes are found within slices of time first, so that the many titles seen
    for a popular item are compared in many tasks.
    """
    observed = titles.groupBy("item_id", "event_timestamp").agg(F.max("item_title").alias("item_title"))
    for slices in ([F.floor(F.col("event_timestamp") / SLICE_MICROS)], []):
        before = F.lag("item_title").over(Window.partitionBy("item_id", *slices).orderBy("event_timestamp"))
        observed = observed.withColumn("_before", before).where("_before IS NULL OR _before != item_title").drop("_before")
    return observed


def title_history(views: DataFrame) -> DataFrame:
    """Every headline of every item, when it was valid, and the item's views in that time on all platforms.

    Web views show the headline at their time; those whose clock disagrees with
    their event date don't count for that. Views before an item's first known
    headline count to that one.
    """
    views = views.withColumn("item_id", strip("item_id")).where("item_id != ''")
    seen = views.where((F.col("platform") == PLATFORM_WEB) & (F.col("item_title") != "") & (reporting_date("event_timestamp") == F.col("event_date")))
    history = Window.partitionBy("item_id").orderBy("event_timestamp")
    versions = _title_changes(seen.select("item_id", "event_timestamp", "item_title")).select(
        "item_id", "event_timestamp", "item_title", F.row_number().over(history).alias("version"), F.lead("event_timestamp").over(history).alias("valid_to"))
    at_time = with_latest(views.select("item_id", "event_timestamp", "platform"),
                          versions.select("item_id", "event_timestamp", F.struct("version").alias("title")), "item_id", "event_timestamp", "title")
    counts = (at_time.groupBy("item_id", F.coalesce("title.version", F.lit(1)).alias("version"))
              .agg(F.count("*").alias("views"), F.count_if(F.col("platform") != PLATFORM_WEB).alias("app_views")))
    return versions.join(counts, ["item_id", "version"], "left").select(
        "item_id", "version", "item_title", F.col("event_timestamp").alias("valid_from"), "valid_to",
        F.coalesce("views", F.lit(0)).alias("views"), F.coalesce("app_views", F.lit(0)).alias("app_views"))


def reading_paths(views: DataFrame, least_readers: int = 2) -> DataFrame:
    """Two or three sections that readers visit one after another on a day, with the days and readers.

    Neighbouring views of one section are one stop. Paths taken by fewer than
    ``least_readers`` readers are left out.
    """
    day = ["platform", "user_pseudo_id", "event_date"]
    in_order = Window.partitionBy(*day).orderBy("event_timestamp", "section")
    seen = with_reader(views).select(*day, "event_timestamp", F.col("vertical_name").alias("section")).where("section != ''")
    stops = seen.withColumn("_before", F.lag("section").over(in_order)).where("_before IS NULL OR _before != section")
    steps = stops.select(*day, F.col("section").alias("section_1"), *[F.lead("section", k).over(in_order).alias(f"section_{k + 1}") for k in (1, 2)])
    short_and_long = F.array(F.lit(None).cast("string"), F.col("section_3"))
    path = ["platform", "section_1", "section_2", "section_3"]
    taken = (steps.where("section_2 IS NOT NULL").withColumn("section_3", F.explode(F.array_distinct(short_and_long)))
             .select(*path, "user_pseudo_id", "event_date").distinct())
    return (taken.groupBy(*path, "user_pseudo_id").agg(F.count("*").alias("days"))
            .groupBy(*path).agg(F.sum("days").alias("reader_days"), F.count("*").alias("readers")).where(F.col("readers") >= least_readers))
