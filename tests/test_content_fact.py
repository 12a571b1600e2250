"""The content and video facts checked against brute-force per-event versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newsdesk import jobs
from newsdesk.config import CONTENT_DIMS_V2, VIDEO_DIMS
from newsdesk.functions import sketches
from newsdesk.operators import classify
from newsdesk.functions.text import publication_date
from newsdesk.operators.dictionary import video_dictionary
from newsdesk.plans.content import content_fact
from newsdesk.plans.video import video_fact, windowed_plays
from newsdesk.sources.raw_events import read_raw_events

AS_OF = dt.date(2026, 12, 31)


def brute_force_views(spark, data_dir):
    """Every counted view of the window with its final fact columns, built event by event."""
    web = jobs.web_page_views_extract(spark, data_dir, AS_OF)
    tags = jobs.item_dictionary(spark, data_dir, AS_OF)
    t = tags.select(F.col("item_id").alias("t_item"), F.col("tohash").alias("t_tag"))
    web_rows = (web.join(t, web["item_id"] == t["t_item"], "left")
                .select(F.lit("Web").alias("platform"), classify.web_page_type("t_tag").alias("page_type"),
                        "event_date", "item_id", "vertical_name", "device_category", "device_os", "hostname",
                        "traffic_source", "traffic_medium", "user_pseudo_id", "ga_session_id"))
    main = jobs._app_views(spark, data_dir, AS_OF, "main").withColumn("page_type", classify.main_app_type_v2())
    is_front = F.col("page_type") == "section_page"
    main_rows = main.select(
        F.lit("Main_App").alias("platform"), "page_type", "event_date",
        F.when(is_front, F.lit(None).cast("string")).otherwise(F.col("item_id")).alias("item_id"),
        F.when(is_front, F.col("vertical_name")).alias("vertical_name"),
        "device_category", "device_os",
        F.lit(None).cast("string").alias("hostname"), F.lit(None).cast("string").alias("traffic_source"),
        F.lit(None).cast("string").alias("traffic_medium"), "user_pseudo_id", "ga_session_id")
    sport = jobs._app_views(spark, data_dir, AS_OF, "sport").withColumn("page_type", classify.sport_app_type_v2())
    sport = jobs._sport_fill(sport)
    sport_rows = sport.select(
        F.lit("Sport_App").alias("platform"), "page_type", "event_date", "item_id", "vertical_name",
        "device_category", "device_os",
        F.lit(None).cast("string").alias("hostname"), F.lit(None).cast("string").alias("traffic_source"),
        F.lit(None).cast("string").alias("traffic_medium"), "user_pseudo_id", "ga_session_id")
    views = web_rows.unionByName(main_rows).unionByName(sport_rows)
    d = tags.select(*[F.col(c).alias("d_" + c) for c in tags.columns])
    return (views.join(d, views["item_id"] == d["d_item_id"], "left")
            .withColumn("vertical_name", F.coalesce("vertical_name", "d_vertical_name"))
            .withColumn("item_title", F.col("d_item_title"))
            .withColumn("item_author_provider", F.coalesce("d_item_author", "d_content_provider"))
            .withColumn("CategoryName", F.col("d_CategoryName"))
            .withColumn("created_by_username", F.col("d_created_by_username"))
            .withColumn("tohash", F.col("d_tohash"))
            .withColumn("item_publication_date", publication_date("d_item_publication_date")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_run_matches_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    events = read_raw_events(spark, os.path.join(data_dir, "raw_events.parquet"))
    fact = content_fact(events, AS_OF, AS_OF)
    views = brute_force_views(spark, data_dir)
    key = list(CONTENT_DIMS_V2)
    exact = views.groupBy(*key).agg(
        F.count(F.lit(1)).alias("exact_views"),
        F.count_distinct(F.when(F.col("user_pseudo_id") != "", F.col("user_pseudo_id"))).alias("exact_users"),
        F.count_distinct(sketches.session_key()).alias("exact_sessions"))
    ours = fact.select(*key, "total_views",
                       F.hll_sketch_estimate("users_sketch").alias("est_users"),
                       F.hll_sketch_estimate("sessions_sketch").alias("est_sessions"))
    cond = None
    for k in key:
        c = ours[k].eqNullSafe(exact[k])
        cond = c if cond is None else cond & c
    joined = ours.join(exact, cond, "full")
    assert fact.count() == exact.count()
    bad = joined.where(F.col("total_views").isNull() | F.col("exact_views").isNull()
                       | (F.col("total_views") != F.col("exact_views"))
                       | ~sketches.within_bound(F.col("est_users"), F.col("exact_users"))
                       | ~sketches.within_bound(F.col("est_sessions"), F.col("exact_sessions")))
    assert bad.count() == 0
    # views are conserved: every counted view lands in exactly one fact row
    assert fact.agg(F.sum("total_views")).first()[0] == views.count()


def test_fact_rows_are_unique_on_dimensions(spark, sf001):
    events = read_raw_events(spark, os.path.join(sf001, "raw_events.parquet"))
    fact = content_fact(events, AS_OF, AS_OF)
    assert fact.count() == fact.select(*CONTENT_DIMS_V2).distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_video_run_matches_brute_force(spark, data_root, scale):
    events = read_raw_events(spark, os.path.join(data_root, scale, "raw_events.parquet"))
    lo = AS_OF - dt.timedelta(days=5)
    plays = windowed_plays(events, lo, AS_OF)
    d = video_dictionary(plays).select(F.col("item_id").alias("d_item"), F.col("item_title").alias("d_title"),
                                       F.col("item_author_provider").alias("d_author"))
    per_play = (plays.join(d, plays["item_id"] == d["d_item"], "left")
                .withColumn("item_title", F.col("d_title")).withColumn("item_author_provider", F.col("d_author")))
    exact = per_play.groupBy(*VIDEO_DIMS).agg(F.count(F.lit(1)).alias("exact_plays"))
    fact = video_fact(events, AS_OF, AS_OF)
    cond = None
    for k in VIDEO_DIMS:
        c = fact[k].eqNullSafe(exact[k])
        cond = c if cond is None else cond & c
    joined = fact.join(exact, cond, "full")
    assert joined.where(F.col("total_video_plays").isNull() | F.col("exact_plays").isNull()
                        | (F.col("total_video_plays") != F.col("exact_plays"))).count() == 0


@pytest.mark.parametrize("day", [dt.date(2026, 11, 3), dt.date(2026, 12, 20), dt.date(2026, 12, 29)])
def test_batched_runs_equal_single_runs(spark, sf001, day):
    """A date's rows after a sequence of runs are those of the last run that rewrote it."""
    events = read_raw_events(spark, os.path.join(sf001, "raw_events.parquet"))
    first, last = dt.date(2026, 10, 15), AS_OF
    owner = min(day + dt.timedelta(days=5), last)
    batch = content_fact(events, first, last).where(F.col("event_date") == F.lit(day))
    single = content_fact(events, owner, owner).where(F.col("event_date") == F.lit(day))
    cols = list(CONTENT_DIMS_V2) + ["total_views"]
    def as_set(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    assert as_set(batch) == as_set(single)
    assert batch.count() > 0
