"""Laws that the stored facts and marts keep, checked on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsdesk import jobs
from newsdesk.functions import dates, sketches

T = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def built(spark, sf001):
    content, _ = jobs._content_mart(spark, sf001, T)
    video, _ = jobs._video_mart(spark, sf001, T)
    return content, video


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_video_mart_keeps_every_play(spark, sf001, built):
    _, video = built
    fact = jobs.video_daily_backfill(spark, sf001, T)
    assert total(video, "total_video_plays") == total(fact, "total_video_plays")
    assert total(video, "total_ads") == total(fact, "TotalAds")
    weighted = jobs.video_mart_weighted_ads(spark, sf001, T)
    assert total(weighted, "total_ads") == total(fact.withColumn("w", F.col("TotalAds") * F.col("total_video_plays")),
                                                 "w")


def test_content_next_to_video_does_not_multiply(spark, sf001, built):
    content, video = built
    period = dates.last_n_days(T, 7)
    out = jobs.content_video_daily(spark, sf001, T)
    expected = total(content.where(period.contains("event_date") & F.col("item_id").isNotNull()), "total_views")
    assert total(out, "total_views") == expected
    assert out.count() == out.select("item_id", "event_date").distinct().count()
    plays = total(video.where(period.contains("event_date") & F.col("item_id").isNotNull())
                  .join(out.select("item_id", "event_date"), ["item_id", "event_date"], "left_semi"),
                  "total_video_plays")
    assert total(out, "total_video_plays") == plays


def test_platform_estimates_are_within_bound_of_exact(spark, sf001, built):
    exact = jobs.exact_unique_users(spark, sf001, T)
    fact = jobs.content_daily_v2_backfill(spark, sf001, T)
    est = (fact.where(F.col("event_date") >= F.lit(T - dt.timedelta(days=5)))
           .groupBy("event_date", "platform")
           .agg(F.sum("total_views").alias("views"), sketches.estimate("users_sketch").alias("users"),
                sketches.estimate("sessions_sketch").alias("sessions")))
    joined = exact.join(est, ["event_date", "platform"])
    assert joined.count() == exact.count() == 18
    bad = joined.where((F.col("views") != F.col("total_views"))
                       | ~sketches.within_bound(F.col("users"), F.col("unique_users"))
                       | ~sketches.within_bound(F.col("sessions"), F.col("unique_sessions")))
    assert bad.count() == 0


def test_monthly_users_are_not_sums_of_daily_users(spark, sf001, built):
    content, _ = built
    monthly = jobs.audience_monthly_series(spark, sf001, T).where(F.col("month") == F.lit(dt.date(2026, 11, 1)))
    daily = jobs.audience_daily_series(spark, sf001, T)
    assert monthly.count() > 0 and daily.count() > 0
    web = monthly.where(F.col("platform") == "Web").first()
    by_day = (content.where((F.col("platform") == "Web") & dates.last_month(T).contains("event_date"))
              .groupBy("event_date").agg(sketches.estimate("users_sketch").alias("u")))
    assert web["unique_users"] < total(by_day, "u")
