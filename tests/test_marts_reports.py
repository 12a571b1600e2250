"""Marts, author reports and business questions on hand-built fact rows."""

import datetime as dt

from builders import day, fact_df
from pyspark.sql import functions as F

from newsdesk.functions import dates
from newsdesk.plans import marts, metrics, reports
from newsdesk.sources import schemas

BASE = {"platform": "Web", "page_type": "item", "event_date": day("2026-12-30"), "item_id": "1",
        "vertical_name": "news", "item_author_provider": "a"}


def roster(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_video_mart_ads_unweighted_and_weighted(spark):
    rows = [dict(event_date=day("2026-12-30"), item_id="1", TotalAds=2, total_video_plays=3, users=["u1"]),
            dict(event_date=day("2026-12-30"), item_id="1", TotalAds=1, total_video_plays=1, users=["u2"])]
    fact = fact_df(spark, schemas.VIDEO_DAILY, rows)
    plain = marts.video_mart(fact).first()
    weighted = marts.video_mart(fact, weighted=True).first()
    assert (plain["total_video_plays"], plain["total_ads"], weighted["total_ads"]) == (4, 3, 7)


def test_repeated_roster_key_counts_views_again(spark):
    fact = fact_df(spark, schemas.CONTENT_DAILY, [dict(BASE, total_views=10, users=["u1", "u2"])])
    authors = roster(spark, [("a", "news", "2"), (" a ", "news", "2")], schemas.AUTHORS)
    editors = roster(spark, [], schemas.EDITORS)
    mart = marts.content_mart(fact, authors, editors)
    r = mart.agg(F.sum("total_views"), F.hll_sketch_estimate(F.hll_union_agg("users_sketch"))).first()
    assert tuple(r) == (20, 2)


def test_excluded_and_relabelled_sections(spark):
    rows = [dict(BASE, item_author_provider="featured", vertical_name=v, total_views=1, users=["u"])
            for v in ("news", "sport", "fun")] + [dict(BASE, vertical_name=None, total_views=1, users=["u"])]
    fact = fact_df(spark, schemas.CONTENT_DAILY, rows)
    mart = marts.content_mart(fact, roster(spark, [], schemas.AUTHORS), roster(spark, [], schemas.EDITORS))
    got = sorted((r["item_author_provider"], r["vertical_name"]) for r in mart.collect())
    assert got == [("a", None), ("featured", "featured"), ("featured", "featured")]


def test_staff_attributes_match_trimmed_keys_case_sensitive(spark):
    fact = fact_df(spark, schemas.CONTENT_DAILY, [
        dict(BASE, item_author_provider=" Ann\t", created_by_username="ed1", total_views=1, users=["u"]),
        dict(BASE, item_id="2", item_author_provider="ANN", created_by_username=None, total_views=1, users=["u"])])
    authors = roster(spark, [("Ann", "news", " 3 ")], schemas.AUTHORS)
    editors = roster(spark, [(" ed1", "Ed One", "sport", "4")], schemas.EDITORS)
    mart = marts.content_mart(fact, authors, editors)
    got = {r["item_id"]: (r["author_main_section"], r["author_daily_goal"], r["editor_full_name"])
           for r in mart.collect()}
    assert got == {"1": ("news", " 3 ", "Ed One"), "2": (None, None, None)}


def test_author_report_splits_bylines(spark):
    fact = fact_df(spark, schemas.CONTENT_DAILY_V1, [dict(BASE, item_author_provider="a, b,", total_views=10,
                                                          users=["u1"])])
    rep = reports.author_report(fact, roster(spark, [], schemas.EDITORS))
    daily = {r["author_name"]: r["total_views"] for r in rep.where(F.col("report_granularity") == "Daily").collect()}
    assert daily == {"a": 10, "b": 10, "": 10}
    monthly = rep.where(F.col("report_granularity") == "Monthly").select("report_date").distinct().collect()
    assert monthly[0][0] == day("2026-12-01")


def test_author_report_editor_rows_multiply_views(spark):
    fact = fact_df(spark, schemas.CONTENT_DAILY_V1, [dict(BASE, created_by_username="ed", total_views=10,
                                                          users=["u1", "u2"])])
    editors = roster(spark, [("ed", "E", "news", "1"), (" ed", "E", "sport", "2")], schemas.EDITORS)
    r = reports.author_report(fact, editors).where(F.col("report_granularity") == "Daily").first()
    assert (r["total_views"], r["unique_users"]) == (20, 2)


def test_author_report_months_merge_users_of_their_days(spark):
    rows = [dict(BASE, event_date=day(d), item_publication_date=day(p), total_views=v, users=users)
            for d, p, v, users in (("2026-12-01", "2026-12-01", 3, ["u1", "u2"]), ("2026-12-30", "2026-12-15", 4, ["u2", "u3"]),
                                   ("2026-11-30", "2026-11-30", 5, ["u1"]))]
    report = reports.author_report(fact_df(spark, schemas.CONTENT_DAILY_V1, rows), roster(spark, [], schemas.EDITORS))
    got = {(r["report_granularity"], r["report_date"].isoformat(), r["pub_date"].isoformat()): (r["total_views"], r["unique_users"])
           for r in report.collect()}
    assert got == {("Daily", "2026-12-01", "2026-12-01"): (3, 2), ("Daily", "2026-12-30", "2026-12-15"): (4, 2),
                   ("Daily", "2026-11-30", "2026-11-30"): (5, 1), ("Monthly", "2026-12-01", "2026-12-01"): (7, 3),
                   ("Monthly", "2026-11-01", "2026-11-01"): (5, 1)}


def test_rolling_average_calendar_days(spark):
    rows = [dict(BASE, event_date=day(d), total_views=v, users=["u"])
            for d, v in (("2026-12-20", 7), ("2026-12-26", 14), ("2026-12-27", 21))]
    fact = fact_df(spark, schemas.CONTENT_DAILY_V1, rows)
    got = {r["event_date"]: r["rolling_7_day_average"]
           for r in reports.author_rolling_average(fact, "2026-12-31").collect()}
    assert got == {day("2026-12-20"): 1.0, day("2026-12-26"): 3.0, day("2026-12-27"): 5.0}


def test_rolling_average_warm_up(spark):
    rows = [dict(BASE, event_date=day("2026-12-01") + dt.timedelta(days=i), total_views=7, users=["u"])
            for i in range(30)]
    fact = fact_df(spark, schemas.CONTENT_DAILY_V1, rows)
    plain = {r["event_date"]: r["rolling_7_day_average"]
             for r in reports.author_rolling_average(fact, "2026-12-31").collect()}
    warm = {r["event_date"]: r["rolling_7_day_average"]
            for r in reports.author_rolling_average(fact, "2026-12-31", warm_up=True).collect()}
    assert min(plain) == day("2026-12-10") and plain[day("2026-12-10")] == 1.0 and plain[day("2026-12-16")] == 7.0
    assert set(warm.values()) == {7.0}


def test_content_with_video_does_not_multiply(spark):
    content = fact_df(spark, schemas.CONTENT_MART, [dict(BASE, total_views=10, users=["u"]),
                                                    dict(BASE, platform="Main_App", total_views=20, users=["u"])])
    video = fact_df(spark, schemas.VIDEO_MART, [dict(item_id="1", event_date=day("2026-12-30"), total_video_plays=p,
                                                     users=["u"], hostname=str(p)) for p in (1, 2, 3)])
    out = metrics.content_with_video(content, video, dates.last_n_days("2026-12-31", 7)).collect()
    assert [(r["total_views"], r["total_video_plays"]) for r in out] == [(30, 6)]


def test_goal_gap(spark):
    rows = [dict(BASE, item_id=str(i), item_publication_date=day("2026-12-30"), author_daily_goal=g,
                 author_main_section="news", total_views=1, users=["u"])
            for i, g in ((1, " 3 "), (2, " 3 "), (3, "n/a"))]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    out = metrics.goal_gap(mart, "2026-12-31", ["item_author_provider", "author_main_section", "author_daily_goal"],
                           "author_daily_goal", dates.yesterday("2026-12-31"))
    got = {r["author_daily_goal"]: (r["daily_goal"], r["articles_published"], r["goal_gap"]) for r in out.collect()}
    assert got == {" 3 ": (3, 2, -1), "n/a": (None, 1, None)}


def test_periods():
    monday = dt.date(2024, 1, 29)
    assert dates.this_week(monday).days == 0
    assert (dates.last_week(monday).start, dates.last_week(monday).end) == (dt.date(2024, 1, 22), monday)
    t = dt.date(2026, 12, 31)
    assert (dates.last_month(t).start, dates.last_month(t).end) == (dt.date(2026, 11, 1), dt.date(2026, 12, 1))
    assert dates.this_month(t).days == 30
    assert dates.retention_cutoff(dt.date(2024, 1, 30), 14) == dt.date(2022, 11, 1)
    assert dates.date_range("2026-11-15", "2026-11-21").days == 7


def test_top_k_ties_break_on_item(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "item_id string, v bigint")
    got = [(r["rank"], r["item_id"]) for r in metrics.top_k(df, "v", "item_id", 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_compare_periods_keeps_null_section_once(spark):
    rows = [dict(BASE, vertical_name=None, event_date=day(d), total_views=v, users=["u"])
            for d, v in (("2026-12-29", 4), ("2026-12-22", 6))]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    out = metrics.compare_periods(mart, "vertical_name", dates.this_week("2026-12-31"),
                                  dates.last_week("2026-12-31"), labels=("this_week", "last_week")).collect()
    assert [(r["vertical_name"], r["views_this_week"], r["views_last_week"]) for r in out] == [(None, 4, 6)]


def test_platform_and_section_scopes(spark):
    rows = [dict(BASE, platform=p, vertical_name=v, total_views=1, users=["u"])
            for p in ("Web", "Main_App", "Sport_App") for v in ("news", "featured")]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    apps = metrics.audience(mart, ("platform",), platforms="apps", sections=["news"]).collect()
    assert sorted((r["platform"], r["total_views"]) for r in apps) == [("Main_App", 1), ("Sport_App", 1)]
    assert metrics.preview(mart, 2).count() == 2


def test_first_day_views_counts_only_the_publication_date(spark):
    rows = [dict(BASE, item_publication_date=day("2026-12-29"), event_date=day(d), total_views=v, users=["u"])
            for d, v in (("2026-12-29", 4), ("2026-12-30", 9))]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    out = metrics.first_day_views(mart, dates.last_n_days("2026-12-31", 7)).collect()
    assert [(r["item_id"], r["first_day_views"], r["first_day_users"]) for r in out] == [("1", 4, 1)]


def test_plays_per_hundred_views(spark):
    both = spark.createDataFrame([("1", day("2026-12-30"), 10, 3), ("2", day("2026-12-30"), 4, None)],
                                 "item_id string, event_date date, total_views bigint, total_video_plays bigint")
    got = {r["item_id"]: r["plays_per_100_views"] for r in metrics.plays_per_views(both).collect()}
    assert got == {"1": 30.0, "2": 0.0}


def test_editor_output_by_section(spark):
    rows = [dict(BASE, item_id=str(i), vertical_name=v, editor_full_name="E", editor_main_section="news",
                 item_publication_date=day("2026-11-10"), event_date=day("2026-11-11"), total_views=1, users=["u"])
            for i, v in ((1, "news"), (2, "news"), (3, "sport"))]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    out = metrics.editor_output_by_section(mart, "2026-12-31", dates.last_month("2026-12-31")).collect()
    assert [(r["vertical_name"], r["articles_published"], r["outside_main_section"]) for r in out] == [
        ("news", 2, False), ("sport", 1, True)]


def test_author_output_by_section(spark):
    rows = [dict(BASE, item_id=str(i), vertical_name=v, author_main_section=None if i == 3 else "news",
                 item_author_provider="a", item_publication_date=day("2026-11-10"), event_date=day("2026-11-11"),
                 total_views=1, users=["u"]) for i, v in ((1, "news"), (2, "sport"), (3, "sport"))]
    mart = fact_df(spark, schemas.CONTENT_MART, rows)
    out = metrics.output_by_section(mart, "2026-12-31", dates.last_month("2026-12-31"), "item_author_provider",
                                    "author_main_section").collect()
    got = sorted(((r["author_main_section"], r["vertical_name"], r["articles_published"], r["outside_main_section"])
                  for r in out), key=repr)
    assert got == sorted([("news", "news", 1, False), ("news", "sport", 1, True), (None, "sport", 1, None)], key=repr)


def test_section_views_count_each_view_once(spark):
    rows = [dict(BASE, total_views=10, users=["u1"]), dict(BASE, item_author_provider="featured", total_views=2, users=["u2"])]
    views = marts.section_views(fact_df(spark, schemas.CONTENT_DAILY, rows))
    assert views.agg(F.sum("total_views")).first()[0] == 12
    assert views.where("vertical_name = 'news'").agg(F.sum("total_views")).first()[0] == 10


def test_question_about_both_apps_and_one_section(spark):
    rows = [dict(BASE, platform=p, vertical_name=v, total_views=n, users=[u]) for p, v, n, u in
            (("Main_App", "news", 1, "a"), ("Sport_App", "news", 2, "a"), ("Web", "news", 4, "b"), ("Web", "News", 8, "c"), ("Web", None, 16, "d"))]
    mart = fact_df(spark, schemas.CONTENT_DAILY, rows)
    apps = metrics.audience(mart, ("page_type",), platforms="apps").collect()
    assert [(r["total_views"], r["unique_users"]) for r in apps] == [(3, 1)]
    news = metrics.audience(mart, ("page_type",), sections=["news"]).collect()
    assert [(r["total_views"], r["unique_users"]) for r in news] == [(7, 2)]


def test_staff_mapping_lists_each_seen_pair_once(spark):
    rows = [dict(BASE, item_author_provider=a, created_by_username=e, total_views=1, users=["u"]) for a, e in
            ((" a", "ed"), (" a", "ed"), (None, "ed"), ("z", None), (None, None))]
    authors = roster(spark, [("a", "news", "2")], schemas.AUTHORS)
    editors = roster(spark, [("ed ", "Ed Itor", "sport", "3")], schemas.EDITORS)
    got = {tuple(r) for r in marts.staff_mapping(fact_df(spark, schemas.CONTENT_DAILY, rows), authors, editors).collect()}
    assert got == {(" a", "ed", "news", "2", "Ed Itor", "sport", "3"), (None, "ed", None, None, "Ed Itor", "sport", "3"),
                   ("z", None, None, None, None, None, None)}


def test_video_performance_ranks_by_plays(spark):
    rows = [dict(event_date=day("2026-12-30"), item_id=i, VideoProviderID=p, TotalAds=a, total_video_plays=n, users=[u]) for i, p, a, n, u in
            (("1", "x", 1, 2, "u"), ("2", "x", 2, 1, "u"), ("1", "y", 0, 5, "v"), ("1", None, 0, 1, "w"))]
    answer = metrics.video_performance(marts.video_mart(fact_df(spark, schemas.VIDEO_DAILY, rows)), ("video_provider_id",)).collect()
    assert [r["video_provider_id"] for r in answer] == ["y", "x", None]
    assert {r["video_provider_id"]: r["total_video_plays"] for r in answer} == {"y": 5, "x": 3, None: 1}


def test_goals_and_exports_keep_their_text(spark, scratch_dir):
    from newsdesk.functions.text import integer_goal
    from newsdesk.sources import export
    df = spark.createDataFrame([(" 3 ",), ("9223372036854775807",), ("9223372036854775808",), ("2.5",), ("n/a",), (None,)], "goal string")
    assert [r[0] for r in df.select(integer_goal("goal")).collect()] == [3, 2**63 - 1, None, None, None, None]
    answer = df.withColumn("views", F.lit(1))
    export.export_csv(answer, f"{scratch_dir}/padded")
    assert {r[0] for r in export.read_csv_export(spark, f"{scratch_dir}/padded", answer.schema).collect()} == {r[0] for r in df.collect()}
