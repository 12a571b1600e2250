"""Page-type rules, parameter lifting, filters and text parsing on hand-built rows."""

import datetime as dt

from builders import app_event, event, events_df
from pyspark.sql import functions as F

from newsdesk.config import V1
from newsdesk.functions.params import param_id
from newsdesk.functions.text import integer_goal, publication_date, strip
from newsdesk.operators import classify
from newsdesk.operators.dictionary import item_dictionary
from newsdesk.operators.extract import app_screen_views, web_page_views
from newsdesk.plans.content import content_fact
from newsdesk.sources.raw_events import window_events

T = dt.date(2026, 12, 31)


def window(spark, rows):
    return window_events(events_df(spark, rows), T - dt.timedelta(days=5), T)


def test_item_id_prefers_integer_slot(spark):
    rows = [event(params={"item_id": (7, "x")}), event(params={"item_id": "x"}), event(params={})]
    got = [r[0] for r in events_df(spark, rows).select(param_id("item_id")).collect()]
    assert got == ["7", "x", None]


def test_first_repeated_key_wins(spark):
    rows = [event(params={"item_id": 1})]
    rows[0][5].append(("item_title", ("second", None)))
    rows[0][5].insert(0, ("item_title", ("first", None)))
    got = web_page_views(window(spark, rows)).select("item_title").first()[0]
    assert got == "first"


def test_host_filter(spark):
    hosts = [None, "notexample.com", "devices.example.com", "other.test", "news.example.com", "demo.example.com"]
    rows = [event(ts=i, host=h) for i, h in enumerate(hosts)]
    kept = sorted((r[0] for r in web_page_views(window(spark, rows)).select("hostname").collect()), key=repr)
    assert kept == sorted([None, "notexample.com", "news.example.com"], key=repr)


def test_url_filter_versions(spark):
    urls = [None, "https://x.example.com/?utm_medium=email", "https://x.example.com/MAIL",
            "https://x.example.com/item/1?push=true"]
    rows = [event(ts=i, params={} if u is None else {"page_location": u}) for i, u in enumerate(urls)]
    w = window(spark, rows)
    v2 = {r[0] for r in web_page_views(w).select("event_timestamp").collect()}
    v1 = {r[0] for r in web_page_views(w, url_pattern=V1.url_pattern(__import__("newsdesk.config").config.DEFAULT))
          .select("event_timestamp").collect()}
    assert v2 == {0, 2, 3}
    assert v1 == {0, 2}


def web_types(spark, rows):
    views = web_page_views(window(spark, rows))
    tags = item_dictionary(views).select(F.col("item_id").alias("_i"), F.col("tohash").alias("_t"))
    out = views.join(tags, views["item_id"] == tags["_i"], "left").select(
        "event_timestamp", classify.web_page_type("_t").alias("t"))
    return dict(out.collect())


def test_web_rules(spark):
    rows = [
        event(ts=1, params={"page_location": "https://news.example.com/item/1"}),
        event(ts=2, params={"page_location": "https://news.example.com/item/1?a=b"}),
        event(ts=3, params={"page_location": "https://news.example.com/item/1/slug"}),
        event(ts=4, params={"page_location": "https://www.example.com/", "vertical_name": "portal"}),
        event(ts=5, params={"page_location": "https://www.example.com/?a=1", "vertical_name": "portal"}),
        event(ts=6, host="news.example.com", params={"page_location": "https://news.example.com/",
                                                     "vertical_name": "news"}),
        event(ts=7, host=None, params={"page_location": "https://news.example.com/", "vertical_name": "news"}),
        event(ts=8, params={"page_location": "https://news.example.com/break/55", "item_id": 55, "tohash": "c1"}),
        event(ts=9, params={"page_location": "https://news.example.com/item/66", "item_id": 66, "tohash": "c2"}),
        event(ts=10, params={"page_location": "https://news.example.com/item/1\n"}),
        event(ts=11, params={"page_location": "https://news.example.com/item/67", "item_id": 67, "tohash": ""}),
    ]
    got = web_types(spark, rows)
    assert got == {1: "item", 2: "item", 3: "other", 4: "homepage", 5: "other", 6: "section_page", 7: "other",
                   8: "newsflash", 9: "sponsored_content", 10: "other", 11: "item"}


def test_app_rules_three_valued(spark):
    rows = [
        app_event(ts=1, params={"item_id": 5}),
        app_event(ts=2, params={"item_id": 5, "firebase_screen_class": "gallery"}),
        app_event(ts=3, params={"item_id": 5, "item_type": "newsflash", "tohash": "c"}),
        app_event(ts=4, params={"firebase_screen_class": "homepage"}),
        app_event(ts=5, params={"vertical_name": "homepage", "firebase_screen_class": "MainActivity"}),
        app_event(ts=6, params={"vertical_name": "news", "firebase_screen_class": "category"}),
        app_event(ts=7, params={"item_id": 5, "push": "true"}),
        app_event(ts=8, params={"item_id": 5, "firebase_screen_class": "item", "item_type": "newsflash"}),
    ]
    views = app_screen_views(window(spark, rows), "main")
    v2 = dict(views.select("event_timestamp", classify.main_app_type_v2()).collect())
    v1 = dict(views.select("event_timestamp", classify.main_app_type_v1()).collect())
    assert v2 == {1: "other", 2: "item", 3: "sponsored_content", 4: "homepage", 5: "homepage", 6: "section_page",
                  7: "other", 8: "newsflash"}
    assert v1 == {1: "other", 2: "other", 3: "newsflash", 4: "homepage", 5: "homepage", 6: "section_page",
                  7: "push", 8: "newsflash"}


def test_sport_rules(spark):
    rows = [app_event(prop="sport", ts=1, params={"firebase_screen_class": "homepage"}),
            app_event(prop="sport", ts=2, params={"firebase_screen_class": "push"}),
            app_event(prop="sport", ts=3, params={"item_id": 9, "item_type": "article"})]
    views = app_screen_views(window(spark, rows), "sport")
    assert dict(views.select("event_timestamp", classify.sport_app_type_v2()).collect()) == {
        1: "section_page", 2: "other", 3: "item"}
    assert dict(views.select("event_timestamp", classify.sport_app_type_v1()).collect()) == {
        1: "homepage", 2: "push", 3: "item"}


def test_latest_value_ties_and_nulls(spark):
    rows = [event(ts=1, params={"item_id": 1, "item_title": "a"}), event(ts=2, params={"item_id": 1}),
            event(ts=2, params={"item_id": 2, "item_title": "a"}), event(ts=2, params={"item_id": 2, "item_title": "b"}),
            event(ts=2, params={"item_id": 2})]
    d = dict(item_dictionary(web_page_views(window(spark, rows))).select("item_id", "item_title").collect())
    assert d == {"1": None, "2": "b"}


def test_publication_dates(spark):
    texts = ["09:05 03/01/2024", "9:05 3/1/2024", "10:00 31/02/2024", "n/a", " 9:05  3/1/2024 ",
             "2026-12-13T05:22", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(publication_date("t")).collect()]
    d = dt.date(2024, 1, 3)
    assert got == [d, d, None, None, d, None, None]


def test_goal_and_strip(spark):
    df = spark.createDataFrame([(" 3 ",), ("2.5",), ("n/a",), ("",), (None,), ("\t7",)], "g string")
    assert [r[0] for r in df.select(integer_goal("g")).collect()] == [3, None, None, None, None, 7]
    assert df.select(strip("g")).collect()[5][0] == "7"


def test_sport_section_fill_and_null_item_group(spark):
    rows = [app_event(prop="sport", ts=1, params={"vertical_name": "golf"}),
            app_event(prop="sport", ts=2, params={"vertical_name": "tennis"}),
            app_event(prop="sport", ts=3, params={})]
    fact = content_fact(events_df(spark, rows), T, T).where(F.col("platform") == "Sport_App")
    assert {r[0] for r in fact.select("vertical_name").collect()} == {"tennis"}


def test_regroup_after_section_fill(spark):
    rows = [event(ts=1, user="u1", params={"item_id": 10, "page_location": "https://www.example.com/item/10"}),
            event(ts=2, user="u1", params={"item_id": 10, "vertical_name": "news",
                                           "page_location": "https://www.example.com/item/10"})]
    fact = content_fact(events_df(spark, rows), T, T)
    out = fact.select("vertical_name", "total_views", F.hll_sketch_estimate("users_sketch")).collect()
    assert [tuple(r) for r in out] == [("news", 2, 1)]


def test_app_only_item_keeps_views_without_metadata(spark):
    rows = [app_event(ts=1, params={"item_id": 77, "item_type": "article"})]
    fact = content_fact(events_df(spark, rows), T, T)
    r = fact.first()
    assert (r["platform"], r["total_views"], r["item_title"], r["item_author_provider"]) == ("Main_App", 1, None, None)


def test_session_key_has_no_separator(spark):
    rows = [event(ts=1, user="u1", params={"ga_session_id": 23}), event(ts=2, user="u12", params={"ga_session_id": 3}),
            event(ts=3, user="u2", params={})]
    fact = content_fact(events_df(spark, rows), T, T)
    got = fact.agg(F.sum("total_views"), F.hll_sketch_estimate(F.hll_union_agg("users_sketch")),
                   F.hll_sketch_estimate(F.hll_union_agg("sessions_sketch"))).first()
    assert tuple(got) == (3, 3, 1)


def test_v1_main_app_front_keeps_section(spark):
    rows = [app_event(ts=1, params={"vertical_name": "news", "firebase_screen_class": "category"}),
            app_event(ts=2, params={"item_id": 5, "vertical_name": "news", "item_type": "article"})]
    fact = content_fact(events_df(spark, rows), T, T, version=V1)
    got = sorted((r["page_type"], r["item_id"], r["vertical_name"]) for r in fact.collect())
    assert got == [("item", "5", None), ("section_page", None, "news")]


def test_query_string_variants_collapse_to_one_row(spark):
    rows = [event(ts=i, user=f"u{i}", params={"item_id": 10, "page_location": f"https://news.example.com/item/10?utm={i}"})
            for i in range(5)]
    fact = content_fact(events_df(spark, rows), T, T)
    assert [(r["item_id"], r["total_views"]) for r in fact.collect()] == [("10", 5)]
