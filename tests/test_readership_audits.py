"""Sessions, cohorts, life spans and input checks on small hand-built rows (all made up for the tests)."""

import datetime as dt

from builders import app_event, event, events_df

from newsdesk.functions.dates import Period
from newsdesk.operators.extract import content_views
from newsdesk.plans import audits, readership
from newsdesk.sources import schemas
from newsdesk.sources.raw_events import event_day

ITEM = "https://news.example.com/item/"
NOON = 1_764_590_400_000_000  # 2025-12-01 12:00 UTC


def views(spark, rows):
    return content_views(events_df(spark, rows).withColumn("event_day", event_day()))


def article(item_id, published=NOON, kind="article", author="ann", provider=None, editor="ed", tag=None):
    return (item_id, kind, "t", "news", author, provider, editor, tag, published)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_life_span_counts_from_publication(spark):
    read = [("1", "20251130"), ("1", "20251201"), ("1", "20251201"), (" 1 ", "20251206"), ("1", "20251208"), ("2", "20251203"), ("9", "20251203"), ("3", "20251203")]
    given = views(spark, [event(day, params={"item_id": item, "page_location": ITEM + "1"}) for item, day in read])
    # 22:30 UTC is the next day in the reporting zone.
    late = dt.datetime(2025, 12, 1, 22, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    catalog = spark.createDataFrame([article(1), article(2, int(late)), article(3, None), article(4)], schemas.ARTICLES)
    assert rows(readership.article_life_span(given, catalog)) == {
        (1, dt.date(2025, 12, 1), 4, 0, 1, dt.date(2025, 12, 8)), (2, dt.date(2025, 12, 2), 1, 1, 0, dt.date(2025, 12, 3))}


def test_sessions_start_with_their_first_view(spark):
    def view(user, session, ts, day="20251201", source="google", url=ITEM + "1"):
        return event(day, ts, user=user, source=source, params={"ga_session_id": session, "page_location": url, "item_id": 1} if session else {})

    given = views(spark, [view("a", 5, 20, "20251202"), view("a", 5, 10), view("b", 5, 1), view("c", 7, 3, source="x"), view("c", 7, 3, source=None),
                          view(None, 5, 1), view("", 5, 1), view("a", None, 1), app_event("20251201", params={"ga_session_id": 5})])
    first = dt.date(2025, 12, 1)
    assert rows(readership.session_landing_pages(given)) == {
        (first, "item", "google", "organic", 2, 1, 3, 1.5), (first, "item", None, "organic", 1, 0, 2, 2.0)}


def test_cohorts_count_readers_once_a_week(spark):
    # 2025-12-01 is a Monday.
    seen = [("a", "20251207"), ("a", "20251201"), ("a", "20251208"), ("b", "20251203"), ("b", "20251222"), ("c", "20251208"), ("", "20251201"), (None, "20251201")]
    given = views(spark, [event(day, user=user) for user, day in seen] + [app_event("20251215", user="a")])
    week = dt.date(2025, 12, 1)
    assert rows(readership.reader_retention(given)) == {
        ("Web", week, 0, 2, 2, 1.0), ("Web", week, 1, 2, 1, 0.5), ("Web", week, 3, 2, 1, 0.5),
        ("Web", dt.date(2025, 12, 8), 0, 1, 1, 1.0), ("Main_App", dt.date(2025, 12, 15), 0, 1, 1, 1.0)}


def test_every_event_has_one_outcome(spark):
    given = [event("20251201"), event("20251201"), event("20251201", source=None, medium="google"), event("20251201", source="google", medium=None),
             event("20251301"), event("20251201", host="dev.example.com"), event("20251201", params={"page_location": ITEM + "1?mobile=1"}),
             event("20251201", name="Video", params={"page_location": ITEM + "1?mobile=1"}), event("20251201", name="Video", host="x.test"),
             event("20251201", name="video"), event("20251201", prop="sport"), app_event("20251201", user=""), app_event("20251201", prop="sport", user=None)]
    found = rows(audits.event_reconciliation(events_df(spark, given)))
    assert found == {
        ("main", "20251201", "web_view", 4, 0, 1), ("main", "20251301", "invalid_date", 1, 0, 0), ("main", "20251201", "rejected_host", 2, 0, 0),
        ("main", "20251201", "rejected_url", 1, 0, 0), ("main", "20251201", "video_play", 1, 0, 0), ("main", "20251201", "other_event", 1, 0, 0),
        ("sport", "20251201", "other_event", 1, 0, 0), ("main", "20251201", "main_app_view", 1, 1, 0), ("sport", "20251201", "sport_app_view", 1, 1, 0)}


def test_roster_audit_names_each_problem(spark):
    authors = spark.createDataFrame([(" ann", "news", "3"), ("ann\t", "sport", "2.5"), (None, "news", None), ("Bob", None, "4")], schemas.AUTHORS)
    editors = spark.createDataFrame([("ed", "Ed", "news", "1")], schemas.EDITORS)
    fact = spark.createDataFrame([("ann ", "ed", 5), ("bob", None, 2), ("", "eve", 1), (None, "ed", 7)],
                                 "item_author_provider string, created_by_username string, total_views long")
    assert rows(audits.roster_audit(fact, authors, editors)) == {
        ("author", "ann", "repeated_username", 2, 5), ("author", "ann", "no_usable_goal", 2, 5), ("author", "", "blank_username", 1, 1),
        ("author", "bob", "missing_from_roster", 0, 2), ("editor", "eve", "missing_from_roster", 0, 1)}


def test_staff_output_counts_unread_articles(spark):
    catalog = spark.createDataFrame([article(1), article(2, author=" ann "), article(3, author=None, provider="wire", editor=None), article(4, kind="newsflash"),
                                     article(5, tag="x"), article(6, None), article(7, NOON - 86_400_000_000), article(8, author=" ", tag="")], schemas.ARTICLES)
    read = views(spark, [event("20251201", params={"item_id": "1 "}), event("20251201", params={"item_id": 1}), event("20251201")])
    authors = spark.createDataFrame([("ann", "news", " 3 "), ("ann", "news", " 3 "), ("ann", None, "n/a"), ("zoe", "fun", "1")], schemas.AUTHORS)
    editors = spark.createDataFrame([("ed", "Ed", "news", "1")], schemas.EDITORS)
    period = Period(dt.date(2025, 12, 1), dt.date(2025, 12, 3))
    assert rows(audits.staff_output(catalog, read, authors, editors, period, 2)) == {
        ("author", "ann", "news", " 3 ", 2, 1, 6, -4), ("author", "ann", None, "n/a", 2, 1, None, None), ("author", "zoe", "fun", "1", 0, 0, 2, -2),
        ("author", "wire", None, None, 1, 1, None, None), ("editor", "ed", "news", "1", 3, 2, 2, 1)}
